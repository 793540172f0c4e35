"""Helpers for building small test corpora. All texts are synthetic."""

import random

from pyspark.sql.functions import lit

from tests.support import make_df

# Column names the operators use internally, which may collide with input columns.
CONFLICTING_COLUMNS = (
    "shard target source row whole part size place count fingerprint host wrapper score secrets "
    "licenses cell group rank start end key words template"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "nul\x00byte",
    "no\N{NO-BREAK SPACE}break",
    "ヴェ 🌙 É",
]


def with_conflicting_columns(df):
    return df.withColumns({name: lit("other") for name in CONFLICTING_COLUMNS})


def make_documents_df(spark, rows):
    """Build a multi-partition DataFrame from (doc_id, text) pairs, with conflicting columns."""
    return with_conflicting_columns(
        make_df(spark, "doc_id long, text string", rows)
    ).repartition(3)


def random_words(rng, count, vocabulary=5_000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def random_text(seed, count):
    return " ".join(random_words(random.Random(seed), count))


def split(text):
    return (text or "").encode().split()


def get_python_operators(df):
    """Return the operator types in the physical plan that run Python on the executors."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [name for name in ("Python", "Pandas", "Arrow") if name in plan]
