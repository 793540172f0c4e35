"""Detect licenses using the Dice coefficient of word bigrams, without Python UDFs.

License text is usually a small part of a document and may be line-wrapped, commented out or
embedded in a sentence, so each template is compared with every candidate passage at any offset.
For a passage with p bigrams and a template with n, s of them shared, Dice is 2s / (p + n).

Reaching a threshold t requires s and p to be at least n * t / (2 - t), and p to be at most
n * (2 - t) / t. These size bounds first prune templates that are too long for the document, then
templates with too few matching bigrams, and finally offsets where the matches are too sparse.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    exists,
    flatten,
    floor,
    get,
    inline,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    replace,
    sort_array,
    struct,
    transform,
    when,
)

from listenlab.functions.evaluation import with_pushdown_barrier
from listenlab.functions.literals import create_literal_df
from listenlab.llm.corpus import row_key, text_or_empty
from listenlab.llm.license_templates import TEMPLATES
from listenlab.validation import require_columns

MAX_BROADCAST_CHARACTERS = 5_000_000

_EPSILON = 1e-9


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice: float = 0.9,
) -> DataFrame:
    """Add a ``licenses`` column listing the template matches in ``text``, best match first.

    ``templates`` contains (license name, license text) pairs. Matching ignores case, punctuation
    and the licence/license spelling difference. Each match has the ``license``, the ``dice``
    coefficient, and the passage's ``start_word`` and exclusive ``end_word``. Every occurrence is
    reported unless it overlaps a better reported match. Ties are broken by longer template, then
    earlier passage, then earlier template, then longer passage.

    Null text and text with fewer than two words have no matches. All rows are preserved, including
    duplicates and rows with a null ``doc_id``. All input columns are preserved, except that an
    existing ``licenses`` column is replaced.
    """
    require_columns(docs, ["doc_id", "text"])
    if not 0 < min_dice <= 1 or not templates:
        raise ValueError(
            "there must be a template, and min_dice must be above 0 and at most 1"
        )
    template_bigrams = _build_template_bigrams(docs.sparkSession, templates, min_dice)
    can_broadcast = sum(len(text) for _, text in templates) <= MAX_BROADCAST_CHARACTERS
    maybe_broadcast = broadcast if can_broadcast else lambda df: df

    texts = docs.select(row_key().alias("row"), text_or_empty().alias("text"))
    matched_bigrams = (
        _bigrams(texts)
        .join(
            maybe_broadcast(template_bigrams.select("first", "second")),
            ["first", "second"],
            "left_semi",
        )
        .repartition("row")
        .groupBy("row", "size", "first", "second")
        .agg(sort_array(collect_set("place")).alias("places"))
    )
    candidates = (
        matched_bigrams.join(maybe_broadcast(template_bigrams), ["first", "second"])
        .filter(col("size") >= col("template.min_size"))
        .groupBy("row", "template")
        .agg(sort_array(flatten(collect_list(_bigram_hits()))).alias("hits"))
        .filter(F.size("hits") >= col("template.min_size"))
    )
    matches = _suppress_overlapping_matches(
        candidates.select("row", "template", inline(_matching_passages(min_dice)))
    )

    keyed_docs = docs.select(row_key().alias("row"), struct("*").alias("whole"))
    passthrough_cols = [
        col("whole")[name].alias(name) for name in docs.columns if name != "licenses"
    ]
    joined = keyed_docs.join(matches, "row", "left")
    return joined.select(
        *passthrough_cols, coalesce("licenses", array()).alias("licenses")
    )


def _bigrams(texts: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per word bigram.

    Each row has the words ``first`` and ``second``, the bigram's position ``place``, and the
    text's bigram count ``size``.
    """
    normalized = replace(lower("text"), lit("licenc"), lit("licens"))
    words = regexp_extract_all(normalized, lit(r"[\p{L}\p{N}]+"), 0)
    passthrough_cols = [name for name in texts.columns if name != "text"]
    size = F.size("words") - 1
    pairs = arrays_zip(
        F.slice("words", 1, size).alias("first"),
        F.slice("words", 2, size).alias("second"),
    )
    return (
        texts.select(*passthrough_cols, with_pushdown_barrier(words).alias("words"))
        .filter(size > 0)
        .select(*passthrough_cols, size.alias("size"), pairs.alias("pairs"))
        .select(
            *passthrough_cols, "size", posexplode_outer("pairs").alias("place", "pair")
        )
        .select(*passthrough_cols, "size", "place", "pair.*")
    )


def _build_template_bigrams(
    spark: SparkSession, templates: Sequence[tuple[str, str]], min_dice: float
) -> DataFrame:
    """Return one row per template and distinct bigram, with the bigram's count as ``copies``.

    The ``template`` struct includes the size bounds for a matching passage.
    """
    template_rows = (
        (index, name, text) for index, (name, text) in enumerate(templates)
    )
    ratio = min_dice / (2 - min_dice)
    template = struct(
        "number",
        "license",
        "size",
        ceil(col("size") * ratio - _EPSILON).cast("int").alias("min_size"),
        floor(col("size") / ratio + _EPSILON).cast("int").alias("max_size"),
    )
    bigrams = _bigrams(
        create_literal_df(spark, template_rows).toDF("number", "license", "text")
    )
    grouped = bigrams.groupBy(template.alias("template"), "first", "second")
    return grouped.agg(count("*").cast("int").alias("copies"))


def _bigram_hits() -> Column:
    """Pair each position of a bigram with ``rival``, its position ``copies`` occurrences earlier.

    ``rival`` is -1 if there is no such occurrence. A hit only counts as shared in passages that
    start after that position, which clips the bigram's count to its count in the template.
    """

    def build_hit(position: Column, index: Column) -> Column:
        earlier_position = coalesce(get("places", index - col("copies")), lit(-1))
        return struct(position.alias("place"), earlier_position.alias("rival"))

    return transform("places", build_hit)


def _matching_passages(min_dice: float) -> Column:
    """Return all passages that start and end with a hit and score at least ``min_dice``."""
    template = col("template")

    def find_passages_from(first_hit: Column, first_index: Column) -> Column:
        start = first_hit["place"]
        limit = start + template["max_size"]
        shared_hits = F.filter(
            F.slice("hits", first_index + 1, template["max_size"]),
            lambda hit: (hit["place"] < limit) & (hit["rival"] < start),
        )

        def score_passage(last_hit: Column, last_index: Column) -> Column:
            dice = (
                2
                * (last_index + 1)
                / (last_hit["place"] - start + 1 + template["size"])
            )
            end = last_hit["place"] + 2
            return struct(dice.alias("dice"), start.alias("start"), end.alias("end"))

        matches = F.filter(
            transform(shared_hits, score_passage),
            lambda p: p["dice"] >= min_dice - _EPSILON,
        )
        has_enough_hits = (
            get("hits", first_index + template["min_size"] - 1)["place"] < limit
        )
        return when(has_enough_hits, matches).otherwise(array())

    return flatten(transform("hits", find_passages_from))


def _suppress_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Greedily select each row's non-overlapping matches, best first (non-maximum suppression)."""
    sortable_match = struct(
        (-col("dice")).alias("distance"),
        (-col("template.size")).alias("brevity"),
        "start",
        "template.number",
        (-col("end")).alias("shortness"),
        "template.license",
        "end",
    )

    def append_if_disjoint(selected: Column, candidate: Column) -> Column:
        has_overlap = exists(
            selected,
            lambda other: (other["start"] < candidate["end"])
            & (candidate["start"] < other["end"]),
        )
        return when(has_overlap, selected).otherwise(concat(selected, array(candidate)))

    def format_match(match: Column) -> Column:
        return struct(
            match["license"].alias("license"),
            (-match["distance"]).alias("dice"),
            match["start"].alias("start_word"),
            match["end"].alias("end_word"),
        )

    # Resolve each group of overlapping passages separately to avoid comparing all pairs of matches.
    window = Window.partitionBy("row").orderBy("start")
    prev_max_end = F.max("end").over(window.rangeBetween(Window.unboundedPreceding, -1))
    flagged = matches.withColumn("is_apart", col("start") >= prev_max_end)
    ranked = (
        flagged.withColumn("stretch", count_if("is_apart").over(window))
        .groupBy("row", "stretch")
        .agg(sort_array(collect_list(sortable_match)).alias("matches"))
        .select(
            "row",
            aggregate("matches", F.slice("matches", 1, 1), append_if_disjoint).alias(
                "kept"
            ),
        )
        .groupBy("row")
        .agg(sort_array(flatten(collect_list("kept"))).alias("kept"))
    )
    return ranked.select("row", transform("kept", format_match).alias("licenses"))
