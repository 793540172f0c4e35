"""Fuzzy matching of artist names using only equi-joins."""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    left,
    length,
    lit,
    nullif,
    pandas_udf,
    posexplode,
    regexp_replace,
    sequence,
    struct,
    substr,
    transform,
    trim,
    when,
    xxhash64,
)

from listenlab.operators.joins import skew_join
from listenlab.operators.plays import filter_keyed_plays
from listenlab.sources.filesystem import materialize

# Match methods in descending order of confidence.
MATCH_METHODS = ("same_spelling", "lead_artist", "one_typo")

# In shorter names, a one-character difference is more likely a different artist than a typo.
_MIN_LENGTH_FOR_TYPOS = 8
_ACCENT_PATTERN = "[\N{COMBINING GRAVE ACCENT}-\N{COMBINING LATIN SMALL LETTER X}]"
_FEATURED_ARTIST_PATTERN = r"\s\W*(feat|ft|featuring|with|vs)\b.*"


def _normalize_name(name_col: str) -> Column:
    """Normalize a name's case, accents, character width and Unicode form."""

    @pandas_udf("string")
    def normalize(names: pd.Series) -> pd.Series:
        decomposed = names.str.normalize("NFKD").str.casefold()
        return decomposed.str.replace(_ACCENT_PATTERN, "", regex=True).str.normalize(
            "NFC"
        )

    return normalize(name_col)


def _spelling_key(normalized_name: Column | str) -> Column:
    """Return a name's letters and digits without a leading "the", or its symbols if it has none."""
    cleaned = regexp_replace(
        regexp_replace(normalized_name, "&", "and"), r"^\s*the\s", ""
    )
    alphanumeric = regexp_replace(cleaned, r"[^\p{L}\p{M}\p{N}]", "")
    return coalesce(
        nullif(alphanumeric, lit("")), nullif(trim(normalized_name), lit(""))
    )


def _typo_keys(spelling_col: str) -> Column:
    """Hash the spelling with a wildcard substituted or inserted at each position.

    Names within an edit distance of one share a key.
    """

    def wildcard_keys(num_replaced: int) -> Column:
        def key_at(position: Column) -> Column:
            suffix = substr(spelling_col, position + num_replaced + 1)
            return xxhash64(concat(left(spelling_col, position), lit("_"), suffix))

        return transform(sequence(lit(0), length(spelling_col) - num_replaced), key_at)

    is_long_enough = length(spelling_col) >= _MIN_LENGTH_FOR_TYPOS
    return when(is_long_enough, concat(wildcard_keys(1), wildcard_keys(0)))


def _with_match_keys(names: DataFrame, name_col: str, lead_artist: Column) -> DataFrame:
    """Explode each name into one row per match ``method`` and join ``key``."""
    normalized = names.withColumn("folded", _normalize_name(name_col)).withColumn(
        "spelling", _spelling_key("folded")
    )
    keys = array(
        array(xxhash64("spelling")), array(xxhash64("lead")), _typo_keys("lead")
    )
    normalized = normalized.dropna(subset="spelling").withColumn("lead", lead_artist)
    by_method = normalized.select("*", posexplode(keys).alias("method", "keys"))
    return by_method.select(*names.columns, "method", explode("keys").alias("key"))


def match_unsearched_artists(plays: DataFrame, artist_hits: DataFrame) -> DataFrame:
    """Match each played artist that was never searched for to the best known name.

    Known names are, in priority order, the searched names with the genre of their top hit, then
    all hit names with their own genre. ``matched_name``, ``method`` and ``genre`` are null if
    nothing matches. Known names are deduplicated per join key, so the join cannot fan out.
    """
    play_counts = (
        filter_keyed_plays(plays).groupBy("artist_name").agg(count("*").alias("plays"))
    )
    unsearched = materialize(
        play_counts.join(artist_hits.hint("merge"), "artist_name", "left_anti")
    )

    genre = get("genres", 0).alias("genre")
    searched_names = artist_hits.where(col("hit_rank") == 0).select(
        lit(0), "artist_name", genre
    )
    hit_names = artist_hits.select(lit(1), "hit_name", genre)
    known_names = (
        searched_names.union(hit_names)
        .toDF("source", "matched_name", "genre")
        .distinct()
    )

    priority = struct("source", col("genre").isNull(), "matched_name", "genre")
    known_keys = _with_match_keys(known_names, "matched_name", col("spelling"))
    known_keys = known_keys.groupBy("method", "key").agg(F.min(priority).alias("match"))

    lead_artist = _spelling_key(regexp_replace("folded", _FEATURED_ARTIST_PATTERN, ""))
    unsearched_keys = _with_match_keys(unsearched, "artist_name", lead_artist)
    # Force a sort-merge join. Spark estimates both sides from the compressed names and ignores that
    # each explodes into dozens of keys, so it would broadcast far more than the threshold allows.
    best_matches = (
        skew_join(unsearched_keys, known_keys.hint("merge"), ["method", "key"], "inner")
        .groupBy("artist_name")
        .agg(F.min(struct("method", "match")).alias("best"))
    )
    method = get(lit(list(MATCH_METHODS)), "best.method").alias("method")
    return unsearched.join(best_matches.hint("merge"), "artist_name", "left").select(
        "artist_name", "plays", "best.match.matched_name", method, "best.match.genre"
    )
