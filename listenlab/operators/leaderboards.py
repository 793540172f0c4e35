"""Listen totals and top-N rankings by track, artist, genre or any other column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    struct,
    when,
)

from listenlab.operators.enrichment import with_genre
from listenlab.operators.joins import with_group_totals
from listenlab.operators.plays import (
    count_plays,
    filter_dated_plays,
    filter_keyed_plays,
)
from listenlab.operators.ranking import top_k
from listenlab.validation import require_at_least, require_columns

# Track charts include two more rows than requested, because tracks with the same title get merged.
EXTRA_TRACKS = 2

# Dimensions not listed here have the same name as their column.
_DIMENSION_COLUMNS = {"track": "track_artist", "artist": "artist_name"}


def dimension_column(dimension: str) -> str:
    """Return the column name for a dimension."""
    return _DIMENSION_COLUMNS.get(dimension, dimension)


def sum_listens_by_dimension(
    df: DataFrame, dimensions: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Sum ``track_listen_count`` per group, ``dimension`` and non-null value, in one shuffle."""
    require_at_least("the number of dimensions", len(dimensions), 1)
    require_columns(df, [*map(dimension_column, dimensions), *by])
    dimension_structs = [
        struct(
            lit(dimension).alias("dimension"),
            col(dimension_column(dimension)).cast("string").alias("name"),
        )
        for dimension in dict.fromkeys(dimensions)
    ]
    return (
        df.select(*by, "track_listen_count", inline(array(*dimension_structs)))
        .filter(col("name").isNotNull())
        .groupBy(*by, "dimension", "name")
        .agg(F.sum("track_listen_count").alias("total_listen_count"))
    )


def with_share(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add each ``sum_listens_by_dimension`` row's ``share`` of its group and dimension total."""
    with_totals = with_group_totals(
        totals, [F.sum("total_listen_count").alias("all")], [*by, "dimension"]
    )
    share = col("total_listen_count") / col("totals.all")
    return with_totals.withColumn("share", share).drop("totals")


def build_leaderboards(
    df: DataFrame,
    dimensions: Sequence[str],
    top_n: int = 10,
    by: Sequence[str] = (),
    extra_tracks: int = EXTRA_TRACKS,
) -> DataFrame:
    """Return the ``top_n`` most streamed values per group and dimension, breaking ties by name."""
    extra_rows = extra_tracks if "track" in dimensions else 0
    totals = sum_listens_by_dimension(df, dimensions, by)
    order = [desc("total_listen_count"), "name"]
    return (
        top_k(totals, top_n + extra_rows, order, [*by, "dimension"])
        .filter((col("position") <= top_n) | (col("dimension") == "track"))
        .select(*by, "dimension", "position", "name", "total_listen_count")
    )


def build_track_chart(
    track_counts: DataFrame,
    top_n: int = 10,
    by: Sequence[str] = (),
    extra_tracks: int = EXTRA_TRACKS,
) -> DataFrame:
    """Return the most played tracks per group, breaking ties by ``track_artist``."""
    order = [desc("track_listen_count"), "track_artist"]
    return top_k(track_counts, top_n + extra_tracks, order, by).select(
        *by,
        "position",
        "track_artist",
        "track_name",
        "artist_name",
        "track_listen_count",
    )


def aggregate_by_title(chart: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Average the listen counts of ``build_track_chart`` by title, giving one row per chart bar."""
    return chart.groupBy(*by, "track_name").agg(
        count("*").alias("tracks"), avg("track_listen_count").alias("mean_listen_count")
    )


def build_year_reviews(plays: DataFrame, genres: DataFrame) -> DataFrame:
    """Summarize each listener's year.

    Includes the number of plays, distinct tracks, distinct artists and first-time tracks, and the
    top track, artist and genre.
    """
    by = ["listener_id", "year"]
    counts = count_plays(
        filter_dated_plays(filter_keyed_plays(plays)),
        [*by, "track_artist", "artist_name"],
    )
    totals = sum_listens_by_dimension(
        with_genre(counts, genres), ["track", "artist", "genre"], by
    )
    # Each window partition has only one row per year.
    first_year = F.min("year").over(
        Window.partitionBy("listener_id", "dimension", "name")
    )

    def is_dimension(dimension: str) -> Column:
        return col("dimension") == dimension

    def top_name(dimension: str) -> Column:
        sort_key = struct(-col("total_listen_count"), "name")
        return F.min(when(is_dimension(dimension), sort_key))["name"].alias(
            f"top_{dimension}"
        )

    return (
        totals.withColumn("is_new", col("year") == first_year)
        .groupBy(*by)
        .agg(
            F.sum(when(is_dimension("track"), col("total_listen_count"))).alias(
                "plays"
            ),
            count_if(is_dimension("track")).alias("tracks"),
            count_if(is_dimension("artist")).alias("artists"),
            count_if(is_dimension("track") & col("is_new")).alias("new_tracks"),
            top_name("track"),
            top_name("artist"),
            top_name("genre"),
        )
    )
