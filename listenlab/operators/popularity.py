"""Per-track play counts and popularity labels for the most and least played tracks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    explode,
    lit,
    min_by,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

from listenlab.functions.tracks import track_key
from listenlab.operators.joins import skew_join, salted_join
from listenlab.operators.plays import filter_dated_plays, filter_keyed_plays
from listenlab.operators.ranking import top_k
from listenlab.session import get_parallelism
from listenlab.sources.filesystem import materialize
from listenlab.validation import require_columns

_FIRST_PLAY_COLUMNS = ("track_name", "artist_name", "uri")
LABEL_COLUMNS = (
    "track_artist",
    *_FIRST_PLAY_COLUMNS,
    "track_listen_count",
    "popularity",
)

# Buckets are hash-partitioned across tasks, so several per task are needed to balance the load.
_BUCKETS_PER_TASK = 4


def count_tracks(
    plays: DataFrame, by: Sequence[str] = (), extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Return one row per group and track, with its play count and any ``extra_aggs``.

    The names and URI come from the track's first play, whose ``play_seq`` is ``first_seq``.
    """
    require_columns(plays, by)
    df = filter_keyed_plays(plays)
    play_count = count("*")
    if not (by or extra_aggs or plays.isStreaming):
        # String aggregates force a sort-based aggregation, so pre-aggregate to shrink its input.
        # Per-listener counts have too few repeated plays to justify the extra shuffle.
        grouped = df.groupBy(*_FIRST_PLAY_COLUMNS)
        df = grouped.agg(
            count("*").alias("_plays"), F.min("play_seq").alias("play_seq")
        )
        df = df.withColumn("track_artist", track_key("track_name", "artist_name"))
        play_count = F.sum("_plays")
    return df.groupBy(*by, "track_artist").agg(
        *(min_by(name, "play_seq").alias(name) for name in _FIRST_PLAY_COLUMNS),
        play_count.alias("track_listen_count"),
        F.min("play_seq").alias("first_seq"),
        *extra_aggs,
    )


def label_top_and_bottom(
    counts: DataFrame, top_n: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """Label each group's ``top_n`` most played tracks 1 and its ``top_n`` least played tracks 0.

    ``counts`` is the output of ``count_tracks``. In both rankings, ties are broken by earliest
    play. A track selected by both is labelled 1.
    """
    play_count = col("track_listen_count")
    candidates = counts.withColumn("popularity", explode(array(lit(1), lit(0))))
    sort_key = when(col("popularity") == 1, -play_count).otherwise(play_count)
    selected = top_k(candidates, top_n, [sort_key, "first_seq"], [*by, "popularity"])
    deduplicated = top_k(selected, 1, [desc("popularity")], [*by, "track_artist"])
    return deduplicated.drop("first_seq", "position")


def label_plays(plays: DataFrame, top_n: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """Count plays and label the top and bottom tracks, up to ``2 * top_n`` rows per group."""
    return label_top_and_bottom(count_tracks(plays, by), top_n, by)


def with_listen_count(plays: DataFrame) -> DataFrame:
    """Add the track's total play count to each play, or null if the play has no track key."""
    counts = count_tracks(plays).select("track_artist", "track_listen_count")
    return salted_join(plays, counts, "track_artist", spread_by="play_seq")


def diff_labels(old: DataFrame, new: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return changed label rows with their ``change`` type and ``old`` and ``new`` structs."""
    join_keys = [*by, "track_artist"]
    values = struct(*(name for name in LABEL_COLUMNS if name not in join_keys))
    joined = old.select(*join_keys, values.alias("old")).join(
        new.select(*join_keys, values.alias("new")), join_keys, "full"
    )
    change_type = (
        when(col("old").isNull(), "insert")
        .when(col("new").isNull(), "delete")
        .when(col("old") != col("new"), "update")
    )
    return joined.withColumn("change", change_type).filter(col("change").isNotNull())


def _count_tracks_without_names(plays: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ``count_tracks`` without the name and URI columns."""
    return count_tracks(plays, by).drop(*_FIRST_PLAY_COLUMNS)


def _encode_track_keys(counts: DataFrame) -> DataFrame:
    """Replace ``track_artist`` with a compact integer key that is unique within each listener.

    Tracks are ranked within hash buckets, so a listener's rows need not fit in one task. The hash
    only distributes the work: distinct tracks never share both a bucket and a rank.
    """
    num_buckets = _BUCKETS_PER_TASK * get_parallelism(counts.sparkSession)
    bucketed = counts.withColumn("_bucket", pmod(xxhash64("track_artist"), num_buckets))
    rank = dense_rank().over(
        Window.partitionBy("listener_id", "_bucket").orderBy("track_artist")
    )
    encoded_key = rank.cast("long") * num_buckets + col("_bucket")
    return bucketed.withColumn("track_artist", encoded_key).drop("_bucket")


def _union_counts_and_labels(
    counts: DataFrame, top_n: int, by: Sequence[str]
) -> DataFrame:
    """Union all counted tracks, with null ``popularity``, and an extra row per labelled track."""
    labels = label_top_and_bottom(counts, top_n, by).select(
        *by, "track_artist", "popularity"
    )
    return labels.unionByName(
        counts.select(*by, "track_artist"), allowMissingColumns=True
    )


def compute_label_agreement(plays: DataFrame, top_n: int = 10) -> DataFrame:
    """For each labelled track, count its listeners with label 1, with label 0 and in total."""
    counts = materialize(_count_tracks_without_names(plays, ["listener_id"]))
    num_top = count_if(col("popularity") == 1)
    num_bottom = count_if(col("popularity") == 0)
    return (
        _union_counts_and_labels(counts, top_n, ["listener_id"])
        .groupBy("track_artist")
        .agg(
            num_top.alias("top_listeners"),
            num_bottom.alias("bottom_listeners"),
            try_divide(num_top, num_top + num_bottom).alias("top_share"),
            (num_top > num_bottom).cast("int").alias("majority_label"),
            count_if(col("popularity").isNull()).alias("all_listeners"),
        )
        .filter(col("top_share").isNotNull())
    )


def count_yearly_transitions(plays: DataFrame, top_n: int = 10) -> DataFrame:
    """Count the tracks and listeners for each year-over-year state transition.

    A track's state is ``top``, ``bottom``, ``middle`` (played but unlabelled) or ``unplayed``.
    Only listeners who were active in both consecutive years are included.
    """
    # The output has no track columns, so drop the names and encode the keys to reduce shuffle size.
    counts = materialize(
        _encode_track_keys(
            _count_tracks_without_names(
                filter_dated_plays(plays), ["listener_id", "year"]
            )
        )
    )
    # Each year ends one transition and starts the next.
    year_offset = explode(array(lit(0), lit(1))).alias("ahead")
    transition_year = (col("year") + col("ahead")).alias("year")

    def get_state_code(years_ahead: int) -> Column:
        track_window = Window.partitionBy("listener_id", "track_artist").orderBy("year")
        year_frame = track_window.rangeBetween(years_ahead, years_ahead)
        return F.max(coalesce("popularity", lit(-1))).over(year_frame)

    def decode_state(name: str) -> Column:
        state = col(name)
        label = (
            when(state == 1, "top")
            .when(state == 0, "bottom")
            .when(state == -1, "middle")
        )
        return label.otherwise("unplayed").alias(name)

    is_end_year = col("ahead") == 0
    transitions = (
        _union_counts_and_labels(counts, top_n, ["listener_id", "year"])
        .withColumns(
            {
                "before": get_state_code(-1),
                "now": get_state_code(0),
                "after": get_state_code(1),
            }
        )
        .filter(col("popularity").isNull())
        .select("*", year_offset)
        # Count a transition from its end-year row, or from its start-year row if the track was
        # not played in the end year.
        .filter(is_end_year | col("after").isNull())
        .groupBy(
            "listener_id",
            transition_year,
            when(is_end_year, col("before"))
            .otherwise(col("now"))
            .alias("previous_state"),
            when(is_end_year, col("now")).alias("state"),
        )
        .count()
    )
    active_in_both_years = (
        counts.select("listener_id", "year", year_offset)
        .groupBy("listener_id", transition_year)
        .agg((F.min("ahead") < F.max("ahead")).alias("both"))
        .filter("both")
    )
    return (
        skew_join(
            transitions, active_in_both_years, ["listener_id", "year"], "left_semi"
        )
        .groupBy("year", decode_state("previous_state"), decode_state("state"))
        .agg(F.sum("count").alias("moves"), count("*").alias("listeners"))
    )
