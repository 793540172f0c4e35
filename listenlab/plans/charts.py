"""Jobs that aggregate plays into leaderboards, charts and yearly reviews."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit

from listenlab.functions.dates import in_utc_year
from listenlab.operators import enrichment, leaderboards, popularity, sketches
from listenlab.operators.leaderboards import EXTRA_TRACKS, dimension_column
from listenlab.operators.plays import (
    count_plays,
    filter_dated_plays,
    filter_keyed_plays,
)
from listenlab.plans.enrichment import complete_cases
from listenlab.plans.inputs import LISTENER_KEY, OVERALL_TOP_N, Inputs
from listenlab.sources.outputs import Workspace


def top_streamed(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    dimensions: Sequence[str] = ("artist", "genre"),
    top_n: int = 10,
) -> DataFrame:
    """Rank each dimension's values by play count, using the complete rows of the feature CSV."""
    tracks = complete_cases(spark, data_dir, output_dir=output_dir)
    return leaderboards.build_leaderboards(tracks, dimensions, top_n)


def listens_by_title(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    top_n: int = 10,
) -> DataFrame:
    """Aggregate the top tracks by title, using the complete rows of the feature CSV."""
    tracks = complete_cases(spark, data_dir, output_dir=output_dir)
    return leaderboards.aggregate_by_title(
        leaderboards.build_track_chart(tracks, top_n)
    )


def top_streamed_of_year(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = 2023,
    dimensions: Sequence[str] = ("artist", "genre"),
    top_n: int = 10,
) -> DataFrame:
    """Build leaderboards from one year's most and least played tracks, dropping rows with nulls."""
    inputs = Inputs(spark, data_dir)
    labels = popularity.label_plays(
        inputs.plays().filter(in_utc_year("ts", year)), OVERALL_TOP_N
    )
    tracks = enrichment.drop_incomplete_rows(
        inputs.enrich_few(labels, at_most=2 * OVERALL_TOP_N)
    )
    return leaderboards.build_leaderboards(tracks, dimensions, top_n)


def top_streamed_by_year(
    spark: SparkSession, data_dir: str, *, top_n: int = 10
) -> DataFrame:
    """Rank each year's tracks, artists and genres across all listeners."""
    inputs = Inputs(spark, data_dir)
    plays = filter_dated_plays(filter_keyed_plays(inputs.plays()))
    tracks = count_plays(plays, ["year", "track_artist", "artist_name"])
    tracks = enrichment.with_genre(tracks, inputs.genres())
    return leaderboards.build_leaderboards(
        tracks, ["track", "artist", "genre"], top_n, ["year"]
    )


def top_tracks(
    spark: SparkSession,
    data_dir: str,
    *,
    top_n: int = 10,
    extra_tracks: int = EXTRA_TRACKS,
) -> DataFrame:
    """Return each listener's most played tracks, ranked by play count."""
    tracks = popularity.count_tracks(Inputs(spark, data_dir).plays(), LISTENER_KEY)
    return leaderboards.build_track_chart(tracks, top_n, LISTENER_KEY, extra_tracks)


def top_track_titles(
    spark: SparkSession, data_dir: str, *, top_n: int = 10
) -> DataFrame:
    """Group each listener's top tracks by title and average their play counts."""
    return leaderboards.aggregate_by_title(
        top_tracks(spark, data_dir, top_n=top_n), LISTENER_KEY
    )


def top_artists_of_year(
    spark: SparkSession, data_dir: str, *, year: int = 2023, top_n: int = 10
) -> DataFrame:
    """Return each listener's most streamed artists for the given year."""
    plays = filter_keyed_plays(Inputs(spark, data_dir).plays()).filter(
        in_utc_year("ts", year)
    )
    listens = plays.withColumn("track_listen_count", lit(1))
    chart = leaderboards.build_leaderboards(listens, ["artist"], top_n, LISTENER_KEY)
    return chart.drop("dimension").withColumnRenamed("name", "artist_name")


def listens_by_dimension(
    spark: SparkSession,
    data_dir: str,
    *,
    dimensions: Sequence[str] = ("genre", "time_signature", "platform"),
) -> DataFrame:
    """Count each listener's plays by dimension: any play column, genre or audio feature."""
    inputs = Inputs(spark, data_dir)
    columns = map(dimension_column, dimensions)
    play_columns = [
        name for name in columns if name not in enrichment.ENRICHMENT_COLUMNS
    ]
    plays = filter_keyed_plays(inputs.plays())
    counts = count_plays(
        plays, [*LISTENER_KEY, "artist_name", "track_uri", *play_columns]
    )
    totals = leaderboards.sum_listens_by_dimension(
        inputs.enrich(counts), dimensions, LISTENER_KEY
    )
    return leaderboards.with_share(totals, LISTENER_KEY)


def listener_year_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each listener's year: plays, distinct counts, new tracks and top items."""
    inputs = Inputs(spark, data_dir)
    return leaderboards.build_year_reviews(inputs.plays(), inputs.genres())


def approx_audience(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Estimate each artist's distinct listeners and tracks, per year and across all years.

    The yearly sketches are saved, so other year ranges can be estimated without rescanning plays.
    """
    yearly_sketches = sketches.build_audience_sketches(Inputs(spark, data_dir).plays())
    yearly_sketches = Workspace.open(spark, output_dir).publish(
        "audience_sketches", yearly_sketches
    )
    period = explode(array(col("year").cast("string"), lit("all")))
    period_sketches = yearly_sketches.withColumn("period", period)
    return sketches.estimate_audience(period_sketches, ["artist_name", "period"])


def approx_top_tracks(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.001
) -> DataFrame:
    """Find the most frequently played tracks (heavy hitters) with bounded memory and error."""
    return sketches.find_frequent_tracks(Inputs(spark, data_dir).plays(), min_share)
