"""Discovery playlists of tracks that a listener has not played yet.

Each genre is ranked once. Listeners are joined only to the ranks they have played, never to the
whole genre, and are recommended the best remaining ranks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    collect_set,
    concat,
    explode,
    floor,
    lit,
    sequence,
    size,
    struct,
    when,
)

from listenlab.functions.tracks import distinct_non_null, track_key
from listenlab.operators.enrichment import with_genre
from listenlab.operators.joins import skew_join, disable_broadcast, salted_join
from listenlab.operators.leaderboards import build_leaderboards
from listenlab.operators.playlists import (
    DEFAULT_NUM_SONGS,
    SONG_COLUMNS,
    playlist_sort_order,
    filter_liked,
)
from listenlab.operators.plays import count_plays, filter_named_plays
from listenlab.operators.ranking import with_row_number, top_k
from listenlab.sources.filesystem import materialize
from listenlab.validation import require_at_least


def get_favourite_genres(play_counts: DataFrame, genres: DataFrame) -> DataFrame:
    """Return each listener's most played ``genre``, given play counts by listener and artist."""
    top_genres = build_leaderboards(
        with_genre(play_counts, genres), ["genre"], top_n=1, by=["listener_id"]
    )
    return top_genres.select("listener_id", col("name").alias("genre"))


def recommend_unplayed_tracks(
    plays: DataFrame,
    genres: DataFrame,
    scores: DataFrame,
    num_songs: int = DEFAULT_NUM_SONGS,
) -> DataFrame:
    """Return the top liked tracks in each listener's favourite genre, excluding played tracks.

    A track counts as played if a play matches either its id or its title and artist.
    """
    require_at_least("num_songs", num_songs, 1)
    play_counts = count_plays(
        filter_named_plays(plays),
        ["listener_id", "track_uri", "track_artist", "artist_name"],
    )
    play_counts = materialize(play_counts)
    favourite_genres = materialize(get_favourite_genres(play_counts, genres))

    songs = filter_liked(scores).select(
        *SONG_COLUMNS,
        col("uri").alias("track_uri"),
        track_key("track", "artist").alias("track_artist"),
        explode(distinct_non_null("genres")).alias("genre"),
    )
    songs = _prune_duplicate_reissues(songs, play_counts, num_songs)
    ranked = disable_broadcast(
        materialize(with_row_number(songs, playlist_sort_order(), ["genre"], "rank"))
    )

    played_keys = salted_join(
        play_counts, favourite_genres, "listener_id", spread_by="track_uri"
    )
    played_keys = played_keys.select("listener_id", "genre", _explode_track_keys())
    ranked_keys = ranked.select("genre", "rank", _explode_track_keys())
    played_ranks = skew_join(played_keys, ranked_keys, ["genre", "identity"], "inner")

    available_ranks = _first_available_ranks(favourite_genres, played_ranks, num_songs)
    recommendations = skew_join(available_ranks, ranked, ["genre", "rank"], "inner")
    return recommendations.select("listener_id", "position", "genre", *SONG_COLUMNS)


def _explode_track_keys() -> Column:
    """Explode a track's id and its track key into separate rows, prefixed to avoid collisions."""
    prefixed_keys = array(
        concat(lit("id "), "track_uri"), concat(lit("key "), "track_artist")
    )
    return explode(prefixed_keys).alias("identity")


def _prune_duplicate_reissues(
    songs: DataFrame, play_counts: DataFrame, k: int
) -> DataFrame:
    """Keep the top ``k`` ids per genre, title and artist to limit the fan-out of a played key.

    Such ids count as either all played or all unplayed, so the rest could never be recommended.
    That does not hold for an id that was played under another name, so those are always kept.
    """
    played_names = play_counts.groupBy("track_uri").agg(
        F.min(struct("track_artist")).alias("first_name"),
        F.max(struct("track_artist")).alias("last_name"),
    )
    catalog_name = struct("track_artist")
    is_renamed = (col("first_name") != catalog_name) | (
        col("last_name") != catalog_name
    )
    exempt_uri = when(is_renamed | col("track_artist").isNull(), col("uri"))
    flagged = skew_join(songs, played_names, ["track_uri"]).select(
        *songs.columns, exempt_uri.alias("apart")
    )
    return top_k(
        flagged, k, playlist_sort_order(), ["genre", "track_artist", "apart"]
    ).select(*songs.columns)


def _first_available_ranks(
    groups: DataFrame, excluded_ranks: DataFrame, k: int
) -> DataFrame:
    """Return the ``k`` smallest 1-based ranks not in ``excluded_ranks`` for each row of ``groups``.

    Ranks are processed in blocks of ``k``. A block with no excluded rank supplies all ``k`` ranks,
    so only the first block, blocks with an excluded rank and their immediate successors are needed.
    """
    group_cols = groups.columns
    block = floor((col("rank") - 1) / k)
    candidate_blocks = excluded_ranks.select(
        *group_cols, "rank", explode(array(block, block + 1)).alias("block")
    )
    first_blocks = groups.withColumn("block", lit(0))
    block_ranks = sequence(col("block") * k + 1, (col("block") + 1) * k)
    blocks = (
        candidate_blocks.unionByName(first_blocks, allowMissingColumns=True)
        .groupBy(*group_cols, "block")
        .agg(array_except(block_ranks, collect_set("rank")).alias("free"))
        .filter(size("free") > 0)
    )
    available_ranks = top_k(blocks, k, ["block"], group_cols).select(
        *group_cols, explode("free").alias("rank")
    )
    return top_k(available_ranks, k, ["rank"], group_cols)
