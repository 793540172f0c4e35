"""Track selection for playlists.

``scores`` has the columns of ``get_scorable_tracks`` plus a model's ``score`` and ``prediction``,
with one row per ``uri``. Any model that adds these two columns can be used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_min,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    least,
    length,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from listenlab.functions.randomness import DEFAULT_SEED
from listenlab.functions.tracks import track_id
from listenlab.functions.wildcards import WILDCARDS, decode_wildcard
from listenlab.operators import search
from listenlab.operators.joins import (
    skew_join,
    disable_broadcast,
    salted_join,
    repartition_by_key,
)
from listenlab.operators.ranking import top_k, top_k_by_group_depth
from listenlab.operators.scopes import match_scopes, get_scope_columns, with_scope_id
from listenlab.sources.filesystem import materialize

DEFAULT_NUM_SONGS = 10
SONG_COLUMNS = ("uri", "track", "artist", "score")


@dataclass(frozen=True)
class PlaylistRequest:
    """The size and filters of one playlist. ``None`` filters and ``False`` tags are ignored."""

    num_songs: int = DEFAULT_NUM_SONGS
    genre: str | None = None
    market: str | None = None
    tag_hipster: bool = False
    tag_new: bool = False

    def admits(self) -> Column:
        """Return a predicate that is true for catalog tracks matching the filters."""
        condition = lit(True)
        for value, field in ((self.genre, "genres"), (self.market, "markets")):
            if value is not None:
                condition &= array_contains(field, value)
        for is_required, field in (
            (self.tag_hipster, "is_hipster"),
            (self.tag_new, "is_new"),
        ):
            if is_required:
                condition &= col(field)
        return condition


def filter_liked(scores: DataFrame) -> DataFrame:
    """Keep the tracks that the model predicts to be among the most played."""
    return scores.filter(col("prediction") == 1)


def playlist_sort_order() -> list[Column]:
    """Return the playlist sort order: descending score, with ties broken by ``uri``."""
    return [desc("score"), col("uri")]


def top_liked_tracks(
    scores: DataFrame, num_songs: int = DEFAULT_NUM_SONGS
) -> DataFrame:
    """Return a single playlist of the highest-scoring liked tracks."""
    return top_k(filter_liked(scores), num_songs, playlist_sort_order()).select(
        "position", *SONG_COLUMNS
    )


def prepare_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests, default ``num_songs``, drop empty requests and add the search scope."""
    valid_requests = (
        requests.distinct()
        .fillna({"num_songs": DEFAULT_NUM_SONGS})
        .filter("num_songs > 0")
    )
    return with_scope_id(valid_requests.withColumn("item_type", lit("track")))


def build_requested_playlists(requests: DataFrame, scores: DataFrame) -> DataFrame:
    """Return the top liked tracks per request. Requests with the same filters share one ranking."""
    requests = prepare_requests(requests)
    scopes = requests.groupBy(*get_scope_columns(requests))
    scopes = materialize(scopes.agg(F.max("num_songs").alias("depth")))
    tracks = repartition_by_key(filter_liked(scores), "uri").withColumn(
        "item_type", lit("track")
    )

    def match_tracks(scope_subset: DataFrame) -> DataFrame:
        return match_scopes(tracks, scope_subset).select(
            "scope_id", "depth", *SONG_COLUMNS
        )

    ranked = top_k_by_group_depth(
        scopes, col("depth"), match_tracks, playlist_sort_order(), ["scope_id"]
    )
    ranked = ranked.filter("position <= depth")

    # Join on power-of-two position buckets, so that one very long playlist does not force every
    # short one with the same filters to scan its whole ranking.
    def log2_bucket(position_col: str) -> Column:
        return length(F.bin(position_col))

    bucketed_requests = requests.select(
        "request_id",
        "scope_id",
        "num_songs",
        explode(sequence(lit(1), log2_bucket("num_songs"))).alias("band"),
    )
    bucketed_tracks = ranked.withColumn("band", log2_bucket("position"))
    songs = skew_join(bucketed_requests, bucketed_tracks, ["scope_id", "band"], "inner")
    return songs.filter("position <= num_songs").select(
        "request_id", "position", *SONG_COLUMNS
    )


def build_candidate_pools(
    requests: DataFrame, catalog: DataFrame, tracks: DataFrame
) -> DataFrame:
    """Build, per request scope, the ``pool`` of ``tracks`` that a random search can return.

    ``requests`` comes from ``prepare_requests``. Each pool entry is a row of ``tracks`` plus its
    ``draws``, the pairs of wildcard and offset that return it. There are 78 wildcards and 21
    offsets, so a pool never has more than 1,638 entries.
    """
    searches = (
        requests.select(*get_scope_columns(requests))
        .distinct()
        .withColumn("wildcard", explode(sequence(lit(0), lit(len(WILDCARDS) - 1))))
        .withColumn("depth", lit(search.DEFAULT_MAX_OFFSET + 1))
    )
    search_hits = (
        search.find_first_hits(catalog.filter(col("item_type") == "track"), searches)
        .groupBy("scope_id", track_id("uri").alias("uri"))
        .agg(collect_list(struct("wildcard", "hit_offset")).alias("draws"))
    )
    pool = collect_list(struct(*tracks.columns, "draws")).alias("pool")
    return (
        skew_join(search_hits, tracks, ["uri"], "inner").groupBy("scope_id").agg(pool)
    )


def select_from_pools(
    requests: DataFrame, pools: DataFrame, candidates: Column
) -> DataFrame:
    """Select each prepared request's tracks from its pool, ranking in-row to avoid a shuffle.

    ``candidates`` is an expression that builds an array of structs from ``pool``. The structs that
    sort first are kept, and their fields are added to the request along with their ``position``.
    """
    with_pool = salted_join(
        repartition_by_key(requests, "request_id"), pools, "scope_id", "request_id"
    )
    playlist_size = least("num_songs", size("pool"))
    top_candidates = F.slice(sort_array(candidates), 1, playlist_size)
    exploded = with_pool.select(
        *requests.columns, posexplode(top_candidates).alias("place", "pick")
    )
    return exploded.select(
        *requests.columns, (col("place") + 1).alias("position"), "pick.*"
    )


def sample_playlists(
    requests: DataFrame, catalog: DataFrame, scores: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fill playlists by simulating random searches that keep each new liked track until full.

    Each request assigns every draw a pseudorandom sort key, ``turn``. A track takes the smallest
    key among its draws, so sorting by that key gives the result of the loop without running it.
    """

    def earliest_draw(track: Column) -> Column:
        def with_sort_key(draw: Column) -> Column:
            sort_key = xxhash64(lit(seed), "request_id", draw)
            return struct(
                sort_key.alias("turn"), draw.alias("draw"), track["uri"].alias("uri")
            )

        return array_min(transform(track["draws"], with_sort_key))

    requests = materialize(prepare_requests(requests))
    songs = disable_broadcast(filter_liked(scores).select(*SONG_COLUMNS))
    pools = build_candidate_pools(requests, catalog, songs.select("uri"))
    sampled = select_from_pools(requests, pools, transform("pool", earliest_draw))
    pattern = decode_wildcard("draw.wildcard").alias("wildcard")
    return skew_join(sampled, songs, ["uri"]).select(
        "request_id", "position", pattern, "draw.hit_offset", *SONG_COLUMNS
    )


def derive_implicit_feedback(plays: DataFrame, min_replays: int = 2) -> DataFrame:
    """Label a track as ``enjoyed`` by a listener with at least ``min_replays`` unskipped plays."""
    unskipped_count = count_if(~coalesce("skipped", lit(False)))
    grouped = plays.groupBy("listener_id", col("track_uri").alias("uri"))
    return grouped.agg((unskipped_count >= min_replays).alias("enjoyed"))


def evaluate_recommendations(
    feedback: DataFrame, scores: DataFrame, num_songs: int = DEFAULT_NUM_SONGS
) -> DataFrame:
    """Count, per listener, the hits of a playlist built from their scored tracks with feedback."""
    scores = scores.select("uri", "score", "prediction")
    candidates = materialize(
        skew_join(disable_broadcast(feedback), scores, ["uri"], "inner")
    )
    recommended = top_k(
        filter_liked(candidates), num_songs, playlist_sort_order(), ["listener_id"]
    )
    is_recommended = col("position").isNotNull()
    enjoyed = col("enjoyed")
    return (
        candidates.unionByName(recommended, allowMissingColumns=True)
        .groupBy("listener_id")
        .agg(
            count_if(~is_recommended).alias("tracks"),
            count_if(~is_recommended & enjoyed).alias("enjoyed"),
            count_if(is_recommended).alias("picked"),
            count_if(is_recommended & enjoyed).alias("hits"),
        )
    )


def with_precision_recall(counts: DataFrame) -> DataFrame:
    """Add ``precision``, ``recall`` and ``chance`` to the output of ``evaluate_recommendations``.

    ``chance`` is the baseline precision of recommending tracks at random.
    """
    return counts.withColumns(
        {
            "precision": try_divide("hits", "picked"),
            "recall": try_divide("hits", "enjoyed"),
            "chance": try_divide("enjoyed", "tracks"),
        }
    )
