import numpy as np
import pytest

from listenlab.features import MODEL_FEATURES
from listenlab.models import clusters
from listenlab.operators import neighbours
from listenlab.plans import inputs_sql, playlists, sound
from tests.support import (
    make_df,
    group_by_key,
    collect_ordered_lists,
    records,
    run_sql,
    collect_tuples,
)


def search(spark, queries, items, excluded, k, **options):
    neighbours_df = neighbours.nearest(
        make_df(spark, "query int, vector array<double>", enumerate(queries)),
        make_df(spark, "item int, vector array<double>", enumerate(items)),
        make_df(spark, "query int, item int", excluded),
        k,
        **options,
    )
    return collect_ordered_lists(records(neighbours_df), "query", "item")


def test_exhaustive_search_is_exact_with_duplicates_exclusions_and_split_cells(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "_BLOCK_ROWS", 32)
    rng = np.random.default_rng(0)
    items = rng.normal(size=(900, 4))
    queries = rng.normal(size=(300, 4))
    items[::3] = queries[::3] = items[0]
    excluded = {0: range(0, 60, 3), 1: range(897), 2: range(900), 4: range(0, 900, 2)}

    excluded_pairs = [
        (query, item) for query, item_ids in excluded.items() for item in item_ids
    ]
    results = search(spark, queries, items, excluded_pairs, 5, reach=1.0, cell_size=100)
    for query, vector in enumerate(queries):
        ranking = np.argsort(np.linalg.norm(items - vector, axis=1), kind="stable")
        assert (
            results.get(query, [])
            == [i for i in ranking if i not in excluded.get(query, ())][:5]
        )


def test_search_expands_incrementally_when_nearest_cell_is_excluded(spark, monkeypatch):
    search_cells = neighbours._search_cells
    probe_counts = []

    def search_cells_spy(probes_df, *args):
        probe_counts.append(probes_df.count())
        return search_cells(probes_df, *args)

    monkeypatch.setattr(neighbours, "_search_cells", search_cells_spy)
    items = np.random.default_rng(0).normal(size=(8_000, 2))
    ranking = np.argsort(np.linalg.norm(items, axis=1)).tolist()
    results = search(
        spark, [[0.0, 0.0]], items, [(0, item) for item in ranking[:80]], 5, cell_size=4
    )
    assert results == {0: ranking[80:85]}
    assert len(probe_counts) > 2 and sum(probe_counts) < 100


def test_cell_search_returns_only_top_k_per_query_across_grouped_cells(
    spark, monkeypatch
):
    search_cells = neighbours._search_cells
    result_counts = []

    def search_cells_spy(*args):
        candidates_df = search_cells(*args)
        result_counts.extend(
            count for _, count in candidates_df.groupBy("query").count().collect()
        )
        return candidates_df

    monkeypatch.setattr(neighbours, "_search_cells", search_cells_spy)
    items = np.random.default_rng(0).normal(size=(600, 12))
    results = search(spark, items[:40], items, [], 3, reach=1.0, cell_size=10)
    distances = np.linalg.norm(items[:40, None] - items, axis=2)
    assert results == dict(enumerate(distances.argsort()[:, :3].tolist()))
    assert max(result_counts) == 3


def test_empty_items_or_queries_return_no_results(spark):
    assert search(spark, [[1.0]], [], [], 3) == {}
    assert search(spark, [], [[1.0]], [], 3) == {}


class ReferenceFeatureSpace:
    """Standardized feature vectors of the candidate tracks, computed without Spark."""

    def __init__(self, data_dir):
        sql = f"SELECT uri, {inputs_sql.MODEL_INPUTS} FROM ({inputs_sql.CANDIDATES})"
        _, rows = run_sql(data_dir, sql)
        self.uris = [row[0] for row in rows]
        self.raw = np.array([row[1:] for row in rows])
        self.points = self.standardize(self.raw)

    def standardize(self, features):
        return (features - self.raw.mean(axis=0)) / self.raw.std(axis=0)

    def recall(self, query_vector, excluded_uris, results, uri_col):
        """Check the ranks and distances of the results and return recall@10."""
        distances = dict(
            zip(
                self.uris,
                np.linalg.norm(self.points - query_vector, axis=1),
                strict=True,
            )
        )
        eligible = {
            uri: distance
            for uri, distance in distances.items()
            if uri not in excluded_uris
        }
        results = sorted(results, key=lambda row: (row["distance"], row[uri_col]))
        assert [row["position"] for row in results] == list(range(1, 11))
        assert len({row[uri_col] for row in results}) == 10
        true_distances = [eligible[row[uri_col]] for row in results]
        assert [row["distance"] for row in results] == pytest.approx(
            true_distances, abs=1e-9
        )
        return np.mean(np.array(true_distances) <= sorted(eligible.values())[9])


@pytest.fixture(scope="module")
def space(data_dir):
    return ReferenceFeatureSpace(data_dir)


def test_similar_tracks_have_high_recall(spark, data_dir, space):
    results = group_by_key(records(sound.similar_tracks(spark, data_dir)), "uri")
    recalls = [
        space.recall(vector, {uri}, results[uri], "similar_uri")
        for uri, vector in zip(space.uris, space.points, strict=True)
    ]
    assert np.mean(recalls) >= 0.95


def test_similar_sound_playlists_have_high_recall_on_unplayed_tracks(
    spark, data_dir, space
):
    mean_exprs = inputs_sql.render_for_each("avg({0})", MODEL_FEATURES)
    favourites_sql = f"FROM ({inputs_sql.TRAINING_ROWS}) WHERE popularity = 1"
    _, centroids = run_sql(
        data_dir, f"SELECT listener_id, [{mean_exprs}] {favourites_sql} GROUP BY ALL"
    )
    played_sql = (
        f"SELECT listener_id, list(track_uri) FROM ({inputs_sql.PLAYS}) GROUP BY ALL"
    )
    played_uris = dict(run_sql(data_dir, played_sql)[1])

    results = group_by_key(
        records(playlists.similar_sound_playlists(spark, data_dir)), "listener_id"
    )
    assert len(results) == len(centroids)
    recalls = [
        space.recall(
            space.standardize(centroid),
            set(played_uris[listener]),
            results[listener],
            "uri",
        )
        for listener, centroid in centroids
    ]
    assert np.mean(recalls) >= 0.95


def test_clusters_converge_and_explain_variance(spark, data_dir, space, workspace):
    clusters_df = sound.sound_clusters(spark, data_dir, output_dir=workspace.root)
    rows_by_uri = {row["uri"]: row for row in records(clusters_df)}
    labels = np.array([rows_by_uri[uri]["cluster"] for uri in space.uris])
    assert set(labels) == set(range(8))

    centroids = np.array(
        [space.points[labels == cluster].mean(axis=0) for cluster in range(8)]
    )
    distances = np.linalg.norm(space.points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(labels)), labels]
    assert [rows_by_uri[uri]["distance"] for uri in space.uris] == pytest.approx(
        assigned_distances
    )
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.98
    assert np.sum(assigned_distances**2) <= 0.7 * np.sum(space.points**2)
    saved_centroids = collect_tuples(
        workspace.read("cluster_centres").orderBy("cluster"), *MODEL_FEATURES
    )
    assert np.array(saved_centroids) == pytest.approx(centroids)


def test_no_cluster_is_empty_when_most_vectors_are_duplicates(spark):
    energies = [0.0] * 500 + [0.9] * 300 + [0.001 * n for n in range(1, 7)]
    schema = "uri string, " + ", ".join(f"{name} double" for name in MODEL_FEATURES)
    tracks = [
        dict.fromkeys(MODEL_FEATURES, 0.5) | {"uri": str(index), "energy": energy}
        for index, energy in enumerate(energies)
    ]
    pairs = set(
        collect_tuples(
            clusters.assign_clusters(make_df(spark, schema, tracks)),
            "cluster",
            "energy",
        )
    )
    assert sorted(cluster for cluster, _ in pairs) == list(range(8))
