import math

import numpy as np
import pytest
from pyspark.errors import PythonException

from listenlab.llm import nearest
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows_equal, make_df


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "vec_id long, vector array<long>", rows)
    )


def brute_force_knn(queries, data, k):
    for query_id, query in queries:
        scores = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in data
            if vec_id != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -neg_score


def make_clustered_vectors(count, dimensions):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(12, dimensions))
    centroids *= 1_000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    return (
        centroids[np.arange(count) % 12] + rng.normal(0, 8, (count, dimensions))
    ).astype(int)


def test_search_matches_brute_force_with_clusters_duplicates_and_split_tasks(spark):
    points = make_clustered_vectors(900, 6)
    points[::3] = points[1]
    points[5::50] //= 7
    points[10] = 0
    data = list(enumerate(points.tolist()))
    neighbors = nearest.top_inner_products(
        make_vectors_df(spark, data[::5]),
        make_vectors_df(spark, data),
        4,
        queries_per_task=20,
        rows_per_task=200,
    )
    assert_rows_equal(neighbors, brute_force_knn(data[::5], data, 4))


def test_replication_bounds_prune_distant_cells():
    pivots = np.array([[0.0], [1.0], [10.0]])
    radii = np.array([0.5, 0.5, 0.5])
    nearest_distances = np.array([[0.0, 0.25], [0.0, np.inf], [0.0, 0.5]])
    bounds = nearest.replication_bounds(pivots, radii, nearest_distances)
    assert bounds[0] == pytest.approx([-1.25, -0.25, 8.75], abs=1e-5)
    assert bounds[1] == pytest.approx([-1, -2, 7], abs=1e-5)


def test_handles_null_duplicate_and_empty_inputs(spark):
    valid_rows = [(0, [2**30 + 1, 1]), (1, [2**30 + 1]), (2, []), (3, [-1, 5, 9])]
    ignored_rows = [
        (None, [9, 9]),
        (4, None),
        (5, [1, None]),
        (1, [2**30 + 1]),
        (3, [-2, 9, 9]),
    ]
    df = make_vectors_df(spark, valid_rows + ignored_rows)
    assert_rows_equal(
        nearest.top_inner_products(df, df), brute_force_knn(valid_rows, valid_rows, 10)
    )
    assert_rows_equal(nearest.top_inner_products(df, make_vectors_df(spark, [])), [])
    assert_rows_equal(nearest.top_inner_products(make_vectors_df(spark, []), df), [])


def test_raises_on_score_overflow(spark):
    df = make_vectors_df(spark, [(0, [2**40]), (1, [2**40])])
    with pytest.raises(PythonException, match="64 bits"):
        nearest.top_inner_products(df, df).collect()


def test_quantize_rounds_down_and_drops_invalid_embeddings(spark):
    vectors = [
        [0.5, -0.0001],
        None,
        [None],
        [math.nan],
        [1.0, math.inf],
        [-math.inf],
        [],
    ]
    embeddings = make_df(
        spark, "vec_id long, embedding array<float>", enumerate(vectors)
    )
    assert_rows_equal(nearest.quantize(embeddings), [(0, [512, -1]), (6, [])])
