"""Test level-wise decision tree split selection on synthetic data."""

import numpy as np
import pytest

from listenlab.models import subtrees


@pytest.mark.parametrize("classes", [2, 3, 40])
@pytest.mark.parametrize(
    ("node_count", "min_leaf"), [(1, 0), (400, 0), (400, 30), (9_000, 0)]
)
def test_sort_based_splits_match_histogram_splits(classes, node_count, min_leaf):
    rng, row_count = np.random.default_rng(0), 20_000
    nodes, labels = np.divmod(
        np.sort(rng.integers(node_count * classes, size=row_count)), classes
    )
    bins = rng.integers(
        [[subtrees.MAX_BINS], [3], [1], [3]], size=(4, row_count)
    ).astype(np.uint8)
    weights = rng.integers(1, 5, size=row_count) / 1

    keys = subtrees.histogram_keys(nodes, bins, labels, classes)
    histograms = subtrees.sum_by_key(keys, np.tile(weights, 4))
    expected = subtrees.find_best_splits(*histograms, 4, classes, min_leaf)
    actual = subtrees.find_best_splits_from_rows(
        nodes, [bins, labels, weights], classes, min_leaf
    )
    assert len(expected[0]) and np.array_equal(actual, expected)


def test_deep_tree_histogram_size_is_bounded_by_input_size(monkeypatch):
    histogram_keys = subtrees.histogram_keys
    cells_per_row = []

    def histogram_keys_spy(*args):
        keys = histogram_keys(*args)
        cells_per_row.append(keys.max() / len(keys))
        return keys

    monkeypatch.setattr(subtrees, "histogram_keys", histogram_keys_spy)
    rng, row_count = np.random.default_rng(0), 2_000
    bins = rng.integers(subtrees.MAX_BINS, size=(row_count, 9))
    labels = rng.integers(5, size=row_count)
    bin_edges = np.tile(np.arange(subtrees.MAX_BINS) + 0.5, (9, 1))
    votes = np.zeros((row_count, 5))
    tree = subtrees.grow_subtree(
        [bins, labels, np.ones(row_count)], bin_edges, 5, 60, 0, rng
    )
    subtrees.add_votes(votes, tree, bins / 1, np.arange(row_count))
    assert max(cells_per_row) <= 1
    assert np.array_equal(votes.argmax(axis=1), labels)


@pytest.mark.parametrize("heaviest", [1, 5, 2**17 - 1, 2**17])
def test_binary_class_splits_do_not_sort_row_indices(monkeypatch, heaviest):
    rng, row_count = np.random.default_rng(0), 8_000
    nodes, labels = np.divmod(np.sort(rng.integers(2 * 512, size=row_count)), 2)
    bins = rng.integers(subtrees.MAX_BINS, size=(4, row_count)).astype(np.uint8)
    weights = np.append(rng.integers(1, heaviest + 1, size=row_count - 1), heaviest) / 1
    keys = subtrees.histogram_keys(nodes, bins, labels, 2)
    expected = subtrees.find_best_splits(
        *subtrees.sum_by_key(keys, np.tile(weights, 4)), 4, 2, 0
    )

    monkeypatch.delattr(subtrees, "_sorted")
    actual = subtrees.find_best_splits_from_rows(nodes, [bins, labels, weights], 2, 0)
    assert len(expected[0]) and np.array_equal(actual, expected)
