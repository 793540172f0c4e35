"""Executor-side decision subtree routines: split search, growth, serialization and traversal."""

import io
import math
from collections.abc import Iterator, Sequence

import numpy as np

from listenlab.session import pickle_module_by_value

pickle_module_by_value(__name__)

# As in MLlib, features are discretized into this many bins and split only at bin boundaries.
MAX_BINS = 32

_LEAF_CHECK_INTERVAL = 4
# Small enough for a batch of points to stay in the CPU cache during tree traversal.
_POINT_BATCH_SIZE = 8_192


def serialize_arrays(*arrays: np.ndarray, compress: bool = False) -> bytes:
    """Serialize arrays into a single value for a binary column."""
    buffer = io.BytesIO()
    (np.savez_compressed if compress else np.savez)(buffer, *arrays)
    return buffer.getvalue()


def deserialize_arrays(payload: bytes) -> list[np.ndarray]:
    """Deserialize the output of ``serialize_arrays``."""
    with np.load(io.BytesIO(payload)) as arrays:
        return list(arrays.values())


def narrow(counts: np.ndarray) -> np.ndarray:
    """Downcast counts to the smallest dtype that can hold them."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


def serialize_subtree(
    feature: np.ndarray,
    threshold: np.ndarray,
    leaves: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
) -> bytes:
    """Serialize nodes given in breadth-first order, where a ``feature`` of -1 marks a leaf.

    The last three arrays hold the sparse class weights of each leaf, ordered by leaf.
    """
    leaf_sizes = np.bincount(leaves, minlength=len(feature))[feature < 0]
    counts = map(narrow, (feature + 1, leaf_sizes, labels, weights))
    return serialize_arrays(threshold[feature >= 0], *counts, compress=True)


def add_votes(
    votes: np.ndarray, subtree: bytes, points: np.ndarray, rows: np.ndarray
) -> None:
    """Add the leaf class probabilities for the given ``rows`` of ``points`` to ``votes``."""
    thresholds, feature, leaf_sizes, labels, weights = deserialize_arrays(subtree)
    feature = feature.astype(np.intp) - 1
    leaf_sizes = leaf_sizes.astype(np.intp)
    leaves = (np.cumsum(feature < 0) - 1).take(
        _traverse_to_leaves(feature, thresholds, points, rows)
    )
    leaf_offsets = np.cumsum(leaf_sizes) - leaf_sizes
    probabilities = weights / np.repeat(
        np.add.reduceat(weights, leaf_offsets, dtype=float), leaf_sizes
    )
    row_offsets = rows * votes.shape[1]
    entries = leaf_offsets[leaves]
    ends = (leaf_offsets + leaf_sizes)[leaves]
    while len(row_offsets):
        np.add.at(
            votes.ravel(),
            row_offsets + labels.take(entries),
            probabilities.take(entries),
        )
        entries += 1
        remaining = np.flatnonzero(entries < ends)
        row_offsets = row_offsets.take(remaining)
        entries = entries.take(remaining)
        ends = ends.take(remaining)


def _traverse_to_leaves(
    feature: np.ndarray, thresholds: np.ndarray, points: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    # A leaf has a NaN threshold and is its own right child. ``x <= NaN`` is false, so points stay.
    is_split = feature >= 0
    threshold = np.full(len(feature), np.nan)
    threshold[is_split] = thresholds
    right_child = np.where(is_split, 2 * np.cumsum(is_split), np.arange(len(feature)))
    values = points.ravel()
    feature = np.maximum(feature, 0)
    nodes = np.empty(len(rows), np.intp)
    for batch_start in range(0, len(rows), _POINT_BATCH_SIZE):
        offsets = rows[batch_start : batch_start + _POINT_BATCH_SIZE] * points.shape[1]
        current, active = np.zeros_like(offsets), batch_start + np.arange(len(offsets))
        while len(active):
            for _ in range(_LEAF_CHECK_INTERVAL):
                goes_left = _take_unchecked(
                    values, offsets + _take_unchecked(feature, current)
                ) <= _take_unchecked(threshold, current)
                current = _take_unchecked(right_child, current) - goes_left
            nodes[active] = current
            remaining = np.flatnonzero(_take_unchecked(is_split, current))
            current, active, offsets = (
                _take_unchecked(arr, remaining) for arr in (current, active, offsets)
            )
    return nodes


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[indices]`` without the cost of a bounds check. Indices must be in range."""
    return values.take(indices, mode="wrap")


def sample_features(
    random: np.random.Generator, nodes: int, features: int
) -> np.ndarray:
    """Sample ``ceil(sqrt(features))`` candidate split features for each node."""
    return random.random((nodes, features)).argsort()[
        :, : math.ceil(math.sqrt(features))
    ]


def histogram_keys(
    nodes: np.ndarray, bins: np.ndarray, labels: np.ndarray, classes: int
) -> np.ndarray:
    """Encode (node, feature, class, bin) as integers. ``bins`` has one row per sampled feature."""
    num_sampled = len(bins)
    keys = (nodes * (num_sampled * classes) + labels) * MAX_BINS + bins
    keys += np.arange(num_sampled)[:, None] * (classes * MAX_BINS)
    return keys.ravel()


def sum_by_key(keys: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """Return sorted unique keys and per-key sums. The first of ``values`` must be all positive."""
    if keys.max() < 3 * len(keys):
        sums = [np.bincount(keys, value) for value in values]
        unique_keys = np.flatnonzero(sums[0] > 0)
        return [unique_keys, *(_take_unchecked(arr, unique_keys) for arr in sums)]
    keys, order = _sorted(keys)
    is_first = np.concatenate([[True], keys[1:] != keys[:-1]])
    unique_keys, group_ids = (
        keys.compress(is_first).astype(np.intp),
        np.cumsum(is_first) - 1,
    )
    return [
        unique_keys,
        *(np.bincount(group_ids, _take_unchecked(arr, order)) for arr in values),
    ]


def find_best_splits(
    keys: np.ndarray,
    weights: np.ndarray,
    num_sampled: int,
    classes: int,
    min_leaf: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find each node's split with the highest Gini gain from aggregated ``histogram_keys``.

    Returns the splittable nodes, the index of each one's sampled feature, and its last left bin.
    """
    # Update both sides' sums of squared class weights incrementally as the threshold passes each
    # entry, so classes that are absent from a node add no cost.
    [(prefix, suffix)] = _prefix_and_suffix_sums(keys // MAX_BINS, weights)
    deltas = weights * (2 * prefix - weights), weights * (2 * suffix + weights)
    split_keys, *sums = sum_by_key(
        keys // (classes * MAX_BINS) * MAX_BINS + (keys & MAX_BINS - 1),
        weights,
        *deltas,
    )
    (left, right), (left_squares, _), (removed_squares, right_squares) = (
        _prefix_and_suffix_sums(split_keys // MAX_BINS, *sums)
    )
    gain = _gini_gain(
        (left, right),
        (left_squares, right_squares, removed_squares + right_squares),
        min_leaf,
    )
    best = _argmax_by_group(split_keys // (num_sampled * MAX_BINS), gain)
    split_keys = split_keys[best[gain[best] > 0]]
    return (
        split_keys // (num_sampled * MAX_BINS),
        split_keys // MAX_BINS % num_sampled,
        split_keys % MAX_BINS,
    )


def find_best_splits_from_rows(
    nodes: np.ndarray, rows: list[np.ndarray], classes: int, min_leaf: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like ``find_best_splits``, but from the rows' sampled bins, labels and weights.

    Rows must be sorted by node and label. Deep in a tree the histograms would be larger than the
    rows, so a sort-based scan is used instead.
    """
    sampled_bins, labels, weights = rows
    if (nodes[-1] + 1) * classes * MAX_BINS <= len(nodes):
        keys = histogram_keys(nodes, sampled_bins, labels, classes)
        return find_best_splits(
            *sum_by_key(keys, np.tile(weights, len(sampled_bins))),
            len(sampled_bins),
            classes,
            min_leaf,
        )

    starts, lengths = _find_runs(nodes)
    nodes, node_ids = np.repeat(np.arange(len(starts)), lengths), nodes[starts]
    scan_splits = _scan_splits_binary if classes == 2 else _scan_splits_multiclass
    gains, last_bins = [], []
    for split_keys, child_weights, squares in scan_splits(nodes, starts, rows):
        gain = _gini_gain(child_weights, squares, min_leaf)
        best = _argmax_by_group(split_keys // MAX_BINS, gain)
        gains.append(gain[best])
        last_bins.append(split_keys[best] % MAX_BINS)
    split_nodes = np.flatnonzero(np.max(gains, axis=0) > 0)
    best_feature = np.argmax(gains, axis=0)[split_nodes]
    return (
        node_ids[split_nodes],
        best_feature,
        np.array(last_bins)[best_feature, split_nodes],
    )


def _gini_gain(child_weights: tuple, squares: tuple, min_leaf: float) -> np.ndarray:
    """Compute Gini gain from child weights and (left, right, parent) squared class weight sums."""
    (left, right), (left_squares, right_squares, parent_squares) = (
        child_weights,
        squares,
    )
    purity = left_squares / left + right_squares / np.maximum(right, 1)
    gain = purity - parent_squares / (left + right) * (1 + 1e-12)
    return gain * (np.minimum(left, right) >= max(1, min_leaf))


def _scan_splits_binary(
    nodes: np.ndarray, starts: np.ndarray, rows: list[np.ndarray]
) -> Iterator:
    """Yield each sampled feature's non-empty (node, bin) keys and their ``_gini_gain`` inputs."""
    sampled_bins, labels, weights = rows
    # Weights are whole numbers, so a row's node, bin, weight and label bit-pack into one integer.
    # Sorting those is much faster than an argsort followed by a gather.
    bits = int(weights.max()).bit_length() + 1
    dtype = np.uint32 if len(starts) * MAX_BINS << bits <= 2**32 else np.int64
    packed = (nodes * MAX_BINS << bits | weights.astype(np.intp) << 1 | labels).astype(
        dtype
    )
    totals = [np.add.reduceat(arr, starts) for arr in (weights, weights * labels)]
    class_totals = totals[0] - totals[1], totals[1]
    for bins in sampled_bins:
        sorted_rows = bins.astype(dtype) << bits | packed
        sorted_rows.sort()
        keys, sorted_weights = sorted_rows >> bits, (sorted_rows & (1 << bits) - 1) >> 1
        run_ends = np.flatnonzero(np.append(keys[1:] != keys[:-1], True))
        left, left_pos = (
            _take_unchecked(
                _segmented_cumsum_inplace(value.astype(float), starts, total), run_ends
            )
            for value, total in zip(
                (sorted_weights, sorted_weights * (sorted_rows & 1)),
                totals,
                strict=True,
            )
        )
        split_keys = _take_unchecked(keys, run_ends).astype(np.intp)
        total_neg, total_pos = (
            _take_unchecked(total, split_keys // MAX_BINS) for total in class_totals
        )
        left_neg = left - left_pos
        right_neg = total_neg - left_neg
        right_pos = total_pos - left_pos
        yield split_keys, (left, right_neg + right_pos), (
            left_neg * left_neg + left_pos * left_pos,
            right_neg * right_neg + right_pos * right_pos,
            total_neg * total_neg + total_pos * total_pos,
        )


def _scan_splits_multiclass(
    nodes: np.ndarray, starts: np.ndarray, rows: list[np.ndarray]
) -> Iterator:
    """Like ``_scan_splits_binary``, at a cost that is independent of the number of classes."""
    sampled_bins, labels, weights = rows
    class_starts, lengths = _find_runs(nodes * (labels.max() + 1) + labels)
    group_ids = np.repeat(np.arange(len(class_starts)), lengths)
    class_totals = np.add.reduceat(weights, class_starts)
    row_class_totals = _take_unchecked(class_totals, group_ids)
    total, squares = (
        np.add.reduceat(arr, starts) for arr in (weights, weights * row_class_totals)
    )
    for bins in sampled_bins:
        keys, order = _sorted(group_ids * MAX_BINS + bins)
        sorted_weights = _take_unchecked(weights, order)
        prefix = _segmented_cumsum_inplace(
            sorted_weights.copy(), class_starts, class_totals
        )
        deltas = (
            sorted_weights,
            sorted_weights * (2 * prefix - sorted_weights),
            sorted_weights * row_class_totals,
        )
        totals = (total, squares, squares)
        keys = nodes * MAX_BINS + (keys & MAX_BINS - 1)
        split_keys, (left, left_squares, cross_term) = _cumsum_by_bin(
            keys, starts, deltas, totals
        )
        parent_weight, parent_squares = (
            _take_unchecked(arr, split_keys // MAX_BINS) for arr in (total, squares)
        )
        right_squares = parent_squares - 2 * cross_term + left_squares
        yield split_keys, (left, parent_weight - left), (
            left_squares,
            right_squares,
            parent_squares,
        )


def _cumsum_by_bin(
    keys: np.ndarray, starts: np.ndarray, values: Sequence, totals: Sequence
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the unique (node, bin) keys and each node's cumulative sums through that bin."""
    keys, order = _sorted(keys)
    run_ends = np.flatnonzero(np.append(keys[1:] != keys[:-1], True))
    sums = [
        _take_unchecked(
            _segmented_cumsum_inplace(_take_unchecked(value, order), starts, total),
            run_ends,
        )
        for value, total in zip(values, totals, strict=True)
    ]
    return _take_unchecked(keys, run_ends).astype(np.intp), sums


def _segmented_cumsum_inplace(
    values: np.ndarray, starts: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Overwrite ``values`` with per-segment cumulative sums, given the segment ``totals``."""
    values[starts[1:]] -= totals[:-1]
    return np.cumsum(values, out=values)


def _sorted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices."""
    index_bits = len(keys).bit_length()
    if (total_bits := int(keys.max()).bit_length() + index_bits) >= 64:
        order = keys.argsort()
        return _take_unchecked(keys, order), order
    # Sorting keys with their index packed in the low bits is several times faster than ``argsort``.
    dtype = np.uint32 if total_bits <= 32 else np.int64
    packed = keys.astype(dtype, copy=False) << index_bits | np.arange(
        len(keys), dtype=dtype
    )
    packed.sort()
    return packed >> index_bits, (packed & (1 << index_bits) - 1).astype(
        np.intp, copy=False
    )


def _find_runs(groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    boundaries = np.flatnonzero(
        np.concatenate([[True], groups[1:] != groups[:-1], [True]])
    )
    return boundaries[:-1], np.diff(boundaries)


def _prefix_and_suffix_sums(
    groups: np.ndarray, *values: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return inclusive prefix sums and exclusive suffix sums within each run of equal groups."""
    (starts, lengths), sums = _find_runs(groups), []
    for value in values:
        cumulative = np.cumsum(value)
        start_sums = cumulative[starts] - value[starts]
        end_sums = cumulative[starts + lengths - 1]
        sums.append(
            (
                cumulative - np.repeat(start_sums, lengths),
                np.repeat(end_sums, lengths) - cumulative,
            )
        )
    return sums


def _argmax_by_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    starts, lengths = _find_runs(groups)
    max_indices = np.flatnonzero(
        values == np.repeat(np.maximum.reduceat(values, starts), lengths)
    )
    return max_indices[np.searchsorted(max_indices, starts)]


def grow_subtree(
    rows: list[np.ndarray],
    borders: np.ndarray,
    classes: int,
    depth: int,
    min_leaf: float,
    random: np.random.Generator,
) -> bytes:
    """Grow and serialize a subtree, level by level, from the bins, labels and weights in ``rows``."""
    bins = rows[0]
    labels = rows[1].astype(np.intp)
    weights = rows[2].astype(float)
    num_rows, num_features = bins.shape
    leaf_ids, nodes, active_rows = (
        np.zeros(num_rows, np.intp),
        np.zeros(num_rows, np.intp),
        np.arange(num_rows),
    )
    features = [np.full(1, -1)]
    split_bins = [np.zeros(1, np.intp)]
    num_nodes = 1
    flat_bins = bins.T.ravel()
    for _ in range(depth):
        feature, split_bin = features[-1], split_bins[-1]
        sampled_features = sample_features(random, len(feature), num_features)
        nodes, active_rows = _filter_impure_nodes(nodes, active_rows, labels, classes)
        if not len(active_rows):
            break
        sampled_bins = np.stack(
            [
                _take_unchecked(
                    flat_bins,
                    _take_unchecked(feature_ids * num_rows, nodes) + active_rows,
                )
                for feature_ids in sampled_features.T
            ]
        )
        level_rows = [
            sampled_bins,
            _take_unchecked(labels, active_rows),
            _take_unchecked(weights, active_rows),
        ]
        split_nodes, best_feature, last_bins = find_best_splits_from_rows(
            nodes, level_rows, classes, min_leaf
        )
        if not len(split_nodes):
            break
        feature[split_nodes], split_bin[split_nodes] = (
            sampled_features[split_nodes, best_feature],
            last_bins,
        )
        remaining = np.flatnonzero(_take_unchecked(feature >= 0, nodes))
        active_rows, nodes = _take_unchecked(active_rows, remaining), _take_unchecked(
            nodes, remaining
        )
        goes_right = _take_unchecked(
            flat_bins, _take_unchecked(feature * num_rows, nodes) + active_rows
        ) > _take_unchecked(split_bin, nodes)
        nodes = _take_unchecked(2 * np.cumsum(feature >= 0) - 2, nodes) + goes_right
        leaf_ids[active_rows] = num_nodes + nodes
        num_nodes += 2 * len(split_nodes)
        features.append(np.full(2 * len(split_nodes), -1))
        split_bins.append(np.zeros(2 * len(split_nodes), np.intp))

    feature = np.concatenate(features)
    threshold = borders[feature, np.concatenate(split_bins)]
    keys, weights = sum_by_key(leaf_ids * classes + labels, weights)
    leaves, labels = np.divmod(keys, classes)
    majority_class = np.full(num_nodes, -1)
    majority_indices = _argmax_by_group(leaves, weights)
    majority_class[leaves[majority_indices]] = labels[majority_indices]
    merged_into = _prune_redundant_splits(
        feature, majority_class, list(map(len, features))
    )
    keep_mask = merged_into == np.arange(num_nodes)
    keys, weights = sum_by_key(
        (np.cumsum(keep_mask) - 1)[merged_into[leaves]] * classes + labels, weights
    )
    feature[majority_class >= 0] = -1
    return serialize_subtree(
        feature[keep_mask], threshold[keep_mask], *np.divmod(keys, classes), weights
    )


def _filter_impure_nodes(
    nodes: np.ndarray, rows: np.ndarray, labels: np.ndarray, classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort rows by node and label, dropping those in pure nodes, which no split can improve."""
    keys, order = _sorted(nodes * classes + _take_unchecked(labels, rows))
    starts, lengths = _find_runs(keys // classes)
    order = order.compress(
        np.repeat(keys[starts] != keys[starts + lengths - 1], lengths)
    )
    return _take_unchecked(nodes, order), _take_unchecked(rows, order)


def _prune_redundant_splits(
    feature: np.ndarray, majority_class: np.ndarray, level_sizes: list[int]
) -> np.ndarray:
    """Collapse splits whose children predict the same class, as MLlib does.

    Updates ``majority_class`` in place. Returns, for each node, the topmost collapsed ancestor
    that replaces it, or the node itself if there is none.
    """
    split_nodes = np.flatnonzero(feature >= 0)
    left_child = 2 * np.cumsum(feature >= 0) - 1
    levels = np.split(split_nodes, np.searchsorted(split_nodes, np.cumsum(level_sizes)))
    for level in reversed(levels):
        left_class = majority_class[left_child[level]]
        right_class = majority_class[left_child[level] + 1]
        majority_class[level] = np.where(left_class == right_class, left_class, -1)
    merged_into = np.arange(len(feature))
    for level in levels:
        collapsed = level[majority_class[level] >= 0]
        merged_into[left_child[collapsed]] = merged_into[left_child[collapsed] + 1] = (
            merged_into[collapsed]
        )
    return merged_into
