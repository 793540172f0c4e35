"""Detect documents that contain an exact or near-duplicate copy of a benchmark item.

A passage has the item's length unless it is truncated at a document boundary. Each candidate is
verified by computing its exact cosine similarity to the item over weighted shingles. The similarity
can reach t only if the shared shingles account for t squared of the item's squared weights. Every
match therefore contains one of the item's rarest shingles, and checking all passages around those
gives full recall (prefix filtering; Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity
Search", 2007).

Candidates can optionally be generated with SimHash instead. Sliding windows of roughly the item
lengths are fingerprinted, and multi-index hashing (Norouzi, Punjani and Fleet, "Fast Search in
Hamming Space with Multi-Index Hashing", 2012) finds the item windows within a Hamming radius. This
finds every exact copy, but finds an edited copy only if one of its windows stays within the radius.
"""

import functools
import math
import re
import string
import unicodedata
from abc import ABC, abstractmethod
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrow_udf,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    log1p,
    map_from_entries,
    octet_length,
    sequence,
    split,
    struct,
    transform,
    xxhash64,
)

from listenlab.llm.arrays import lengths_to_offsets, concat_ranges, slices_by_size
from listenlab.llm.corpus import (
    select_docs_with_id,
    assign_range_partitions,
    text_bytes,
)
from listenlab.llm.words import Words, window_hashes
from listenlab.sources.filesystem import materialize
from listenlab.validation import require_at_least, require_columns

LEAK_SCHEMA = "doc_id long, item_id long, start_word long, similarity double"

_NUM_BLOCKS = 4
_BLOCK_VALUES = 1 << 16
_SIZE_BITS = 4
_BYTES_PER_BATCH = 1 << 18
# Small enough that a batch's bit counts stay in the CPU cache until they are packed.
_WINDOWS_PER_BATCH = 1 << 12
_ITEM_CACHE_SIZE = 1_024
# Scales squared weights to integers so that running sums do not accumulate rounding error.
_WEIGHT_SCALE = 1 << 60
_EPSILON = 1e-9
_ASCII_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_NON_ASCII_SYMBOLS = re.compile(r"[^\x00-\x7f\w]")

_Shingle = tuple[bytes, ...]


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching passages to benchmark items.

    Similarity is the cosine of the count vectors of ``shingle_words``-word shingles. Counts are
    IDF-weighted across items, so instructions shared by many items contribute little.

    By default, every passage that reaches ``min_similarity`` is found. If ``radius`` is set, the
    passage's 64-bit SimHash must also be within that Hamming distance of the item's.
    """

    radius: int | None = None
    shingle_words: int = 5
    min_similarity: float = 0.8

    def __post_init__(self):
        if self.radius is not None:
            require_at_least("radius", self.radius, 0)
        require_at_least("shingle_words", self.shingle_words, 1)


def normalize(text: bytes) -> bytes:
    """Apply NFKC normalization and case folding, and replace punctuation and symbols with spaces."""
    if not text.isascii():
        folded = unicodedata.normalize("NFKC", text.decode(errors="replace")).casefold()
        text = _NON_ASCII_SYMBOLS.sub(" ", folded).encode()
    return text.lower().translate(_ASCII_PUNCTUATION_TO_SPACE)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig | None = None,
    index_bytes: int = 2 << 20,
) -> DataFrame:
    """Return matching ``doc_id`` and ``item_id`` pairs with ``start_word`` and ``similarity``.

    The most similar passage is reported for each pair, with ties going to the earliest. Documents
    are not shuffled. Items are sent to the tasks in indexes of ``index_bytes`` of text each, so a
    larger benchmark requires one document scan per index.

    Null texts and texts without words never match, and rows with a null id are dropped. An item
    shorter than one shingle must match exactly. Duplicate items are counted once, but duplicate
    documents are reported once per row. Other columns are ignored, and empty input returns no rows.
    """
    matching = matching or MatchConfig()
    doc_texts = select_docs_with_id(docs)
    items = _compute_idf_weights(benchmark, matching.shingle_words, index_bytes)
    leak_dfs = [docs.sparkSession.createDataFrame([], LEAK_SCHEMA).limit(0)]
    index_cls = _ShingleIndex if matching.radius is None else _FingerprintIndex
    for (partition_id,) in items.select("part").distinct().collect():
        partition_items = items.filter(col("part") == partition_id).select(
            "item_id", "text", "rare", "weights"
        )
        index = index_cls(
            [_BenchmarkItem(*row) for row in partition_items.collect()], matching
        )
        leak_dfs.append(materialize(doc_texts.mapInArrow(index.scan, LEAK_SCHEMA)))
    return functools.reduce(DataFrame.unionByName, leak_dfs)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig | None = None
) -> DataFrame:
    """Drop rows whose ``doc_id`` is null or reported by ``find_leaks``; keep the rest unchanged."""
    leaks = find_leaks(docs, benchmark, matching)
    docs_with_id = docs.filter(col("doc_id").isNotNull())
    return docs_with_id.join(
        leaks, docs_with_id["doc_id"] == leaks["doc_id"], "left_anti"
    )


def _compute_idf_weights(
    benchmark: DataFrame, shingle_words: int, index_bytes: int
) -> DataFrame:
    """Return the normalized items with their index partition (``part``) and shingle IDF weights.

    ``weights`` maps each shingle shared with other items to its IDF. All other shingles use the
    default weight in ``rare``.
    """
    require_columns(benchmark, ["item_id", "text"])

    @arrow_udf("string")
    def normalize_udf(texts: pa.Array) -> pa.Array:
        normalized = (b" ".join(normalize(text).split()) for text in texts.to_pylist())
        return pa.array(normalized, pa.string())

    items = benchmark.select(
        col("item_id").cast("long"), normalize_udf(text_bytes()).alias("text")
    )
    items = items.filter(col("item_id").isNotNull() & (col("text") != "")).distinct()
    items = materialize(items.withColumn("key", xxhash64("item_id", "text")))
    num_items, total_bytes = items.agg(
        F.count("*"), F.sum(octet_length("text"))
    ).first()

    starts = sequence(lit(1), greatest(lit(1), F.size("words") - shingle_words + 1))
    shingles = transform(
        starts, lambda i: array_join(F.slice("words", i, shingle_words), " ")
    )
    item_shingles = items.withColumn("words", split("text", " "))
    item_shingles = item_shingles.select(
        "key", explode(array_distinct(shingles)).alias("shingle")
    )
    shared_shingles = item_shingles.groupBy("shingle").count().filter(col("count") > 1)
    idf_entry = struct("shingle", log1p(num_items / col("count")))
    weights = item_shingles.join(shared_shingles, "shingle").groupBy("key")
    weights = weights.agg(map_from_entries(collect_list(idf_entry)).alias("weights"))

    if num_items and total_bytes > index_bytes:
        items = assign_range_partitions(items, "key", octet_length("text"), index_bytes)
    else:
        items = items.withColumn("part", lit(0))
    return materialize(
        items.join(weights, "key", "left").withColumn("rare", log1p(lit(num_items)))
    )


def _iter_shingles(words: Sequence[bytes], shingle_size: int) -> Iterator[_Shingle]:
    return zip(*(words[i:] for i in range(min(shingle_size, len(words)))), strict=False)


@dataclass(frozen=True)
class _BenchmarkItem:
    item_id: int
    text: str
    rare: float
    weights: dict[str, float] | None

    def weight(self, shingle: _Shingle) -> float:
        """Return the IDF weight of a shingle for comparisons with this item."""
        if not self.weights:
            return self.rare
        return self.weights.get(b" ".join(shingle).decode(), self.rare)

    def vector(
        self, words: Sequence[bytes], shingle_size: int
    ) -> dict[_Shingle, float]:
        """Return the sparse TF-IDF shingle vector of ``words``, using this item's weights."""
        counts = Counter(_iter_shingles(words, shingle_size))
        return {
            shingle: count * self.weight(shingle) for shingle, count in counts.items()
        }

    def telling_places(self, matching: MatchConfig) -> Iterator[int]:
        """Yield the start positions of the shingles to index for prefix filtering.

        Shingles are taken rarest first until the rest cannot reach ``min_similarity`` on their own.
        """
        words = self.text.encode().split()
        shingle_size = matching.shingle_words
        positions = {
            shingle: pos
            for pos, shingle in enumerate(_iter_shingles(words, shingle_size))
        }
        item_vector = self.vector(words, shingle_size)
        remaining_sq_norm = sum(weight**2 for weight in item_vector.values())
        min_sq_norm = remaining_sq_norm * (matching.min_similarity**2 - _EPSILON)
        for shingle in sorted(item_vector, key=self.weight, reverse=True):
            if remaining_sq_norm < min_sq_norm:
                return
            yield positions[shingle]
            remaining_sq_norm -= item_vector[shingle] ** 2

    def best_start(
        self, words: Sequence[bytes], starts: range, shingle_size: int
    ) -> int:
        """Return the start in ``starts`` whose passage is most similar to this item.

        Uses a single sliding-window pass. Ties go to the earliest start.
        """
        item_counts = Counter(_iter_shingles(self.text.encode().split(), shingle_size))
        shingles = list(_iter_shingles(words, shingle_size))
        span = item_counts.total()
        sq_weights = [
            int(self.weight(shingle) ** 2 * _WEIGHT_SCALE) for shingle in shingles
        ]
        window_counts = defaultdict(int)
        dot_product = 0
        sq_norm = 0
        best = (0, 1, starts[0])
        for start in range(1 - span, starts.stop):
            for pos, delta in ((start - 1, -1), (start + span - 1, 1)):
                if 0 <= pos < len(shingles):
                    shingle = shingles[pos]
                    dot_product += delta * item_counts.get(shingle, 0) * sq_weights[pos]
                    sq_norm += (2 * delta * window_counts[shingle] + 1) * sq_weights[
                        pos
                    ]
                    window_counts[shingle] += delta
            if start in starts and dot_product**2 * best[1] > best[0] * sq_norm:
                best = dot_product**2, sq_norm, start
        return best[2]


def _cosine_similarity(a: dict[_Shingle, float], b: dict[_Shingle, float]) -> float:
    dot_product = sum(weight * b.get(shingle, 0) for shingle, weight in a.items())
    return round(dot_product / math.hypot(*a.values()) / math.hypot(*b.values()), 12)


class RollingSimHash:
    """SimHash over sliding windows of up to ``max_size`` words, using per-bit prefix sums."""

    def __init__(self, words: Words, max_size: int):
        # Several counters are packed into each 64-bit sum. Carries between them cancel out when
        # two prefix sums are subtracted.
        self.counter = np.min_scalar_type(max_size)
        bits = np.unpackbits(np.append(np.uint64(0), words.hashes()).view(np.uint8))
        counters = bits.astype(self.counter, copy=False).reshape(-1, 64)
        self.sums = np.cumsum(counters.view(np.uint64), axis=0)

    def fingerprints(self, size: int) -> np.ndarray:
        """Return the SimHash of each ``size``-word window: the bitwise majority of its hashes."""
        end_sums = self.sums[size:]
        start_sums = self.sums[:-size]
        fingerprints = np.empty(len(end_sums), np.uint64)
        for start in range(0, len(end_sums), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            bit_counts = (end_sums[batch] - start_sums[batch]).view(self.counter)
            fingerprints[batch] = np.packbits(bit_counts > size // 2).view(np.uint64)
        return fingerprints


class HammingIndex:
    """Multi-index hash table for finding all fingerprints within a Hamming radius of a query.

    Two fingerprints within the radius differ by at most a quarter of it in at least one of their
    four blocks. Each block is therefore indexed under every value within that distance of it.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.fingerprints = fingerprints
        self.radius = radius
        self.tables = []
        block_values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        flip_masks = block_values[
            np.bitwise_count(block_values) <= radius // _NUM_BLOCKS
        ]
        for block in self._blocks(fingerprints):
            bucket_keys = (block[:, None] ^ flip_masks).ravel()
            counts = np.bincount(bucket_keys, minlength=_BLOCK_VALUES)
            entries = (
                np.argsort(bucket_keys, kind="stable") // len(flip_masks)
            ).astype(np.int32)
            self.tables.append(
                (counts > 0, lengths_to_offsets(counts).astype(np.int32), entries)
            )

    @staticmethod
    def _blocks(fingerprints: np.ndarray) -> np.ndarray:
        return fingerprints.view(np.uint16).reshape(-1, _NUM_BLOCKS).T

    def search(self, queries: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield all (query index, fingerprint index) pairs within the radius. Pairs may repeat."""
        for block, table in zip(self._blocks(queries), self.tables, strict=True):
            is_occupied, offsets, entries = table
            hits = np.flatnonzero(is_occupied.take(block))
            bucket_keys = block[hits].astype(np.intp)
            counts = offsets[bucket_keys + 1] - offsets[bucket_keys]
            hits = np.repeat(hits, counts)
            candidates = entries[concat_ranges(offsets[bucket_keys], counts)]
            in_radius = (
                np.bitwise_count(queries[hits] ^ self.fingerprints[candidates])
                <= self.radius
            )
            yield from zip(
                hits[in_radius].tolist(), candidates[in_radius].tolist(), strict=True
            )


def window_size(item_words: int) -> int:
    """Return an item's window size: its word count rounded down to four significant bits."""
    shift = max(0, item_words.bit_length() - _SIZE_BITS)
    return item_words >> shift << shift


class _ItemIndex(ABC):
    """Base class for benchmark item indexes. Subclasses implement candidate generation."""

    def __init__(self, items: Sequence[_BenchmarkItem], matching: MatchConfig):
        self.items, self.matching = items, matching
        words = Words([item.text.encode() for item in items])
        self.lengths = words.counts.tolist()
        self._file(words)

    @abstractmethod
    def _file(self, words: Words) -> None:
        """Build the index from the tokenized items."""

    @abstractmethod
    def _candidates(self, words: Words) -> set[tuple]:
        """Return candidate matches as (text index, item index, start position) tuples."""

    def scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the leaks found in one partition of documents."""
        get_item_vector = functools.lru_cache(_ITEM_CACHE_SIZE)(self._own_vector)
        for batch in batches:
            doc_ids, texts = batch.to_pydict().values()
            leaks = []
            for chunk in slices_by_size(texts, _BYTES_PER_BATCH):
                words = Words([normalize(text) for text in texts[chunk]])
                for text_idx, *leak in self._verify(
                    words, self._candidates(words), get_item_vector
                ):
                    leaks.append((doc_ids[chunk.start + text_idx], *leak))
            if leaks:
                columns = [pa.array(column) for column in zip(*leaks, strict=True)]
                yield pa.record_batch(
                    columns, ["doc_id", "item_id", "start_word", "similarity"]
                )

    def _own_vector(self, item_idx: int) -> dict[_Shingle, float]:
        item = self.items[item_idx]
        return item.vector(item.text.encode().split(), self.matching.shingle_words)

    def _verify(
        self, words: Words, candidates: set[tuple], get_item_vector: Callable
    ) -> Iterator[tuple]:
        """Yield (text index, item id, start, similarity) for the best match per text and item id.

        Candidates below ``min_similarity`` are discarded.
        """
        best_matches = {}
        shingle_size = self.matching.shingle_words
        for text_idx, item_idx, start in sorted(candidates):
            key = text_idx, self.items[item_idx].item_id
            if key in best_matches and best_matches[key][1] == 1:
                continue
            text_start, text_end = words.bounds[text_idx : text_idx + 2].tolist()
            passage = words.between(
                max(text_start, start), min(text_end, start + self.lengths[item_idx])
            )
            item_vector = get_item_vector(item_idx)
            similarity = 0.0
            # Frequent words alone can produce a similar fingerprint without any shared shingle.
            if not item_vector.keys().isdisjoint(_iter_shingles(passage, shingle_size)):
                similarity = _cosine_similarity(
                    item_vector, self.items[item_idx].vector(passage, shingle_size)
                )
            if key not in best_matches or similarity > best_matches[key][1]:
                best_matches[key] = max(0, start - text_start), similarity
        for key, (start, similarity) in best_matches.items():
            if similarity >= self.matching.min_similarity:
                yield *key, start, similarity


class _HashIndex:
    """Exact-match hash lookup, with a bitmap of the low bits to reject most misses early."""

    def __init__(self, hashes: np.ndarray, item_indices: np.ndarray):
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.owners = item_indices[order]
        self.is_used = np.zeros(32 << len(hashes).bit_length(), bool)
        self.is_used[self._low_bits(hashes)] = True

    def _low_bits(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self.is_used) - 1)

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query index and item index of every match as parallel arrays."""
        hits = np.flatnonzero(self.is_used.take(self._low_bits(queries)))
        starts = np.searchsorted(self.hashes, queries[hits])
        counts = np.searchsorted(self.hashes, queries[hits], side="right") - starts
        return np.repeat(hits, counts), self.owners[concat_ranges(starts, counts)]


class _ShingleIndex(_ItemIndex):
    """Inverted index from each item's rarest shingles to the item, with one table per shingle size.

    An item shorter than the configured shingle size is indexed as a single shingle.
    """

    def _file(self, words: Words) -> None:
        entries_by_size, hashes, self.indexes = defaultdict(list), words.hashes(), {}
        for item_idx, item in enumerate(self.items):
            shingle_size = min(self.lengths[item_idx], self.matching.shingle_words)
            for pos in item.telling_places(self.matching):
                entries_by_size[shingle_size].append(
                    (item_idx, words.bounds[item_idx] + pos)
                )
        for shingle_size, entries in entries_by_size.items():
            item_indices, positions = np.array(entries).T
            self.indexes[shingle_size] = _HashIndex(
                window_hashes(hashes, shingle_size)[positions], item_indices
            )

    def _candidates(self, words: Words) -> set[tuple]:
        candidates = set()
        for text_idx, item_idx, shingle_size, first_hit, last_hit in self._stretches(
            words
        ):
            text_start, text_end = words.bounds[text_idx : text_idx + 2].tolist()
            min_start = first_hit + shingle_size - self.lengths[item_idx]
            offset = max(text_start, min_start)
            context = words.between(
                offset, min(text_end, last_hit + self.lengths[item_idx])
            )
            starts = range(min_start - offset, last_hit + 1 - offset)
            candidates.add(
                (
                    text_idx,
                    item_idx,
                    offset
                    + self.items[item_idx].best_start(context, starts, shingle_size),
                )
            )
        return candidates

    def _stretches(self, words: Words) -> Iterator[tuple[int, ...]]:
        """Group nearby hits for the same text and item into runs.

        Yields (text index, item index, shingle size, first position, last position) for each run.
        """
        hashes = words.hashes()
        lengths = np.array(self.lengths)
        for shingle_size, index in self.indexes.items():
            positions, item_indices = index.search(window_hashes(hashes, shingle_size))
            text_indices = words.text_of(positions)
            hits = np.stack([positions, item_indices, text_indices])[
                :, positions + shingle_size <= words.bounds[text_indices + 1]
            ]
            positions, item_indices, text_indices = hits[:, np.lexsort(hits)]
            is_run_start = (np.diff(text_indices, prepend=-1) != 0) | (
                np.diff(item_indices, prepend=-1) != 0
            )
            is_run_start |= np.diff(positions, prepend=0) > lengths[item_indices]
            for lo, hi in pairwise([*np.flatnonzero(is_run_start), len(positions)]):
                yield int(text_indices[lo]), int(item_indices[lo]), shingle_size, int(
                    positions[lo]
                ), int(positions[hi - 1])


class _FingerprintIndex(_ItemIndex):
    """SimHash index of all item windows, with one ``HammingIndex`` per window size."""

    def _file(self, words: Words) -> None:
        self.windows = defaultdict(list)
        for item_idx, length in enumerate(self.lengths):
            size = window_size(length)
            self.windows[size] += [
                (item_idx, offset) for offset in range(length - size + 1)
            ]
        simhash, self.fingerprints = RollingSimHash(words, max(self.windows)), {}
        for size, windows in self.windows.items():
            starts = [words.bounds[item_idx] + offset for item_idx, offset in windows]
            self.fingerprints[size] = simhash.fingerprints(size)[starts]

    @functools.cached_property
    def _indexes(self) -> dict[int, HammingIndex]:
        radius = self.matching.radius
        return {
            size: HammingIndex(fingerprints, radius)
            for size, fingerprints in self.fingerprints.items()
        }

    def _candidates(self, words: Words) -> set[tuple]:
        simhash = RollingSimHash(words, max(self._indexes))
        candidates = set()
        for size, index in self._indexes.items():
            for start, window_idx in set(index.search(simhash.fingerprints(size))):
                text_idx = int(words.text_of(start))
                if start + size <= words.bounds[text_idx + 1]:
                    item_idx, offset = self.windows[size][window_idx]
                    candidates.add((text_idx, item_idx, start - offset))
        return candidates
