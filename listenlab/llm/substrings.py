"""Exact substring deduplication using fixed-size blocks as anchors.

Each text is split into non-overlapping blocks of half a window, so every window contains a full
block and every later copy of the window contains that block's words. The search has five stages,
which alternate between document shards and hash buckets:

1. Each shard emits its blocks, and its sliding windows of the same size as probes.
2. Each bucket finds the blocks that match a probe at another position. These are the anchors.
3. Each shard extends every anchor occurrence in both directions, to the full windows that start
   up to one block before it.
4. Each bucket finds the duplicate windows and determines their first occurrence.
5. Each shard merges the later occurrences into maximal spans and removes them.

Occurrences are never compared pairwise. A shard emits each hash once, so even a passage shared by
a third of all documents sends only one record per shard to its bucket.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from listenlab.llm.arrays import (
    range_coverage_mask,
    lookup_indices,
    lengths_to_offsets,
    find_run_starts,
    sums,
)
from listenlab.llm.corpus import assign_shards
from listenlab.llm.packets import pack, apply_per_group, record_sources, unpack
from listenlab.llm.words import Words, window_hashes
from listenlab.validation import require_at_least

_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, "
    "repeats array<struct<start:long, end:long>>, text binary"
)
# Hash bits that identify an anchor within its bucket. A collision only costs an extra extension.
_ANCHOR_BITS = 32


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, shard_bytes: int | None = None
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs earlier.

    Earlier means in a document with a smaller id, or at an earlier position in the same document.
    Words are split on ASCII whitespace and compared without normalization, using a 64-bit hash
    within each bucket.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_removed``, the maximal removed spans
    as ``repeats`` (zero-based word indices, end exclusive) and the remaining words joined by spaces
    as ``text``. Null text is treated as empty, and rows with a null id are dropped. Rows that share
    an id are treated as separate documents ordered by text, so duplicate rows are deduplicated
    against each other. Other columns are ignored, and empty input returns no rows.
    """
    require_at_least("window", window, 1)
    shards, num_shards = assign_shards(docs, shard_bytes)
    search = _RepeatSearch(window, block=(window + 1) // 2, buckets=num_shards)
    anchors = apply_per_group(
        search.find_anchors, apply_per_group(search.list_probes, shards)
    )
    repeats = apply_per_group(
        search.compare, apply_per_group(search.extend, shards, anchors)
    )
    deduplicated = apply_per_group(search.cut, shards, repeats, schema=_RESULT_SCHEMA)
    return deduplicated.withColumn("text", col("text").cast("string"))


def _get_doc_ids_and_words(docs: pa.Table) -> tuple[np.ndarray, Words]:
    docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return docs["doc_id"].to_numpy(), Words(docs["text"].to_pylist())


@dataclass(frozen=True)
class _RepeatSearch:
    window: int
    block: int
    buckets: int

    def _anchor_keys(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return the key of the block-sized window at each word. The high bits are the bucket id."""
        return (
            window_hashes(word_hashes, self.block) % (self.buckets << _ANCHOR_BITS)
        ).view(np.int64)

    def list_probes(self, shard_id: int, docs: pa.Table) -> pa.Table:
        """Emit each distinct probe with its count and whether any occurrence is a block."""
        words = Words(docs["text"].to_pylist())
        keys = self._anchor_keys(words.hashes())
        probes, counts = np.unique(
            keys[words.window_starts(self.block)], return_counts=True
        )
        block_keys = np.sort(keys[words.window_starts(self.block, step=self.block)])
        is_block = np.zeros(len(probes), bool)
        is_block[np.searchsorted(probes, block_keys)] = True
        return pack(shard_id, probes >> _ANCHOR_BITS, probes, counts, is_block)

    def find_anchors(self, bucket_id: int, probes: pa.Table) -> pa.Table:
        """Send each shard its probes that match a block in any shard and occur more than once."""
        keys, counts, is_block = unpack(probes, 3)
        block_keys = np.sort(keys[is_block == 1])
        distinct_keys = block_keys[find_run_starts(block_keys)]
        block_indices = lookup_indices(keys, distinct_keys)
        hits = np.flatnonzero(block_indices >= 0)
        hits = hits[
            sums(block_indices[hits], counts[hits], len(distinct_keys))[
                block_indices[hits]
            ]
            > 1
        ]
        return pack(bucket_id, record_sources(probes)[hits], keys[hits])

    def extend(self, shard_id: int, docs: pa.Table, anchors: pa.Table) -> pa.Table:
        """Emit each distinct full window around an anchor with its first document id and count."""
        doc_ids, words = _get_doc_ids_and_words(docs)
        word_hashes = words.hashes()
        keys = self._anchor_keys(word_hashes)
        hits = np.flatnonzero(lookup_indices(keys, unpack(anchors, 1)[0]) >= 0)
        is_candidate = range_coverage_mask(
            np.maximum(0, hits - self.block + 1), hits + 1, len(words)
        )
        starts = words.window_starts(self.window)
        starts = starts[is_candidate[starts]]
        window_keys = window_hashes(word_hashes, self.window).view(np.int64)
        _, first_indices, counts = np.unique(
            window_keys[starts], return_index=True, return_counts=True
        )
        text_order = np.argsort(first_indices)
        starts = starts[first_indices[text_order]]
        counts = counts[text_order]
        # Mixing in a second hash keeps the collision probability from growing with the corpus.
        bucket_ids = (window_keys[starts] ^ keys[starts]) % self.buckets
        return pack(
            shard_id,
            bucket_ids,
            window_keys[starts],
            doc_ids[words.text_of(starts)],
            counts,
        )

    def compare(self, bucket_id: int, extensions: pa.Table) -> pa.Table:
        """Send each shard its duplicate windows, flagging those it has the first occurrence of."""
        window_keys, doc_ids, counts = unpack(extensions, 3)
        order = np.lexsort((doc_ids, window_keys))
        is_first = np.zeros(len(window_keys), bool)
        is_first[order[find_run_starts(window_keys[order])]] = True
        is_duplicate = ~is_first | (counts > 1)
        return pack(
            bucket_id,
            record_sources(extensions)[is_duplicate],
            window_keys[is_duplicate],
            is_first[is_duplicate],
        )

    def cut(self, _: int, docs: pa.Table, repeats: pa.Table) -> pa.Table:
        """Remove the words covered by duplicate windows from a shard's documents."""
        doc_ids, words = _get_doc_ids_and_words(docs)
        duplicate_keys, has_first_occurrence = unpack(repeats, 2)
        starts = words.window_starts(self.window)
        key_indices = lookup_indices(
            window_hashes(words.hashes(), self.window).view(np.int64)[starts],
            duplicate_keys,
        )
        starts = starts[key_indices >= 0]
        key_indices = key_indices[key_indices >= 0]
        distinct_indices, first_indices = np.unique(key_indices, return_index=True)
        starts = np.delete(
            starts, first_indices[has_first_occurrence[distinct_indices] == 1]
        )
        is_removed = range_coverage_mask(starts, starts + self.window, len(words))
        return pa.table(
            {
                "doc_id": doc_ids,
                "n_words": words.counts,
                "n_removed": np.diff(lengths_to_offsets(is_removed)[words.bounds]),
                "repeats": _find_maximal_spans(words, np.flatnonzero(is_removed)),
                "text": words.joined(~is_removed),
            }
        )


def _find_maximal_spans(words: Words, word_indices: np.ndarray) -> pa.ListArray:
    """Merge consecutive ``word_indices`` into maximal spans, returning one list per text."""
    text_indices = words.text_of(word_indices)
    run_starts = find_run_starts(
        text_indices, word_indices - np.arange(len(word_indices))
    )
    starts = word_indices[run_starts] - words.bounds[text_indices[run_starts]]
    ends = starts + np.diff(run_starts, append=len(word_indices))
    offsets = np.searchsorted(word_indices[run_starts], words.bounds).astype(np.int32)
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return pa.ListArray.from_arrays(offsets, spans)
