"""Order-preserving packing of documents into fixed-length training sequences.

Cutting the token stream at fixed intervals needs no padding but splits documents at arbitrary
positions. Never splitting a document needs a lot of padding. Dynamic programming finds the cuts
that minimize the sum of padding and split penalties.
"""

from collections import deque
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    rpad,
    sort_array,
    struct,
)

from listenlab.llm.arrays import concat_ranges, find_run_starts
from listenlab.llm.corpus import select_docs_with_id, assign_range_partitions
from listenlab.llm.tokens import TokenStream, read_tokenizer, tokenize
from listenlab.validation import require_at_least

PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, ids binary"
)

_SEQUENCES_PER_RUN = 1 << 32
# Per-row overhead added to the text size, so that partitions of empty documents are bounded too.
_ROW_BYTES = 32


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length and cut penalties, with penalties measured in padding tokens.

    A cut between documents is free, and one between sentences costs ``sentence_penalty``. A long
    sentence may also be cut every ``long_sentence`` tokens, at a cost of ``mid_sentence_penalty``.
    """

    length: int = 4_096
    sentence_penalty: int = 16
    mid_sentence_penalty: int = 64
    long_sentence: int = 64

    def __post_init__(self):
        require_at_least("length", self.length, 1)
        require_at_least("long_sentence", self.long_sentence, 1)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    config: PackingConfig | None = None,
    run_bytes: int = 24 << 20,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and split them into sequence pieces.

    Each output row is a piece of ``length`` tokens, beginning at ``start`` among the ``doc_tokens``
    tokens of ``doc_id`` and placed at ``offset`` in ``sequence_id``. ``ids`` holds the token ids as
    little-endian 32-bit integers.

    Documents are ordered by id and range-partitioned into ``run_bytes`` of text each. One task
    packs each partition optimally. Sequence ids increase in the same order, with gaps between
    partitions. The result does not depend on the input partitioning.

    A null or empty text produces only ``end_id``. Rows with a null id are dropped, and rows with
    duplicate ids are all packed, ordered by text. Other columns are ignored, and an empty input
    returns no rows.
    """
    config = config or PackingConfig()
    tokenizer_definition = read_tokenizer(docs.sparkSession, tokenizer_path)

    def pack_partition(key: tuple[pa.Scalar, ...], partition: pa.Table) -> pa.Table:
        order = pc.sort_indices(
            partition, [("doc_id", "ascending"), ("text", "ascending")]
        ).to_numpy()
        doc_ids = partition["doc_id"].to_numpy()[order]
        texts = partition["text"]
        stream = tokenize(
            texts.to_numpy()[order].tolist(), tokenizer_definition, end_id
        )
        cuts = find_min_cost_cuts(*find_candidate_cuts(stream, config), config.length)
        return _build_pieces(stream, cuts, doc_ids, key[0].as_py() * _SEQUENCES_PER_RUN)

    row_size = octet_length("text") + _ROW_BYTES
    partitioned_df = assign_range_partitions(
        select_docs_with_id(docs), "doc_id", row_size, run_bytes
    )
    return partitioned_df.groupBy("part").applyInArrow(pack_partition, PIECE_SCHEMA)


def assemble_sequences(pieces: DataFrame, length: int, pad_id: int) -> DataFrame:
    """Return each ``sequence_id`` with its ``ids`` padded to ``length`` and its piece offsets."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "n_tokens",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
            rpad(concatenated_ids, 4 * length, lit(pad_id.to_bytes(4, "little"))).alias(
                "ids"
            ),
        )
    )


def find_candidate_cuts(
    stream: TokenStream, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted candidate cut positions, including both stream ends, and their penalties."""
    boundaries = np.sort(np.append(stream.text_bounds, stream.sentence_ends))
    boundaries = boundaries[find_run_starts(boundaries)]
    stride = min(config.long_sentence, config.length)
    num_inner_cuts = np.append((np.diff(boundaries) - 1) // stride, 0)
    offsets_in_sentence = concat_ranges(0, num_inner_cuts + 1) * stride
    positions = np.repeat(boundaries, num_inner_cuts + 1) + offsets_in_sentence
    penalties = np.where(
        offsets_in_sentence > 0, config.mid_sentence_penalty, config.sentence_penalty
    )
    penalties[np.searchsorted(positions, stream.text_bounds)] = 0
    return positions, penalties


def find_min_cost_cuts(
    positions: np.ndarray, penalties: np.ndarray, length: int
) -> np.ndarray:
    """Return the minimum-cost cuts from the first position to the last, at most ``length`` apart.

    A sequence from position i to position j needs ``length - (j - i)`` padding tokens. The
    ``j - i`` terms have the same sum for any choice of cuts, so it is enough to charge ``length``
    per sequence. The best predecessor of a position is then the cheapest one within ``length``
    tokens. A monotonic queue tracks this sliding-window minimum, so the search takes linear time.
    """
    predecessors = [0]
    queue = deque([(0, int(positions[0]), 0)])
    for position, penalty in zip(
        positions[1:].tolist(), penalties[1:].tolist(), strict=True
    ):
        while queue[0][1] < position - length:
            queue.popleft()
        cost, _, best_index = queue[0]
        cost += length + penalty
        while queue and queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, len(predecessors)))
        predecessors.append(best_index)
    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return positions[path[::-1]]


def _build_pieces(
    stream: TokenStream, cuts: np.ndarray, doc_ids: np.ndarray, first_sequence_id: int
) -> pa.Table:
    boundaries = np.union1d(cuts, stream.text_bounds)
    starts = boundaries[:-1]
    doc_indices = np.searchsorted(stream.text_bounds, starts, side="right") - 1
    sequence_indices = np.searchsorted(cuts, starts, side="right") - 1
    buffers = [
        None,
        *map(
            pa.py_buffer, [(4 * boundaries).astype(np.int32), stream.ids.astype("<u4")]
        ),
    ]
    return pa.table(
        {
            "doc_id": doc_ids[doc_indices],
            "start": starts - stream.text_bounds[doc_indices],
            "length": np.diff(boundaries),
            "doc_tokens": np.diff(stream.text_bounds)[doc_indices],
            "sequence_id": first_sequence_id + sequence_indices,
            "offset": starts - cuts[sequence_indices],
            "ids": pa.Array.from_buffers(pa.binary(), len(starts), buffers),
        }
    )
