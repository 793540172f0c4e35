"""Batching of small integer records into compressed rows (packets) to reduce shuffle size.

An operator that emits a record per word would shuffle several times the size of the corpus if each
record were a row. Instead, a task packs all its records for a ``target`` group into one compressed
row, and stores its own group as the ``source`` so that responses can be routed back.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from listenlab.llm.arrays import lengths_to_offsets, find_run_starts

PACKET_SCHEMA = "target int, source int, size int, records binary"


def pack(source: int, targets: np.ndarray | int, *columns: np.ndarray) -> pa.Table:
    """Serialize records into one packet per target, preserving their order within each target."""
    order = _argsort_targets(targets) if np.ndim(targets) else slice(None)
    targets = np.broadcast_to(targets, len(columns[0]))[order]
    planes = [_to_byte_planes(column[order]) for column in columns]
    header, planes = bytes(map(len, planes)), np.concatenate(planes)
    starts = find_run_starts(targets)
    codec = pa.Codec("zstd")
    offsets = np.append(starts, len(targets))
    payloads = [
        header + codec.compress(planes[:, start:end].ravel(), True)
        for start, end in pairwise(offsets)
    ]
    return pa.table(
        {
            "target": targets[starts].astype(np.int32),
            "source": np.full(len(starts), source, np.int32),
            "size": np.diff(offsets).astype(np.int32),
            "records": pa.array(payloads, pa.binary()),
        }
    )


def unpack(packets: pa.Table, num_columns: int) -> np.ndarray:
    """Deserialize packets into ``num_columns`` integer columns, with records ordered by source."""
    packets = packets.sort_by("source")
    codec = pa.Codec("zstd")
    offsets = lengths_to_offsets(packets["size"].to_numpy()).tolist()
    planes = np.zeros((num_columns, 8, offsets[-1]), np.uint8)
    used_planes = np.zeros((num_columns, 8), bool)
    for (start, end), payload in zip(
        pairwise(offsets), packets["records"].to_pylist(), strict=True
    ):
        plane_mask = (
            np.arange(8) < np.frombuffer(payload, np.uint8, num_columns)[:, None]
        )
        decompressed = codec.decompress(
            payload[num_columns:], sum(payload[:num_columns]) * (end - start)
        )
        planes[plane_mask, start:end] = np.frombuffer(decompressed, np.uint8).reshape(
            -1, end - start
        )
        used_planes |= plane_mask
    values = np.zeros((num_columns, offsets[-1], 8), np.uint8)
    for column, byte in np.argwhere(used_planes):
        values[column, :, byte] = planes[column, byte]
    return values.view(np.int64)[..., 0]


def record_sources(packets: pa.Table) -> np.ndarray:
    """Return the source of each record, in the same order as ``unpack``."""
    metadata = packets.select(["source", "size"]).sort_by("source")
    return np.repeat(metadata["source"].to_numpy(), metadata["size"].to_numpy())


def unpack_responses(
    packets: pa.Table, num_columns: int, request_targets: np.ndarray
) -> np.ndarray:
    """Return one response per record sent to ``request_targets``, in the original request order."""
    responses = np.empty((num_columns, len(request_targets)), np.int64)
    order = _argsort_targets(request_targets)
    for column, received in zip(responses, unpack(packets, num_columns), strict=True):
        column[order] = received
    return responses


def apply_per_group(
    func: Callable[..., pa.Table], *dfs: DataFrame, schema: str = PACKET_SCHEMA
) -> DataFrame:
    """Call ``func`` with each group's id and its rows from one or two DataFrames.

    Documents are grouped by ``shard`` and packets by ``target``.
    """
    if len(dfs) == 1:
        return _group_by_shard_or_target(*dfs).applyInArrow(
            lambda key, rows: func(key[0].as_py(), rows), schema
        )
    left, right = map(_group_by_shard_or_target, dfs)
    return left.cogroup(right).applyInArrow(
        lambda key, a, b: func(key[0].as_py(), a, b), schema
    )


def _group_by_shard_or_target(rows: DataFrame) -> GroupedData:
    return rows.groupBy("shard" if "shard" in rows.columns else "target")


def _to_byte_planes(column: np.ndarray) -> np.ndarray:
    """Split values into one plane per byte position, omitting all-zero high-order planes.

    This byte-shuffled layout compresses best for small or sorted integers.
    """
    values = column.astype(np.int64, copy=False).view(np.uint64)
    num_bytes = (int(values.max(initial=0)).bit_length() + 7) // 8
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T[:num_bytes])


def _argsort_targets(targets: np.ndarray) -> np.ndarray:
    downcast_targets = targets.astype(np.min_scalar_type(targets.max(initial=0)))
    return np.argsort(downcast_targets, kind="stable")
