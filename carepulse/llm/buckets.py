"""Counts of 64-bit hashes in a fixed number of buckets: small at any input size, and never too low."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BITS = 20
CHUNK = 1 << 14


def bucket_of(hashes: np.ndarray) -> np.ndarray:
    """The bucket of each hash: its highest bits."""
    return (hashes.view(np.uint64) >> np.uint64(64 - BITS)).astype(np.int64)


def bucket_counts(found: DataFrame) -> np.ndarray:
    """Sum of partial count arrays (``chunk``, ``counts``), added up where each chunk's parts meet."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch.column("chunk").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                total[chunk] = total.get(chunk, 0) + np.frombuffer(counts, np.uint32).astype(np.uint64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.int32()), pa.array([t.tobytes() for t in total.values()], pa.binary())], ["chunk", "counts"])

    out = np.zeros(1 << BITS, np.uint64)
    for r in found.repartition("chunk").mapInArrow(add, "chunk int, counts binary").collect():
        out[r["chunk"] * CHUNK: (r["chunk"] + 1) * CHUNK] = np.frombuffer(r["counts"], np.uint64)
    return out


def partial_counts(values: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The counts of one partition."""
    total = np.zeros(1 << BITS, np.uint32)
    for v in values:
        total += np.bincount(bucket_of(v), minlength=1 << BITS).astype(np.uint32)
    chunks = [c for c in range(0, len(total), CHUNK) if total[c: c + CHUNK].any()]
    yield pa.RecordBatch.from_arrays(
        [pa.array([c // CHUNK for c in chunks], pa.int32()), pa.array([total[c: c + CHUNK].tobytes() for c in chunks], pa.binary())],
        ["chunk", "counts"])
