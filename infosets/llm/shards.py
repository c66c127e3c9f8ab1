"""Iteration over the Arrow batches of a partition in shards of bounded text size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHARD_BYTES = 8 << 20


def text_shards(batches: Iterable[pa.RecordBatch], column: str, limit: int = SHARD_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose ``column`` holds at most ``limit`` bytes, or a single longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        first = 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = max(int(np.searchsorted(ends, before + limit, "right")), first + 1)
            yield batch.slice(first, last - first)
            first = last


def in_shards(read: Callable[..., pa.Array], limit: int = SHARD_BYTES) -> Callable[..., pa.Array]:
    """``read``, which makes one value for each row of its columns, applied to shards by the size of the first."""
    def run(*columns: pa.Array) -> pa.Array:
        names = [str(i) for i in range(len(columns))]
        batch = pa.RecordBatch.from_arrays(list(columns), names)
        return pa.concat_arrays([read(*part.columns) for part in text_shards([batch], "0", limit)] or [read(*columns)])

    return run


def byte_slices(texts: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each text of an array without nulls, as views."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    values = np.frombuffer(data or b"", np.uint8)
    for first, last in zip(ends, ends[1:]):
        yield values[first:last]


def with_columns(batch: pa.RecordBatch, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    """The batch with the given columns added or replaced."""
    kept = {n: c for n, c in zip(batch.schema.names, batch.columns) if n not in columns}
    return pa.RecordBatch.from_pydict(kept | columns)
