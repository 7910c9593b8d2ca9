"""Helpers for converting between Arrow and NumPy within a task, in batches bounded by byte size."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough that the intermediate arrays, which are many times the size of the text, fit in CPU cache.
BATCH_BYTES = 1 << 19


def slice_by_bytes(
    sizes: Sequence[int], batch_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of at most ``batch_bytes``. An oversized item gets its own slice."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        max_offset = end_offsets[start] - sizes[start] + batch_bytes
        stop = max(
            int(np.searchsorted(end_offsets, max_offset, side="right")), start + 1
        )
        yield slice(start, stop)
        start = stop


def slice_texts_by_bytes(
    texts: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Return slices that split the texts into batches of roughly equal byte size."""
    return slice_by_bytes(pc.binary_length(texts).fill_null(0).to_numpy(), batch_bytes)


def rebatch_by_text_bytes(
    batches: Iterator[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds roughly the same number of bytes in ``column``."""
    for batch in batches:
        for row_slice in slice_texts_by_bytes(batch[column]):
            yield batch[row_slice]


def flatten_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of n texts and their n + 1 offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to 0."""
    non_empty = np.flatnonzero(np.diff(offsets))
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment of values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the list offsets. Null lists are treated as empty."""
    values = pc.list_flatten(lists).to_numpy(zero_copy_only=False)
    return values, sizes_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def list_parent_indices(lists: pa.Array) -> np.ndarray:
    """Return the index of each element's parent list. Null lists are treated as empty."""
    return np.arange(len(lists)).repeat(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def pack_records(records: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each segment of records into one binary value to avoid per-record overhead in Spark."""
    byte_offsets = pa.array(offsets * records[:1].nbytes, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(records).reshape(-1).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def unpack_records(
    packed: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack :func:`pack_records` output into flat records and segment offsets. Nulls are treated as empty."""
    data, byte_offsets = flatten_texts(
        packed.combine_chunks() if isinstance(packed, pa.ChunkedArray) else packed
    )
    return np.frombuffer(data, dtype), byte_offsets // dtype.itemsize


def python_values(values: pa.Array) -> list:
    """Convert like ``to_pylist``, but column by column to avoid creating an Arrow scalar per nested value."""
    if values.null_count:
        non_null = iter(python_values(values.drop_null()))
        return [
            next(non_null) if is_valid else None
            for is_valid in python_values(values.is_valid())
        ]
    if pa.types.is_struct(values.type):
        names = [field.name for field in values.type]
        return [
            dict(zip(names, row)) for row in zip(*map(python_values, values.flatten()))
        ]
    if pa.types.is_list(values.type):
        items = python_values(values.flatten())
        offsets = sizes_to_offsets(values.value_lengths().to_numpy()).tolist()
        return [items[start:end] for start, end in zip(offsets, offsets[1:])]
    return values.to_numpy(zero_copy_only=False).tolist()
