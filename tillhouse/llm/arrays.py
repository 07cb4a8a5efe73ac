"""NumPy helpers for ragged arrays and 64-bit hashing, vectorized over Arrow batches."""

import numpy as np
import pyarrow as pa

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def group_indices(counts: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def span_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a boolean mask of size ``length`` marking the positions covered by any of the half-open spans."""
    coverage_deltas = np.zeros(length + 1, np.int32)
    np.add.at(coverage_deltas, starts, np.int32(1))
    np.add.at(coverage_deltas, ends, np.int32(-1))
    return np.cumsum(coverage_deltas[:-1], dtype=np.int32) > 0


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array whose element ``n`` is ``values[offsets[n]:offsets[n + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array of the slices ``data[offsets[n]:offsets[n + 1]]`` without copying ``data``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets. Nulls are treated as empty strings."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def pair_hashes(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Hash each ordered pair. ``left`` must contain hashes; ``right`` may contain any integers."""
    return splitmix64(
        left * np.uint64(0x9E3779B97F4A7C15)
        + np.asarray(right).astype(np.uint64, copy=False)
    )


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` hashes. The result is indexed by window start."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes = pair_hashes(hashes[:-step], hashes[step:])
        current_size += step
    return hashes


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the bytes of each span, reading them in 8-byte blocks."""
    blocks = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )

    def hash_blocks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        return pair_hashes(
            splitmix64(
                blocks[positions] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            ),
            remaining_bytes,
        )

    lengths = ends - starts
    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        n_extra_blocks = (lengths[long_spans] - 1) // 8
        span_indices = np.repeat(long_spans, n_extra_blocks)
        block_offsets = 8 * concat_ranges(np.ones_like(n_extra_blocks), n_extra_blocks)
        block_hashes = hash_blocks(
            starts[span_indices] + block_offsets, lengths[span_indices] - block_offsets
        )
        hashes[long_spans] = pair_hashes(
            hashes[long_spans],
            np.add.reduceat(block_hashes, counts_to_offsets(n_extra_blocks)[:-1]),
        )
    return hashes
