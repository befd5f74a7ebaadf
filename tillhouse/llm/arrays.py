"""NumPy helpers used inside Spark tasks: batch splitting, tokenization, hashing and compact record encoding."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

Batches = Iterable[pa.RecordBatch]

# The odd number nearest to 2**64 divided by the golden ratio, as in Fibonacci hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def split_batches(
    batches: Batches,
    get_row_sizes: Callable[[pa.RecordBatch], np.ndarray],
    max_size: int,
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks whose total size exceeds `max_size` by at most one row."""
    for batch in batches:
        chunk_ids = np.cumsum(get_row_sizes(batch), dtype=np.int64) // max_size
        for start, end in pairwise([*find_run_starts(chunk_ids), batch.num_rows]):
            yield batch.slice(start, end - start)


def split_batches_by_bytes(
    batches: Batches, column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with roughly `max_bytes` bytes in a string or binary column."""
    return split_batches(
        batches, lambda batch: pc.binary_length(batch[column]).to_numpy(), max_bytes
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices where any column differs from its previous value, including index 0."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def find_true_runs(
    mask: np.ndarray, *group_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of runs of True values. A run also ends where any of `group_keys` changes."""
    starts = find_run_starts(mask, *group_keys)
    return starts[mask[starts]], np.diff(starts, append=len(mask))[mask[starts]]


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and its `len(values) + 1` offsets."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting `data` into consecutive values of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of the little-endian uint64 starting at each byte offset, zero-padded at the end."""
    return np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))


class TokenizedTexts:
    """A batch of texts tokenized on ASCII whitespace into one flat sequence of words.

    `counts` and `bounds` hold each text's word count and word offsets. `text` maps each word to its text's index.
    """

    def __init__(self, texts: pa.Array) -> None:
        self._data, self._edges = data, text_offsets = to_bytes_and_offsets(texts)
        self._inside = is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
        is_boundary[text_offsets] = True
        self._starts = np.flatnonzero(is_boundary[:-1] & is_word_byte)
        self._lengths = (
            np.flatnonzero(is_boundary[1:] & is_word_byte) + 1 - self._starts
        )

        self.bounds = np.searchsorted(self._starts, text_offsets)
        self.counts = np.diff(self.bounds)
        self.text = np.repeat(np.arange(len(texts)), self.counts)

    def position(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the position of each given word within its text."""
        return word_indices - self.bounds[self.text[word_indices]]

    def first_byte(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the start byte offset of each given word within its text."""
        return self._starts[word_indices] - self._edges[self.text[word_indices]]

    def end_byte(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the exclusive end byte offset of each given word within its text."""
        return self.first_byte(word_indices) + self._lengths[word_indices]

    def ids(self) -> np.ndarray:
        """Dictionary-encode the words. The IDs are collision-free but only valid within this batch."""
        return (
            to_binary_array(self._data[self._inside], self._lengths)
            .dictionary_encode()
            .indices.to_numpy()
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word, deterministic across tasks, by summing the hashes of its 8-byte chunks."""
        uint64_view = sliding_uint64_view(self._data)

        def hash_chunks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            chunks = (
                uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes = hash_pairs(chunks ^ chunks >> 29, remaining_bytes.view(np.uint64))
            return hashes ^ hashes >> 32

        hashes = hash_chunks(self._starts, self._lengths)
        long_words = np.flatnonzero(self._lengths > 8)
        num_extra_chunks = (self._lengths[long_words] - 1) >> 3
        word_indices = np.repeat(long_words, num_extra_chunks)
        offsets = 8 * expand_ranges(np.ones_like(num_extra_chunks), num_extra_chunks)
        np.add.at(
            hashes,
            word_indices,
            hash_chunks(
                self._starts[word_indices] + offsets,
                self._lengths[word_indices] - offsets,
            ),
        )
        return hashes

    def windows(self, window_size: int) -> np.ndarray:
        """Return the start index of every window of `window_size` consecutive words within a single text."""
        return expand_ranges(
            self.bounds[:-1], np.maximum(self.counts - window_size + 1, 0)
        )


def sliding_reduce(
    values: np.ndarray,
    window_size: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window by combining pairs of sub-windows, which may overlap, at doubling sizes."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine(values[:-step], values[step:])
        current_size = current_size + step
    return values


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of uint64 values."""
    hashes = first * HASH_MULTIPLIER
    hashes ^= hashes >> 32
    hashes += second
    hashes *= HASH_MULTIPLIER
    return hashes


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a combined hash for each sliding window of `window_size` hashes."""
    return sliding_reduce(hashes, window_size, hash_pairs)


def pack_hash_indices(hashes: np.ndarray) -> tuple[np.ndarray, np.uint64]:
    """Return the hashes with their low bits replaced by their indices, and the bitmask that extracts the index."""
    mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    return hashes & ~mask | np.arange(len(hashes), dtype=np.uint64), mask


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return indices sorted by the hashes' high bits, preserving tie order; several times faster than a stable sort."""
    keys, mask = pack_hash_indices(hashes)
    return (np.sort(keys) & mask).view(np.int64)


def look_up(
    sorted_keys: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the `query_keys` found in `sorted_keys`, and the index in `sorted_keys` of each match."""
    indices = np.searchsorted(sorted_keys, query_keys)
    found = indices < len(sorted_keys)
    found[found] = sorted_keys[indices[found]] == query_keys[found]
    return found, indices[found]


def assign_shards(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Return each hash's shard ID by partitioning the unsigned hash space into `shards` equal ranges."""
    return (hashes >> 32) * np.uint64(shards) >> 32


class PackedRecordCodec:
    """Codec for shuffling many small records as one compressed value per shard.

    For records this small, Spark's per-row overhead exceeds the payload.
    """

    def __init__(self, **dtypes: str) -> None:
        self._types = {name: np.dtype(dtype) for name, dtype in dtypes.items()}

    def pack(self, shards: np.ndarray, **columns: np.ndarray) -> dict[str, pa.Array]:
        """Encode records into `shard` and `packed` columns, preserving input order within each shard."""
        order = argsort_hashes(shards << 32)
        starts = find_run_starts(shards[order])
        fields = [
            columns[name].astype(dtype, copy=False)[order]
            for name, dtype in self._types.items()
        ]
        # Group bytes of equal significance (byte shuffle): they tend to be similar, so they compress better.
        byte_planes = np.array(
            [
                plane
                for field in fields
                for plane in field.view(np.uint8).reshape(-1, field.itemsize).T
            ]
        )
        packed = [
            zstandard.compress(byte_planes[:, start:end].copy(), 1)
            for start, end in pairwise([*starts, len(order)])
        ]
        return {
            "shard": pa.array(shards[order[starts]], pa.int32()),
            "packed": pa.array(packed, pa.binary()),
        }

    def unpack(self, values: Iterable[bytes]) -> dict[str, np.ndarray]:
        """Decode the packed values into one array per column."""
        item_sizes = [dtype.itemsize for dtype in self._types.values()]
        chunks = [
            np.frombuffer(zstandard.decompress(value), np.uint8).reshape(
                sum(item_sizes), -1
            )
            for value in values
        ]
        byte_planes = np.split(
            np.hstack([np.empty((sum(item_sizes), 0), np.uint8), *chunks]),
            np.cumsum(item_sizes)[:-1],
        )
        return {
            name: np.stack(field_planes, axis=1).reshape(-1).view(dtype)
            for (name, dtype), field_planes in zip(
                self._types.items(), byte_planes, strict=True
            )
        }


def iter_rows(batches: Batches, *columns: str) -> Iterator[tuple]:
    """Yield the selected columns of each row as a tuple of Python values."""
    for batch in batches:
        for row in zip(*(batch[column] for column in columns), strict=True):
            yield tuple(value.as_py() for value in row)
