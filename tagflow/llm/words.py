"""Vectorized tokenization and hashing of text batches with NumPy, avoiding a per-word Python loop.

Variable-length data is stored as one flat array per batch plus an offsets array (``bounds`` in
``Words``), which holds the start index of each text's segment followed by the total length.
"""

import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITESPACE = b" \t\n\v\f\r"
_PUNCTUATION = string.punctuation.encode()

# Byte-to-class lookup tables. A word is a run of bytes of the same class; class 0 marks delimiters.
SPLIT_ON_WHITESPACE = bytes(byte not in _WHITESPACE for byte in range(256))
DROP_PUNCTUATION = bytes(byte not in _WHITESPACE + _PUNCTUATION for byte in range(256))
SEPARATE_PUNCTUATION = bytes(
    2 if byte in _PUNCTUATION else byte not in _WHITESPACE for byte in range(256)
)

# Process texts in slices of about this many bytes to keep the working arrays in the CPU cache.
_SLICE_BYTES = 1 << 20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


@dataclass(frozen=True)
class Words:
    """A tokenized batch, stored as the byte range of each word in the concatenated ``content``."""

    content: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, class_table: bytes = SPLIT_ON_WHITESPACE) -> "Words":
        content, text_offsets = flatten_bytes(texts)
        byte_classes = np.frombuffer(content.translate(class_table), np.uint8)
        is_boundary = np.append(changes(byte_classes), True)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(byte_classes[boundaries[:-1]] != 0)
        starts = boundaries[word_runs]
        return cls(
            content,
            starts,
            boundaries[word_runs + 1],
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, eight bytes at a time; long words fall back to xxHash."""
        read_uint64 = make_uint64_reader(self.content)
        sizes = self.ends - self.starts
        hashes = mix64(
            sizes.astype(np.uint64) * _HASH_MULTIPLIER ^ read_uint64(self.starts, sizes)
        )
        for offset in range(8, _LONG_WORD_BYTES, 8):
            active = np.flatnonzero(sizes > offset)
            hashes[active] = mix64(
                hashes[active]
                ^ read_uint64(self.starts[active] + offset, sizes[active] - offset)
            )
        for index in np.flatnonzero(sizes > _LONG_WORD_BYTES):
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.content[self.starts[index] : self.ends[index]]
            )
        return hashes

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))


def make_uint64_reader(
    content: bytes,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that reads up to the first eight bytes of each (start, size) range as a uint64."""
    uint64_view = np.ndarray(
        len(content) + _LONG_WORD_BYTES,
        "<u8",
        content + bytes(_LONG_WORD_BYTES + 8),
        0,
        (1,),
    )
    return lambda starts, sizes: uint64_view[starts] & _LOW_BYTE_MASKS.take(
        sizes, mode="clip"
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix64(first * _HASH_MULTIPLIER + second.astype(np.uint64, copy=False))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window of ``width`` values."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows].copy()
    for offset in range(1, width):
        combined *= _HASH_MULTIPLIER
        combined += hashes[offset : offset + n_windows]
    return mix64(combined)


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from their predecessor; the first entry is always true."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment separately, so its result does not depend on the rest of the batch."""
    non_empty = np.flatnonzero(np.diff(offsets))
    sums = np.zeros(
        len(offsets) - 1, np.int64 if values.dtype == bool else values.dtype
    )
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by ``starts`` and ``sizes``."""
    offsets = sizes_to_bounds(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any range. Ranges may overlap."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def distinct(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each segment, returning the values and their new offsets."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = changes(values)
    is_first[offsets[offsets < len(values)]] = True
    return values[is_first], sizes_to_bounds(segment_sums(is_first, offsets))


def flatten_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Flatten a string or binary array into bytes and offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
    )
    return (
        bytes((texts.buffers()[2] or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list array into elements and offsets, treating nulls as empty."""
    return pc.list_flatten(lists).to_numpy(), sizes_to_bounds(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def as_binaries(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the raw bytes of each segment into one binary value."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def as_struct(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.record_batch(fields).to_struct_array()


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about 1 MB of ``column``; a single larger value stays intact."""
    for batch in batches:
        for start, end in _iter_slice_bounds(batch[column]):
            yield batch.slice(start, end - start)


def make_batched_udf(
    return_type: str, func: Callable[..., pa.Array]
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on slices holding about 1 MB of its first argument."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        results = [
            func(*[column[start:end] for column in columns])
            for start, end in _iter_slice_bounds(columns[0])
        ]
        return pa.concat_arrays(results)

    return F.arrow_udf(apply_in_slices, return_type)


def _iter_slice_bounds(texts: pa.Array) -> Iterator[tuple[int, int]]:
    starts = sizes_to_bounds(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    return pairwise(
        [*np.flatnonzero(changes(starts // _SLICE_BYTES)).tolist(), len(texts)]
    )
