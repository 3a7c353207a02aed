"""Byte-level tokenization with a per-worker cache to avoid re-encoding frequent words."""

import os
import string
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

from tagflow.llm.words import (
    as_binaries,
    sizes_to_bounds,
    make_uint64_reader,
    flatten_bytes,
    pair_hash,
    concat_ranges,
)

# Pre-tokenization regex for byte-level vocabularies. Merges are applied within each pre-token.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Token ids are stored as little-endian uint32, the format that training data loaders expect.
ID_TYPE = np.dtype("<u4")

# Each cache slot fills one CPU cache line: a chunk of up to 23 bytes, its length, and up to nine token ids.
_KEY_BYTES, _MAX_IDS = 24, 9
_CACHE_SLOT_DTYPE = np.dtype(
    [("key", "<u8", _KEY_BYTES // 8), ("n_ids", "<i4"), ("ids", ID_TYPE, _MAX_IDS)]
)

# Maps text chunks to a flat array of token ids and per-chunk offsets.
Encoder = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]

# Byte pairs that the split pattern always separates, regardless of context.
_PRINTABLE = (string.ascii_letters + string.digits + string.punctuation).encode()
_SAFE_SPLIT_PAIRS = (
    (_PRINTABLE, string.whitespace.encode()),
    (string.ascii_letters.encode(), string.punctuation.encode()),
)
_ENDS_CHUNK, _STARTS_CHUNK = (
    bytes(
        sum(
            1 << rule
            for rule, pair in enumerate(_SAFE_SPLIT_PAIRS)
            if byte in pair[side]
        )
        for byte in range(256)
    )
    for side in (0, 1)
)

# Lookup table of two-byte UTF-8 letters, as used in the Latin, Greek, Cyrillic and Arabic scripts.
_IS_LETTER = np.zeros((256, 256), bool)
_IS_LETTER[0xC2:0xE0, 0x80:0xC0] = np.reshape(
    [chr(code).isalpha() for code in range(0x80, 0x800)], (-1, 64)
)


def resolve_vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"name the folder that holds {filename}, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, filename)


def create_worker_cache(spark: SparkSession, megabytes: int) -> Broadcast:
    """Create a per-worker cache dict. Python workers deserialise a broadcast once and reuse it across tasks."""
    return spark.sparkContext.broadcast(
        {"n_slots": (megabytes << 20) // _CACHE_SLOT_DTYPE.itemsize}
    )


def encode_texts(
    texts: pa.Array, encode_chunks: Encoder, cache: dict
) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts into a flat array of token ids and per-text offsets.

    Texts are split into roughly word-sized chunks at positions that cannot affect pre-tokenization, and
    only cache misses are passed to ``encode_chunks``. The cache is fixed-size and direct-mapped: each chunk
    hashes to one slot and evicts the previous entry.
    """
    content, text_bounds = flatten_bytes(texts)
    splits = _chunk_bounds(content, text_bounds)
    chunks = as_binaries(np.frombuffer(content, np.uint8), splits).dictionary_encode()
    if "slots" not in cache:
        cache["slots"] = np.zeros(cache["n_slots"], _CACHE_SLOT_DTYPE)
    ids, chunk_bounds = flatten_bytes(
        _encode_unique_chunks(chunks.dictionary, encode_chunks, cache["slots"]).take(
            chunks.indices
        )
    )
    return (
        np.frombuffer(ids, ID_TYPE),
        chunk_bounds[np.searchsorted(splits, text_bounds)] // ID_TYPE.itemsize,
    )


def _encode_unique_chunks(
    chunks: pa.Array, encode_chunks: Encoder, slots: np.ndarray
) -> pa.Array:
    """Return each distinct chunk's token ids as one binary value, reading and updating the cache."""
    content, bounds = flatten_bytes(chunks)
    read_uint64 = make_uint64_reader(content)
    sizes = np.diff(bounds)
    keys = np.column_stack(
        [
            read_uint64(bounds[:-1] + offset, sizes - offset)
            for offset in range(0, _KEY_BYTES, 8)
        ]
    )
    keys.view(np.uint8)[:, -1] = np.minimum(sizes, _KEY_BYTES)
    slot_idx = (reduce(pair_hash, keys.T) % np.uint64(len(slots))).view(np.int64)
    entries = slots.take(slot_idx)
    misses = np.flatnonzero((entries["key"] != keys).any(axis=1))
    ids, id_bounds = encode_chunks(
        [
            chunk.decode(errors="replace")
            for chunk in chunks.take(misses).to_numpy(False)
        ]
    )

    counts = np.diff(id_bounds)
    cacheable = np.flatnonzero((sizes[misses] < _KEY_BYTES) & (counts <= _MAX_IDS))
    new_entries = np.zeros(len(cacheable), _CACHE_SLOT_DTYPE)
    new_entries["key"], new_entries["n_ids"] = (
        keys[misses[cacheable]],
        counts[cacheable],
    )
    new_entries["ids"][_used_id_mask(new_entries)] = ids[
        concat_ranges(id_bounds[cacheable], counts[cacheable])
    ]
    slots.put(slot_idx[misses[cacheable]], new_entries)

    source_idx = np.arange(len(chunks))
    source_idx[misses] = len(chunks) + np.arange(len(misses))
    cached_ids = as_binaries(
        entries["ids"][_used_id_mask(entries)], sizes_to_bounds(entries["n_ids"])
    )
    return pa.concat_arrays([cached_ids, as_binaries(ids, id_bounds)]).take(source_idx)


def _used_id_mask(slots: np.ndarray) -> np.ndarray:
    return np.arange(_MAX_IDS) < slots["n_ids"][:, None]


def _chunk_bounds(content: bytes, text_bounds: np.ndarray) -> np.ndarray:
    """Return chunk offsets, splitting at text boundaries, within safe byte pairs, before a space followed by
    a printable character, and before punctuation or whitespace that follows a two-byte letter.
    """
    codes = np.frombuffer(content, np.uint8)
    end_flags = np.frombuffer(content.translate(_ENDS_CHUNK), np.uint8)
    start_flags = np.frombuffer(content.translate(_STARTS_CHUNK), np.uint8)
    is_boundary = np.zeros(len(codes) + 1, bool)
    is_boundary[1:-1] = (end_flags[:-1] & start_flags[1:]) != 0
    is_boundary[:-2] |= (codes[:-1] == ord(" ")) & (end_flags[1:] != 0)
    separator_idx = np.flatnonzero((codes[1:-1] >= 0x80) & (start_flags[2:] != 0)) + 2
    is_boundary[separator_idx] |= _IS_LETTER[
        codes[separator_idx - 2], codes[separator_idx - 1]
    ]
    is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)
