"""Vectorized Avro binary encoding and decoding of Arrow batches, exposed as two column functions.

Spark's Avro connector is a separate package, and its reader accepts trailing bytes, invalid UTF-8
and out-of-range values, all of which must be quarantined here. Both functions process one field
across all rows at a time, so there is no per-row Python overhead.
"""

import copy
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LONG_BYTES = 10
_INT_BYTES = 5

# Well-formed UTF-8 byte sequences (RFC 3629).
_UTF8_PATTERN = (
    r"\A(?:[\x00-\x7F]"
    r"|[\xC2-\xDF][\x80-\xBF]"
    r"|(?:\xE0[\xA0-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]|\xED[\x80-\x9F])[\x80-\xBF]"
    r"|(?:\xF0[\x90-\xBF]|[\xF1-\xF3][\x80-\xBF]|\xF4[\x80-\x8F])[\x80-\xBF]{2})*\z"
)


def to_avro(value: Column) -> Column:
    """Encode a long, int, string, boolean, struct or array as Avro; return null if it contains any null."""

    @F.arrow_udf(BinaryType())
    def avro_encode(values: pa.Array) -> pa.Array:
        return _encode(values)

    return avro_encode(value)


def from_avro(payload: Column, schema: StructType) -> Column:
    """Decode an Avro ``payload``; return null unless it is exactly one valid record."""

    @F.arrow_udf(schema)
    def avro_decode(payloads: pa.Array) -> pa.Array:
        decoder = _BatchDecoder(payloads)
        fields = decoder.read(schema).flatten()
        return pa.StructArray.from_arrays(
            fields, schema.names, mask=pa.array(~decoder.finished())
        )

    return avro_decode(payload)


def _encode(values: pa.Array) -> pa.Array:
    dtype = values.type
    if pa.types.is_boolean(dtype):
        return pc.if_else(values, b"\x01", b"\x00")
    if pa.types.is_integer(dtype):
        return _encode_varints(values)
    if pa.types.is_string(dtype) or pa.types.is_large_string(dtype):
        return _concat(
            _encode_varints(pc.binary_length(values)), values.cast(pa.binary())
        )
    if pa.types.is_struct(dtype):
        return _concat(*[_encode(field) for field in values.flatten()])
    if pa.types.is_list(dtype):
        counts = pc.list_value_length(values)
        items = pc.binary_join(
            pa.ListArray.from_arrays(values.offsets, _encode(values.values)), b""
        )
        return _concat(
            _encode_varints(counts),
            items,
            pc.if_else(pc.equal(counts, 0), b"", b"\x00"),
        )
    raise TypeError(f"cannot encode {dtype}")


def _concat(*parts: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(*parts, b"")


def _encode_varints(numbers: pa.Array) -> pa.Array:
    """Encode zigzag varints: seven bits per byte, lowest first, with a continuation bit on all but the last."""
    signed = numbers.fill_null(0).to_numpy().astype(np.int64)
    unsigned = ((signed << 1) ^ (signed >> 63)).view(np.uint64)
    max_bits = max(int(unsigned.max(initial=0)).bit_length(), 1)
    shifted = unsigned[:, None] >> np.arange(0, max_bits, 7, dtype=np.uint64)
    byte_mask = shifted > 0
    byte_mask[:, 0] = True
    content = np.where(shifted > 0x7F, shifted | 0x80, shifted).astype(np.uint8)[
        byte_mask
    ]
    varints = _split_buffer(
        content, np.concatenate([[0], np.cumsum(byte_mask.sum(axis=1))])
    )
    return pc.if_else(numbers.is_valid(), varints.cast(pa.binary()), None)


def _split_buffer(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return zero-copy slices of ``content`` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class _BatchDecoder:
    """Avro decoder with one cursor per payload. Malformed payloads are marked invalid and not read further."""

    def __init__(self, payloads: pa.Array):
        self.valid = payloads.is_valid().to_numpy(zero_copy_only=False)
        payloads = payloads.cast(pa.large_binary())
        _, offset_buffer, content = payloads.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(payloads) + 1, 8 * payloads.offset
        )
        self.content = np.frombuffer(content or b"", np.uint8)
        self.at = offsets[:-1].copy()
        self.end = offsets[1:]

    def finished(self) -> np.ndarray:
        return self.valid & (self.at == self.end)

    def read(self, dtype: DataType) -> pa.Array:
        match dtype:
            case LongType():
                return pa.array(self._number(_LONG_BYTES))
            case IntegerType():
                numbers = self._number(_INT_BYTES)
                self.valid &= numbers == numbers.astype(np.int32)
                return pa.array(numbers.astype(np.int32))
            case BooleanType():
                flags = self._byte(self.valid)
                self.valid &= flags <= 1
                return pa.array(flags == 1)
            case StringType():
                return self._text(self._number(_LONG_BYTES))
            case StructType():
                return pa.StructArray.from_arrays(
                    [self.read(field.dataType) for field in dtype], dtype.names
                )
            case ArrayType():
                return self._items(dtype.elementType)
        raise TypeError(f"cannot decode {dtype.simpleString()}")

    def _read_from(self, rows: np.ndarray, dtype: DataType) -> pa.Array:
        """Read one value from each payload selected by ``rows``."""
        subset = copy.copy(self)
        subset.valid, subset.at, subset.end = (
            self.valid[rows],
            self.at[rows],
            self.end[rows],
        )
        values = subset.read(dtype)
        self.valid[rows], self.at[rows] = subset.valid, subset.at
        return values

    def _items(self, element_type: DataType) -> pa.Array:
        """Read array blocks until an empty one. A negative count is followed by the block's exact byte size."""
        rows = np.flatnonzero(self.valid)
        remaining = np.zeros(len(self.at), np.int64)
        parent_chunks = []
        items = []
        block_end = np.full(len(self.at), -1)
        while len(rows) or not items:
            header_rows = rows[remaining[rows] == 0]
            self.valid[header_rows] &= (block_end[header_rows] < 0) | (
                block_end[header_rows] == self.at[header_rows]
            )
            counts = self._read_from(header_rows, LongType()).to_numpy()
            sized_rows = header_rows[counts < 0]
            sizes = self._read_from(sized_rows, LongType()).to_numpy()
            self.valid[sized_rows] &= (sizes >= 0) & (
                sizes <= self.end[sized_rows] - self.at[sized_rows]
            )
            block_end[header_rows], block_end[sized_rows] = (
                -1,
                self.at[sized_rows] + sizes,
            )
            remaining[header_rows] = np.abs(counts)
            rows = rows[self.valid[rows] & (remaining[rows] != 0)]
            remaining[rows] -= 1
            parent_chunks.append(rows)
            items.append(self._read_from(rows, element_type))
        parents = np.concatenate(parent_chunks)
        offsets = np.concatenate(
            [[0], np.cumsum(np.bincount(parents, minlength=len(remaining)))]
        )
        return pa.ListArray.from_arrays(
            offsets, pa.concat_arrays(items).take(parents.argsort(kind="stable"))
        )

    def _byte(self, mask: np.ndarray) -> np.ndarray:
        """Read the next byte of each payload selected by ``mask``; return zero for the others."""
        self.valid &= ~mask | (self.at < self.end)
        rows = np.flatnonzero(mask & self.valid)
        values = np.zeros(len(self.at), np.uint64)
        values[rows] = self.content[self.at[rows]]
        self.at[rows] += 1
        return values

    def _number(self, max_bytes: int) -> np.ndarray:
        unsigned = np.zeros(len(self.at), np.uint64)
        has_more = self.valid
        for position in range(max_bytes):
            byte = self._byte(has_more)
            unsigned |= (byte & 0x7F) << np.uint64(7 * position)
            # The tenth byte of a long can hold only one bit.
            has_more = byte > (1 if position == _LONG_BYTES - 1 else 0x7F)
            if not has_more.any():
                break
        self.valid &= ~has_more
        return (unsigned >> np.uint64(1)).view(np.int64) ^ -(unsigned & 1).view(
            np.int64
        )

    def _text(self, sizes: np.ndarray) -> pa.Array:
        self.valid &= (sizes >= 0) & (sizes <= self.end - self.at)
        ends = self.at + np.where(self.valid, sizes, 0)
        # Split the whole buffer at every start and end offset; the odd-indexed slices are the strings.
        slices = _split_buffer(
            self.content,
            np.concatenate([[0], np.column_stack([self.at, ends]).ravel()]),
        )
        raw = slices.take(np.arange(1, len(slices), 2))
        self.at = ends
        is_utf8 = pc.match_substring_regex(raw, _UTF8_PATTERN)
        self.valid &= is_utf8.to_numpy(zero_copy_only=False)
        return pc.if_else(is_utf8, raw, b"").cast(pa.string())
