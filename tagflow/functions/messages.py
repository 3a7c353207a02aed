"""Serialization of topic message keys and values.

A key is an 8-byte big-endian long. A value uses the Schema Registry wire format: a zero magic byte,
a 4-byte big-endian schema id, then the Avro record.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagflow.functions.avro import from_avro, to_avro
from tagflow.records import Layout

HEADER_BYTES = 5


def encode_key(number: Column | str) -> Column:
    """Encode a number as a message key."""
    return F.unhex(F.lpad(F.hex(number), 16, "0"))


def decode_key(key: Column | str) -> Column:
    """Decode a message key as a signed long; return null unless the key is exactly eight bytes."""
    return F.when(F.length(key) == 8, F.conv(F.hex(key), 16, -10).cast("bigint"))


def message_header(layout: Layout) -> Column:
    """Return the wire-format header that prefixes every value of this layout."""
    return F.lit(layout.schema_id.to_bytes(HEADER_BYTES, "big"))


def encode_value(layout: Layout) -> Column:
    """Encode the layout's columns as a message value; return null if any of them contains a null."""
    return F.concat(message_header(layout), to_avro(F.struct(*layout.columns)))


def decode_value(value: Column | str, layout: Layout) -> Column:
    """Decode the Avro record after a message value's header; return null if the record is invalid."""
    return from_avro(F.substr(value, F.lit(HEADER_BYTES + 1)), layout.struct)
