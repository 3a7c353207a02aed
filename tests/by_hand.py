"""Simple, unoptimized row-by-row reference implementations of logic that is hard to express in SQL."""

import io
import json

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    StringType,
    StructType,
)

from tagflow.records import LAYOUTS, Layout
from tests.support import read_table


def encode_varint(number: int) -> bytes:
    remaining = 2 * number if number >= 0 else -2 * number - 1
    encoded = []
    while remaining >= 128:
        remaining, low_bits = divmod(remaining, 128)
        encoded.append(128 + low_bits)
    return bytes([*encoded, remaining])


def encode(value, data_type) -> bytes:
    if isinstance(data_type, StructType):
        return b"".join(
            encode(value[field.name], field.dataType) for field in data_type
        )
    if isinstance(data_type, ArrayType):
        items = b"".join(encode(item, data_type.elementType) for item in value)
        return (encode_varint(len(value)) + items if value else b"") + b"\x00"
    if data_type == StringType():
        return encode_varint(len(value.encode())) + value.encode()
    return bytes([value]) if data_type == BooleanType() else encode_varint(value)


def message_value(record: dict, layout: Layout) -> bytes:
    return b"\x00" + layout.schema_id.to_bytes(4, "big") + encode(record, layout.struct)


def message_key(record_id: int) -> bytes:
    return record_id.to_bytes(8, "big", signed=True)


def decode(body: bytes, layout: Layout) -> dict | None:
    stream = io.BytesIO(body)

    def read_bytes(size: int) -> bytes:
        if not 0 <= size <= len(body) - stream.tell():
            raise ValueError("out of bytes")
        return stream.read(size)

    def read_varint(bits: int) -> int:
        unsigned = 0
        for shift in range(0, bits, 7):
            (byte,) = read_bytes(1)
            unsigned += (byte % 128) << shift
            if byte < 128:
                if unsigned >= 2**bits:
                    break
                return -(unsigned + 1) // 2 if unsigned % 2 else unsigned // 2
        raise ValueError("out of range")

    def read_array(element_type) -> list:
        items = []
        while count := read_varint(64):
            size = read_varint(64) if count < 0 else None
            start = stream.tell()
            items += [read_value(element_type) for _ in range(abs(count))]
            if size not in (None, stream.tell() - start):
                raise ValueError("wrong block size")
        return items

    def read_value(data_type):
        if isinstance(data_type, ArrayType):
            return read_array(data_type.elementType)
        if isinstance(data_type, StructType):
            return {field.name: read_value(field.dataType) for field in data_type}
        if data_type == StringType():
            return read_bytes(read_varint(64)).decode()
        if data_type == BooleanType():
            return bool([b"\x00", b"\x01"].index(read_bytes(1)))
        return read_varint(32 if data_type == IntegerType() else 64)

    try:
        record = {field.column: read_value(field.type) for field in layout.fields}
    except ValueError:
        return None
    return None if stream.read() else record


def decode_topic(data, entity: str, layout: Layout | None = None) -> list[dict]:
    """Return a raw topic's deduplicated messages with their verdicts and decoded fields, oldest first."""
    layout, messages = layout or LAYOUTS[entity], {}
    for message in read_table(data, f"{entity}_wire"):
        key = message["msg_key"]
        value = message["msg_value"]
        record = None
        if value is None and key is not None and len(key) == 8:
            verdict = "delete"
            record = {layout.columns[0]: int.from_bytes(key, "big", signed=True)}
        elif value is None:
            verdict = "bad_key"
        elif len(value) < 5 or value[0] != 0:
            verdict = "bad_frame"
        elif int.from_bytes(value[1:5], "big") != layout.schema_id:
            verdict = "unknown_schema"
        else:
            record = decode(value[5:], layout)
            verdict = "ok" if record else "bad_body"
        position = message["sent_at"], message["partition_no"], message["log_offset"]
        messages[position] = {
            **message,
            "verdict": verdict,
            **dict.fromkeys(layout.columns),
            **(record or {}),
        }
    return [messages[position] for position in sorted(messages)]


def validate_line(text: str, layout: Layout) -> dict:
    def reject_constant(constant: str):
        raise ValueError(constant)

    def matches_type(value, data_type) -> bool:
        if data_type == StringType():
            return type(value) is str and not any(
                0xD800 <= ord(char) < 0xE000 for char in value
            )
        if data_type == BooleanType():
            return type(value) is bool
        limit = 2**31 if data_type == IntegerType() else 2**63
        return type(value) is int and -limit <= value < limit

    null_fields = dict.fromkeys(layout.columns)
    if not text.strip(" \t\r\n"):
        return {"verdict": "blank", **null_fields}
    try:
        parsed = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        parsed = None
    if not isinstance(parsed, dict):
        return {"verdict": "malformed", **null_fields}
    if not all(
        matches_type(parsed.get(field.wire_name), field.type) for field in layout.fields
    ):
        return {"verdict": "invalid", **null_fields}
    return {
        "verdict": "ok",
        **{field.column: parsed[field.wire_name] for field in layout.fields},
    }


def validate_feed(data, entity: str) -> list[dict]:
    """Return each line of a feed with its verdict and parsed fields, ordered by line number."""
    lines = sorted(
        read_table(data, f"{entity}_lines"), key=lambda line: line["line_no"]
    )
    return [
        {**line, **validate_line(line["line_text"], LAYOUTS[entity])} for line in lines
    ]


def current(assessed: list[dict]) -> list[dict]:
    """Apply validated messages or lines in order and return the latest record for each non-deleted id."""
    latest_by_id = {
        row["id"]: row for row in assessed if row["verdict"] in ("ok", "delete")
    }
    return [row for row in latest_by_id.values() if row["verdict"] == "ok"]


def build_status(tag: dict, code: int | None) -> dict:
    tag_fields = {
        name: tag[name]
        for name in ("id", "tipo_ident", "data_alteracao", "placa", "ativo")
    }
    return {
        **tag_fields,
        "cod_ec": code,
        "id_ident": tag["id"],
        "bloqueado": tag["bloqueio_saldo"],
    }


def build_statuses(merchants: list[dict], tags: list[dict]) -> list[dict]:
    group_codes = {
        (m["cod_grupo_ec"], m["cod_ec"])
        for m in merchants
        if m["liberado_operacao"] == 1
    }
    return [
        build_status(tag, code)
        for tag in tags
        for group, code in group_codes
        if group == tag["cod_grupo_ec"]
    ]


def select_columns(rows: list[dict], columns) -> list[dict]:
    return [{column: row[column] for column in columns} for row in rows]
