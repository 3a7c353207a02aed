"""Test the wire format against a byte-level reference encoder and decoder."""

import random

import pytest
from pyspark.sql import functions as F

from tagflow.functions.avro import from_avro, to_avro
from tagflow.functions.messages import encode_key, decode_key, encode_value
from tagflow.plans import wire
from tagflow.plans.audits import tag_wire_key_audit
from tagflow.records import LAYOUTS, MERCHANT, ROSTER, STATUS, TAG, TAG_WITH_ROSTER
from tagflow.sinks.tables import TableStore
from tests import by_hand
from tests.by_hand import message_key, message_value, select_columns, encode_varint
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    make_merchant,
    collect_rows,
    make_tag,
    collect_sorted_tuples,
)

EDGE_NUMBERS = sorted(
    {
        sign * 2**bits + offset
        for bits in range(63)
        for sign in (1, -1)
        for offset in (-1, 0)
    }
)
EDGE_NUMBERS += [-(2**63), 2**63 - 1]


def to_hex(content: bytes) -> str:
    return content.hex().upper()


def is_complete(record: dict) -> bool:
    return None not in record.values()


def test_encoding_matches_avro_spec_examples(spark):
    numbers_df = spark.range(1).select(
        F.explode(F.lit([0, -1, 1, -2, 2, -64, 64])).alias("n")
    )
    encoded_rows = numbers_df.select(F.hex(to_avro(F.col("n")))).collect()
    assert [hex_value for (hex_value,) in encoded_rows] == [
        "00",
        "01",
        "02",
        "03",
        "04",
        "7F",
        "8001",
    ]
    record = F.struct(F.lit(27), F.lit("foo"))
    array = F.lit([3, 27])
    assert tuple(
        spark.range(1).select(F.hex(to_avro(record)), F.hex(to_avro(array))).first()
    ) == (
        "3606666F6F",
        "04063600",
    )


def test_varints_of_every_length_round_trip(spark):
    numbers_df = spark.createDataFrame(
        [(number,) for number in EDGE_NUMBERS], "n bigint"
    )
    encoded_df = numbers_df.withColumns(
        {"body": to_avro(F.col("n")), "key": encode_key("n")}
    )
    decoded_df = encoded_df.select(
        "*", from_avro(F.col("body"), numbers_df.schema)["n"], decode_key("key")
    )
    assert [tuple(row) for row in decoded_df.collect()] == [
        (n, encode_varint(n), message_key(n), n, n) for n in EDGE_NUMBERS
    ]


@pytest.mark.parametrize(
    "layout, record",
    [(MERCHANT, make_merchant(0, -7)), (TAG, make_tag(0, 2**62, placa="çé🚗"))],
)
def test_decoder_matches_reference_on_corrupt_payloads(spark, layout, record):
    # Synthetic corruption: truncation at every byte, random overwrites, and values just out of range for their type.
    rng = random.Random(1)
    payload = by_hand.encode(record, layout.struct)
    payloads = [payload[:length] for length in range(len(payload) + 1)] + [
        payload + b"\x00"
    ]
    for _ in range(3_000):
        offset, size = rng.randrange(len(payload)), rng.randrange(1, 4)
        payloads.append(
            payload[:offset]
            + rng.randbytes(size)
            + payload[offset + rng.randrange(size + 1) :]
        )
    bytes_after_id = payload[len(encode_varint(record["id"])) :]
    payloads += [
        b"\xff" * 9 + suffix + bytes_after_id
        for suffix in (b"\x01", b"\x02", b"\x81\x00")
    ]
    for text in (
        b"\xc0\xaf",
        b"\xed\xa0\x80",
        b"\xf4\x90\x80\x80",
        b"\xf4\x8f\xbf\xbf",
        b"x" * 70_000,
    ):
        payloads.append(b"\x02\x02" + encode_varint(len(text)) + text + b"\x02\x02")
    for flag in (2**31 - 1, 2**31, -(2**31), -(2**31) - 1):
        payloads.append(b"\x02\x02\x00" + encode_varint(flag) + b"\x02")
    payloads += [
        b"\x02\x02" + encode_varint(size) + b"\x02\x02"
        for size in (-1, 2**31, 2**63 - 1)
    ]

    payloads_df = spark.createDataFrame(
        [(payload,) for payload in payloads], "body binary"
    )
    decoded_df = payloads_df.withColumn(
        "record", from_avro(F.col("body"), layout.struct)
    )
    assert_same_rows(
        decoded_df,
        [
            {"body": payload, "record": by_hand.decode(payload, layout)}
            for payload in payloads
        ],
    )


@pytest.mark.parametrize("layout", [TAG, TAG_WITH_ROSTER])
def test_tombstone_only_batch_decodes_to_nulls(spark, layout):
    tombstones_df = spark.createDataFrame([(None,), (None,)], "body binary").coalesce(1)
    assert (
        collect_sorted_tuples(
            tombstones_df.select(from_avro(F.col("body"), layout.struct).alias("r")),
            "r",
        )
        == [(None,)] * 2
    )


def test_rosters_encode_only_without_nulls(spark):
    member = select_columns([make_merchant(0, 1)], MERCHANT.columns)[0]
    member_lists = [
        [],
        [member] * 70,
        None,
        [member, None],
        [{**member, "tipo_ec": None}],
    ]
    records = [
        {"cod_grupo_ec": group_id, "ecs": members}
        for group_id, members in enumerate(member_lists)
    ]
    encoded_df = (
        spark.createDataFrame(records, ROSTER.struct)
        .coalesce(1)
        .select(encode_value(ROSTER))
    )
    expected = [message_value(record, ROSTER) for record in records[:2]] + [None] * 3
    assert [value for (value,) in encoded_df.collect()] == expected


def test_roster_decoding_accepts_valid_array_blocks_and_rejects_malformed_blocks(spark):
    members = select_columns(
        [make_merchant(0, merchant_id) for merchant_id in range(90)], MERCHANT.columns
    )
    first, second, third = [
        by_hand.encode(member, MERCHANT.struct) for member in members[:3]
    ]
    members_by_payload = {
        **{
            by_hand.encode(members[:n], ROSTER.struct["ecs"].dataType): members[:n]
            for n in (2, 0, 90, 1)
        },
        encode_varint(1)
        + first
        + encode_varint(-2)
        + encode_varint(len(second + third))
        + second
        + third
        + b"\x00": members[:3],
        # Synthetic corruption: wrong block sizes, a missing terminator, oversized item counts, and a trailing byte.
        **{
            encode_varint(-1) + encode_varint(size) + first + b"\x00": None
            for size in (-1, len(first) + 1, 2**63 - 1)
        },
        encode_varint(1) + first: None,
        encode_varint(2**62) + first + b"\x00": None,
        encode_varint(-(2**63)) + b"\x00": None,
        b"\x00\x00": None,
    }
    rosters_by_payload = {
        encode_varint(5)
        + payload: None if ecs is None else {"cod_grupo_ec": 5, "ecs": ecs}
        for payload, ecs in members_by_payload.items()
    }
    payloads_df = spark.createDataFrame(
        [(payload,) for payload in rosters_by_payload], "body binary"
    ).coalesce(1)
    decoded_df = payloads_df.withColumn(
        "record", from_avro(F.col("body"), ROSTER.struct)
    )
    assert_same_rows(
        decoded_df,
        [
            {"body": payload, "record": record}
            for payload, record in rosters_by_payload.items()
        ],
    )


@pytest.mark.parametrize("kind", ["merchant", "tag"])
def test_decoding_splits_a_topic_into_table_and_quarantine(spark, data, tmp_path, kind):
    messages = by_hand.decode_topic(data, kind)
    columns = [
        "partition_no",
        "log_offset",
        "sent_at",
        "verdict",
        *LAYOUTS[kind].columns,
    ]
    result_df = getattr(wire, f"{kind}_wire_decode")(spark, data, str(tmp_path))
    assert_same_rows(result_df.drop("changed_at"), select_columns(messages, columns))

    store = TableStore(spark, str(tmp_path))
    invalid_messages = [
        message for message in messages if message["verdict"] not in ("ok", "delete")
    ]
    quarantine_df = store.read(f"{kind}_wire_quarantine")
    assert {"msg_key", "msg_value"} < set(quarantine_df.columns)
    assert_same_rows(
        quarantine_df, select_columns(invalid_messages, quarantine_df.columns)
    )
    assert store.read(f"{kind}_decoded").count() == len(messages) - len(
        invalid_messages
    )


@pytest.mark.parametrize(
    "kind, layout",
    [("status", STATUS.under(100_015)), ("group", ROSTER.under(100_013))],
)
def test_decodes_output_topics(spark, sample, kind, layout):
    messages = [
        {**m, "n_ecs": len(m["ecs"]) if m.get("ecs") is not None else None}
        for m in by_hand.decode_topic(sample, kind, layout)
    ]
    decode = getattr(wire, f"{kind}_wire_decode")
    result_df = decode(spark, sample)
    assert set(layout.columns) < set(result_df.columns)
    assert_same_rows(result_df, select_columns(messages, result_df.columns))
    assert decode(spark, sample, schema_id=1).where("verdict = 'ok'").isEmpty()


def test_builds_statuses_from_raw_topics(spark, data, tmp_path):
    messages_by_kind = {
        kind: by_hand.decode_topic(data, kind) for kind in ("merchant", "tag")
    }
    result_df = wire.status_from_wire(spark, data, str(tmp_path))
    assert_same_rows(
        result_df,
        by_hand.build_statuses(*map(by_hand.current, messages_by_kind.values())),
    )
    for kind, messages in messages_by_kind.items():
        quarantine_df = TableStore(spark, str(tmp_path)).read(f"{kind}_wire_quarantine")
        assert_same_rows(
            quarantine_df,
            select_columns(
                [m for m in messages if m["id"] is None], quarantine_df.columns
            ),
        )


def test_tag_decoding_parses_change_timestamp_as_utc(spark, awkward):
    decoded_rows = collect_rows(wire.tag_wire_decode(spark, awkward))
    timestamps = {row["data_alteracao"]: row["changed_at"] for row in decoded_rows}
    assert timestamps["2024-03-10 02:30:00"].timestamp() == 1_710_037_800
    assert (
        timestamps["2023-02-29 00:00:00"]
        is timestamps["2024-01-05 10:00:00\n"]
        is timestamps[None]
        is None
    )


def test_key_audit_reports_tags_in_multiple_partitions(spark, data):
    messages_by_id = {}
    for message in by_hand.decode_topic(data, "tag"):
        if message["verdict"] == "ok":
            messages_by_id.setdefault(message["id"], []).append(message)
    audit_rows = [
        {
            "id": tag_id,
            "n_partitions": len({message["partition_no"] for message in messages}),
            "n_records": len(messages),
            "n_unkeyed": sum(message["msg_key"] is None for message in messages),
            "n_miskeyed": sum(
                message["msg_key"] not in (None, message_key(tag_id))
                for message in messages
            ),
        }
        for tag_id, messages in messages_by_id.items()
    ]
    assert_same_rows(
        tag_wire_key_audit(spark, data),
        [row for row in audit_rows if row["n_partitions"] > 1],
    )


def complete_rosters(data) -> dict[int, list[dict]]:
    rosters = {
        row["cod_grupo_ec"]: list(filter(is_complete, row["ecs"]))
        for row in run_reference_sql(data, "group_list_table")
    }
    return {group_id: members for group_id, members in rosters.items() if members}


def test_group_topic_encodes_rosters_and_quarantines_incomplete_merchants(
    spark, data, tmp_path
):
    expected = [
        {
            "cod_grupo_ec": group_id,
            "n_ecs": len(members),
            "key_hex": to_hex(message_key(group_id)),
            "value_hex": to_hex(
                message_value({"cod_grupo_ec": group_id, "ecs": members}, ROSTER)
            ),
        }
        for group_id, members in complete_rosters(data).items()
    ]
    assert_same_rows(wire.group_topic_write(spark, data, str(tmp_path)), expected)
    incomplete_merchants = [
        row
        for row in run_reference_sql(data, "enabled_merchants")
        if not is_complete(row)
    ]
    quarantine_df = TableStore(spark, str(tmp_path)).read("group_quarantine")
    assert_same_rows(
        quarantine_df.drop("log_offset"),
        select_columns(incomplete_merchants, MERCHANT.columns),
    )

    wire.send_table(spark, str(tmp_path), "group_topic", str(tmp_path / "sent"))
    sent_df = spark.read.parquet(str(tmp_path / "sent"))
    sent_df = sent_df.selectExpr(
        "hex(msg_key) AS key_hex", "hex(msg_value) AS value_hex"
    )
    assert_same_rows(sent_df, select_columns(expected, sent_df.columns))


def test_tag_roster_topic_encodes_nested_records(spark, data):
    rosters, expected = complete_rosters(data), []
    for record in filter(
        is_complete, select_columns(run_reference_sql(data, "tag_table"), TAG.columns)
    ):
        if members := rosters.get(record["cod_grupo_ec"]):
            nested_record = {
                "id": record["id"],
                "identificador": record,
                "ecs": members,
            }
            key = to_hex(message_key(record["id"]))
            value = to_hex(message_value(nested_record, TAG_WITH_ROSTER))
            expected.append(
                {
                    "id": record["id"],
                    "n_ecs": len(members),
                    "key_hex": key,
                    "value_hex": value,
                }
            )
    assert_same_rows(wire.tag_roster_topic_write(spark, data), expected)


def test_replayed_topic_decodes_to_source_changelog(spark, data, tmp_path):
    records = run_reference_sql(data, "merchant_changes")
    tombstones = [
        r | dict.fromkeys(MERCHANT.values)
        for r in records
        if r["is_delete"] and r["id"] is not None
    ]
    expected = tombstones + [
        record for record in records if is_complete(record) and not record["is_delete"]
    ]
    assert_same_rows(wire.merchant_topic_replay(spark, data, str(tmp_path)), expected)
    quarantine_df = TableStore(spark, str(tmp_path)).read("merchant_replay_quarantine")
    assert quarantine_df.count() == len(records) - len(expected)
