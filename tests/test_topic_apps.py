"""Tests for the topic-to-topic apps and quarantine replay against a byte-level Python reference implementation."""

from functools import partial
from operator import itemgetter
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from tagflow.plans.quarantine import quarantine_replay
from tagflow.records import GROUP_KEY, MERCHANT, ROSTER, TAG, TAG_WITH_ROSTER
from tagflow.sinks.tables import TableStore
from tagflow.streaming.merchant_app import TABLE, merchant_table_app
from tagflow.streaming.raw_topics import landed_topic_locations
from tagflow.streaming.roster_app import roster_app, run_roster_app
from tagflow.streaming.run import StreamRun
from tagflow.streaming.tables import merchant_latest_by_offset
from tests import by_hand
from tests.by_hand import message_key, message_value
from tests.support import (
    assert_same_rows,
    land_tables,
    make_merchant,
    collect_rows,
    make_tag,
    collect_sorted_tuples,
)
from tests.test_streaming import (
    generate_batches,
    assert_valid_changelog,
    read_changes,
    run_with_injected_failures,
)
from tests.test_wire import to_hex

NOTE_SCHEMA = StructType().add("note", "string")
EVOLVED_LAYOUTS = {
    "merchant": MERCHANT.extended(51, NOTE_SCHEMA),
    "tag": TAG.extended(52, NOTE_SCHEMA),
}


@pytest.fixture
def run(spark) -> StreamRun:
    scratch = StreamRun.in_scratch(spark)
    return StreamRun(scratch.output.removeprefix("file:"), scratch.checkpoint)


def make_message(record: dict, layout, partition_no: int = 0) -> dict:
    return {
        **record,
        "partition_no": partition_no,
        "msg_value": message_value(record, layout),
    }


def roster_messages(data) -> list[dict]:
    merchants, tags = (
        by_hand.current(by_hand.decode_topic(data, kind))
        for kind in ("merchant", "tag")
    )
    rosters = {}
    for merchant in sorted(merchants, key=itemgetter("id")):
        if merchant["liberado_operacao"] == 1:
            rosters.setdefault(merchant[GROUP_KEY], []).append(merchant)
    records = [
        ("roster", group, ROSTER, {GROUP_KEY: group, "ecs": members})
        for group, members in rosters.items()
    ]
    for tag in tags:
        if members := rosters.get(tag[GROUP_KEY]):
            records.append(
                (
                    "nested",
                    tag["id"],
                    TAG_WITH_ROSTER,
                    {**tag, "identificador": tag, "ecs": members},
                )
            )
    return [
        {
            "output_name": name,
            "out_key": key,
            "n_ecs": len(r["ecs"]),
            "value_hex": to_hex(message_value(r, layout)),
        }
        for name, key, layout, r in records
    ]


def latest_values(data) -> list[dict]:
    records = [
        record
        for record in by_hand.decode_topic(data, "merchant")
        if record["verdict"] == "ok"
    ]
    latest_by_partition = {
        (r["id"], r["partition_no"]): r
        for r in sorted(records, key=itemgetter("log_offset"))
    }
    latest_by_id = {
        r["id"]: r
        for r in sorted(
            latest_by_partition.values(), key=itemgetter("sent_at", "partition_no")
        )
    }
    rows = by_hand.select_columns(list(latest_by_id.values()), MERCHANT.columns)
    for row in rows:
        payload = b"".join(
            b"\x02" + by_hand.encode(row[field.column], field.type)
            for field in MERCHANT.fields[1:]
        )
        row.update(
            key_hex=to_hex(message_key(row["id"])),
            value_hex=f"0000000010{to_hex(payload)}",
        )
    return rows


def replay_outcomes(data) -> list[dict]:
    outcomes = []
    for kind, base_layout in (("merchant", MERCHANT), ("tag", TAG)):
        decoded_pairs = list(
            zip(
                *[
                    by_hand.decode_topic(data, kind, layout)
                    for layout in (base_layout, EVOLVED_LAYOUTS[kind])
                ]
            )
        )
        latest_by_id = {
            decoded["id"]: decoded for pair in decoded_pairs for decoded in pair
        }
        for record in (new for old, new in decoded_pairs if old["id"] is None):
            row = {
                "kind": kind,
                **by_hand.select_columns(
                    [record], ["partition_no", "log_offset", "id"]
                )[0],
            }
            row |= {
                "outcome": "rejected",
                **dict.fromkeys(["value_hex", "last_partition", "last_offset"]),
            }
            if record["id"] is not None:
                latest = latest_by_id[record["id"]]
                row["outcome"] = "current" if latest is record else "superseded"
                row["value_hex"] = to_hex(message_value(record, base_layout))
                row["last_partition"], row["last_offset"] = (
                    latest["partition_no"],
                    latest["log_offset"],
                )
            outcomes.append(row)
    return outcomes


@pytest.mark.parametrize(
    "job, expected",
    [
        (roster_app, roster_messages),
        (merchant_table_app, latest_values),
        (quarantine_replay, replay_outcomes),
    ],
)
def test_matches_reference_on_sample_data(spark, sample, job, expected):
    assert_same_rows(job(spark, sample), expected(sample))


def test_roster_app_handles_batching_out_of_order_data_and_failures(
    spark, tmp_path, run, monkeypatch, eager_salting
):
    result = run_with_injected_failures(
        spark,
        roster_app,
        str(tmp_path),
        run,
        generate_batches(7),
        "tag_rosters",
        monkeypatch,
    )
    assert_same_rows(result, roster_messages(tmp_path))
    assert (
        spark.table("rosters").count() + spark.table("tag_rosters").count()
        == result.count()
    )
    assert_valid_changelog(read_changes(spark, run, "tag_rosters"), ["out_key"])


def test_publishes_only_changed_messages_with_configured_schema_ids(
    spark, tmp_path, run
):
    schema_ids = {
        "merchant_schema": 1,
        "tag_schema": 2,
        "roster_schema": 3,
        "nested_schema": 4,
    }
    job = partial(
        run_roster_app, spark, *landed_topic_locations(str(tmp_path)), run, **schema_ids
    )
    merchants = [
        make_message(
            make_merchant(n, n % 3, group=n % 3, flag=int(n < 4)), MERCHANT.under(1)
        )
        for n in range(5)
    ]
    land_tables(
        tmp_path,
        merchant_wire=merchants[:3],
        tag_wire=[make_message(make_tag(n, 7 + n, n), TAG.under(2)) for n in range(3)],
    )
    assert {row["value_hex"][:10] for row in collect_rows(job())} == {
        "0000000003",
        "0000000004",
    }
    land_tables(tmp_path, merchant_wire=merchants[3:])
    job(forward_to=str(tmp_path / "sent"))
    for topic, key in (("rosters", 1), ("tag_rosters", 8)):
        published = spark.read.parquet(str(tmp_path / "sent" / topic))
        assert collect_sorted_tuples(published, "msg_key", "msg_value") == [
            (message_key(key), None)
        ]


def test_merchant_table_app_handles_batching_out_of_order_data_and_failures(
    spark, tmp_path, run, monkeypatch
):
    result = run_with_injected_failures(
        spark,
        merchant_table_app,
        str(tmp_path),
        run,
        generate_batches(8),
        TABLE,
        monkeypatch,
    )
    assert_same_rows(result, latest_values(tmp_path))
    assert (
        spark.table(TABLE).count() == result.count()
        and spark.table("merchant_stream").isStreaming
    )


def test_latest_value_switches_partition_when_higher_offset_has_older_timestamp(
    spark, tmp_path, run
):
    first_batch = [
        make_message(make_merchant(5, 1, code=10), MERCHANT),
        make_message(make_merchant(9, 1, code=11), MERCHANT, 1),
    ]
    for batch in (
        first_batch,
        [make_message(make_merchant(2, 1, code=12, log_offset=10), MERCHANT, 1)],
        first_batch,
    ):
        merchant_table_app(spark, land_tables(tmp_path, merchant_wire=batch), run)
    assert collect_sorted_tuples(read_changes(spark, run, TABLE), "seq", "cod_ec") == [
        (1, 11),
        (2, 10),
    ]


def test_latest_by_offset_query_reads_raw_topic(spark, tmp_path, run):
    messages = [
        make_message(make_merchant(offset, 1, code=offset), MERCHANT.under(21))
        for offset in (1, 2)
    ]
    topic = landed_topic_locations(
        land_tables(
            tmp_path,
            merchant_wire=[*messages, make_message(make_merchant(3, 1), MERCHANT)],
        )
    )[0]
    assert collect_sorted_tuples(
        merchant_latest_by_offset(spark, "", run, topic=topic, schema_id=21),
        "id",
        "cod_ec",
    ) == [(1, 2)]


def test_quarantine_replay_preserves_newer_changes_and_is_idempotent(spark, tmp_path):
    base_messages = [
        make_message(make_merchant(offset, offset), MERCHANT) for offset in (1, 9)
    ]
    tombstone = {**make_merchant(8, 3), "partition_no": 0, "msg_key": message_key(3)}
    evolved_messages = [
        make_message(
            make_merchant(2 + n, merchant_id, note="x"), EVOLVED_LAYOUTS["merchant"]
        )
        for n, merchant_id in enumerate((1, 9, 3))
    ]
    data = land_tables(
        tmp_path / "data",
        merchant_wire=[*base_messages, tombstone, *evolved_messages * 2],
        tag_wire=[make_message(make_tag(0, 1), TAG.under(52))],
    )
    output = str(tmp_path / "output")
    first_result = collect_rows(quarantine_replay(spark, data, output))
    assert {row["id"]: row["outcome"] for row in first_result} == {
        1: "current",
        9: "superseded",
        3: "superseded",
        None: "rejected",
    }
    tables = TableStore(spark, output)
    files = set(Path(output).rglob("*"))
    assert collect_sorted_tuples(
        tables.read("merchant_latest"), "id", "log_offset"
    ) == [(1, 2), (3, 8), (9, 9)]
    assert [tables.read(f"{kind}_quarantine").count() for kind in EVOLVED_LAYOUTS] == [
        0,
        1,
    ]
    assert_same_rows(
        quarantine_replay(spark, str(tmp_path / "nowhere"), output), first_result
    )
    assert set(Path(output).rglob("*")) == files
