"""Tests that streaming results match batch results regardless of batching, arrival order and failures."""

import os
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tagflow.files import HadoopPath
from tagflow.jobs import JOBS
from tagflow.operators import lookup
from tagflow.records import LAYOUTS, STATUS
from tagflow.sinks import batches
from tagflow.streaming.apps import rekey_app, run_status_app, status_app
from tagflow.streaming.change_feed import FEED_ORDER, status_change_feed
from tagflow.streaming.run import StreamRun
from tagflow.streaming.status import PAIR_KEY
from tests import awkward_data, by_hand
from tests.by_hand import select_columns
from tests.support import (
    START_TIME,
    assert_same_rows,
    delete,
    land_tables,
    make_merchant,
    read_table,
    collect_rows,
    make_tag,
    collect_sorted_tuples,
)

NUM_BATCHES = 3

# The output that each job commits last in a batch.
LAST_OUTPUT = {
    "merchant_latest_by_offset": "merchant_latest_by_offset",
    "stream_tag_table": "stream_tag_table",
    "stream_status_consumer": "status_lookup",
    "stream_tag_archive": "tag_archive",
    "stream_enabled_by_group": "enabled_by_group",
    "stream_group_counts": "group_counts",
    "stream_group_list": "group_lists",
    "stream_hourly_tag_changes": "hourly_tag_changes",
    "stream_merchant_flapping": "flapping_alerts",
    "stream_tag_status": "tag_status_changes",
    "stream_roster_status": "roster_status_changes",
}


@pytest.fixture
def run(tmp_path) -> StreamRun:
    return StreamRun(str(tmp_path / "output"), str(tmp_path / "checkpoint"))


@pytest.fixture
def inbox(tmp_path) -> str:
    return str(tmp_path / "data")


def generate_batches(seed: int) -> list[dict[str, list[dict]]]:
    """Split the edge-case tables into batches by offset, with a quarter of the rows arriving out of order."""
    input_batches = [{} for _ in range(NUM_BATCHES)]
    for name, rows in awkward_data.generate_tables(seed).items():
        out_of_order, in_order = rows[: len(rows) // 4], rows[len(rows) // 4 :]
        offsets = sorted({row.get("log_offset", 0) for row in in_order})
        for index, batch in enumerate(input_batches):
            batch_offsets = offsets[
                index
                * len(offsets)
                // NUM_BATCHES : (index + 1)
                * len(offsets)
                // NUM_BATCHES
            ]
            batch[name] = out_of_order[index::NUM_BATCHES] + [
                row for row in in_order if row.get("log_offset", 0) in batch_offsets
            ]
    return input_batches


def run_with_injected_failures(
    spark, job, inbox, run, input_batches, last_output, monkeypatch
):
    """Run a job over three batches, failing the second just before its last commit and the third just after."""
    original_rename = HadoopPath.rename
    land_tables(inbox, **input_batches[0])
    job(spark, inbox, run)
    for batch, fail_after_commit in (
        (input_batches[1], False),
        (input_batches[2], True),
    ):
        failing_batch = "batch=000003" if fail_after_commit else "batch=000002"

        def failing_rename(
            directory,
            old,
            new,
            failing_batch=failing_batch,
            fail_after_commit=fail_after_commit,
        ):
            should_fail = new == failing_batch and any(
                Path(run.location(last_output)).rglob(old)
            )
            if fail_after_commit or not should_fail:
                original_rename(directory, old, new)
            if should_fail:
                raise OSError("made-up failure")

        land_tables(inbox, **batch)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up failure"
        ):
            patch.setattr(HadoopPath, "rename", failing_rename)
            job(spark, inbox, run)
    return job(spark, inbox, run)


def read_changes(spark, run, name: str):
    return spark.read.parquet(run.location(f"{name}/changes"))


def assert_valid_changelog(changes, keys) -> None:
    """Assert that each key changes at most once per batch and is only deleted when it exists."""
    rows = sorted(collect_rows(changes), key=itemgetter(*keys, "seq"))
    assert {row["op"] for row in rows} == {"U", "D"}
    for _, key_rows in groupby(rows, itemgetter(*keys)):
        seqs, ops = zip(*[(row["seq"], row["op"]) for row in key_rows])
        assert len(set(seqs)) == len(seqs)
        assert "DD" not in "D" + "".join(ops)


def test_status_app(spark, inbox, run, monkeypatch, eager_salting):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", 4)
    result = run_with_injected_failures(
        spark, status_app, inbox, run, generate_batches(2), "tag_status", monkeypatch
    )
    topics = [by_hand.decode_topic(inbox, kind) for kind in ("merchant", "tag")]
    assert_same_rows(result, by_hand.build_statuses(*map(by_hand.current, topics)))
    assert_valid_changelog(read_changes(spark, run, "tag_status"), ["id", "cod_ec"])
    rejected = [
        m for topic in topics for m in topic if m["verdict"] not in ("ok", "delete")
    ]
    columns = ["partition_no", "log_offset", "msg_key", "msg_value", "verdict"]
    assert_same_rows(
        read_changes(spark, run, "quarantine").select(*columns),
        select_columns(rejected, columns),
    )


def test_rekey_app(spark, inbox, run, monkeypatch):
    result = run_with_injected_failures(
        spark,
        rekey_app,
        inbox,
        run,
        generate_batches(3),
        "enabled_by_group",
        monkeypatch,
    )
    merchants, tags = [
        by_hand.decode_topic(inbox, kind) for kind in ("merchant", "tag")
    ]
    latest = by_hand.current(merchants)
    outputs = [
        ("merchants_by_id", "id", merchants),
        ("tags_by_group", "cod_grupo_ec", tags),
        (
            "enabled_by_group",
            "cod_grupo_ec",
            [m for m in latest if m["liberado_operacao"] == 1],
        ),
    ]
    expected = [
        {
            "output_name": name,
            "out_key": message[key],
            "value_hex": message["msg_value"] and message["msg_value"].hex().upper(),
            **{
                column: message[column]
                for column in ("partition_no", "log_offset", "id")
            },
        }
        for name, key, messages in outputs
        for message in messages
        if message["id"] is not None
    ]
    assert_same_rows(result, expected)
    assert_same_rows(
        spark.sql("SELECT id, cod_ec FROM latest_merchants"),
        select_columns(latest, ["id", "cod_ec"]),
    )
    assert_valid_changelog(
        read_changes(spark, run, "enabled_by_group"), ["out_key", "id"]
    )
    n_rejected = sum(message["id"] is None for message in merchants + tags)
    assert read_changes(spark, run, "quarantine").count() == n_rejected
    for batch_dir in Path(run.location("merchants_by_id")).glob("batch=*"):
        stored = [
            row
            for part in sorted(batch_dir.glob("part-*"))
            for row in read_table(batch_dir, part.stem)
        ]
        assert stored == sorted(
            stored, key=itemgetter("out_key", "sent_at", "partition_no", "log_offset")
        )


@pytest.mark.parametrize("composite", [False, True])
def test_status_app_forwards_messages_and_retractions(
    spark, inbox, run, tmp_path, composite
):
    def make_message(offset, record, kind):
        value = by_hand.message_value(record, LAYOUTS[kind])
        return {
            "log_offset": offset,
            "partition_no": 0,
            "sent_at": START_TIME,
            "msg_value": value,
        }

    topics = f"{inbox}/merchant_wire.parquet", f"{inbox}/tag_wire.parquet"
    land_tables(inbox, tag_wire=[make_message(0, make_tag(0, 5), "tag")])
    for offset, flag in enumerate([1, 0]):
        land_tables(
            inbox,
            merchant_wire=[
                make_message(offset, make_merchant(0, 1, flag=flag), "merchant")
            ],
        )
        run_status_app(
            spark,
            *topics,
            run,
            forward_to=str(tmp_path / "topics"),
            composite_keys=composite,
        )
    key = by_hand.message_key(5) + (by_hand.message_key(121) if composite else b"")
    common_fields = {"msg_key": key, "headers": [{"key": "cod_ec", "value": b"121"}]}
    value = by_hand.message_value(by_hand.build_status(make_tag(0, 5), 121), STATUS)
    topic = spark.read.parquet(str(tmp_path / "topics" / "tag_status"))
    assert_same_rows(
        topic,
        [{**common_fields, "msg_value": value}, {**common_fields, "msg_value": None}],
    )


def test_bootstrap_preserves_offsets_and_streams_late_snapshot_records(
    spark, inbox, run
):
    june = START_TIME.replace(month=6)
    land_tables(
        inbox,
        merchant_log=[make_merchant(1, 1)],
        tag_log=[make_tag(5, 1), delete(6, 2)],
    )
    JOBS["stream_status_bootstrap"](spark, inbox, run)
    land_tables(
        inbox,
        tag_log=[
            make_tag(3, 1, placa="OLD0000", sent_at=june),
            make_tag(4, 2, sent_at=june),
            make_tag(7, 3),
        ],
    )
    result = JOBS["stream_status_bootstrap"](spark, inbox, run)
    assert collect_sorted_tuples(result, "id", "placa", "origin") == [
        (1, "AAA0001", "snapshot"),
        (3, "AAA0003", "snapshot"),
    ]


def test_bootstrap_reads_late_file_with_old_mtime(spark, inbox, run):
    job = JOBS["stream_status_bootstrap"]
    job(
        spark,
        land_tables(
            inbox,
            merchant_log=[make_merchant(1, 1)],
            tag_log=[make_tag(1, 1), make_tag(2, 2)],
        ),
        run,
    )
    land_tables(
        inbox,
        tag_log=[
            make_tag(3, 3),
            delete(4, 2),
            make_tag(5, 4, sent_at=START_TIME.replace(month=6)),
        ],
    )
    os.utime(
        max(Path(inbox).rglob("part-*")),
        (START_TIME.timestamp(), START_TIME.timestamp()),
    )
    assert collect_sorted_tuples(job(spark, inbox, run), "id", "origin") == [
        (1, "snapshot"),
        (3, "snapshot"),
        (4, "stream"),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(run.location("late_tag_log")), "log_offset"
    ) == [(3,), (4,)]


def replay_one_record_at_a_time(input_batches) -> list[dict]:
    """Build the expected change feed by diffing all merchant-tag pairs before and after each record."""
    latest, previous_pairs, feed = {"merchant": {}, "tag": {}}, {}, []
    for seq, batch in enumerate(input_batches, 1):
        events = []
        for kind, latest_by_id in latest.items():
            max_sent_at = {}
            for offset, row in sorted(
                {row["log_offset"]: row for row in batch[f"{kind}_log"]}.items()
            ):
                max_sent_at[row["id"]] = max(
                    row["sent_at"], max_sent_at.get(row["id"], row["sent_at"])
                )
                if (
                    row["id"] is not None
                    and offset
                    > latest_by_id.get(row["id"], {"log_offset": -1})["log_offset"]
                ):
                    events.append((max_sent_at[row["id"]], kind, offset, row))
        for *cause, row in sorted(events, key=itemgetter(0, 1, 2)):
            latest[cause[1]][row["id"]] = row
            current_pairs = {
                (m["cod_grupo_ec"], m["id"], t["id"]): by_hand.build_status(
                    t, m["cod_ec"]
                )
                for m in latest["merchant"].values()
                if not m["is_delete"]
                and m["liberado_operacao"] == 1
                and m["cod_grupo_ec"] is not None
                for t in latest["tag"].values()
                if not t["is_delete"] and t["cod_grupo_ec"] == m["cod_grupo_ec"]
            }
            feed += [
                {
                    **current_pairs.get(key, dict.fromkeys(STATUS.columns)),
                    **dict(zip([*FEED_ORDER, *PAIR_KEY], [seq, *cause, *key])),
                    "op": "U" if key in current_pairs else "D",
                }
                for key in current_pairs.keys() | previous_pairs.keys()
                if current_pairs.get(key) != previous_pairs.get(key)
            ]
            previous_pairs = current_pairs
    return feed


@pytest.mark.parametrize("salted", [False, True])
def test_change_feed_matches_record_by_record_replay(
    spark, inbox, run, request, salted
):
    if salted:
        request.getfixturevalue("eager_salting")
    input_batches = generate_batches(5)[: 2 if salted else 3]
    for batch in input_batches:
        feed = status_change_feed(spark, land_tables(inbox, **batch), run)
    assert_same_rows(feed, replay_one_record_at_a_time(input_batches))


def test_change_feed_is_independent_of_batch_size(spark, inbox, run):
    logs = {
        name: sorted(
            awkward_data.generate_tables(6)[name], key=itemgetter("log_offset")
        )
        for name in ("merchant_log", "tag_log")
    }
    for (name, rows), rows_per_file in zip(logs.items(), (250, 150)):
        for start in range(0, len(rows), rows_per_file):
            land_tables(inbox, **{name: rows[start : start + rows_per_file]})
    feed = status_change_feed(
        spark, inbox, StreamRun(run.output, run.checkpoint, batch_bytes=1)
    )
    assert_same_rows(feed, replay_one_record_at_a_time([logs]))


def test_change_feed_handles_int64_boundary_offsets(spark, inbox, run):
    land_tables(inbox, merchant_log=[make_merchant(0, 1, log_offset=-(2**63))])
    for offset, active in ((2**63 - 2, True), (2**63 - 1, False)):
        feed = status_change_feed(
            spark,
            land_tables(
                inbox, tag_log=[make_tag(1, 7, log_offset=offset, ativo=active)]
            ),
            run,
        )
    assert collect_sorted_tuples(feed, "cause_offset", "ativo") == [
        (2**63 - 2, True),
        (2**63 - 1, False),
    ]


def test_emits_changes_only_for_affected_statuses(spark, inbox, run):
    land_tables(
        inbox,
        merchant_log=[make_merchant(1, 1), make_merchant(2, 2)],
        tag_log=[make_tag(1, 7), make_tag(2, 8)],
    )
    land_tables(
        inbox,
        merchant_log=[make_merchant(3, 2, flag=0)],
        tag_log=[make_tag(3, 8, bloqueio_temp=True)],
    )
    land_tables(
        inbox,
        merchant_log=[make_merchant(4, 1, group=5)],
        tag_log=[make_tag(4, 7, group=5)],
    )
    result = JOBS["stream_tag_status"](
        spark, inbox, StreamRun(run.output, run.checkpoint, batch_files=1)
    )
    incremental_changes = read_changes(spark, run, "tag_status_changes").where(
        "seq > 1"
    )
    assert collect_sorted_tuples(incremental_changes, "seq", "op", *PAIR_KEY) == [
        (2, "D", 0, 2, 7),
        (2, "D", 0, 2, 8),
        (3, "D", 0, 1, 7),
        (3, "D", 0, 1, 8),
        (3, "U", 5, 1, 7),
    ]
    assert collect_sorted_tuples(result, *PAIR_KEY) == [(5, 1, 7)]


def test_republishes_only_changed_lists_and_deletes_empty_lists(spark, inbox, run):
    first_batch = [
        make_merchant(1, 1, group=1),
        make_merchant(2, 2, group=2),
        make_merchant(3, 3, group=3),
    ]
    for batch in (
        first_batch,
        [make_merchant(4, 1, group=2), make_merchant(5, 3, group=3)],
    ):
        JOBS["stream_group_list"](spark, land_tables(inbox, merchant_log=batch), run)
    second_batch_changes = read_changes(spark, run, "group_lists").where("seq = 2")
    assert collect_sorted_tuples(
        second_batch_changes, "cod_grupo_ec", "op", "n_ecs"
    ) == [(1, "D", None), (2, "U", 2)]


def test_late_record_merges_two_flapping_alerts(spark, inbox, run):
    bursts = [
        make_merchant(minute, 1, flag=minute % 2) for minute in (0, 1, 2, 62, 63, 64)
    ]
    assert (
        JOBS["stream_merchant_flapping"](
            spark, land_tables(inbox, merchant_log=bursts), run
        ).count()
        == 2
    )
    alerts = JOBS["stream_merchant_flapping"](
        spark, land_tables(inbox, merchant_log=[make_merchant(32, 1)]), run
    )
    assert collect_sorted_tuples(alerts, "n_records", "n_enabled", "ends_enabled") == [
        (7, 3, False)
    ]
    assert collect_sorted_tuples(
        read_changes(spark, run, "flapping_alerts").where("seq = 2"), "op"
    ) == [("D",), ("U",)]


def test_archive_is_plain_parquet_partitioned_by_day(spark, inbox, run):
    records = [make_tag(1, 1), make_tag(2, 1, sent_at=START_TIME.replace(day=2))]
    for batch in (records, records, []):
        JOBS["stream_tag_archive"](spark, land_tables(inbox, tag_log=batch), run)
    archive = spark.read.parquet(run.location("tag_archive"))
    archive_with_day = archive.withColumn(
        "day", F.regexp_extract(F.input_file_name(), "sent_day=([^/]+)", 1)
    )
    assert collect_sorted_tuples(archive_with_day, "log_offset", "day") == [
        (1, "2024-01-01"),
        (2, "2024-01-02"),
    ]


def test_stream_reads_late_file_with_old_mtime(spark, inbox, run):
    job = JOBS["stream_enabled_by_group"]
    job(spark, land_tables(inbox, merchant_log=[make_merchant(2, 1)]), run)
    land_tables(inbox, merchant_log=[make_merchant(1, 2)])
    os.utime(
        max(Path(inbox).rglob("part-*")),
        (START_TIME.timestamp(), START_TIME.timestamp()),
    )
    assert collect_sorted_tuples(job(spark, inbox, run), "id") == [(1,), (2,)]


def test_rejects_mismatched_output_and_checkpoint(spark, inbox, run, tmp_path):
    job = JOBS["stream_enabled_by_group"]
    job(spark, land_tables(inbox, merchant_log=[make_merchant(1, 1)]), run)
    other_dir = str(tmp_path / "elsewhere")
    for mismatched_run in (
        StreamRun(run.output, other_dir),
        StreamRun(other_dir, run.checkpoint),
    ):
        with pytest.raises(ValueError, match="same stream"):
            job(spark, inbox, mismatched_run)


def test_rejects_blank_checkpoint_or_topic_location(spark, run):
    with pytest.raises(ValueError, match="checkpoint"):
        StreamRun(run.output, "")
    with pytest.raises(ValueError, match="tags"):
        run_status_app(spark, "merchants", " ", run)
