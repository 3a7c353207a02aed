"""Tests that overwrites and appends are safe and that scratch data stays in the shared directory."""

import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from tagflow.execution import (
    create_scratch_dir,
    settings,
    short_lived_scratch,
    stage,
    run_concurrently,
)
from tagflow.sinks import batches
from tagflow.sinks.batches import BatchLog, ChangeLog, UpsertTable
from tagflow.sinks.tables import DATABASE_SETTING, TableStore
from tagflow.sources.tables import MESSAGE_SCHEMA
from tagflow.sources.topics import from_kafka, parse_kafka_address
from tests.support import START_TIME, collect_sorted_tuples


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    tables = TableStore(spark, str(tmp_path))
    tables.write("numbers", spark.range(3))

    def write_then_fail(location: str) -> None:
        spark.range(9).write.parquet(location)
        raise OSError("made-up failure")

    with pytest.raises(OSError, match="made-up"):
        tables.add_version("numbers", write_then_fail)
    assert tables.read("numbers").count() == 3
    assert [entry.name for entry in (tmp_path / "numbers").iterdir()] == ["v000001"]


def test_overwrite_does_not_affect_unrelated_files_or_active_readers(spark, tmp_path):
    (tmp_path / "numbers").mkdir()
    (tmp_path / "numbers" / "notes.txt").write_text("keep")
    tables = TableStore(spark, str(tmp_path))
    old_df = tables.write("numbers", spark.range(3))
    new_df = tables.write("numbers", spark.range(5))
    assert (old_df.count(), new_df.count()) == (3, 5)
    assert (tmp_path / "numbers" / "notes.txt").read_text() == "keep"


def test_catalog_table_points_to_current_version(spark, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS tolls")
    with settings(spark, {DATABASE_SETTING: "tolls"}):
        for size in (3, 5):
            TableStore(spark, str(tmp_path)).write_named("numbers", spark.range(size))
            assert spark.newSession().table("tolls.numbers").count() == size
            assert (
                spark.table("tolls.numbers").count()
                == spark.table("numbers").count()
                == size
            )


def test_batch_append_is_idempotent(spark, tmp_path):
    for seq in (1, 2, 2):
        BatchLog(spark, str(tmp_path), "id bigint").append(spark.range(2), seq)
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path)), "seq", "id") == [
        (1, 0),
        (1, 1),
        (2, 0),
        (2, 1),
    ]


def test_compaction_preserves_every_changelog_snapshot(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "PARTS_PER_MERGE", 2)
    rng, state, snapshots = random.Random(0), {}, []
    for seq in range(10):
        log = ChangeLog(spark, str(tmp_path), "id int, value int", ["id"])
        changes = {
            key: rng.choice(["NULL", seq, seq]) for key in rng.sample(range(8), 3)
        }
        values_sql = ", ".join(f"({key}, {value})" for key, value in changes.items())
        batch = spark.sql(
            f"SELECT id, int(value) AS value FROM VALUES {values_sql} AS t(id, value)"
        ).coalesce(1)
        log.emit(
            batch.select(
                "id", F.when(F.isnotnull("value"), F.struct("value")).alias("after")
            ),
            seq,
        )
        state |= changes
        snapshots.append(sorted(item for item in state.items() if item[1] != "NULL"))
    assert [
        collect_sorted_tuples(log.read(seq), "id", "value") for seq in range(10)
    ] == snapshots
    parts = {Path(file).parent.name for file in log.history().inputFiles()}
    assert parts == {"batch=000000", "upto=000008", "batch=000009"}


def test_private_table_deletes_its_own_parts_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "PARTS_PER_MERGE", 2)
    for seqs in ([1], [2, 3, 4, 5]):
        table = UpsertTable(
            spark,
            str(tmp_path),
            "id bigint, value int",
            ["id"],
            bucketed=True,
            private=True,
        )
        for seq in seqs:
            table.upsert(spark.range(seq, seq + 2).withColumn("value", F.lit(seq)), seq)
    assert {part.name for part in tmp_path.glob("*/*=*")} == {
        "batch=000001",
        "upto=000004",
        "batch=000005",
    }
    reopened = UpsertTable(
        spark, str(tmp_path), "id bigint, value int", ["id"], bucketed=True
    )
    assert collect_sorted_tuples(
        reopened.lookup(spark.range(2, 9, 2), 5), "id", "value"
    ) == [(2, 2), (4, 4), (6, 5)]


def test_bucketed_table_handles_empty_batch(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "id bigint, value int", ["id"], bucketed=True
    )
    for seq, size in enumerate((20, 0, 5), 1):
        table.upsert(spark.range(size).withColumn("value", F.lit(seq)), seq)
    assert collect_sorted_tuples(table.lookup(spark.range(4, 6), 3), "id", "value") == [
        (4, 3),
        (5, 1),
    ]


def test_catalog_view_reflects_changelog_updates(spark, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS tolls")
    log = ChangeLog(spark, str(tmp_path), "id bigint, value int", ["id"])
    log.emit(spark.range(3).selectExpr("id", "named_struct('value', 1) AS after"), 1)
    with settings(spark, {DATABASE_SETTING: "tolls"}):
        log.publish("followed")
    log.emit(
        spark.range(2).selectExpr(
            "id", "if(id = 0, NULL, named_struct('value', 2)) AS after"
        ),
        2,
    )
    assert collect_sorted_tuples(
        spark.newSession().table("tolls.followed"), "id", "value"
    ) == [(1, 2), (2, 1)]


def test_short_lived_scratch_uses_shared_dir_and_is_cleaned_up(spark):
    checkpoint_uri = spark.conf.get(
        "spark.checkpoint.dir", spark.sparkContext.getCheckpointDir()
    )
    shared_dir = Path(urlsplit(checkpoint_uri).path)
    long_lived_dir = Path(urlsplit(create_scratch_dir(spark)).path)
    with short_lived_scratch():
        (staged,) = run_concurrently(spark, lambda: stage(spark.range(1)))
        staged_file = Path(urlsplit(staged.inputFiles()[0]).path)
        assert staged_file.exists() and shared_dir in staged_file.parents
    assert long_lived_dir.exists() and not staged_file.exists()


def test_scratch_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_parses_kafka_addresses_and_rows(spark):
    assert parse_kafka_address("kafka://one:9092,two:9092/tags") == (
        "one:9092,two:9092",
        "tags",
    )
    with pytest.raises(ValueError, match="topic"):
        parse_kafka_address("kafka://one:9092")
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    messages = from_kafka(
        spark.createDataFrame([(b"k", b"v", "tags", 2, 7, START_TIME)], schema)
    )
    assert messages.dtypes == spark.createDataFrame([], MESSAGE_SCHEMA).dtypes
    assert collect_sorted_tuples(
        messages, "partition_no", "log_offset", "msg_key", "msg_value"
    ) == [(2, 7, b"k", b"v")]
