"""Incremental joins of the merchant and tag streams that update only the affected statuses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.functions.columns import evaluate_once
from tagflow.functions.times import instant
from tagflow.operators.changelog import is_change
from tagflow.operators.incremental import CHANGE_IMAGES, join_transitions
from tagflow.operators.skew import Salting
from tagflow.operators.tables import drop_null_ids, latest_by_key
from tagflow.records import GROUP_KEY, STATUS
from tagflow.rules import (
    STATUS_KEY,
    STATUS_VALUES,
    to_status_records,
    to_status_changes,
    get_group_codes,
    compute_status_transitions,
    with_status_names,
)
from tagflow.sinks.batches import BatchLog, ChangeLog
from tagflow.sinks.tables import TableStore
from tagflow.sources.tables import load
from tagflow.streaming.run import StreamRun
from tagflow.streaming.state import StatusState, VersionedStateTable

PAIR_KEY = [GROUP_KEY, "merchant_id", "id"]
PAIR_SCHEMA = f"{GROUP_KEY} bigint, merchant_id bigint, {STATUS.ddl()}"

_LOGS = ("merchant_log", "tag_log")

# Micro-batches are numbered from 1, so 0 is reserved for the snapshot.
_SNAPSHOT_SEQ = 0


def stream_tag_status(
    spark: SparkSession, data: str, run: StreamRun | None = None
) -> DataFrame:
    """Emit upserts and deletes for each pair of a tag and an enabled merchant in the same group.

    The group is part of the key, so a tag and a merchant that change group together result in one row.
    Returns the current state of the change log.
    """
    run = run or StreamRun.in_scratch(spark)
    streams = read_logs(spark, data, run)
    state = StatusState(run.output, *streams)
    changelog = ChangeLog(
        spark, run.location("tag_status_changes"), PAIR_SCHEMA, PAIR_KEY, spread_by="id"
    )

    def process_batch(
        merchant_batch: DataFrame, tag_batch: DataFrame, seq: int
    ) -> None:
        transitions = state.step(merchant_batch, tag_batch, seq)
        merchants = transitions.merchants.withColumnRenamed("id", "merchant_id")
        changes = join_transitions(
            transitions.tags, merchants, transitions.salting, "id", "merchant_id"
        )
        changelog.emit(
            changes.withColumn("after", pair_value(F.col("after"), F.col("partner"))),
            seq,
        )

    run.follow_both(*streams, process_batch)
    return changelog.read()


def stream_roster_status(
    spark: SparkSession, data: str, run: StreamRun | None = None
) -> DataFrame:
    """Join the tag stream with the roster topic by group, producing one status per tag and roster entry.

    A roster update emits changes only for positions whose code changed. Returns the current state of
    the change log.
    """
    run = run or StreamRun.in_scratch(spark)
    rosters = run.read_table(spark, data, "group_log").withColumn(
        "id", F.col(GROUP_KEY)
    )
    tags = with_status_names(run.read_table(spark, data, "tag_log"))
    state = StatusState(run.output, rosters, tags, serving=_roster_value())
    schema = f"{GROUP_KEY} bigint, ec_pos int, {STATUS.ddl()}"
    changelog = ChangeLog(
        spark,
        run.location("roster_status_changes"),
        schema,
        [GROUP_KEY, "ec_pos", "id"],
        spread_by="id",
    )

    def process_batch(roster_batch: DataFrame, tag_batch: DataFrame, seq: int) -> None:
        transitions = state.step(roster_batch, tag_batch, seq)
        changes = join_transitions(
            transitions.tags,
            _to_position_transitions(transitions.merchants),
            transitions.salting,
            "id",
            "ec_pos",
        )
        changelog.emit(
            changes.withColumn("after", pair_value(F.col("after"), F.col("partner"))),
            seq,
        )

    run.follow_both(rosters, tags, process_batch)
    return changelog.read()


def stream_status_bootstrap(
    spark: SparkSession,
    data: str,
    run: StreamRun | None = None,
    *,
    cutoff: str = "2024-05-01",
) -> DataFrame:
    """Bootstrap the status stream from a batch snapshot of the records sent before ``cutoff``.

    The first run writes the snapshot: both tables with their offsets and tombstones, and the statuses as
    batch 0 of the change log. The stream skips pre-cutoff rows only in the files that the snapshot read.
    Pre-cutoff rows in any other file are streamed and also stored as late additions to the snapshot.
    Returns the statuses, with ``origin`` set to ``snapshot`` if the pre-cutoff rows alone produce the
    same row and to ``stream`` otherwise.
    """
    run = run or StreamRun.in_scratch(spark)
    logs = [with_status_names(load(spark, data, name)) for name in _LOGS]
    state = StatusState(run.output, *logs)
    changelog = status_log(spark, run.location("status_changes"))
    late_logs = [
        BatchLog(spark, run.location(f"late_{name}"), log.schema.toDDL())
        for name, log in zip(_LOGS, logs)
    ]
    is_before_cutoff, is_snapshot_file = _get_snapshot_predicates(
        spark, data, TableStore(spark, run.output), cutoff
    )

    def update_statuses(
        merchant_batch: DataFrame, tag_batch: DataFrame, seq: int
    ) -> None:
        changelog.emit(
            to_status_changes(
                compute_status_transitions(*state.step(merchant_batch, tag_batch, seq))
            ),
            seq,
        )

    def process_batch(
        merchant_batch: DataFrame, tag_batch: DataFrame, seq: int
    ) -> None:
        for late_log, batch_df in zip(late_logs, (merchant_batch, tag_batch)):
            if not batch_df.where(is_before_cutoff).isEmpty():
                late_log.append(batch_df.where(is_before_cutoff), seq)
        update_statuses(merchant_batch, tag_batch, seq)

    def read_incremental_rows(name: str) -> DataFrame:
        # Union two sources instead of combining the predicates, so that each scan can skip files.
        recent_df = run.read_table(spark, data, name)
        late_df = run.read_table(spark, data, name)
        return with_status_names(
            recent_df.where(~is_before_cutoff).union(
                late_df.where(~is_snapshot_file & is_before_cutoff)
            )
        )

    if changelog.is_empty(_SNAPSHOT_SEQ):
        update_statuses(
            *[log.where(is_snapshot_file & is_before_cutoff) for log in logs],
            _SNAPSHOT_SEQ,
        )
    run.follow_both(*map(read_incremental_rows, _LOGS), process_batch)
    has_late_rows = any(late_log.numbers for late_log in late_logs)
    return _with_origin(
        changelog,
        (
            _build_snapshot_with_additions(late_logs, state)
            if has_late_rows
            else changelog.read(_SNAPSHOT_SEQ)
        ),
    )


def read_logs(spark: SparkSession, data: str, run: StreamRun) -> list[DataFrame]:
    """Read the merchant and tag logs as streams, using the status column names."""
    return [with_status_names(run.read_table(spark, data, name)) for name in _LOGS]


def pair_value(tag: Column, merchant: Column) -> Column:
    """Build a struct of the status fields after ``id`` from a tag and a merchant, or null if either is null."""
    status_columns = [tag["status"][name].alias(name) for name in STATUS_VALUES]
    status_struct = F.struct(
        merchant["cod_ec"].alias("cod_ec"),
        F.col("id").alias("id_ident"),
        *status_columns,
    )
    return F.when(tag.isNotNull() & merchant.isNotNull(), status_struct)


def status_log(spark: SparkSession, location: str) -> ChangeLog:
    """Return a change log of status records, keyed by tag and merchant code."""
    return ChangeLog(spark, location, STATUS.ddl(), STATUS_KEY, spread_by="id")


def _roster_value() -> Column:
    entries = F.transform(
        "ecs", lambda entry: F.struct(entry["cod_ec"].alias("cod_ec"))
    )
    return F.struct(GROUP_KEY, entries.alias("entries"))


def _to_position_transitions(rosters: DataFrame) -> DataFrame:
    """Explode each roster transition into one transition per position."""
    length_expr = "greatest(array_size(before.entries), array_size(after.entries), 1)"
    positions = rosters.selectExpr(
        "*", f"explode(sequence(0, {length_expr} - 1)) AS ec_pos"
    )
    return positions.selectExpr(
        GROUP_KEY,
        "ec_pos",
        *[f"get({image}.entries, ec_pos) AS {image}" for image in CHANGE_IMAGES],
    )


def _with_origin(status: ChangeLog, snapshot: DataFrame) -> DataFrame:
    value = evaluate_once(F.when(F.col("op") == "U", F.struct(*STATUS_VALUES))).alias(
        "value"
    )
    comparison = (
        status.history()
        .unionByName(snapshot.withColumn("op", F.lit("U")), allowMissingColumns=True)
        .select(*STATUS_KEY, "seq", value)
        .groupBy(*STATUS_KEY)
        .agg(
            F.expr("any_value(value) FILTER (WHERE seq IS NULL) AS before"),
            F.max_by("value", "seq").alias("after"),
        )
    )
    origin = F.when(is_change(), "stream").otherwise("snapshot").alias("origin")
    return to_status_records(
        comparison.where("after IS NOT NULL").select(*STATUS_KEY, "after.*", origin),
        "origin",
    )


def _build_snapshot_with_additions(
    late_logs: list[BatchLog], state: StatusState
) -> DataFrame:
    """Recompute statuses from the stored snapshot plus the late-arriving pre-cutoff rows."""

    def union_late_rows(table: VersionedStateTable, late_log: BatchLog) -> DataFrame:
        snapshot = table.stored.read(_SNAPSHOT_SEQ).select("id", "after", "version")
        combined = snapshot.union(
            drop_null_ids(late_log.read()).select("id", table.value, "log_offset")
        )
        return combined.select("id", "after.*", "version")

    merchant_log, tag_log = map(
        union_late_rows, (state.merchants, state.tags), late_logs
    )
    merchants, tags = (
        latest_by_key(log, ["id"], "version") for log in (merchant_log, tag_log)
    )
    pairs = Salting.of_logs(GROUP_KEY, tag_log, merchant_log).join(
        tags, get_group_codes(merchants), ["id"], ["cod_ec"]
    )
    return pairs.select(*STATUS_KEY, "status.*")


def _get_snapshot_predicates(
    spark: SparkSession, data: str, tables: TableStore, cutoff: str
) -> tuple[Column, Column]:
    """Return predicates for rows sent before the snapshot cutoff and rows in the files the snapshot read.

    The cutoff and file list are persisted before the snapshot is built. Like Spark's own file listing
    of the logs, the list holds one entry per file.
    """
    path_hash = "xxhash64(_metadata.file_path)"
    if not tables.exists("snapshot_extent"):
        merchant_files, tag_files = (
            load(spark, data, name).selectExpr(f"{path_hash} AS file") for name in _LOGS
        )
        extent = merchant_files.union(tag_files).agg(
            F.unix_micros(instant(cutoff)), F.collect_set("file")
        )
        tables.write("snapshot_extent", extent.toDF("cutoff", "files"))
    extent = tables.read("snapshot_extent").first()
    hash_literals = ", ".join(f"{file_hash}L" for file_hash in extent.files)
    is_snapshot_file = F.expr(
        f"{path_hash} IN ({hash_literals})" if hash_literals else "false"
    )
    return F.col("sent_at") < F.timestamp_micros(F.lit(extent.cutoff)), is_snapshot_file
