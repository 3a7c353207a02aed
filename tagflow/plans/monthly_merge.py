"""Incremental monthly merges into the stored status table."""

import hashlib
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.execution import create_scratch_dir, stage, run_concurrently
from tagflow.files import HadoopPath
from tagflow.functions.times import instant, utc_month
from tagflow.operators.changelog import compare_tables, is_change
from tagflow.operators.incremental import rekey_transitions, transitions_at
from tagflow.operators.skew import Salting
from tagflow.operators.tables import latest_by_key, union_all
from tagflow.records import GROUP_KEY, STATUS
from tagflow.rules import (
    STATUS_KEY,
    STATUS_VALUES,
    get_affected_tags,
    to_status_changes,
    merchant_value,
    compute_status_transitions,
    tag_value,
    with_status_names,
)
from tagflow.sinks.batches import ChangeLog
from tagflow.sources.tables import load

_STORED_VALUES = [*STATUS_VALUES, "id_ident", "merged_month"]


def status_table_merge(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    last_month: str | None = None,
) -> DataFrame:
    """Merge each UTC month's status inserts, updates and deletes into ``status_table``.

    Resumes after the last merged month and runs through ``last_month`` (e.g. ``2024-03``) or the last
    month with data. Each month is one commit containing only the changed statuses, with ``merged_month``
    set to that month. Each commit records a digest of its input. If a merged month has late-arriving
    records, it and all later months are recomputed and the table is corrected in one commit, so the
    result always matches a full rebuild. Nothing is written if there is no new input.
    """
    location = f"{output or create_scratch_dir(spark)}/status_table"
    table = ChangeLog(
        spark,
        location,
        f"{STATUS.ddl()}, merged_month date",
        STATUS_KEY,
        spread_by="id",
    )
    metadata = _CommitMetadata(HadoopPath(spark, f"{location}/covered"), table)
    merchant_log = load(spark, data, "merchant_log")
    tag_log = with_status_names(load(spark, data, "tag_log"))

    digests = _compute_monthly_input_digests(merchant_log, tag_log)
    commits = metadata.committed()
    last_merged_month = commits[max(commits)][0] if commits else date.min
    last_valid_seq = max(
        (
            seq
            for seq, (month, digest) in commits.items()
            if digests.get(month) == digest
        ),
        default=0,
    )
    base_months = [commits[last_valid_seq][0]] if last_valid_seq else []
    end_month = (
        max(last_merged_month, date.fromisoformat(f"{last_month}-01"))
        if last_month
        else date.max
    )
    months = [
        month for month in digests if [month] > base_months and month <= end_month
    ]

    changes = (
        _compute_monthly_changes(base_months, months, merchant_log, tag_log)
        if months
        else {}
    )
    if last_valid_seq != max(commits, default=0):
        stale_months = [month for month in months if month <= last_merged_month]
        corrected_through = max([*base_months, *stale_months], default=date.min)
        correction = _compute_corrective_changes(
            table, last_valid_seq, [changes.pop(month) for month in stale_months]
        )
        table.emit(
            correction,
            metadata.add(corrected_through, digests.get(corrected_through, "none")),
        )
    for month, month_changes in changes.items():
        table.emit(month_changes, metadata.add(month, digests[month]))
    return table.publish("status_table")


class _CommitMetadata:
    """Tracks each commit's month and input digest in marker directory names.

    A marker is written before its commit and only takes effect once the commit completes.
    """

    def __init__(self, metadata_dir: HadoopPath, table: ChangeLog):
        self._folder, self._table = metadata_dir, table
        entries = [name.split("_") for name in metadata_dir.names()]
        self._all = {
            int(seq): (date.fromisoformat(month), digest)
            for seq, month, digest in entries
        }

    def committed(self) -> dict[int, tuple[date, str]]:
        """Return the month and input digest of each completed commit, keyed by sequence number.

        A commit without metadata has unknown input, so it is treated as stale and corrected.
        """
        return {
            seq: self._all.get(seq, (date.max, ""))
            for seq in self._table.changes.numbers
        }

    def add(self, month: date, digest: str) -> int:
        """Record metadata for the next commit and return its sequence number."""
        seq = max([0, *self._all, *self._table.changes.numbers]) + 1
        self._folder.make(f"{seq:06d}_{month}_{digest}")
        self._all[seq] = month, digest
        return seq


def _compute_monthly_input_digests(
    merchant_log: DataFrame, tag_log: DataFrame
) -> dict[date, str]:
    """Map each month with data, in order, to a cumulative digest of record offsets through that month."""
    merchant_hashes, tag_hashes = (
        log.select(
            utc_month("sent_at").alias("month"),
            F.xxhash64(F.lit(log_index), "log_offset").alias("record"),
        )
        for log_index, log in enumerate((merchant_log, tag_log))
    )
    summaries = (
        merchant_hashes.union(tag_hashes)
        .groupBy("month")
        .agg(F.count("*"), F.bit_xor("record"))
    )
    hasher, digests = hashlib.sha256(), {}
    for summary in sorted(summaries.collect()):
        hasher.update("/".join(map(str, summary)).encode())
        digests[summary.month] = hasher.hexdigest()[:16]
    return digests


def _compute_monthly_changes(
    base_months: list[date],
    months: list[date],
    merchant_log: DataFrame,
    tag_log: DataFrame,
) -> dict[date, DataFrame]:
    """Compute each month's status changes, starting from the single month in ``base_months``, if any.

    The logs are aggregated once for all months. An unchanged tag is included only for months in which
    its group's merchant codes changed.
    """
    month_ends = [
        instant(f"{month + timedelta(days=31):%Y-%m-01}")
        for month in [*base_months, *months]
    ]

    def get_monthly_transitions(log: DataFrame, value: Column) -> DataFrame:
        return rekey_transitions(
            transitions_at(log, value, month_ends).where(
                F.col("step") >= len(base_months)
            ),
            GROUP_KEY,
        )

    merchants, salting = run_concurrently(
        tag_log.sparkSession,
        partial(
            stage,
            get_monthly_transitions(merchant_log, merchant_value()),
            partition_by="step",
        ),
        partial(Salting.of_logs, GROUP_KEY, tag_log, merchant_log),
    )
    tags = stage(
        get_affected_tags(
            get_monthly_transitions(tag_log, tag_value()), merchants, "step"
        ),
        partition_by="step",
    )

    def get_month_changes(step: int, month: date) -> DataFrame:
        in_month = F.col("step") == step
        status_changes = to_status_changes(
            compute_status_transitions(
                tags.where(in_month), merchants.where(in_month), salting
            )
        )
        return status_changes.select(
            *STATUS_KEY,
            F.col("after").withField("merged_month", F.lit(month)).alias("after"),
        )

    return {
        month: get_month_changes(step, month)
        for step, month in enumerate(months, len(base_months))
    }


def _compute_corrective_changes(
    table: ChangeLog, last_valid_seq: int, changes: list[DataFrame]
) -> DataFrame:
    """Diff the current table against the snapshot at ``last_valid_seq`` with ``changes`` applied."""
    snapshot = table.read(last_valid_seq).select(
        *STATUS_KEY, F.struct(*_STORED_VALUES).alias("after")
    )
    batches = [
        df.withColumn("step", F.lit(step))
        for step, df in enumerate([snapshot, *changes])
    ]
    latest = latest_by_key(union_all(batches), STATUS_KEY, "step")
    expected = latest.where("after IS NOT NULL").select(*STATUS_KEY, "after.*")
    return compare_tables(table.read(), expected, STATUS_KEY, _STORED_VALUES).where(
        is_change()
    )
