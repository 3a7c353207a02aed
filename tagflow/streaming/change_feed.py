"""Change feed of every intermediate status change, including those reverted later in the same batch."""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.execution import stage, estimate_num_partitions, run_concurrently
from tagflow.functions.columns import all_not_null
from tagflow.operators.changelog import is_change
from tagflow.operators.history import MIN_TIME, MAX_TIME, join_spans
from tagflow.operators.incremental import rekey_transitions
from tagflow.operators.skew import Salting
from tagflow.operators.tables import drop_null_ids
from tagflow.operators.timeline import Timeline, following, max_before, previous
from tagflow.records import GROUP_KEY
from tagflow.sinks.batches import BatchLog
from tagflow.streaming.run import StreamRun
from tagflow.streaming.state import Members, StatusState, VersionedStateTable
from tagflow.streaming.status import PAIR_KEY, PAIR_SCHEMA, pair_value, read_logs

# Consumers apply changes in this order.
FEED_ORDER = ["seq", "caused_at", "cause", "cause_offset"]

_SCHEMA = (
    f"caused_at timestamp, cause string, cause_offset bigint, op string, {PAIR_SCHEMA}"
)


def status_change_feed(
    spark: SparkSession, data: str, run: StreamRun | None = None
) -> DataFrame:
    """Emit the same status upserts and deletes as record-at-a-time processing, in the same order.

    Changes are keyed by group, merchant and tag, and reference the record that caused them. Batches are
    ordered by ``seq``. Within a batch, a record takes effect at its send time, but never before earlier
    records with the same id (``caused_at``). On ties, merchants precede tags, then offsets decide.
    Records that change no status, or arrive after a newer record with the same id, produce no output.

    Each batch reads all available data from both logs, ignoring the run's batch size limits. Limiting each
    log by size would let the shorter one run ahead, joining old tag changes to later merchant versions.

    To avoid replaying a whole group in one task, each side's records are converted to validity intervals,
    and each change is matched to the other side's intervals with a point-in-time join.
    """
    run = replace(
        run or StreamRun.in_scratch(spark), batch_bytes=None, batch_files=None
    )
    streams = read_logs(spark, data, run)
    state = StatusState(run.output, *streams)
    feed = BatchLog(spark, run.location("status_change_feed"), _SCHEMA)

    def process_batch(merchant_rows: DataFrame, tag_rows: DataFrame, seq: int) -> None:
        merchants, tags = run_concurrently(
            spark,
            partial(_changes, merchant_rows, state.merchants, seq),
            partial(_changes, tag_rows, state.tags, seq),
        )
        merchant_feed, tag_feed = run_concurrently(
            spark,
            lambda: _build_feed_from_merchant_changes(
                merchants,
                tags,
                state.tags.members(merchants.select(GROUP_KEY), seq - 1),
            ),
            lambda: _build_feed_from_tag_changes(
                tags,
                merchants,
                state.merchants.members(tags.select(GROUP_KEY), seq - 1),
            ),
        )
        feed.append(
            merchant_feed.union(tag_feed).sortWithinPartitions(
                *FEED_ORDER[1:], *PAIR_KEY
            ),
            seq,
        )

    run.follow_both(*streams, process_batch)
    return feed.read()


def _changes(rows: DataFrame, table: VersionedStateTable, seq: int) -> DataFrame:
    """Apply a batch to the state and return each record's transition by group, valid from ``at`` to ``until``.

    Each id's stored value is added to its records as a seed row that sorts just after the stored offset.
    Records that sort before the seed row are stale and are dropped. The ``before`` value keeps only the
    group key, which is all a retraction needs.
    """
    records = drop_null_ids(rows).select(
        "id",
        _offset_sort_key("log_offset").alias("place"),
        table.value.alias("after"),
        "log_offset",
        F.unix_micros("sent_at").alias("sent"),
    )
    seed_sort_key = F.coalesce(
        _offset_sort_key("version_before") + 1, _offset_sort_key(F.lit(-(2**63))) - 1
    )
    seed_rows = table.apply(rows, seq).select(
        "id", seed_sort_key.alias("place"), F.col("before").alias("after")
    )
    is_seed = F.isnull("log_offset")
    changes = (
        Timeline.of(
            records.unionByName(seed_rows, allowMissingColumns=True), ["id"], "place"
        )
        .scan(
            opened=previous(F.when(is_seed, True)),
            earlier=previous(F.struct("after")),
            clock=max_before(F.col("sent")),
        )
        .with_columns(before=F.col("earlier.after"), at=F.greatest("sent", "clock"))
        .where(F.col("opened") & ~is_seed & is_change())
        .scan(until=following(F.col("at")))
        .rows()
    )
    before = F.struct(F.col("before")[GROUP_KEY].alias(GROUP_KEY)).alias("before")
    return rekey_transitions(
        stage(changes.select("id", "log_offset", "at", "until", before, "after")),
        GROUP_KEY,
    )


def _offset_sort_key(offset: Column | str) -> Column:
    """Double the offset to leave a gap between consecutive values, using a decimal to avoid overflow."""
    return (F.col(offset) if isinstance(offset, str) else offset).cast(
        "decimal(20, 0)"
    ) * 2


def _build_feed_from_merchant_changes(
    changes: DataFrame, tag_changes: DataFrame, tags: Members
) -> DataFrame:
    salting = _plan_join_salting(changes, tag_changes, tags)
    # Merchant changes come first on timestamp ties, so shift the tag intervals one microsecond later.
    intervals = _build_validity_intervals(tag_changes, tags.rows).withColumns(
        {bound: F.col(bound) + 1 for bound in ("start", "end")}
    )
    pairs = join_spans(
        _rename_id_to_merchant_id(changes),
        intervals,
        salting,
        ["log_offset"],
        ["id", "start"],
    )
    return _to_change_feed(
        pairs, "merchant", pair_value(F.col("value"), F.col("after"))
    )


def _build_feed_from_tag_changes(
    changes: DataFrame, merchant_changes: DataFrame, merchants: Members
) -> DataFrame:
    salting = _plan_join_salting(changes, merchant_changes, merchants)
    intervals = _rename_id_to_merchant_id(
        _build_validity_intervals(merchant_changes, merchants.rows)
    )
    pairs = join_spans(
        changes, intervals, salting, ["log_offset"], ["merchant_id", "start"]
    )
    return _to_change_feed(pairs, "tag", pair_value(F.col("after"), F.col("value")))


def _plan_join_salting(
    changes: DataFrame, other_changes: DataFrame, other_members: Members
) -> Salting:
    """Plan salting from the join's estimated output size, so each task can sort its partition in memory.

    A member has one value at a time, so a change matches at most one interval per member of its group.
    """
    counts = (
        changes.selectExpr(
            GROUP_KEY, "1 AS n_changes", "0 AS n_members", "0 AS n_spans"
        )
        .union(other_members.sized_by.selectExpr(GROUP_KEY, "0", "1", "1"))
        .union(
            other_changes.groupBy(GROUP_KEY, "id")
            .count()
            .selectExpr(GROUP_KEY, "0", "1", "count")
        )
    )
    sizes = counts.groupBy(GROUP_KEY).agg(
        F.expr("sum(n_changes) * (sum(n_members) + 1) + sum(n_spans) AS n")
    )
    num_partitions = estimate_num_partitions(
        changes.sparkSession, sizes.agg(F.sum("n")).first()[0] or 0
    )
    return Salting.measure(
        GROUP_KEY,
        changes,
        other_members.sized_by.union(other_changes.select(GROUP_KEY)),
        num_partitions,
    )


def _build_validity_intervals(changes: DataFrame, stored: DataFrame) -> DataFrame:
    """Build a validity interval for each ``value`` of a member. The stored value is valid until the first change."""

    def to_intervals(rows: DataFrame, start: Column) -> DataFrame:
        end = F.coalesce("until", F.lit(MAX_TIME)).alias("end")
        upserts = rows.where(all_not_null("after"))
        return upserts.select(
            GROUP_KEY, "id", F.col("after").alias("value"), start.alias("start"), end
        )

    initial_values = stored.join(
        changes.groupBy("id").agg(F.min("at").alias("until")), "id", "left"
    )
    return to_intervals(changes, F.col("at")).union(
        to_intervals(initial_values, F.lit(MIN_TIME))
    )


def _to_change_feed(pairs: DataFrame, cause: str, status: Column) -> DataFrame:
    return pairs.withColumn("status", status).select(
        F.timestamp_micros("at").alias("caused_at"),
        F.lit(cause).alias("cause"),
        F.col("log_offset").alias("cause_offset"),
        F.when(F.isnull("status"), "D").otherwise("U").alias("op"),
        *PAIR_KEY,
        "status.*",
    )


def _rename_id_to_merchant_id(rows: DataFrame) -> DataFrame:
    return rows.withColumnRenamed("id", "merchant_id")
