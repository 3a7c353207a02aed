"""Streaming jobs that track the enabled merchants in each group."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.execution import cached
from tagflow.functions.columns import all_not_null
from tagflow.operators.changelog import is_change, is_matching_upsert
from tagflow.operators.incremental import rekey_transitions
from tagflow.operators.tables import drop_null_ids, filter_upserts
from tagflow.records import GROUP_KEY, MERCHANT, ROSTER
from tagflow.rules import is_enabled, build_rosters
from tagflow.sinks.batches import ChangeLog, UpsertTable
from tagflow.streaming.deliveries import deduplicate_stream
from tagflow.streaming.run import StreamRun
from tagflow.streaming.state import GroupedStateTable, VersionedStateTable

_STATE = "merchant_state"


def stream_enabled_by_group(
    spark: SparkSession, data: str, run: StreamRun | None = None
) -> DataFrame:
    """Emit a changelog of enabled merchants by group and return the resulting snapshot.

    When a merchant is disabled, deleted or moved, it is retracted only from the group that currently
    contains it.
    """
    run = run or StreamRun.in_scratch(spark)
    stream = run.read_table(spark, data, "merchant_log")
    merchant_state = VersionedStateTable(
        run.location(_STATE),
        stream,
        _value_if_enabled("cod_ec", "tipo_ec", "log_offset"),
    )
    schema = f"{MERCHANT.ddl(GROUP_KEY, 'id', 'cod_ec', 'tipo_ec')}, log_offset bigint"
    enabled_log = ChangeLog(
        spark, run.location("enabled_by_group"), schema, [GROUP_KEY, "id"]
    )

    def process_batch(batch: DataFrame, seq: int) -> None:
        changes = rekey_transitions(merchant_state.apply(batch, seq), GROUP_KEY)
        enabled_log.emit(
            changes.withColumn("after", F.col("after").dropFields(GROUP_KEY)), seq
        )

    run.follow(stream, process_batch)
    return enabled_log.read()


def stream_group_counts(
    spark: SparkSession, data: str, run: StreamRun | None = None
) -> DataFrame:
    """Maintain running counts per group of merchant records received and merchants currently enabled."""
    run = run or StreamRun.in_scratch(spark)
    stream = drop_null_ids(run.read_table(spark, data, "merchant_log"))
    stream = stream.select(
        "log_offset", "id", GROUP_KEY, "liberado_operacao", "is_delete"
    )
    merchant_state = VersionedStateTable(
        run.location(_STATE), stream, _value_if_enabled()
    )
    schema = f"{GROUP_KEY} bigint, n_records bigint, n_enabled bigint"
    counts = UpsertTable(
        spark, run.location("group_counts"), schema, [GROUP_KEY], bucketed=True
    )

    def to_deltas(
        rows: DataFrame, records_delta: int, enabled_delta: Column
    ) -> DataFrame:
        return rows.select(
            GROUP_KEY,
            F.lit(records_delta).alias("n_records"),
            enabled_delta.alias("n_enabled"),
        )

    def process_batch(batch: DataFrame, seq: int) -> None:
        with cached(batch):
            upserts = filter_upserts(batch).where(all_not_null(GROUP_KEY))
            changes = rekey_transitions(
                merchant_state.apply(batch, seq), GROUP_KEY
            ).where(is_change())
            enabled_delta = F.when(F.isnull("after"), -1).otherwise(1)
            deltas = to_deltas(upserts, 1, F.lit(0)).union(
                to_deltas(changes, 0, enabled_delta)
            )
            counts.accumulate(
                deltas, seq, {name: F.sum(name) for name in ("n_records", "n_enabled")}
            )

    run.follow(deduplicate_stream(stream), process_batch)
    return counts.read()


def stream_group_list(
    spark: SparkSession, data: str, run: StreamRun | None = None
) -> DataFrame:
    """Republish a group's list of enabled merchants whenever it changes; delete it when empty."""
    run = run or StreamRun.in_scratch(spark)
    stream = run.read_table(spark, data, "merchant_log")
    merchant_state = GroupedStateTable(
        run.location(_STATE),
        stream,
        _value_if_enabled("cod_ec", "tipo_ec", "liberado_operacao"),
    )
    schema = f"{GROUP_KEY} bigint, n_ecs bigint, {ROSTER.ddl('ecs')}"
    roster_log = ChangeLog(spark, run.location("group_lists"), schema, [GROUP_KEY])

    def process_batch(batch: DataFrame, seq: int) -> None:
        changed_groups = (
            rekey_transitions(merchant_state.apply(batch, seq), GROUP_KEY)
            .where(is_change())
            .select(GROUP_KEY)
        )
        members = merchant_state.members(changed_groups, seq).rows.select(
            "id", "after.*"
        )
        updated_rosters = build_rosters(members).select(
            GROUP_KEY, F.struct("n_ecs", "ecs").alias("after")
        )
        roster_log.emit(
            changed_groups.distinct().join(updated_rosters, GROUP_KEY, "left"), seq
        )

    run.follow(stream, process_batch)
    return roster_log.read()


def _value_if_enabled(*columns: str) -> Column:
    return F.when(is_matching_upsert(is_enabled()), F.struct(GROUP_KEY, *columns))
