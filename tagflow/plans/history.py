"""Change history of merchants, tags and groups."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagflow.functions.columns import all_not_null
from tagflow.functions.times import instant, start_of_day, to_utc, utc_day, utc_month
from tagflow.operators.changelog import (
    with_key_changes,
    is_matching_upsert,
    explode_ops,
)
from tagflow.operators.history import (
    count_covering_spans,
    effective_spans,
    collapse_runs,
)
from tagflow.operators.tables import filter_upserts
from tagflow.records import GROUP_KEY, MERCHANT
from tagflow.rules import is_enabled
from tagflow.sinks.tables import TableStore
from tagflow.sources.tables import load


def merchant_history(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 merchant history, with each version's validity range in offsets and time.

    Consecutive records with identical values form one version. Open-ended versions are current.
    """
    versions = filter_upserts(
        collapse_runs(load(spark, data, "merchant_log"), MERCHANT.values)
    ).select(
        "id",
        F.col("log_offset").alias("from_offset"),
        F.col("closer.log_offset").alias("to_offset"),
        F.col("sent_at").alias("valid_from"),
        F.col("closer.sent_at").alias("valid_to"),
        *MERCHANT.values,
        "n_records",
    )
    return TableStore(spark, output).write("merchant_history", versions)


def tag_block_spells(spark: SparkSession, data: str) -> DataFrame:
    """Return each period in which a tag was blocked for insufficient balance, with its end reason."""
    blocked_periods = filter_upserts(
        collapse_runs(load(spark, data, "tag_log"), ["bloqueio_saldo"])
    ).where("bloqueio_saldo")
    end_reason = (
        F.when(F.col("closer").isNull(), "open")
        .when(F.col("closer.is_delete"), "deleted")
        .when(F.col("closer.bloqueio_saldo").isNull(), "unknown")
        .otherwise("released")
    )
    return blocked_periods.select(
        "id",
        F.col("log_offset").alias("from_offset"),
        F.col("sent_at").alias("blocked_at"),
        F.col("closer.sent_at").alias("ended_at"),
        end_reason.alias("ending"),
        "n_records",
    )


def merchant_uptime(
    spark: SparkSession,
    data: str,
    *,
    since: str = "2024-01-01",
    until: str = "2024-07-01",
) -> DataFrame:
    """Compute each merchant's enabled time per UTC month, as a duration and a fraction of the month."""
    spans = effective_spans(load(spark, data, "merchant_log"), ["liberado_operacao"])
    spans = _clip_intervals(spans.where(is_enabled()), to_utc(since), to_utc(until))
    first_ts = F.timestamp_micros("start")
    last_ts = F.timestamp_micros(F.col("end") - 1)
    months = F.sequence(
        utc_month(first_ts), utc_month(last_ts), F.expr("INTERVAL 1 MONTH")
    )
    month_start_micros = F.unix_micros(start_of_day("month_start"))
    month_end_micros = F.unix_micros(start_of_day(F.add_months("month_start", 1)))
    return (
        spans.withColumn("month_start", F.explode(months))
        .groupBy("id", "month_start")
        .agg(
            F.sum(
                F.least("end", month_end_micros)
                - F.greatest("start", month_start_micros)
            ).alias("enabled_micros")
        )
        .withColumn(
            "enabled_share",
            F.col("enabled_micros") / (month_end_micros - month_start_micros),
        )
    )


def group_daily_tags(
    spark: SparkSession,
    data: str,
    *,
    first_day: str = "2024-01-01",
    last_day: str = "2024-06-30",
) -> DataFrame:
    """Count each group's current, active and blocked tags at the end of every UTC day.

    To avoid exploding tags by day, each tag state contributes +1 to its group on its start day
    and -1 on its end day. Only the per-group running totals are forward-filled.
    """
    spans = effective_spans(
        load(spark, data, "tag_log"), [GROUP_KEY, "ativo", "bloqueio_saldo"]
    )
    spans = _clip_intervals(
        spans, to_utc(first_day), to_utc(last_day) + timedelta(days=1)
    )
    metrics = {
        "n_tags": F.lit(True),
        "n_active": F.col("ativo"),
        "n_blocked": F.col("bloqueio_saldo"),
    }
    daily_deltas = (
        spans.where(all_not_null(GROUP_KEY))
        .selectExpr("*", "stack(2, start, 1, `end`, -1) AS (at, step)")
        .groupBy(GROUP_KEY, utc_day(F.timestamp_micros("at")).alias("day"))
        .agg(
            *[
                F.sum(F.when(condition, F.col("step")).otherwise(0)).alias(name)
                for name, condition in metrics.items()
            ]
        )
    )
    # Window partitions stay small: at most one row per group per day, regardless of tag count.
    group_window = Window.partitionBy(GROUP_KEY).orderBy("day")
    running_totals = daily_deltas.select(
        GROUP_KEY,
        "day",
        F.lead("day").over(group_window).alias("next_day"),
        *[F.sum(name).over(group_window).alias(name) for name in metrics],
    ).where(F.col("n_tags") > 0)
    days = F.sequence("day", F.date_sub("next_day", 1))
    return running_totals.select(
        F.explode(days).alias("snapshot_day"), GROUP_KEY, *metrics
    )


def group_moves(spark: SparkSession, data: str) -> DataFrame:
    """Aggregate merchant and tag moves between groups, which trigger downstream retractions."""

    def get_moves(kind: str) -> DataFrame:
        group_key = F.when(~F.col("is_delete"), F.col(GROUP_KEY))
        changes = with_key_changes(
            load(spark, data, f"{kind}_log"), group_key, "sent_at"
        )
        return changes.where(F.col("old_key") != F.col("new_key")).withColumn(
            "kind", F.lit(kind)
        )

    return (
        get_moves("merchant")
        .unionByName(get_moves("tag"))
        .groupBy(
            "kind",
            F.col("old_key").alias("from_group"),
            F.col("new_key").alias("to_group"),
        )
        .agg(
            F.count("*").alias("n_moves"),
            F.count_distinct("id").alias("n_ids"),
            F.max("sent_at").alias("last_moved_at"),
        )
    )


def merchant_change_fanout(spark: SparkSession, data: str) -> DataFrame:
    """Count the tags whose status is affected each time a merchant joins or leaves a group."""
    merchant_log = load(spark, data, "merchant_log")
    tag_log = load(spark, data, "tag_log")
    old_key = F.col("old_key")
    new_key = F.col("new_key")
    changes = with_key_changes(
        merchant_log,
        F.when(is_matching_upsert(is_enabled()), F.col(GROUP_KEY)),
        "sent_at",
    )
    events = explode_ops(
        changes.where(~old_key.eqNullSafe(new_key)),
        GROUP_KEY,
        leave=old_key,
        join=new_key,
    )
    memberships = effective_spans(tag_log, [GROUP_KEY]).where(all_not_null(GROUP_KEY))
    fanout = count_covering_spans(
        events.withColumn("at", F.unix_micros("sent_at")),
        memberships,
        GROUP_KEY,
        sized_by=tag_log.select(GROUP_KEY).union(merchant_log.select(GROUP_KEY)),
    )
    return fanout.select(
        "log_offset",
        "op",
        "id",
        "sent_at",
        GROUP_KEY,
        F.col("covering").alias("n_tags"),
    )


def _clip_intervals(spans: DataFrame, since: datetime, until: datetime) -> DataFrame:
    clipped_bounds = {
        "start": F.greatest("start", F.unix_micros(instant(since))),
        "end": F.least("end", F.unix_micros(instant(until))),
    }
    return spans.withColumns(clipped_bounds).where(F.col("start") < F.col("end"))
