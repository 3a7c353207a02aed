"""Detect anomalies against each merchant's historical baseline before the changes fan out to tags."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagflow.execution import stage
from tagflow.functions.times import utc_day
from tagflow.operators.changelog import is_matching_upsert, with_previous
from tagflow.records import GROUP_KEY
from tagflow.rules import is_enabled
from tagflow.sinks.tables import TableStore
from tagflow.sources.tables import load

# Weight of the prior (the mean across all merchants), expressed in a merchant's own active days.
PRIOR_DAYS = 5


def merchant_change_anomalies(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    min_surprise: float = 2.0
) -> DataFrame:
    """Flag days on which a merchant had unusually many records, deactivations or group changes.

    Returns one row per merchant, UTC day and ``kind`` (``flood``, ``switch_off`` or ``move``), with
    the first and last offsets of the affected records so they can be withheld. ``expected`` uses
    earlier days only: it is the merchant's mean per active day, shrunk towards the global mean
    when the merchant has little history. A ``surprise`` of s means that a Poisson count with that
    mean reaches ``n_events`` with probability at most 10^-s.
    """
    scored_df = score_activity(daily_activity(load(spark, data, "merchant_log")))
    anomalies_df = scored_df.where(F.col("surprise") >= min_surprise)
    return TableStore(spark, output).write("merchant_change_anomalies", anomalies_df)


def daily_activity(merchant_log: DataFrame) -> DataFrame:
    """Return the event count and offset range per merchant, active day and event kind."""
    states_df = merchant_log.select(
        "id",
        "log_offset",
        utc_day("sent_at").alias("day"),
        is_matching_upsert(is_enabled()).alias("enabled"),
        F.when(~F.col("is_delete"), F.col(GROUP_KEY)).alias("home"),
    )
    event_conditions = {
        "flood": F.lit(True),
        "switch_off": F.col("previous.enabled") & ~F.col("enabled"),
        "move": F.col("previous.home") != F.col("home"),
    }
    event_summaries = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.count_if(condition).alias("n_events"),
            F.min(F.when(condition, F.col("log_offset"))).alias("first_offset"),
            F.max(F.when(condition, F.col("log_offset"))).alias("last_offset"),
        )
        for kind, condition in event_conditions.items()
    ]
    by_merchant_day = with_previous(states_df, "enabled", "home").groupBy("id", "day")
    return by_merchant_day.agg(F.array(*event_summaries).alias("kinds")).select(
        "id", "day", F.inline("kinds")
    )


def score_activity(activity_df: DataFrame) -> DataFrame:
    """Add the ``expected`` event count, based on earlier days, and the ``surprise`` anomaly score."""
    activity_df = stage(activity_df)
    # Both windows have one row per day in each partition, regardless of a merchant's record volume.
    history_window = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    global_window = history_window.partitionBy("kind")
    merchant_window = history_window.partitionBy("id", "kind")
    global_events = F.zeroifnull(F.sum("n_events").over(global_window))
    global_days = F.zeroifnull(F.sum("n_days").over(global_window))
    baseline_df = stage(
        activity_df.groupBy("kind", "day")
        .agg(F.sum("n_events").alias("n_events"), F.count("*").alias("n_days"))
        .select("kind", "day", ((global_events + 1) / (global_days + 1)).alias("usual"))
    )
    merchant_events = F.zeroifnull(F.sum("n_events").over(merchant_window))
    merchant_days = F.count("*").over(merchant_window)
    smoothed_mean = (merchant_events + PRIOR_DAYS * F.col("usual")) / (
        merchant_days + PRIOR_DAYS
    )
    observed = F.col("n_events")
    expected = F.col("expected")
    # The Chernoff bound on the upper tail of a Poisson distribution.
    surprise = (
        observed * F.log(observed / expected) - (observed - expected)
    ) / math.log(10)
    return (
        activity_df.join(baseline_df, ["kind", "day"])
        .select(*activity_df.columns, smoothed_mean.alias("expected"))
        .withColumn("surprise", F.when(observed > expected, surprise).otherwise(0.0))
    )
