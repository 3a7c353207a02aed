"""Approximate metrics for capacity planning, computed from mergeable sketches of bounded size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.functions.columns import evaluate_once
from tagflow.functions.plates import normalize_plate
from tagflow.functions.times import parse_change_time, utc_month
from tagflow.operators.tables import filter_upserts
from tagflow.records import GROUP_KEY
from tagflow.sinks.tables import TableStore
from tagflow.sources.tables import load

# 2^14 registers give a standard error of 0.8% and use at most 16 kB (much less for small groups).
_HLL_BITS = 14

# The relative rank error of an approximate quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000

# Enough counters to keep the error of each count below 0.1% of the total row count.
_TRACKED_KEYS = 4_096


def approx_distinct_plates(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Write monthly HyperLogLog sketches and estimate each group's all-time distinct plate count."""
    plates_df = filter_upserts(load(spark, data, "tag_log")).select(
        GROUP_KEY,
        utc_month("sent_at").alias("month_start"),
        evaluate_once(normalize_plate("placa")).alias("plate"),
    )
    by_group_month = plates_df.dropna().groupBy(GROUP_KEY, "month_start")
    sketches_df = by_group_month.agg(
        F.hll_sketch_agg("plate", _HLL_BITS).alias("sketch")
    )
    return plates_per_group(
        TableStore(spark, output).write("plate_sketches", sketches_df)
    )


def plates_per_group(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct plates per group by merging any set of monthly sketches, without rescanning the log."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return sketches_df.groupBy(GROUP_KEY).agg(estimate.alias("n_plates"))


def approx_send_lag(spark: SparkSession, data: str) -> DataFrame:
    """Estimate monthly percentiles of the lag, in seconds, between a tag's change time and send time."""
    lag_seconds = F.unix_seconds("sent_at") - F.unix_seconds(
        parse_change_time("data_alteracao")
    )
    upserts_df = filter_upserts(load(spark, data, "tag_log"))
    lags_df = upserts_df.select(
        "log_offset",
        utc_month("sent_at").alias("month_start"),
        lag_seconds.alias("lag"),
    )
    quantiles = {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}
    return (
        lags_df.distinct()
        .groupBy("month_start")
        .agg(
            F.count("lag").alias("n_records"),
            F.approx_percentile(
                "lag", list(quantiles.values()), _QUANTILE_ACCURACY
            ).alias("at"),
        )
        .where(F.col("n_records") > 0)
        .select(
            "month_start",
            "n_records",
            *[F.col("at")[i].alias(name) for i, name in enumerate(quantiles)],
        )
    )


def approx_hot_keys(
    spark: SparkSession, data: str, *, share: float = 0.01
) -> DataFrame:
    """Find the ids and groups that would overload one topic partition after re-keying.

    Reports every key with at least ``share`` of a log's rows, and no key with less than ``share / 2``.
    A single pass over each log builds a frequent-items sketch per column, without shuffling by key.
    """
    min_share = 0.75 * share
    top_k = int(1 / min_share) + 1
    max_tracked = max(_TRACKED_KEYS, 16 * top_k)

    def find_frequent_keys(kind: str) -> DataFrame:
        key_summaries = [
            F.struct(
                F.lit(key).alias("key_name"),
                F.count(key).alias("n"),
                F.expr(
                    f"approx_top_k({key}, {top_k}, {max_tracked}) FILTER (WHERE {key} IS NOT NULL) AS top"
                ),
            )
            for key in ("id", GROUP_KEY)
        ]
        summary_df = load(spark, data, f"{kind}_log").agg(
            F.array(*key_summaries).alias("columns")
        )
        return summary_df.select(F.lit(kind).alias("kind"), F.inline("columns"))

    candidates_df = find_frequent_keys("merchant").union(find_frequent_keys("tag"))
    return (
        candidates_df.select(
            "kind", "key_name", "n", F.inline("top").alias("key_value", "n_rows")
        )
        .where(F.col("n_rows") >= min_share * F.col("n"))
        .drop("n")
    )
