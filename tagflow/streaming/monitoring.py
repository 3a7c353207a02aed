"""Metrics and alerts for the input topics. Late records update earlier results, with no lateness limit."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagflow.functions.times import SECONDS_PER_HOUR, period_number
from tagflow.operators.changelog import compare_tables, is_change, is_matching_upsert
from tagflow.operators.tables import drop_null_ids, filter_upserts
from tagflow.rules import is_enabled
from tagflow.sinks.batches import ChangeLog, UpsertTable
from tagflow.streaming.deliveries import deduplicate_stream
from tagflow.streaming.run import StreamRun

# Maximum gap between consecutive records in the same burst.
BURST_GAP_SECONDS = 30 * 60
MIN_BURST_RECORDS = 3

_ALERT_SCHEMA = "first_at timestamp, last_at timestamp, n_records bigint, n_enabled bigint, ends_enabled boolean"


def stream_hourly_tag_changes(
    spark: SparkSession, data: str, run: StreamRun | None = None
) -> DataFrame:
    """Count the tag records, deletes, deactivations and balance blocks sent in each UTC hour."""
    run = run or StreamRun.in_scratch(spark)
    metrics = {
        "n_records": F.lit(True),
        "n_deletes": F.col("is_delete"),
        "n_inactive": is_matching_upsert(~F.col("ativo")),
        "n_blocked": is_matching_upsert(F.col("bloqueio_saldo")),
    }
    records = run.read_table(spark, data, "tag_log").select(
        "log_offset",
        period_number("sent_at", SECONDS_PER_HOUR).alias("hour"),
        *[condition.cast("int").alias(name) for name, condition in metrics.items()],
    )
    schema = ", ".join(f"{name} bigint" for name in ["hour", *metrics])
    hourly_counts = UpsertTable(
        spark, run.location("hourly_tag_changes"), schema, ["hour"]
    )
    aggregates = {name: F.sum(name) for name in metrics}
    run.follow(
        deduplicate_stream(records),
        lambda batch, seq: hourly_counts.accumulate(batch, seq, aggregates),
    )
    hour_start = F.timestamp_seconds(F.col("hour") * SECONDS_PER_HOUR)
    return hourly_counts.read().select(hour_start.alias("hour_start"), *metrics)


def stream_merchant_flapping(
    spark: SparkSession, data: str, run: StreamRun | None = None
) -> DataFrame:
    """Alert on bursts of at least three records in which a merchant is both enabled and disabled.

    Session windows would need a watermark and drop late records. Instead, records are pre-aggregated
    into tumbling windows (cells) as long as the session gap, so a cell never spans two bursts. Each batch
    recomputes its merchants' bursts from their cells. If a late record extends an alert or merges it
    with another, the alert is retracted and replaced.
    """
    run = run or StreamRun.in_scratch(spark)
    cell_schema = f"id bigint, cell bigint, {_ALERT_SCHEMA}, last_offset bigint"
    cells = UpsertTable(
        spark,
        run.location("burst_cells"),
        cell_schema,
        ["id", "cell"],
        bucketed=True,
        private=True,
    )
    alert_schema = f"id bigint, {_ALERT_SCHEMA}"
    alert_key = ["id", "first_at"]
    alerts = ChangeLog(
        spark, run.location("flapping_alerts"), alert_schema, alert_key, bucketed=True
    )
    value_columns = ["last_at", "n_records", "n_enabled", "ends_enabled"]

    def process_batch(batch: DataFrame, seq: int) -> None:
        affected_ids = cells.accumulate(
            _to_activity_intervals(batch), seq, _interval_aggregates()
        ).select("id")
        flapping = _sessionize_bursts(cells.lookup(affected_ids, seq)).where(
            (F.col("n_records") >= MIN_BURST_RECORDS)
            & F.col("n_enabled").between(1, F.col("n_records") - 1)
        )
        transitions = compare_tables(
            alerts.lookup(affected_ids, seq - 1), flapping, alerts.keys, value_columns
        )
        alerts.emit(transitions.where(is_change()), seq)

    records = filter_upserts(drop_null_ids(run.read_table(spark, data, "merchant_log")))
    records = records.select(
        "id", "log_offset", "sent_at", is_enabled().alias("enabled")
    )
    run.follow(deduplicate_stream(records), process_batch)
    return alerts.read()


def _to_activity_intervals(records: DataFrame) -> DataFrame:
    """Convert each record to a single-record activity interval that can be aggregated into cells and bursts."""
    return records.select(
        "id",
        period_number("sent_at", BURST_GAP_SECONDS).alias("cell"),
        F.col("sent_at").alias("first_at"),
        F.col("sent_at").alias("last_at"),
        F.lit(1).alias("n_records"),
        F.col("enabled").cast("int").alias("n_enabled"),
        F.col("enabled").alias("ends_enabled"),
        F.col("log_offset").alias("last_offset"),
    )


def _interval_aggregates() -> dict[str, Column]:
    return {
        "first_at": F.min("first_at"),
        "last_at": F.max("last_at"),
        "n_records": F.sum("n_records"),
        "n_enabled": F.sum("n_enabled"),
        "ends_enabled": F.max_by("ends_enabled", "last_offset"),
        "last_offset": F.max("last_offset"),
    }


def _sessionize_bursts(cells: DataFrame) -> DataFrame:
    # A merchant has at most 48 cells per day, regardless of its record count.
    window = Window.partitionBy("id").orderBy("cell")
    gap_micros = F.unix_micros("first_at") - F.unix_micros(
        F.lag("last_at").over(window)
    )
    return (
        cells.withColumn("opens", gap_micros > BURST_GAP_SECONDS * 1_000_000)
        .withColumn("burst", F.count_if("opens").over(window))
        .groupBy("id", "burst")
        .agg(
            *[
                aggregate.alias(name)
                for name, aggregate in _interval_aggregates().items()
            ]
        )
    )
