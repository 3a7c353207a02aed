"""Tables and streams derived from the tag changelog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.functions.times import parse_change_time, instant
from tagflow.operators.changelog import effective_changes, rekey_records
from tagflow.operators.tables import compact_changelog, current_rows, last_known_rows
from tagflow.records import GROUP_KEY, TAG
from tagflow.sinks.tables import TableStore, register_temp_view
from tagflow.sinks.topics import range_partition_by_key
from tagflow.sources.tables import load


def tag_changes(spark: SparkSession, data: str) -> DataFrame:
    """Register the deduplicated tag records as the ``tag_changes`` view for ad hoc SQL."""
    return register_temp_view(
        "tag_changes", tag_scan_from_offset(spark, data, start="earliest")
    )


def tag_scan_from_offset(
    spark: SparkSession, data: str, *, start: int | str = "middle"
) -> DataFrame:
    """Replay tag records from a starting offset, as a consumer does after an offset reset.

    ``start`` is an offset (which need not exist), ``earliest``, or ``middle`` for the midpoint of the
    minimum and maximum offsets. The filter is pushed down to the scan, so earlier files are skipped.
    """
    log = load(spark, data, "tag_log")
    if start == "middle":
        min_offset, max_offset = log.agg(
            F.min("log_offset"), F.max("log_offset")
        ).first()
        start = "earliest" if min_offset is None else (min_offset + max_offset) // 2
    if start != "earliest":
        log = log.where(F.col("log_offset") >= int(start))
    return log.distinct()


def tags_by_group(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Rekey tag records by group, using the last known group for deletes."""
    records = rekey_records(load(spark, data, "tag_log"), GROUP_KEY, TAG.values)
    partitioned = range_partition_by_key(records, "out_key", "log_offset")
    return TableStore(spark, output).write("tags_by_group", partitioned)


def tag_table(spark: SparkSession, data: str, output: str | None = None) -> DataFrame:
    """Write the latest record for each non-deleted tag to ``tag_table``.

    ``changed_at`` is the record's change time as a timestamp, or null if it cannot be parsed.
    """
    tags = current_rows(load(spark, data, "tag_log"), *TAG.values)
    tags_with_timestamp = tags.withColumn(
        "changed_at", parse_change_time("data_alteracao")
    )
    return TableStore(spark, output).write_named("tag_table", tags_with_timestamp)


def tag_table_per_group(spark: SparkSession, data: str) -> DataFrame:
    """Return the latest tag record for each group, even if the tag has since left the group."""
    return last_known_rows(load(spark, data, "tag_log"), GROUP_KEY, *TAG.columns)


def tag_log_compaction(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    horizon: str = "2024-06-01"
) -> DataFrame:
    """Compact the tag log to the latest record per tag; replaying it yields the same table.

    Tombstones sent since ``horizon`` are retained so that lagging consumers still see them.
    """
    compacted = compact_changelog(load(spark, data, "tag_log"), instant(horizon))
    return TableStore(spark, output).write("tag_log_compacted", compacted)


def tag_effective_changes(spark: SparkSession, data: str) -> DataFrame:
    """Drop no-op tag records before they fan out, and report what each remaining record changes."""
    return effective_changes(load(spark, data, "tag_log"), TAG.values)
