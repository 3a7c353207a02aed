"""Tables and streams derived from the merchant changelog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.functions.columns import all_not_null
from tagflow.operators.changelog import filter_changelog, rekey_changelog, rekey_records
from tagflow.operators.tables import (
    current_rows,
    drop_null_ids,
    last_known_rows,
    latest_by_key,
    filter_upserts,
)
from tagflow.records import GROUP_KEY, MERCHANT
from tagflow.rules import get_enabled_merchants, is_enabled
from tagflow.sinks.tables import TableStore, register_temp_view
from tagflow.sinks.topics import range_partition_by_key
from tagflow.sources.tables import load


def merchant_changes(spark: SparkSession, data: str) -> DataFrame:
    """Register the deduplicated merchant records as the ``merchant_changes`` view for ad hoc SQL."""
    return register_temp_view(
        "merchant_changes", load(spark, data, "merchant_log").distinct()
    )


def merchants_by_id(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Key merchant records by id so that each merchant's history is co-located and sorted by offset."""
    records = drop_null_ids(load(spark, data, "merchant_log")).distinct()
    partitioned = range_partition_by_key(
        records.select(F.col("id").alias("out_key"), "*"), "out_key", "log_offset"
    )
    return TableStore(spark, output).write("merchants_by_id", partitioned)


def merchants_by_code(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Rekey merchant records by business code, using the last known code for deletes."""
    records = rekey_records(
        load(spark, data, "merchant_log"), "cod_ec", MERCHANT.values
    )
    partitioned = range_partition_by_key(records, "out_key", "log_offset")
    return TableStore(spark, output).write("merchants_by_code", partitioned)


def merchant_table(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Write the latest record for each non-deleted merchant to ``merchant_table``."""
    merchants = current_rows(load(spark, data, "merchant_log"), *MERCHANT.values)
    return TableStore(spark, output).write_named("merchant_table", merchants)


def merchant_reduce_latest(spark: SparkSession, data: str) -> DataFrame:
    """Return the last known record for each merchant, including deleted ones, to resolve historical ids."""
    return last_known_rows(load(spark, data, "merchant_log"), "id", *MERCHANT.columns)


def merchant_table_by_code(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Write the most recently updated merchant and the merchant count for each business code."""
    merchants = current_rows(load(spark, data, "merchant_log"), *MERCHANT.values)
    merchants_with_code = merchants.where(all_not_null("cod_ec")).select(
        "cod_ec", "id", "tipo_ec", "liberado_operacao", GROUP_KEY, "log_offset"
    )
    latest_by_code = latest_by_key(
        merchants_with_code, ["cod_ec"], n_merchants=F.count("*")
    )
    return TableStore(spark, output).write("merchant_table_by_code", latest_by_code)


def merchant_change_counts(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Count the upserts for each merchant, ignoring duplicate records."""
    upserts = filter_upserts(drop_null_ids(load(spark, data, "merchant_log")))
    counts = upserts.groupBy("id").agg(
        F.count_distinct("log_offset").alias("n_records")
    )
    return TableStore(spark, output).write(
        "merchant_change_counts", counts.sortWithinPartitions("id")
    )


def enabled_merchants(spark: SparkSession, data: str) -> DataFrame:
    """Return the currently enabled merchants, keyed by group."""
    merchants = get_enabled_merchants(
        load(spark, data, "merchant_log"), "cod_ec", "tipo_ec"
    )
    return merchants.select(F.col(GROUP_KEY).alias("out_key"), *MERCHANT.columns)


def enabled_merchant_records(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Write every upsert marked as enabled, even if a later record disabled the merchant."""
    enabled_records = (
        filter_upserts(load(spark, data, "merchant_log"))
        .where(is_enabled())
        .drop("is_delete")
    )
    return TableStore(spark, output).write(
        "enabled_merchant_records", enabled_records.distinct()
    )


def merchant_changelog_all(spark: SparkSession, data: str) -> DataFrame:
    """Return a changelog of enabled merchants with an upsert or a delete for every input record."""
    return filter_changelog(
        load(spark, data, "merchant_log"), is_enabled(), MERCHANT.values
    )


def merchant_changelog_minimal(spark: SparkSession, data: str) -> DataFrame:
    """Return a changelog of enabled merchants with deletes only for previously emitted merchants."""
    log = load(spark, data, "merchant_log")
    return filter_changelog(log, is_enabled(), MERCHANT.values, minimal=True)


def merchant_changelog_by_group(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Rekey the enabled-merchant changelog by group, retracting disabled, deleted or moved merchants."""
    log = load(spark, data, "merchant_log")
    changes = rekey_changelog(log, GROUP_KEY, is_enabled(), ["cod_ec", "tipo_ec"])
    partitioned = range_partition_by_key(changes, GROUP_KEY, "log_offset")
    return TableStore(spark, output).write("merchant_changelog_by_group", partitioned)
