"""Reduce changelogs to tables holding the latest record per key.

A changelog has an ``id``, a ``log_offset`` that orders its records, an ``is_delete`` flag and
value columns. Rows with equal offsets are duplicates of one record. Every reduction here uses
partial aggregation, so a hot key shuffles only one row per task. They also work on streams.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagflow.functions.columns import all_not_null, evaluate_once


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column | str = "log_offset",
    **extra_aggs: Column,
) -> DataFrame:
    """Return the row with the highest ``order_by`` value for each key, plus any extra aggregates."""
    value_cols = [column for column in df.columns if column not in keys]
    latest = df.withColumn("_row", evaluate_once(F.struct(*value_cols))).groupBy(*keys)
    latest = latest.agg(
        F.max_by("_row", order_by).alias("_latest"),
        *[aggregate.alias(name) for name, aggregate in extra_aggs.items()],
    )
    return latest.select(
        *[f"_latest.{c}" if c in value_cols else c for c in df.columns], *extra_aggs
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def drop_null_ids(changelog: DataFrame) -> DataFrame:
    """Drop records with a null id, since they cannot change any table."""
    return changelog.where(all_not_null("id"))


def filter_upserts(changelog: DataFrame) -> DataFrame:
    """Return the records that are not deletes."""
    return changelog.where(~F.col("is_delete"))


def current_rows(changelog: DataFrame, *columns: str) -> DataFrame:
    """Return ``id``, the given columns and ``log_offset`` of each id's latest record, omitting deleted ids.

    Filter the result rather than the changelog, or a superseded record could be returned as current.
    """
    projected = drop_null_ids(changelog).select(
        "id", *columns, "log_offset", "is_delete"
    )
    return filter_upserts(latest_by_key(projected, ["id"])).drop("is_delete")


def last_known_rows(changelog: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return the given columns and ``log_offset`` of each key's latest upsert, ignoring deletes."""
    upserts = filter_upserts(drop_null_ids(changelog)).where(all_not_null(key))
    return latest_by_key(upserts.select(*columns, "log_offset"), [key])


def compact_changelog(changelog: DataFrame, tombstone_cutoff: Column) -> DataFrame:
    """Keep each id's latest record unchanged, dropping deletes sent before ``tombstone_cutoff``."""
    latest = latest_by_key(drop_null_ids(changelog), ["id"])
    return latest.where(~F.col("is_delete") | (F.col("sent_at") >= tombstone_cutoff))
