"""Look up a batch of keys in a much larger table without a full table scan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagflow.execution import stage

# Rows broadcast here have only a few numeric columns, so this limit keeps them under about 100 MB per executor.
MAX_BROADCAST_ROWS = 2**21

# Maximum number of keys to push down to the scan as an IN filter.
MAX_LISTED_KEYS = 2_000

# Partition column for tables that are bucketed by key hash.
BUCKET_COLUMN = "bucket"


def hash_bucket(key: str, n_buckets: int) -> Column:
    return F.pmod(F.hash(key), F.lit(n_buckets))


def broadcast_if_small(df: DataFrame, row_count_bound: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if a known upper bound on its row count is small enough."""
    return F.broadcast(df) if row_count_bound <= MAX_BROADCAST_ROWS else df


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, n_buckets: int | None = None
) -> DataFrame:
    """Semi-join ``df`` on all columns of ``keys_df``, which must have the same types on both sides.

    The first key column must be an integer. It is pushed down to the scan as an IN filter, or as a range
    filter if there are many keys. If ``n_buckets`` is given, bucket partitions are pruned too. Small key
    sets are broadcast. Larger ones are staged first, so the AQE skew join can split the table's hot keys.
    """
    key = keys_df.columns[0]
    buckets_agg = F.collect_set(hash_bucket(key, n_buckets or 1))
    n_keys, min_key, max_key, buckets = keys_df.agg(
        F.count(key), F.min(key), F.max(key), buckets_agg
    ).first()
    scan_filter = F.col(key).between(min_key, max_key)
    if 0 < n_keys <= MAX_LISTED_KEYS:
        key_literals = {
            f"{value}L" for (value,) in keys_df.select(key).dropna().collect()
        }
        scan_filter = F.expr(f"{key} IN ({', '.join(key_literals)})")
    if n_buckets:
        scan_filter &= F.col(BUCKET_COLUMN).isin(buckets)
    lookup_df = (
        F.broadcast(keys_df)
        if n_keys <= MAX_BROADCAST_ROWS
        else stage(keys_df.distinct())
    )
    return (
        df.where(scan_filter)
        .join(lookup_df.dropna(), keys_df.columns, "semi")
        .select(*df.columns)
    )
