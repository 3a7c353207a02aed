"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagflow.execution import create_scratch_dir, settings, short_lived_scratch, stage
from tagflow.functions.columns import all_not_null, evaluate_once

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# This many ids take about 32 MB in a broadcast hash table.
_MAX_BROADCAST_IDS = 2**20

# Target size of a skewed key's salt buckets: a fraction of all rows (which bounds the number of
# salted keys) or the minimum row count, whichever is larger.
_PIECE_SHARE = 1 / 100_000
_MIN_PIECE_ROWS = 500


def stored(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a step to materialize its result in the shared directory and clean up its intermediate files.

    The step's first argument must be a DataFrame. Its shuffle files are deleted after each job and its
    scratch tables when it finishes, so a chain of steps needs only the disk space of the largest step.
    """

    @wraps(step)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        path = f"{create_scratch_dir(spark)}/rows"
        with settings(spark, _SHUFFLE_CLEANUP_CONF), short_lived_scratch():
            result = step(df, *args, **kwargs)
            result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    return wrapper


def with_struct_fields(
    df: DataFrame, struct: Column, names: Sequence[str]
) -> DataFrame:
    """Evaluate a struct once per row and extract the named fields as columns."""
    temp_col = names[-1]
    return df.withColumn(temp_col, evaluate_once(struct)).withColumns(
        {name: F.col(temp_col)[name] for name in names}
    )


def mark_texts(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return each document's ``doc_id`` and ``text``, with ``marked`` set if its id appears in ``ids``."""
    ids = ids.select("doc_id").where(all_not_null("doc_id"))
    marked_ids = ids.distinct().withColumn("marked", F.lit(True))
    if ids.count() <= _MAX_BROADCAST_IDS:
        marked_ids = F.broadcast(marked_ids)
    return (
        docs.select("doc_id", "text")
        .join(marked_ids, "doc_id", "left")
        .fillna({"marked": False})
    )


def deduplicate_texts(texts: DataFrame) -> DataFrame:
    """Deduplicate by ``text``, setting ``marked`` if any row with that text is marked.

    Unique texts skip the shuffle, unless there are too many duplicate hashes to broadcast.
    """

    def merge_duplicates(df: DataFrame) -> DataFrame:
        return stage(df.groupBy("text").agg(F.max("marked").alias("marked")))

    hashed = texts.select(F.xxhash64("text").alias("hash"), "text", "marked")
    duplicate_hashes = stage(
        hashed.groupBy("hash").count().where(F.col("count") > 1).select("hash")
    )
    if duplicate_hashes.count() > _MAX_BROADCAST_IDS:
        return merge_duplicates(texts)
    unique, duplicates = (
        hashed.join(F.broadcast(duplicate_hashes), "hash", how)
        for how in ("anti", "semi")
    )
    return unique.drop("hash").unionByName(merge_duplicates(duplicates))


def look_up(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    count_col: str,
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, salting skewed keys.

    ``count_col`` in ``lookup`` holds each key's row count, and ``salt_by`` in ``df`` is hashed to assign the salt.
    The lookup table is read several times, so it should be materialized.
    """
    rows_per_salt = max(
        _MIN_PIECE_ROWS, _PIECE_SHARE * (lookup.agg(F.sum(count_col)).first()[0] or 0)
    )
    skewed_keys = lookup.where(F.col(count_col) > rows_per_salt).groupBy(
        F.xxhash64(key).alias("_hash")
    )
    salt_counts = F.broadcast(
        skewed_keys.agg(F.ceil(F.max(count_col) / rows_per_salt).alias("_pieces"))
    )
    n_salts = F.coalesce("_pieces", F.lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = side.join(salt_counts, F.xxhash64(key) == F.col("_hash"), "left")
        return joined.select(*side.columns, salt.alias("_salt"))

    salted_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return (
        add_salt(df, F.pmod(F.xxhash64(salt_by), n_salts))
        .join(salted_lookup, [key, "_salt"], how)
        .drop("_salt")
    )
