"""Idempotent micro-batch sinks: replaying a committed batch adds no rows."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.execution import cached, repartition_by_keys, estimate_num_partitions
from tagflow.files import HadoopPath
from tagflow.operators.lookup import BUCKET_COLUMN, hash_bucket, filter_by_keys
from tagflow.operators.tables import latest_by_key, union_all
from tagflow.sinks.commits import CommitLog
from tagflow.sinks.tables import DATABASE_SETTING, register_temp_view

# Number of upsert table parts compacted into one. Existing tables depend on this value.
PARTS_PER_MERGE = 16

# A batch writes a file to each bucket that it touches.
_MIN_BUCKETS, _MAX_BUCKETS = 8, 256
_BUCKETS_MARKER_PREFIX = "_buckets-"


class BatchLog:
    """A Parquet table with one directory per batch. The ``seq`` column holds each row's batch id."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.location = location
        self.schema = f"{schema}, seq bigint"
        self.commits = CommitLog(spark, location, "batch=")
        self.numbers = self.commits.numbers()
        self.partition_by = partition_by
        self._empty = spark.sql(
            f"SELECT inline(cast(NULL AS array<struct<{self.schema}>>)) LIMIT 0"
        )
        self._columns = self._empty.columns

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Commit a batch unless it is already committed, and return its stored rows."""
        writer = (
            df.withColumn("seq", F.lit(batch_id).cast("bigint"))
            .select(*self._columns)
            .write
        )
        if batch_id in self.numbers:
            # Upstream stateful operators only commit their state when their output is consumed.
            writer.format("noop").mode("append").save()
        else:
            self.commits.write(
                batch_id, partial(writer.parquet, partitionBy=self.partition_by)
            )
            self.numbers.append(batch_id)
        return self.scan([self.commits.location(batch_id)])

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.scan([self.location] if self.numbers else []).select(*self._columns)

    def scan(self, paths: Sequence[str]) -> DataFrame:
        """Read paths with this log's schema. With no paths, return a DataFrame the optimizer knows is empty."""
        reader = self.spark.read.schema(self.schema)
        if self.partition_by and paths:
            # Spark's partition discovery supports only one root path at a time.
            return union_all(
                [reader.parquet(path).select(*self._columns) for path in paths]
            )
        return reader.parquet(*paths) if paths else self._empty


class UpsertTable:
    """A keyed merge-on-read table: updates are appended, and the latest batch wins for each key.

    Each batch writes only its changed keys to ``changes``, which consumers can read incrementally. To limit
    read amplification, every 16 batches are also compacted into one part, every 16 such parts into a larger
    one, and so on. Each row is therefore rewritten a logarithmic number of times.

    A ``bucketed`` table is partitioned by a hash of its first key column and sorted by that column, so a
    lookup reads only the partitions and Parquet pages that can contain its keys. A ``private`` table has no
    consumers, so a run deletes the parts it wrote once they have been compacted.

    ``spread_by`` names a key column whose rows repeat the same values, such as the statuses of one tag. A full
    read counts the rows and repartitions them by that column before sorting, which keeps similar rows
    adjacent so that the shuffle data compresses well.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        keys: Sequence[str],
        bucketed: bool = False,
        private: bool = False,
        spread_by: str | None = None,
    ):
        self.keys, self._spread_by = list(keys), spread_by
        self._n_buckets = _bucket_count(spark, location) if bucketed else None
        self._private = private
        self._is_in_catalog = False
        log_args = (
            (f"{schema}, {BUCKET_COLUMN} int", BUCKET_COLUMN) if bucketed else (schema,)
        )
        self.changes = BatchLog(spark, f"{location}/changes", *log_args)
        self._merges = CommitLog(spark, f"{location}/merged", "upto=")
        self._merged = self._merges.numbers()

    def upsert(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a batch, which must have at most one row per key, and return its stored rows."""
        written_df = self.changes.append(self._arranged(df), batch_id)
        part_paths = self._parts(batch_id, after=batch_id - _merge_span(batch_id))
        if len(part_paths) > 1:
            compacted_df = self._arranged(
                latest_by_key(self.changes.scan(part_paths), self.keys, "seq")
            )
            self._merges.write(
                batch_id,
                partial(
                    compacted_df.write.parquet, partitionBy=self.changes.partition_by
                ),
            )
            self._merged.append(batch_id)
        if self._private and batch_id - 1 in self._merged:
            self._release_merged(batch_id - 1)
        return written_df.drop(BUCKET_COLUMN)

    def absent(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Return the distinct rows of a batch whose keys were not stored by an earlier batch."""
        return df.distinct().join(
            self.lookup(df.select(*self.keys), batch_id - 1), self.keys, "anti"
        )

    def insert(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Insert only the rows with new keys. Rows that share a key must be exact duplicates."""
        return self.upsert(self.absent(df, batch_id), batch_id)

    def accumulate(
        self, df: DataFrame, batch_id: int, aggregations: Mapping[str, Column]
    ) -> DataFrame:
        """Merge a batch into the stored per-key aggregates. Aggregations must be safe to reapply to their output."""

        def aggregate_by_key(input_df: DataFrame) -> DataFrame:
            agg_df = input_df.groupBy(*self.keys).agg(
                *[expr.alias(name) for name, expr in aggregations.items()]
            )
            return agg_df.sortWithinPartitions(*self.keys)

        if self.is_empty(batch_id - 1):
            return self.upsert(aggregate_by_key(df), batch_id)
        with cached(aggregate_by_key(df)) as increments:
            existing_df = self.lookup(increments.select(*self.keys), batch_id - 1)
            return self.upsert(
                aggregate_by_key(increments.unionByName(existing_df)), batch_id
            )

    def is_empty(self, as_of: int) -> bool:
        return not self._parts(as_of)

    def history(
        self, as_of: int | None = None, keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Return each key's row as of batch ``as_of``, possibly along with older versions with a lower ``seq``.

        If given, ``keys_df`` filters the rows on one or more leading key columns.
        """
        df = self.changes.scan(self._parts(as_of))
        if keys_df is not None and not self.is_empty(as_of):
            df = filter_by_keys(df, keys_df, self._n_buckets)
        return df.drop(BUCKET_COLUMN)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table as of batch ``as_of`` (inclusive), which defaults to the latest batch."""
        df = self.history(as_of)
        if self._spread_by and len(self._parts(as_of)) > 1:
            df = repartition_by_keys(
                df,
                estimate_num_partitions(self.changes.spark, df.count()),
                self._spread_by,
            )
        return self.current(df, as_of)

    def lookup(self, keys_df: DataFrame, as_of: int) -> DataFrame:
        """Return the rows matching ``keys_df`` as of batch ``as_of``."""
        return self.current(self.history(as_of, keys_df), as_of)

    def current(self, history_df: DataFrame, as_of: int | None) -> DataFrame:
        """Return the latest row per key in ``history_df``. A single part needs no deduplication."""
        latest_df = (
            latest_by_key(history_df, self.keys, "seq")
            if len(self._parts(as_of)) > 1
            else history_df
        )
        return latest_df.drop("seq")

    def publish(self, name: str, *columns: str, where: str = "true") -> DataFrame:
        """Register the table, or a projection of SQL expressions over it, as a temporary view.

        If ``spark.tagflow.database`` is set, also create a persistent view in that database, which reflects
        all batches, including future ones.
        """
        spark, df = self.changes.spark, self.read()
        columns = columns or df.columns
        database = spark.conf.get(DATABASE_SETTING, None)
        if database and not self._is_in_catalog and self.changes.read().inputFiles():
            self._is_in_catalog = True
            is_latest_sql = f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY seq DESC) = 1"
            spark.sql(
                f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT {', '.join(columns)} "
                f"FROM (SELECT *, {is_latest_sql} AS is_newest FROM parquet.`{self.changes.location}`) "
                f"WHERE is_newest AND {self._is_present()} AND {where}"
            )
        return register_temp_view(name, df.where(where).selectExpr(*columns))

    def _is_present(self) -> str:
        return "true"

    def _arranged(self, df: DataFrame) -> DataFrame:
        if not self._n_buckets:
            return df
        # Rebalancing produces one file per small bucket and splits buckets skewed by a hot key.
        bucketed_df = df.withColumn(
            BUCKET_COLUMN, hash_bucket(self.keys[0], self._n_buckets)
        )
        return bucketed_df.hint("rebalance", BUCKET_COLUMN).sortWithinPartitions(
            BUCKET_COLUMN, *self.keys
        )

    def _release_merged(self, end_batch_id: int) -> None:
        """Delete this run's batches and parts that were compacted into the part ending at ``end_batch_id``.

        This is safe once a later batch has started, because none of them will be replayed.
        """
        covered_ids = range(
            end_batch_id - _merge_span(end_batch_id) + 1, end_batch_id + 1
        )
        batch_ids = self.changes.numbers
        merged_ids = self._merged
        batch_ids[:] = [
            n
            for n in batch_ids
            if not (n in covered_ids and self.changes.commits.release(n))
        ]
        merged_ids[:] = [
            n
            for n in merged_ids
            if not (n in covered_ids[:-1] and self._merges.release(n))
        ]

    def _parts(self, as_of: int | None, after: int = -1) -> list[str]:
        """Return the fewest part paths that cover the batches with ``after < batch_id <= as_of``."""
        paths = []
        for batch_id in sorted({*self.changes.numbers, *self._merged}, reverse=True):
            if batch_id <= after:
                break
            if as_of is not None and batch_id > as_of:
                continue
            if batch_id in self._merged:
                paths.append(self._merges.location(batch_id))
                as_of = batch_id - _merge_span(batch_id)
            else:
                paths.append(self.changes.commits.location(batch_id))
        return paths


class ChangeLog(UpsertTable):
    """An upsert table that also supports deletes: ``op`` is ``U`` (upsert) or ``D`` (delete).

    Consumers apply each key's changes in ``seq`` order. Reads return the resulting snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        keys: Sequence[str],
        bucketed: bool = False,
        spread_by: str | None = None,
    ):
        super().__init__(
            spark, location, f"op string, {schema}", keys, bucketed, spread_by=spread_by
        )

    def emit(
        self, transitions: DataFrame, batch_id: int, *extra_columns: Column | str
    ) -> DataFrame:
        """Write each key's ``after`` image as an upsert, or as a delete if it is null, with any extra columns."""
        op = F.when(F.isnull("after"), "D").otherwise("U").alias("op")
        return self.upsert(
            transitions.select(op, *self.keys, *extra_columns, "after.*"), batch_id
        )

    def current(self, history_df: DataFrame, as_of: int | None) -> DataFrame:
        return super().current(history_df, as_of).where(self._is_present()).drop("op")

    def _is_present(self) -> str:
        return "op = 'U'"


def _bucket_count(spark: SparkSession, location: str) -> int:
    """Return the bucket count from the table's marker, initializing it to about one bucket per core if missing."""
    table_dir = HadoopPath(spark, location)
    for name in table_dir.names():
        if name.startswith(_BUCKETS_MARKER_PREFIX):
            return int(name.removeprefix(_BUCKETS_MARKER_PREFIX))
    num_buckets = min(
        max(spark.sparkContext.defaultParallelism, _MIN_BUCKETS), _MAX_BUCKETS
    )
    table_dir.make(f"{_BUCKETS_MARKER_PREFIX}{num_buckets}")
    return num_buckets


def _merge_span(batch_id: int) -> int:
    """Return the number of batches covered by the part ending at ``batch_id``."""
    span = 1
    while batch_id and batch_id % (span * PARTS_PER_MERGE) == 0:
        span *= PARTS_PER_MERGE
    return span
