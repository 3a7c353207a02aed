"""Hot key detection and salted joins for skewed data.

Both estimate key sizes from a sample and collect at most ``MAX_HOT_KEYS`` key hashes to the
driver. The estimates affect only how work is distributed, never the results.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tagflow.execution import get_shuffle_partitions
from tagflow.functions.columns import all_not_null

# Minimum row count at which a key is worth splitting.
HOT_ROWS_SETTING = "spark.tagflow.hotKeyRows"
DEFAULT_HOT_ROWS = 50_000

# Any key ranked below this limit accounts for less than 0.01% of the work.
MAX_HOT_KEYS = 10_000

# Expected number of sampled rows for a key at the hot key threshold.
_SAMPLES_PER_HOT_KEY = 500

# Shuffling and sorting a row costs about as much as evaluating this many join pairs.
_PAIRS_PER_ROW = 100

# A key at the hot key threshold is split into at most this many grid cells.
_CELLS_AT_THRESHOLD = 10

# Above this many matches per row, even a task with 1 MB of input produces millions of pairs.
_HIGH_FANOUT_THRESHOLD = 500

# Splits are hash-partitioned across tasks; using several per task evens out collisions.
SPLITS_PER_TASK = 4


class KeySizes(NamedTuple):
    """Estimated row counts: the total (0 if too small to split) and the largest keys, by key hash."""

    total: float
    largest: dict[int, float]


def estimate_key_sizes(df: DataFrame, keys: Sequence[str]) -> KeySizes:
    sizes = (
        _weighted_sample(df)
        .rollup(F.xxhash64(*keys).alias("hash"))
        .agg(F.sum("weight").alias("n_rows"))
    )
    largest = dict(
        _collect_largest(sizes, "n_rows", _get_hot_key_threshold(df.sparkSession))
    )
    return KeySizes(largest.pop(None, 0), largest)


def hot_key_condition(
    df: DataFrame,
    keys: Sequence[str],
    sizes: KeySizes | None = None,
    n_tasks: int | None = None,
) -> Column | None:
    """Return a predicate matching hot keys with more rows than the per-task average, or None if there are none.

    By default, ``sizes`` is estimated from ``df`` and ``n_tasks`` is the session's shuffle partition count.
    """
    sizes = sizes or estimate_key_sizes(df, keys)
    rows_per_task = sizes.total / (n_tasks or get_shuffle_partitions(df.sparkSession))
    hot_hashes = [
        key_hash for key_hash, n_rows in sizes.largest.items() if n_rows > rows_per_task
    ]
    return _key_hash_in(keys, hot_hashes) if hot_hashes else None


@dataclass(frozen=True)
class Salting:
    """Salting plan for a skewed equi-join, where some keys have very many input rows or output pairs.

    Each hot key is spread over a grid. A left row is hashed to one grid row and replicated across it,
    and a right row likewise to one grid column, so each pair is joined in exactly one cell (Okcan and
    Riedewald, "Processing theta-joins using MapReduce", 2011). Other keys are not replicated.

    ``grids`` maps key hashes to (rows, columns). ``explosive`` marks a high-fanout join, where a key is
    large on both sides. ``tasks`` sets the partition count, for output that is sorted within the join's tasks.
    """

    key: str
    grids: dict[int, tuple[int, int]]
    explosive: bool = False
    tasks: int | None = None

    @classmethod
    def measure(
        cls,
        key: str,
        left: DataFrame,
        right: DataFrame | None = None,
        n_tasks: int | None = None,
    ) -> "Salting":
        """Size the salt grids from a sample. If ``right`` is omitted, assume it has one row per key.

        The inputs only need the same key distribution as the join sides, so cheaper proxies can be used.
        """
        return cls._from_sample(
            key, _weighted_sample(_union_join_sides(left, right, key)), n_tasks
        )

    @classmethod
    def of_logs(
        cls, key: str, left: DataFrame, right: DataFrame | None = None
    ) -> "Salting":
        """Size the salt grids for joining the latest state of two changelogs, without computing that state.

        Samples ids instead of rows and counts each id once per key, regardless of its number of records.
        """
        fraction = _sample_fraction(left.sparkSession)
        sample = _union_join_sides(left, right, key, "id").where(
            F.pmod(F.xxhash64("id"), F.lit(2**30)) < fraction * 2**30
        )
        return cls._from_sample(
            key, sample.distinct().withColumn("weight", F.lit(1 / fraction))
        )

    @classmethod
    def _from_sample(
        cls, key: str, sample: DataFrame, n_tasks: int | None = None
    ) -> "Salting":
        spark = sample.sparkSession
        work_threshold = _get_hot_key_threshold(spark) * _PAIRS_PER_ROW
        sizes = (
            sample.groupBy(F.xxhash64(key))
            .agg(
                F.expr("sum(weight * is_left) AS n_left"),
                F.expr("sum(weight * (1 - is_left)) AS n_right"),
            )
            .selectExpr(
                "*", f"n_left * n_right + {_PAIRS_PER_ROW} * (n_left + n_right) AS work"
            )
        )
        hot_keys = _collect_largest(sizes, "work", work_threshold)
        n_splits = SPLITS_PER_TASK * (n_tasks or get_shuffle_partitions(spark))
        cell_work = max(
            work_threshold / _CELLS_AT_THRESHOLD,
            sum(row.work for row in hot_keys) / n_splits,
        )
        grids = {
            row[0]: _salt_grid_shape(
                row.n_left, row.n_right, math.ceil(row.work / cell_work)
            )
            for row in hot_keys
        }
        max_fanout = max((min(row.n_left, row.n_right) for row in hot_keys), default=0)
        return cls(
            key,
            grids,
            max_fanout > min(_HIGH_FANOUT_THRESHOLD, _get_hot_key_threshold(spark)),
            n_tasks,
        )

    def is_heavy(self) -> Column:
        """Return whether a row's key is hot, with enough join pairs to make pruning them worthwhile."""
        return _key_hash_in([self.key], self.grids) if self.grids else F.lit(False)

    def left_only(self) -> "Salting":
        """Reshape each grid to one column with the same cell count, for a right side aggregated to one row per key."""
        return replace(
            self,
            grids={
                key_hash: (math.prod(grid), 1) for key_hash, grid in self.grids.items()
            },
        )

    def join(
        self,
        left: DataFrame,
        right: DataFrame,
        left_salt_cols: Sequence[str],
        right_salt_cols: Sequence[str],
        also_on: Sequence[str] = (),
    ) -> DataFrame:
        """Run a salted inner join on the key. The salt columns should distinguish rows that share a key.

        Salts are hashed from each row's own columns, so they are deterministic across task retries.
        """
        join_keys = [self.key, *also_on]
        if not self.grids:
            return self._join_in_tasks(left, right, join_keys)
        if left.schema[self.key].dataType != right.schema[self.key].dataType:
            raise TypeError(
                f"{self.key} must have the same type on both sides, or it hashes differently"
            )
        join_keys += ["_row", "_column"]
        n_rows, n_cols = self._extent(0), self._extent(1)
        left = left.select(
            "*",
            _hash_salt(left_salt_cols, n_rows).alias("_row"),
            _each(n_cols).alias("_column"),
        )
        right = right.select(
            "*",
            _each(n_rows).alias("_row"),
            _hash_salt(right_salt_cols, n_cols).alias("_column"),
        )
        return self._join_in_tasks(left, right, join_keys).drop("_row", "_column")

    def look_up(
        self, df: DataFrame, lookup: DataFrame, salt_cols: Sequence[str]
    ) -> DataFrame:
        """Run a salted left join from ``df``, the measured side, to a lookup table with one row per key."""
        if not self.grids:
            return df.join(lookup, self.key, "left")
        n_salts = self.left_only()._extent(0)
        df = df.withColumn("_row", _hash_salt(salt_cols, n_salts))
        lookup = lookup.withColumn("_row", _each(n_salts))
        return df.join(lookup, [self.key, "_row"], "left").drop("_row")

    def _join_in_tasks(
        self, left: DataFrame, right: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        if self.tasks or self.explosive:
            # Spark sizes tasks by their input, which underestimates the work in a high-fanout join.
            n_tasks = self.tasks or get_shuffle_partitions(left.sparkSession)
            left = left.repartition(n_tasks, *join_keys)
            right = right.repartition(n_tasks, *join_keys)
        return left.join(right, join_keys)

    def _extent(self, axis: int) -> Column:
        salt_counts = {
            key_hash: grid[axis]
            for key_hash, grid in self.grids.items()
            if grid[axis] > 1
        }
        if not salt_counts:
            return F.lit(1)
        entries = ", ".join(
            f"{key_hash}L, {n_salts}" for key_hash, n_salts in salt_counts.items()
        )
        salt_count_map = F.expr(f"map({entries})")
        return F.when(
            _key_hash_in([self.key], salt_counts), salt_count_map[F.xxhash64(self.key)]
        ).otherwise(1)


def _union_join_sides(
    left: DataFrame, right: DataFrame | None, *columns: str
) -> DataFrame:
    combined = left.selectExpr(*columns, "1 AS is_left")
    if right is not None:
        combined = combined.union(right.selectExpr(*columns, "0"))
    return combined.where(all_not_null(*columns))


def _sample_fraction(spark: SparkSession) -> float:
    return min(1.0, _SAMPLES_PER_HOT_KEY / _get_hot_key_threshold(spark))


def _weighted_sample(df: DataFrame) -> DataFrame:
    """Sample rows and add ``weight``, the inverse of the sampling fraction."""
    fraction = _sample_fraction(df.sparkSession)
    return df.sample(fraction, seed=0).withColumn("weight", F.lit(1 / fraction))


def _collect_largest(sizes: DataFrame, column: str, threshold: float) -> list[Row]:
    """Collect the top rows above a threshold. The aggregate merges the per-task top rows on an executor."""
    top_rows = (
        sizes.where(F.col(column) > threshold)
        .orderBy(F.desc(column))
        .limit(MAX_HOT_KEYS)
    )
    return top_rows.selectExpr("collect_list(struct(*))").first()[0]


def _salt_grid_shape(n_left: float, n_right: float, n_cells: int) -> tuple[int, int]:
    """Return grid (rows, columns) proportional to the sizes of the join sides, which minimizes replication."""
    n_cols = min(n_cells, max(1, round(math.sqrt(n_cells * n_right / max(n_left, 1)))))
    return math.ceil(n_cells / n_cols), n_cols


def _hash_salt(salt_cols: Sequence[str], n_salts: Column) -> Column:
    return F.pmod(F.xxhash64(*salt_cols), n_salts).cast("int")


def _each(n_salts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), n_salts - 1))


def _key_hash_in(keys: Sequence[str], hashes: Iterable[int]) -> Column:
    hash_literals = ", ".join(f"{key_hash}L" for key_hash in hashes)
    return F.expr(f"xxhash64({', '.join(keys)}) IN ({hash_literals})")


def _get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))
