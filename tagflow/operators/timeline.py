"""Skew-aware window functions that split each hot key across multiple tasks.

Regular keys use a plain window: one scan and one shuffle, regardless of how many steps follow. Hot
keys are split into slices at quantiles of the order column. Each step evaluates its window within
each slice, then merges in the other slices' contributions using one partial aggregate row per
slice. Both paths produce the same result. Larger inputs increase the task count, not the task size.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tagflow.execution import (
    get_shuffle_partitions,
    repartition_by_keys,
    stage,
    estimate_num_partitions,
)
from tagflow.operators.skew import (
    SPLITS_PER_TASK,
    hot_key_condition,
    estimate_key_sizes,
)

_SLICE_COLUMN = "_slice"
_MAX_SLICES = 16_384

# Memory cost of aggregating ties relative to sorting, since each row is held in several hash tables at once.
_TIE_WEIGHT = 4


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate over the rows strictly before, or strictly after, each row."""

    value: Column
    ahead: bool
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]

    def running(self, partition_cols: Sequence[str], order_col: str) -> Column:
        window = _window_spec(partition_cols, order_col, self.ahead).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return self.aggregate(self.value).over(window)

    def summary(self, order_col: str) -> Column:
        if self.aggregate is not _last_non_null:
            return self.aggregate(self.value)
        agg_func = F.min_by if self.ahead else F.max_by
        return agg_func(self.value, F.when(self.value.isNotNull(), F.col(order_col)))


def previous(value: Column) -> RunningAggregate:
    """Build an aggregate for the nearest preceding non-null value."""
    return RunningAggregate(value, False, _last_non_null, F.coalesce)


def following(value: Column) -> RunningAggregate:
    """Build an aggregate for the nearest following non-null value."""
    return RunningAggregate(value, True, _last_non_null, F.coalesce)


def sum_before(value: Column) -> RunningAggregate:
    """Build a running sum of the preceding values (null for the first row)."""
    return RunningAggregate(value, False, F.sum, _null_safe_add)


def sum_after(value: Column) -> RunningAggregate:
    """Build a running sum of the following values (null for the last row)."""
    return RunningAggregate(value, True, F.sum, _null_safe_add)


def max_before(value: Column) -> RunningAggregate:
    """Build a running maximum of the preceding values."""
    return RunningAggregate(value, False, F.max, F.greatest)


def min_after(value: Column) -> RunningAggregate:
    """Build a running minimum of the following values."""
    return RunningAggregate(value, True, F.min, F.least)


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each key and unique by key and order column."""

    keys: Sequence[str]
    order: str
    whole: DataFrame
    sliced: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_col: str,
        ties: Mapping[str, Column] | None = None,
        sized_by: DataFrame | None = None,
        looks_ahead: bool = False,
    ) -> "Timeline":
        """Build a timeline from a DataFrame whose keys and numeric order column are non-null.

        Rows with the same keys and order value are deduplicated, unless ``ties`` provides
        aggregates to merge them. If ``df`` is expensive to compute, pass a cheaper DataFrame with
        the same keys as ``sized_by`` for hot key detection. Set ``looks_ahead`` when the first scan
        aggregates over following rows, to avoid an extra sort.
        """

        def aggregate_ties(subset_df: DataFrame) -> DataFrame:
            aggregates = [aggregate.alias(name) for name, aggregate in ties.items()]
            return subset_df.groupBy(*keys, order_col).agg(*aggregates)

        sizing_df = df if sized_by is None else sized_by
        key_sizes = estimate_key_sizes(sizing_df, keys)
        num_partitions = estimate_num_partitions(
            df.sparkSession, key_sizes.total * (_TIE_WEIGHT if ties else 1)
        )
        is_hot_key = hot_key_condition(sizing_df, keys, key_sizes, num_partitions)
        sliced_df = None
        if is_hot_key is not None:
            if sized_by is not None:
                df = stage(df)
            # Tied rows cannot be split across slices, so merge them before the shuffle.
            hot_df = stage(
                aggregate_ties(df.where(is_hot_key))
                if ties
                else df.where(is_hot_key).distinct()
            )
            sliced_df = hot_df.withColumn(
                _SLICE_COLUMN,
                bucketize(compute_quantile_boundaries(hot_df, order_col), order_col),
            )
            df = df.where(~is_hot_key)
        if ties or num_partitions:
            df = repartition_by_keys(df, num_partitions, *keys)
        if ties:
            return cls(keys, order_col, aggregate_ties(df), sliced_df)
        return cls(
            keys,
            order_col,
            _deduplicate_sorted(df, keys, order_col, looks_ahead),
            sliced_df,
        )

    def scan(self, **aggregates: RunningAggregate) -> "Timeline":
        """Add one column for each running aggregate."""
        columns = {
            name: agg.running(self.keys, self.order) for name, agg in aggregates.items()
        }
        sliced_df = None if self.sliced is None else self._scan_slices(aggregates)
        return replace(self, whole=self.whole.withColumns(columns), sliced=sliced_df)

    def where(self, condition: Column) -> "Timeline":
        return self._each(lambda df: df.where(condition))

    def with_columns(self, **columns: Column) -> "Timeline":
        return self._each(lambda df: df.withColumns(columns))

    def rows(self) -> DataFrame:
        if self.sliced is None:
            return self.whole
        return self.whole.unionByName(self.sliced.drop(_SLICE_COLUMN))

    def _each(self, step: Callable[[DataFrame], DataFrame]) -> "Timeline":
        sliced_df = None if self.sliced is None else step(self.sliced)
        return replace(self, whole=step(self.whole), sliced=sliced_df)

    def _scan_slices(self, aggregates: Mapping[str, RunningAggregate]) -> DataFrame:
        slice_keys = [*self.keys, _SLICE_COLUMN]
        partial_aggs_df = self.sliced.groupBy(*slice_keys).agg(
            *[agg.summary(self.order).alias(name) for name, agg in aggregates.items()]
        )
        cross_slice_cols = [
            replace(agg, value=F.col(name))
            .running(self.keys, _SLICE_COLUMN)
            .alias(name)
            for name, agg in aggregates.items()
        ]
        carry_df = partial_aggs_df.select(
            *slice_keys, F.struct(*cross_slice_cols).alias("_carried")
        )
        local_cols = {
            name: agg.running(slice_keys, self.order)
            for name, agg in aggregates.items()
        }
        merged_cols = {
            name: agg.merge(F.col(name), F.col("_carried")[name])
            for name, agg in aggregates.items()
        }
        return (
            self.sliced.withColumns(local_cols)
            .join(carry_df, slice_keys)
            .withColumns(merged_cols)
            .drop("_carried")
        )


def compute_quantile_boundaries(df: DataFrame, column: str) -> list[int]:
    """Return sorted approximate quantiles of an integer column that split the rows into a few slices per task."""
    num_slices = min(
        SPLITS_PER_TASK * get_shuffle_partitions(df.sparkSession), _MAX_SLICES
    )
    probabilities = [i / num_slices for i in range(1, num_slices)]
    return sorted(
        {
            int(quantile)
            for quantile in df.approxQuantile(column, probabilities, 0.25 / num_slices)
        }
    )


def bucketize(boundaries: Sequence[int], column: str) -> Column:
    """Return each row's bucket index (the number of boundaries at or below its value) using binary search."""
    if not boundaries:
        return F.lit(0)
    boundary_array = F.expr(f"array({', '.join(map(str, boundaries))})")
    strides = F.lit([1 << bit for bit in reversed(range(len(boundaries).bit_length()))])

    def search_step(index: Column, stride: Column) -> Column:
        can_advance = F.get(boundary_array, index + stride - 1) <= F.col(column)
        return F.when(can_advance, index + stride).otherwise(index)

    return F.aggregate(strides, F.lit(0), search_step)


def _window_spec(
    partition_cols: Sequence[str], order_col: str, descending: bool
) -> WindowSpec:
    # Spark recomputes a shrinking window frame for every row, so reverse the sort order to look ahead.
    return Window.partitionBy(*partition_cols).orderBy(
        F.desc(order_col) if descending else order_col
    )


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)


def _null_safe_add(near: Column, far: Column) -> Column:
    return F.coalesce(near + far, near, far)


def _deduplicate_sorted(
    df: DataFrame, keys: Sequence[str], order_col: str, descending: bool
) -> DataFrame:
    """Deduplicate by keys and order column, sharing the sort with later windows to avoid an extra shuffle."""
    is_duplicate = (
        F.lag(order_col)
        .over(_window_spec(keys, order_col, descending))
        .eqNullSafe(F.col(order_col))
    )
    return (
        df.withColumn("_is_copy", is_duplicate)
        .where(~F.col("_is_copy"))
        .drop("_is_copy")
    )
