"""Column expression helpers for operators that use only Spark's built-in functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside lambdas, Spark would re-evaluate it on each use."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def record(**fields: Column) -> Column:
    return F.struct(*[field.alias(name) for name, field in fields.items()])


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan. Doubling the stride avoids copying the array for each element."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")

        def combine_at_stride(x: Column, idx: Column) -> Column:
            return F.when(
                idx >= stride, combine(F.get(acc, idx - stride), x)
            ).otherwise(x)

        return F.transform(acc, combine_at_stride)

    def scan(array: Column) -> Column:
        steps = F.sequence(
            F.lit(0), F.ceil(F.log2(F.greatest(F.size(array), F.lit(1))))
        )
        return F.when(
            F.size(array) > 1, F.aggregate(steps, array, scan_step)
        ).otherwise(array)

    return let(values, scan)


def group_consecutive(structs: Column, field: str) -> Column:
    """Split an array of structs into runs of consecutive elements with the same ``field`` value."""

    def split_into_runs(items: Column) -> Column:
        def mark_run_start(item: Column, idx: Column) -> Column:
            return F.when(~item[field].eqNullSafe(F.get(items, idx - 1)[field]), idx)

        def slice_runs(starts: Column) -> Column:
            def slice_run(start: Column, run_idx: Column) -> Column:
                return F.slice(
                    items,
                    start + 1,
                    F.coalesce(F.get(starts, run_idx + 1), F.size(items)) - start,
                )

            return F.transform(starts, slice_run)

        return let(
            F.filter(F.transform(items, mark_run_start), lambda idx: idx.isNotNull()),
            slice_runs,
        )

    return let(structs, split_into_runs)
