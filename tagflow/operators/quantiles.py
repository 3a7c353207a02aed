"""Exact quantiles for groups of any size."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagflow.functions.columns import all_not_null
from tagflow.operators.timeline import Timeline, sum_after, sum_before


def exact_percentiles(
    df: DataFrame,
    key: str,
    value_col: str,
    weight_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute the total weight ``n`` and the named weighted percentiles for each key.

    Each percentile is the value at rank ceil(n * percent / 100). Ranks are running sums over the sorted
    values, because Spark's exact percentile keeps all of a group's values in one task's memory.
    """
    weight = F.col(weight_col)
    ranked = (
        Timeline.of(
            df.where(all_not_null(key, value_col)),
            [key],
            value_col,
            ties={weight_col: F.sum(weight_col)},
        )
        .scan(below=sum_before(weight), above=sum_after(weight))
        .rows()
    )
    rank = F.zeroifnull("below") + weight
    total_weight = rank + F.zeroifnull("above")
    return ranked.groupBy(key).agg(
        F.sum(weight).alias("n"),
        *[
            F.min(F.when(rank * 100 >= total_weight * percent, F.col(value_col))).alias(
                name
            )
            for name, percent in percentiles.items()
        ],
    )
