"""Collect each key's rows into ordered lists."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagflow.operators.timeline import Timeline, sum_before

PAGE_SIZE = 10_000


def collect_ordered_list(item: Column, order_by: str) -> Column:
    """Aggregate items into a list in ascending order of ``order_by``, which must be unique per group."""
    return F.sort_array(F.collect_list(F.struct(order_by, item.alias("item"))))["item"]


def collect_list_pages(
    df: DataFrame,
    key: str,
    order_by: str,
    item_cols: Sequence[str],
    page_size: int = PAGE_SIZE,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Collect each key's items into pages, so that no task or row has to hold a hot key's entire list.

    Returns the key, a zero-based ``page``, ``items`` and ``is_whole``, which is true when the page is
    known to be the only one for its key.
    """
    indexed = Timeline.of(df, [key], order_by, sized_by=sized_by).scan(
        place=sum_before(F.lit(1))
    )
    page = F.floor(F.zeroifnull("place") / page_size).alias("page")
    pages = (
        indexed.rows()
        .groupBy(key, page)
        .agg(collect_ordered_list(F.struct(*item_cols), order_by).alias("items"))
    )
    return pages.withColumn(
        "is_whole", (F.col("page") == 0) & (F.size("items") < page_size)
    )


def merge_pages_query(key: str) -> str:
    """Build a SQL template that merges the pages in ``{table}`` into one ``items`` list per key.

    Written as SQL so that it can define a view. Keys whose page is marked ``is_whole`` skip the shuffle.
    """
    merged_items = "flatten(sort_array(collect_list(struct(page, items))).items)"
    return (
        f"SELECT {key}, items FROM {{table}} WHERE is_whole UNION ALL "
        f"SELECT {key}, {merged_items} AS items FROM {{table}} WHERE NOT is_whole GROUP BY {key}"
    )
