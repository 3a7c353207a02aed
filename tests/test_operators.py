"""Test the generic operators against plain Python reference implementations."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tagflow.execution import settings
from tagflow.operators import lookup, timeline
from tagflow.operators.graph import connected_components, find_forest_roots
from tagflow.operators.history import MIN_TIME, MAX_TIME, join_spans
from tagflow.operators.lists import collect_list_pages, merge_pages_query
from tagflow.operators.quantiles import exact_percentiles
from tagflow.operators.skew import Salting, hot_key_condition
from tagflow.operators.timeline import Timeline
from tests.support import collect_sorted_tuples


def generate_skewed_rows(n_rows: int = 900) -> list[tuple]:
    """Generate (key, position, value) rows. About half have key 0, and many values are null."""
    rng = random.Random(0)
    return [
        (
            rng.choice([0, rng.randrange(1, 200)]),
            i**3,
            rng.choice([None, None, rng.randrange(-50, 50)]),
        )
        for i in range(-n_rows // 2, n_rows // 2)
    ]


def largest_task_share(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture(params=["plain", "split"])
def splitting(request) -> bool:
    if request.param == "split":
        request.getfixturevalue("eager_salting")
    return request.param == "split"


def test_timeline_window_aggregates_match_reference(spark, splitting):
    rows = generate_skewed_rows()
    df = spark.createDataFrame(
        rows + rows[::3], "key bigint, place bigint, value bigint"
    )
    agg_names = [
        "previous",
        "following",
        "sum_before",
        "sum_after",
        "max_before",
        "min_after",
    ]
    key_timeline = Timeline.of(df, ["key"], "place")
    assert (key_timeline.sliced is not None) == splitting
    result = key_timeline.scan(
        **{name: getattr(timeline, name)(F.col("value")) for name in agg_names}
    ).rows()

    expected = []
    for key, position, _ in rows:
        before = [v for k, p, v in rows if k == key and p < position and v is not None]
        after = [v for k, p, v in rows if k == key and p > position and v is not None]
        before_aggs = (before[-1], sum(before), max(before)) if before else (None,) * 3
        after_aggs = (after[0], sum(after), min(after)) if after else (None,) * 3
        expected.append(
            (
                position,
                *[value for pair in zip(before_aggs, after_aggs) for value in pair],
            )
        )
    assert collect_sorted_tuples(result, "place", *agg_names) == expected


def test_hot_key_slices_are_balanced_despite_skewed_positions(spark, eager_salting):
    df = spark.createDataFrame(
        generate_skewed_rows(), "key bigint, place bigint, value bigint"
    )
    sliced_df = Timeline.of(df, ["key"], "place").sliced
    assert collect_sorted_tuples(sliced_df.select("key").distinct(), "key") == [(0,)]
    slice_sizes = Counter(
        slice_id for (slice_id,) in sliced_df.select(sliced_df.columns[-1]).collect()
    )
    assert max(slice_sizes.values()) < slice_sizes.total() / 15


def test_detects_hot_keys_with_default_threshold(spark):
    df = spark.range(600_000).selectExpr("id", "if(id % 3 = 0, -1, id % 50) AS key")
    assert collect_sorted_tuples(
        df.where(hot_key_condition(df, ["key"])).select("key").distinct(), "key"
    ) == [(-1,)]
    assert hot_key_condition(df, ["id"]) is None


@pytest.mark.parametrize("n_left, n_right", [(3_000, 3), (3, 3_000), (300, 300)])
def test_salted_join_reduces_skew_and_matches_unsalted_join(
    spark, eager_salting, n_left, n_right
):
    def make_skewed_df(id_col: str, n_hot: int):
        key = F.when(F.col(id_col) < n_hot, 0).otherwise(
            F.nullif(F.col(id_col) % 20, F.lit(0))
        )
        return spark.range(n_hot + 40).toDF(id_col).withColumn("key", key)

    left_df = make_skewed_df("l", n_left)
    right_df = make_skewed_df("r", n_right)
    salted_df = Salting.measure("key", left_df, right_df).join(
        left_df, right_df, ["l"], ["r"]
    )
    unsalted_df = left_df.join(right_df, "key")
    assert (
        salted_df.exceptAll(unsalted_df).isEmpty()
        and salted_df.count() == unsalted_df.count()
    )
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_join_conf):
        assert (
            largest_task_share(salted_df)
            < 1 / 3
            < 0.9
            < largest_task_share(unsalted_df)
        )


def test_high_fanout_join_of_small_inputs_is_salted_by_default(spark):
    left_df = spark.range(12_000, numPartitions=1).selectExpr(
        "id AS l", "id div 100000 AS key"
    )
    right_df = spark.range(1_500, numPartitions=1).selectExpr(
        "id AS r", "id div 100000 AS key"
    )
    assert (
        largest_task_share(
            Salting.measure("key", left_df, right_df).join(
                left_df, right_df, ["l"], ["r"]
            )
        )
        < 1 / 3
    )


def test_frequently_updated_ids_do_not_take_salt_buckets_from_hot_group(spark):
    tags_df = spark.range(900_000).selectExpr(
        "if(id < 300000, 0, id) AS id", "bigint(id >= 300000) AS key"
    )
    merchants_df = spark.range(300_024).selectExpr(
        "if(id < 300000, 0, id) AS id", "bigint(id >= 300000) AS key"
    )
    salting = Salting.of_logs("key", tags_df, merchants_df)
    assert collect_sorted_tuples(
        tags_df.where(salting.is_heavy()).select("key").distinct(), "key"
    ) == [(1,)]
    assert [math.prod(grid) >= 32 for grid in salting.grids.values()] == [True]


def test_range_join_matches_points_to_containing_spans(spark, splitting):
    rng = random.Random(0)
    starts = [
        rng.randrange(-(2**bits), 2**bits) for bits in range(1, 48) for _ in range(3)
    ]
    spans = [
        (i % 2, i, start, start + rng.randrange(2 ** rng.randrange(48)))
        for i, start in enumerate(starts)
    ]
    spans += [(0, -1, MIN_TIME, 5), (0, -2, -5, MAX_TIME), (1, -3, MIN_TIME, MAX_TIME)]
    timestamps = [
        bound + delta
        for _, _, *bounds in spans[:-3]
        for bound in bounds
        for delta in (-1, 0)
    ]
    points = [
        (rng.randrange(3), point_id, ts) for point_id, ts in enumerate(timestamps)
    ]
    points_df = spark.createDataFrame(points, "key int, point int, at bigint")
    spans_df = spark.createDataFrame(
        spans, "key int, span int, start bigint, `end` bigint"
    )
    salting = Salting.measure("key", points_df, spans_df)
    joined_df = join_spans(points_df, spans_df, salting, ["point"], ["span"])
    assert collect_sorted_tuples(joined_df, "point", "span") == sorted(
        (point_id, span_id)
        for key, point_id, ts in points
        for span_key, span_id, start, end in spans
        if key == span_key and start <= ts < end
    )


def test_pages_respect_size_limit_and_merge_into_full_lists(spark, splitting):
    rows = generate_skewed_rows()
    df = spark.createDataFrame(rows, "key bigint, at bigint, value bigint")
    pages_df = collect_list_pages(df, "key", "at", ["value"], page_size=3)
    assert pages_df.agg(F.max(F.size("items"))).first()[0] == 3
    merged_df = spark.sql(merge_pages_query("key"), table=pages_df)
    lists = [
        (key, [item.value for item in items]) for key, items in merged_df.collect()
    ]
    keys = sorted({key for key, _, _ in rows})
    assert sorted(lists) == [
        (key, [value for k, _, value in rows if k == key]) for key in keys
    ]


def test_exact_percentiles(spark, splitting):
    rows = [
        (key, value, 1 + abs(position) % 4)
        for key, position, value in generate_skewed_rows()
    ]
    df = spark.createDataFrame(rows, "key bigint, value bigint, weight bigint")
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    expected = []
    for key in sorted({key for key, value, _ in rows if value is not None}):
        values = sorted(
            v
            for k, v, weight in rows
            if k == key and v is not None
            for _ in range(weight)
        )
        percentile_values = [
            values[math.ceil(len(values) * percent / 100) - 1]
            for percent in percentiles.values()
        ]
        expected.append((key, len(values), *percentile_values))
    result = exact_percentiles(df, "key", "value", "weight", percentiles)
    assert collect_sorted_tuples(result, "key", "n", *percentiles) == expected


@pytest.mark.parametrize("limit", [1, 9])
def test_filter_by_keys_returns_same_rows_regardless_of_size_limits(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", limit)
    monkeypatch.setattr(lookup, "MAX_LISTED_KEYS", limit)
    df = spark.range(100).withColumn("key", F.col("id") % 10)
    keys_df = spark.createDataFrame([(3,), (3,), (7,), (None,), (40,)], "key bigint")
    assert collect_sorted_tuples(lookup.filter_by_keys(df, keys_df), "id") == [
        (n,) for n in range(100) if n % 10 in (3, 7)
    ]
    assert lookup.filter_by_keys(df, keys_df.limit(0)).isEmpty()


def test_finds_roots_of_long_chain_and_wide_star(spark, splitting):
    chain = random.Random(0).sample(range(1_000), 700)
    edges = [*zip(chain[1:], chain), *[(leaf, -1) for leaf in range(1_000, 1_400)]]
    roots_df = find_forest_roots(
        spark.createDataFrame(edges, "node bigint, parent bigint")
    )
    expected = [(node, chain[0], depth) for depth, node in enumerate(chain) if depth]
    expected += [(leaf, -1, 1) for leaf in range(1_000, 1_400)]
    assert collect_sorted_tuples(roots_df, "node", "root", "depth") == sorted(expected)


def test_connected_components_of_shuffled_paths_and_star_with_max_id_hub(
    spark, eager_salting
):
    nodes = random.Random(0).sample(range(-300, 300), 600)
    paths = [nodes[:400], nodes[400:402], nodes[402:500]]
    leaves = nodes[500:]
    edges = [edge for path in paths for edge in zip(path, path[1:])] + [
        (999, leaf) for leaf in leaves
    ]
    edges_df = spark.createDataFrame(
        [*edges, *edges[:9], (5_000, 5_000)], "a bigint, b bigint"
    )
    expected = [
        (node, min(component))
        for component in [*paths, [*leaves, 999]]
        for node in component
        if node != min(component)
    ]
    assert collect_sorted_tuples(
        connected_components(edges_df), "node", "component"
    ) == sorted(expected)
