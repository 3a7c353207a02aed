"""Tests that larger inputs are split into more tasks of bounded size without changing the results."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tagflow.execution import settings
from tagflow.operators import lookup
from tagflow.operators.timeline import Timeline, following
from tagflow.plans.audits import status_publish_lag
from tagflow.plans.monthly_merge import status_table_merge
from tagflow.records import GROUP_KEY
from tagflow.rules import get_affected_tags
from tagflow.streaming.change_feed import FEED_ORDER, status_change_feed
from tests.support import (
    START_TIME,
    assert_same_rows,
    run_reference_sql,
    land_tables,
    make_merchant,
    make_tag,
    collect_sorted_tuples,
)

TASK_ROWS = 200


@pytest.fixture
def small_tasks(spark):
    with settings(
        spark,
        {"spark.tagflow.taskRows": str(TASK_ROWS), "spark.tagflow.hotKeyRows": "500"},
    ):
        yield


def max_partition_rows(df, partition_col) -> int:
    return (
        df.select(partition_col.alias("part"))
        .groupBy("part")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


@pytest.mark.parametrize("merges_ties", [False, True])
def test_long_timeline_is_split_into_bounded_partitions(
    spark, small_tasks, merges_ties
):
    df = spark.range(3_000).selectExpr("id div 3 AS key", "id % 3 AS place")
    timeline = Timeline.of(
        df, ["key"], "place", {"n": F.count("*")} if merges_ties else None
    )
    scanned = timeline.scan(later=following(F.col("place"))).rows()
    assert scanned.where("later <=> nullif(place + 1, 3)").count() == 3_000
    assert max_partition_rows(scanned, F.spark_partition_id()) <= 2 * TASK_ROWS


def test_publish_lag_is_independent_of_task_size(
    spark, awkward, small_tasks, eager_salting
):
    assert_same_rows(
        status_publish_lag(spark, awkward),
        run_reference_sql(awkward, "status_publish_lag"),
    )


@pytest.mark.parametrize("n_groups", [1, 100])
def test_change_feed_writes_sorted_files_of_bounded_size(
    spark, tmp_path, request, small_tasks, n_groups
):
    if n_groups == 1:
        request.getfixturevalue("eager_salting")
    merchants = [make_merchant(n, n, group=n % n_groups) for n in range(8 * n_groups)]
    tags = [make_tag(1_000 + n, n, group=n % n_groups) for n in range(500)]
    feed = status_change_feed(
        spark, land_tables(tmp_path, merchant_log=merchants, tag_log=tags)
    )

    expected_pairs = [
        (n, m) for n in range(500) for m in range(n % n_groups, 8 * n_groups, n_groups)
    ]
    assert collect_sorted_tuples(feed, "id", "merchant_id") == expected_pairs
    for path in feed.inputFiles():
        sort_keys = [
            tuple(row.values())
            for row in pq.read_table(path, columns=FEED_ORDER).to_pylist()
        ]
        assert len(sort_keys) <= 3 * TASK_ROWS and sort_keys == sorted(sort_keys)


def test_monthly_merge_sorts_once_in_bounded_partitions(
    spark, tmp_path, small_tasks, capsys
):
    tags = [make_tag(n, n) for n in range(400)]
    tags += [
        make_tag(400 + n, n, ativo=False, sent_at=START_TIME.replace(month=2))
        for n in range(300)
    ]
    data = land_tables(
        tmp_path, merchant_log=[make_merchant(n, n) for n in range(5)], tag_log=tags
    )
    table = status_table_merge(spark, data)

    table.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange ") == 1 and plan.count("Sort [") == 1
    assert max_partition_rows(table, F.spark_partition_id()) <= 2 * TASK_ROWS
    assert_same_rows(table, run_reference_sql(data, "status_table_merge"))


def test_affected_tags_uses_broadcast_join_when_many_merchants_share_few_groups(
    spark, monkeypatch, capsys
):
    def make_transitions(n_rows: int, n_groups: int, new_code_expr: str):
        struct_exprs = (
            "named_struct('cod_ec', id) AS before",
            f"named_struct('cod_ec', {new_code_expr}) AS after",
        )
        return spark.range(n_rows).selectExpr(
            "id", f"id % {n_groups} AS {GROUP_KEY}", *struct_exprs
        )

    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", 10)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        affected = get_affected_tags(
            make_transitions(6, 3, "id"), make_transitions(50, 2, "id + 100")
        )
        affected.explain()
        assert "BroadcastHashJoin" in capsys.readouterr().out
        assert collect_sorted_tuples(affected, "id") == [(0,), (1,), (3,), (4,)]
