"""Test the query plan properties that affect performance at scale."""

import re

import pytest

from tagflow.execution import settings
from tagflow.jobs import JOBS
from tagflow.operators import lookup
from tagflow.plans.status import merchant_tag_lists, read_tag_list
from tagflow.records import GROUP_KEY
from tagflow.rules import get_affected_tags, merchant_value
from tagflow.sources.tables import load
from tagflow.streaming.state import GroupedStateTable
from tests.support import collect_sorted_tuples


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function returning a DataFrame's physical plan, with auto-broadcast off to simulate large tables."""

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    with settings(spark, large_table_conf):
        yield explain


@pytest.mark.parametrize(
    "job",
    [
        "enabled_merchants",
        "tag_table_per_group",
        "merchant_changelog_minimal",
        "tag_effective_changes",
        "tag_block_spells",
        "merchant_uptime",
        "stale_tag_overwrites",
        "group_log_changes",
    ],
)
def test_one_scan_and_one_shuffle(spark, sample, plan_of, job):
    plan = plan_of(JOBS[job](spark, sample))
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Python")) == (
        1,
        1,
        0,
    )


def test_status_join_uses_partial_aggregation_pushdown_and_column_pruning(
    spark, sample, plan_of
):
    plan = plan_of(JOBS["tag_status_as_of"](spark, sample))
    assert plan.count("partial_max_by") == plan.count("LessThan(sent_at") == 2
    assert not re.search("Cartesian|Python|Window|tipo_ec|bloqueio_temp", plan)


def test_codes_are_broadcast_only_within_row_limit(spark, sample, plan_of, monkeypatch):
    assert "Broadcast" in plan_of(JOBS["tag_status_as_of"](spark, sample))
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", 10)
    assert "Broadcast" not in plan_of(JOBS["tag_status_as_of"](spark, sample))


def test_small_batch_lookup_prunes_state_buckets(spark, sample, tmp_path, plan_of):
    log_df = load(spark, sample, "merchant_log")
    state = GroupedStateTable(str(tmp_path / "state"), log_df, merchant_value())
    for seq in (1, 2):
        state.apply(log_df.where(f"pmod(hash(log_offset), 2) = {seq - 1}"), seq)
    key_df = spark.range(4100, 4101)
    for key, result in (
        ("id", state.stored.lookup(key_df, 2)),
        (GROUP_KEY, state.members(key_df.toDF(GROUP_KEY), 2).rows),
    ):
        scans = [line for line in plan_of(result).splitlines() if "FileScan" in line]
        pruning_pattern = rf"PartitionFilters: \[.*\(bucket#\d+ = \d+\).*PushedFilters: \[.*EqualTo\({key},4100\)"
        assert len(scans) == 2 and all(
            re.search(pruning_pattern, scan) for scan in scans
        )


def test_unchanged_tags_are_joined_only_when_group_codes_change(spark):
    def make_transitions(*rows: str):
        select_exprs = "named_struct('cod_ec', old) AS before, named_struct('cod_ec', new) AS after"
        return spark.sql(
            f"SELECT id, {GROUP_KEY}, {select_exprs} FROM VALUES {', '.join(rows)} AS t(id, {GROUP_KEY}, old, new)"
        )

    merchants_df = make_transitions("(1, 1, 5, 6)", "(2, 2, 5, 6)", "(3, 2, 6, 5)")
    tags_df = make_transitions(
        "(1, 1, 0, 0)", "(2, 2, 0, 0)", "(3, 2, 0, 1)", "(4, 3, 0, 0)"
    )
    assert collect_sorted_tuples(get_affected_tags(tags_df, merchants_df), "id") == [
        (1,),
        (3,),
    ]


def test_start_offset_filter_is_pushed_down(spark, sample, plan_of):
    plan = plan_of(JOBS["tag_scan_from_offset"](spark, sample, start=77))
    assert "GreaterThanOrEqual(log_offset,77)" in plan


def test_filtering_decoded_messages_decodes_once(spark, sample, plan_of):
    assert plan_of(JOBS["tag_wire_key_audit"](spark, sample)).count("avro_decode") == 1


def test_read_tag_list_uses_partition_pruning_and_pushdown(
    spark, awkward, tmp_path, plan_of
):
    merchant_tag_lists(spark, awkward, str(tmp_path))
    plan = plan_of(read_tag_list(spark, str(tmp_path), 3))
    assert (
        re.search(r"PartitionFilters: \[.*\(folder#\d+ = \d+\)\]", plan)
        and "EqualTo(cod_ec,3)" in plan
    )
