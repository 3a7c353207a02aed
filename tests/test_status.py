"""Example-based tests for the status rule and the jobs that persist statuses."""

from pathlib import Path

import pytest

from tagflow.operators import lookup
from tagflow.plans import merchants, plates, status, tags
from tagflow.plans.monthly_merge import status_table_merge
from tagflow.sinks.tables import TableStore
from tests.support import (
    START_TIME,
    assert_same_rows,
    run_reference_sql,
    delete,
    land_tables,
    make_merchant,
    read_table,
    collect_rows,
    make_tag,
    collect_sorted_tuples,
)


@pytest.fixture
def one_group(tmp_path) -> str:
    """Land two tags and seven merchants in one group. Merchant 1 gets disabled and merchant 5 is sent twice."""
    merchant_ids = [1, 2, 1, 3, 4, 5, 5, 6, 7]
    records = [
        make_merchant(offset, merchant_id, flag=int(offset != 2))
        for offset, merchant_id in enumerate(merchant_ids)
    ]
    return land_tables(
        tmp_path / "data",
        merchant_log=records,
        tag_log=[make_tag(0, 1), make_tag(1, 2)],
    )


def test_every_tag_has_a_status_at_every_enabled_merchant(spark, one_group):
    result = status.tag_status(spark, one_group)
    expected = [
        (tag_id, code, tag_id, True, False)
        for tag_id in (1, 2)
        for code in range(122, 128)
    ]
    assert (
        collect_sorted_tuples(result, "id", "cod_ec", "id_ident", "ativo", "bloqueado")
        == expected
    )


def test_status_per_group_keeps_only_latest_tag(spark, one_group):
    result = status.tag_status_per_group(spark, one_group)
    assert collect_sorted_tuples(result, "id", "cod_ec") == [
        (2, code) for code in range(122, 128)
    ]


def test_disabling_merchant_retracts_from_table_but_not_from_records(spark, one_group):
    assert (121,) not in collect_sorted_tuples(
        merchants.enabled_merchants(spark, one_group), "cod_ec"
    )
    assert (121,) in collect_sorted_tuples(
        merchants.enabled_merchant_records(spark, one_group), "cod_ec"
    )
    assert (
        status.tag_status_as_of(spark, one_group, moment="2024-01-01 00:02").count()
        == 4
    )
    delta = status.tag_status_delta(
        spark, one_group, earlier="2024-01-01 00:02", later="2024-01-01 00:03"
    )
    assert collect_sorted_tuples(delta, "id", "cod_ec", "op") == [
        (1, 121, "D"),
        (2, 121, "D"),
    ]


def test_delta_is_empty_when_merchant_or_group_changes_but_code_does_not(
    spark, tmp_path
):
    data = land_tables(
        tmp_path,
        merchant_log=[
            make_merchant(0, 1, 9),
            make_merchant(1, 2, 9, group=5),
            delete(70, 1),
            make_merchant(71, 3, 9),
        ],
        tag_log=[make_tag(0, 1), make_tag(1, 2), make_tag(70, 2, group=5)],
    )
    assert status.tag_status_delta(
        spark, data, earlier="2024-01-01 01:00", later="2024-01-02"
    ).isEmpty()


def test_rerun_overwrites_table(spark, one_group, tmp_path):
    output = str(tmp_path / "output")
    status.tag_status(spark, one_group, output)
    status.tag_status(spark, land_tables(one_group, tag_log=[delete(2, 1)]), output)
    stored = TableStore(spark, output).read("tag_status")
    assert collect_sorted_tuples(stored, "id", "cod_ec") == [
        (2, code) for code in range(122, 128)
    ]


def test_monthly_merge_is_resumable_and_idempotent(spark, tmp_path):
    data = tmp_path / "data"
    output = str(tmp_path / "output")
    february = START_TIME.replace(month=2)
    april = START_TIME.replace(month=4)
    january_records = [make_tag(10, 1), make_tag(11, 2), make_tag(12, 3), delete(13, 4)]
    later_records = [
        make_tag(20, 2, ativo=False, sent_at=february),
        delete(30, 3, sent_at=april),
    ]
    stale_records = [
        make_tag(1, 1, placa="OLD0000", sent_at=april),
        make_tag(2, 4, sent_at=april),
    ]
    land_tables(
        data,
        merchant_log=[make_merchant(0, 1)],
        tag_log=january_records + later_records + stale_records,
    )

    partial_result = status_table_merge(spark, str(data), output, last_month="2024-02")
    assert collect_sorted_tuples(partial_result, "id", "ativo") == [
        (1, True),
        (2, False),
        (3, True),
    ]

    land_tables(data, tag_log=[make_tag(40, 5)])
    expected = [
        (1, "AAA0001", START_TIME.date()),
        (2, "AAA0002", february.date()),
        (5, "AAA0005", START_TIME.date()),
    ]
    assert (
        collect_sorted_tuples(
            status_table_merge(spark, str(data), output), "id", "placa", "merged_month"
        )
        == expected
    )

    files = set(Path(output).rglob("*"))
    status_table_merge(spark, str(data), output)
    assert set(Path(output).rglob("*")) == files
    assert (
        collect_sorted_tuples(
            spark.table("status_table"), "id", "placa", "merged_month"
        )
        == expected
    )


def test_incremental_merge_matches_full_refresh_after_clock_skew_and_mid_month_run(
    spark, tmp_path
):
    data = tmp_path / "data"
    output = str(tmp_path / "output")
    february = START_TIME.replace(month=2)
    future = START_TIME.replace(year=2030)
    land_tables(data, merchant_log=[make_merchant(0, 1)])
    for batch in (
        [make_tag(1, 1), make_tag(2, 2), make_tag(3, 3, sent_at=future)],
        [delete(4, 1, sent_at=february), make_tag(5, 4, sent_at=february)],
        [
            make_tag(6, 2, ativo=False, sent_at=february.replace(day=20)),
            make_tag(7, 3, sent_at=february),
        ],
    ):
        result = status_table_merge(spark, land_tables(data, tag_log=batch), output)
        assert_same_rows(result, run_reference_sql(data, "status_table_merge"))
    last_commit = spark.read.parquet(f"{output}/status_table/changes").where("seq = 4")
    assert collect_sorted_tuples(last_commit, "id") == [(2,), (3,)]


def test_compaction_preserves_table_and_is_idempotent(spark, awkward, tmp_path):
    original = read_table(awkward, "tag_log")
    compacted = collect_rows(tags.tag_log_compaction(spark, awkward))
    compacted_dir = land_tables(tmp_path, tag_log=compacted)
    assert_same_rows(
        tags.tag_table(spark, compacted_dir), run_reference_sql(awkward, "tag_table")
    )
    assert_same_rows(tags.tag_log_compaction(spark, compacted_dir), compacted)
    assert read_table(awkward, "tag_log") == original


def test_compaction_retains_tombstone_at_horizon(spark, tmp_path):
    data = land_tables(
        tmp_path,
        tag_log=[
            make_tag(0, 1),
            make_tag(1, 2),
            make_tag(2, 3),
            delete(9, 1),
            delete(10, 2),
        ],
    )
    compacted = tags.tag_log_compaction(spark, data, horizon="2024-01-01 00:10")
    assert collect_sorted_tuples(compacted, "id", "is_delete") == [
        (2, True),
        (3, False),
    ]


def test_plate_normalization_ignores_only_ascii_case_spaces_and_hyphens(
    spark, tmp_path
):
    equivalent_plates = ["SSA1B34", "ssa-1b34", " SSA 1B-34 "]
    invalid_plates = [
        "SSA1B34\n",
        "SSA\t1B34",
        "SSA\u20131B34",
        "ßA1B34",
        "ſSA1B34",
        "SSA1B345",
        "SEM PLACA",
        None,
    ]
    data = land_tables(
        tmp_path,
        tag_log=[
            make_tag(n, n, placa=plate)
            for n, plate in enumerate(equivalent_plates + invalid_plates * 2)
        ],
    )
    assert collect_sorted_tuples(
        plates.plate_conflicts(spark, data), "plate", "tag_ids"
    ) == [("SSA1B34", [0, 1, 2])]


@pytest.mark.parametrize(
    "start, offsets", [("earliest", [1, 4, 8]), (5, [8]), ("4", [4, 8]), (9, [])]
)
def test_replay_from_starting_offset(spark, tmp_path, start, offsets):
    data = land_tables(
        tmp_path,
        tag_log=[make_tag(8, 1), make_tag(1, 1), delete(4, None), make_tag(8, 1)],
    )
    assert collect_sorted_tuples(
        tags.tag_scan_from_offset(spark, data, start=start), "log_offset"
    ) == list(zip(offsets))


def test_rekeyed_records_are_sorted_by_key_and_offset(spark, sample, tmp_path):
    merchants.merchants_by_code(spark, sample, str(tmp_path))
    table_dir = Path(TableStore(spark, str(tmp_path)).location("merchants_by_code"))
    stored = [
        row
        for part in sorted(table_dir.glob("part-*"))
        for row in read_table(table_dir, part.stem)
    ]
    sort_keys = [
        (row["out_key"] is not None, row["out_key"] or 0, row["log_offset"])
        for row in stored
    ]
    assert sort_keys == sorted(sort_keys)
