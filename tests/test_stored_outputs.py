"""Tests for the outputs that jobs persist in addition to their returned results."""

from datetime import datetime, timezone

import pytest

from tagflow.execution import settings
from tagflow.jobs import JOBS
from tagflow.plans.estimates import plates_per_group
from tagflow.sinks.tables import DATABASE_SETTING, TableStore
from tests.support import (
    START_TIME,
    assert_same_rows,
    run_reference_sql,
    land_tables,
    collect_rows,
    make_tag,
    collect_sorted_tuples,
)


@pytest.mark.parametrize("job", ["group_list_log", "group_list_table"])
def test_other_sessions_read_latest_group_lists_from_catalog(
    spark, sample, awkward, tmp_path, job
):
    spark.sql("CREATE DATABASE IF NOT EXISTS tolls")
    for data in (sample, awkward):
        with settings(spark, {DATABASE_SETTING: "tolls"}):
            JOBS[job](spark, data, str(tmp_path))
        assert_same_rows(
            spark.newSession().table(f"tolls.{job}"), run_reference_sql(data, job)
        )


def test_clean_and_quarantined_records_reconcile_with_log(spark, awkward, tmp_path):
    violations = collect_rows(JOBS["log_validation"](spark, awkward, str(tmp_path)))
    tables = TableStore(spark, str(tmp_path))
    for kind in ("merchant", "tag"):
        checked = tables.read(f"{kind}_log_checked")
        quarantine = checked.where("verdict = 'quarantine'")
        combined = (
            checked.where("verdict = 'clean'")
            .union(quarantine)
            .drop("broken_rules", "verdict")
        )
        assert_same_rows(combined, run_reference_sql(awkward, f"{kind}_changes"))
        invalid_offsets = {
            (violation["log_offset"],)
            for violation in violations
            if violation["kind"] == kind
        }
        assert collect_sorted_tuples(quarantine, "log_offset") == sorted(
            invalid_offsets
        )


def test_stored_plate_sketches_support_distinct_counts_over_month_ranges(
    spark, tmp_path
):
    monthly_plates = [(1, "AAA1111"), (1, "BBB2222"), (2, "aaa-1111"), (3, "CCC3333")]
    records = [
        make_tag(n, 1, placa=plate, sent_at=START_TIME.replace(month=m))
        for n, (m, plate) in enumerate(monthly_plates)
    ]
    totals = JOBS["approx_distinct_plates"](
        spark, land_tables(tmp_path / "data", tag_log=records), str(tmp_path)
    )
    sketches = TableStore(spark, str(tmp_path)).read("plate_sketches")
    assert collect_sorted_tuples(totals, "n_plates") == [(3,)]
    assert collect_sorted_tuples(
        plates_per_group(sketches.where("month(month_start) < 3")), "n_plates"
    ) == [(2,)]


def test_boundary_timestamps_are_preserved_and_invalid_ones_are_null(spark, tmp_path):
    valid = ["0001-01-01 00:00:00", "1582-10-10 12:00:00", "9999-12-31 23:59:59"]
    invalid = [
        "0000-01-01 00:00:00",
        "2024-06-30 23:59:60",
        "2024-06-30 24:00:00",
        "٢٠٢٤-06-30 00:00:00",
    ]
    data = land_tables(
        tmp_path,
        tag_log=[
            make_tag(n, n, data_alteracao=text)
            for n, text in enumerate(valid + invalid)
        ],
    )
    timestamps = {
        row["data_alteracao"]: row["changed_at"]
        for row in collect_rows(JOBS["tag_table"](spark, data))
    }
    parsed = {
        text: datetime.fromisoformat(text).replace(tzinfo=timezone.utc)
        for text in valid
    }
    assert timestamps == parsed | dict.fromkeys(invalid)
