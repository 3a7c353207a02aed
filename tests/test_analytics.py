"""Test clusters against breadth-first search, estimates against exact values, and models on held-out data."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tagflow.plans.anomalies import PRIOR_DAYS, merchant_change_anomalies
from tagflow.plans.block_risk import balance_block_risk
from tagflow.plans.estimates import (
    approx_distinct_plates,
    approx_hot_keys,
    approx_send_lag,
)
from tagflow.plans.plates import tag_plate_clusters
from tests.by_hand import select_columns
from tests.support import (
    START_TIME,
    assert_same_rows,
    land_tables,
    make_merchant,
    read_table,
    collect_rows,
    run_sql,
    make_tag,
    collect_sorted_tuples,
)

JUNE = START_TIME.replace(month=6)

NORMALIZED_PLATES_SQL = """
SELECT id, cod_grupo_ec,
       CASE WHEN regexp_full_match(compact, '[A-Za-z]{3}[0-9][A-Za-z0-9][0-9]{2}') THEN upper(compact) END
           AS plate
FROM (SELECT *, translate(placa, ' -', '') AS compact FROM tag_log WHERE NOT is_delete)
"""

SEND_LAGS_SQL = r"""
SELECT date_trunc('month', sent_at AT TIME ZONE 'UTC')::DATE AS month_start,
       floor(epoch(sent_at)) - epoch(try_strptime(data_alteracao, '%Y-%m-%d %H:%M:%S')) AS lag
FROM (SELECT DISTINCT * FROM tag_log)
WHERE NOT is_delete AND regexp_full_match(data_alteracao, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
    AND lag IS NOT NULL
"""

UNBLOCKED_IN_JUNE_SQL = """
WITH records AS (
    SELECT DISTINCT *, sent_at < TIMESTAMPTZ '2024-06-01 00:00:00+00' AS past,
           coalesce(NOT is_delete AND bloqueio_saldo, false) AS blocked
    FROM tag_log
    WHERE id IS NOT NULL AND sent_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
)
SELECT id, count(*) FILTER (past AND blocked) AS n_blocks, bool_or(NOT past AND blocked) AS blocked_later
FROM records
GROUP BY id
HAVING last(NOT is_delete AND NOT bloqueio_saldo ORDER BY log_offset) FILTER (past)
"""


def test_plate_clusters_match_breadth_first_search(spark, data):
    neighbours = defaultdict(set)
    for row in run_sql(data, f"{NORMALIZED_PLATES_SQL} WHERE id IS NOT NULL"):
        neighbours[row["id"]].update({row["plate"]} - {None})
        neighbours[row["plate"]].add(row["id"])
    expected = {}
    for min_id in sorted(node for node in neighbours if isinstance(node, int)):
        if min_id in expected:
            continue
        visited, frontier = set(), {min_id}
        while frontier:
            visited |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - visited
        tags = [node for node in visited if isinstance(node, int)]
        cluster = {
            "cluster_id": min_id,
            "n_tags": len(tags),
            "n_plates": len(visited) - len(tags),
        }
        expected |= {tag_id: {"id": tag_id, **cluster} for tag_id in tags}
    assert_same_rows(tag_plate_clusters(spark, data), list(expected.values()))


@pytest.fixture(params=["large", "awkward"])
def measured(request, data_root, awkward) -> str:
    """Return a data directory. Sketches are exact on small inputs, so the largest dataset is included."""
    return awkward if request.param == "awkward" else str(data_root / "sf0.1")


def test_approx_distinct_plates_within_five_percent(spark, measured):
    sql = f"SELECT cod_grupo_ec, count(DISTINCT plate) AS n FROM ({NORMALIZED_PLATES_SQL}) GROUP BY ALL HAVING n > 0"
    exact = {row["cod_grupo_ec"]: row["n"] for row in run_sql(measured, sql)}
    exact.pop(None, None)
    estimates = dict(approx_distinct_plates(spark, measured).collect())
    assert estimates.keys() == exact.keys()
    assert all(
        abs(estimates[group] - n) <= max(0.05 * n, 2) for group, n in exact.items()
    )


def test_lag_quantile_rank_error_within_half_percent(spark, measured):
    lags = defaultdict(list)
    for row in run_sql(measured, f"{SEND_LAGS_SQL} ORDER BY lag"):
        lags[row["month_start"]].append(row["lag"])
    result = approx_send_lag(spark, measured).collect()
    assert {row.month_start: row.n_records for row in result} == {
        month: len(lags[month]) for month in lags
    }
    for month, n, *estimates in result:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert bisect_left(lags[month], estimate) / n <= quantile + 0.005
            assert bisect_right(lags[month], estimate) / n >= quantile - 0.005


def test_hot_keys_include_all_above_one_percent_and_none_below_half_percent(
    spark, measured
):
    result = approx_hot_keys(spark, measured).collect()
    for kind in ("merchant", "tag"):
        for key in ("id", "cod_grupo_ec"):
            sql = f"SELECT {key} AS value, count(*) AS n FROM {kind}_log WHERE {key} IS NOT NULL GROUP BY 1"
            exact = Counter({row["value"]: row["n"] for row in run_sql(measured, sql)})
            estimates = {
                row.key_value: row.n_rows for row in result if row[:2] == (kind, key)
            }
            tolerance = 0.005 * exact.total()
            assert {
                value for value, n in exact.items() if n >= 2 * tolerance
            } <= estimates.keys()
            for value, n in estimates.items():
                assert exact[value] >= tolerance and abs(n - exact[value]) <= tolerance


def area_under_curve(rows: list[dict], score_col: str) -> float:
    negatives = sorted(row[score_col] for row in rows if not row["blocked_later"])
    positives = [row[score_col] for row in rows if row["blocked_later"]]
    u_statistic = (
        sum(
            bisect_left(negatives, score) + bisect_right(negatives, score)
            for score in positives
        )
        / 2
    )
    return u_statistic / (len(negatives) * len(positives))


def test_risk_model_beats_block_count_baseline_on_next_month(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    expected = run_sql(data_dir, UNBLOCKED_IN_JUNE_SQL)
    result = balance_block_risk(spark, data_dir)
    assert_same_rows(
        result.drop("risk"), select_columns(expected, ["id", "blocked_later"])
    )
    scored = collect_rows(result)
    assert area_under_curve(scored, "risk") > area_under_curve(expected, "n_blocks")
    assert sum(r["risk"] for r in scored) == pytest.approx(
        sum(r["blocked_later"] for r in scored), rel=0.15
    )


def test_risk_ignores_future_records_and_duplicates(spark, awkward, tmp_path):
    full_result = balance_block_risk(spark, awkward)
    labels = sorted(
        (row["id"], row["blocked_later"])
        for row in run_sql(awkward, UNBLOCKED_IN_JUNE_SQL)
    )
    assert collect_sorted_tuples(full_result, "id", "blocked_later") == labels
    history = {
        row["log_offset"]: row
        for row in read_table(awkward, "tag_log")
        if row["sent_at"] < JUNE
    }
    history_result = balance_block_risk(
        spark, land_tables(tmp_path, tag_log=list(history.values()))
    )
    assert collect_sorted_tuples(history_result, "id", "risk") == collect_sorted_tuples(
        full_result, "id", "risk"
    )


def test_risk_is_one_half_without_history(spark, tmp_path):
    data_dir = land_tables(
        tmp_path, tag_log=[make_tag(1, 1, sent_at=JUNE - timedelta(days=1))]
    )
    assert collect_sorted_tuples(balance_block_risk(spark, data_dir), "id", "risk") == [
        (1, 0.5)
    ]


def test_anomalies_use_per_merchant_baselines(spark, tmp_path):
    # Synthetic merchants send one record a day, except merchant 1, which always has a high change rate.
    # On the last day, merchant 2 spikes in volume, merchant 3 toggles its flag, and merchant 4 changes groups.
    frequent_changes = [{"flag": i % 2, "group": i % 3} for i in range(12)]
    last_day_changes = {
        2: [{}] * 12,
        3: [{"flag": 0}, {}, {"flag": 0}],
        4: [{"group": 8}, {"group": 9}, {}],
    }
    records = []
    for day in range(40):
        sent_at = START_TIME + timedelta(days=day)
        for merchant_id in range(1, 200):
            anomalous_changes = last_day_changes.get(merchant_id) if day == 39 else None
            for overrides in (
                frequent_changes if merchant_id == 1 else anomalous_changes or [{}]
            ):
                records.append(
                    make_merchant(
                        len(records), merchant_id, sent_at=sent_at, **overrides
                    )
                )
    random.Random(0).shuffle(records)
    anomalies_df = merchant_change_anomalies(
        spark, land_tables(tmp_path, merchant_log=records * 2)
    )
    after_warmup = collect_sorted_tuples(
        anomalies_df.where("day >= DATE '2024-01-10'"), "id", "kind", "n_events"
    )
    assert after_warmup == [(2, "flood", 12), (3, "switch_off", 2), (4, "move", 3)]


def test_anomaly_baselines_use_only_prior_days(spark, awkward, eager_salting):
    offsets, last_state = defaultdict(list), {}
    records = {row["log_offset"]: row for row in read_table(awkward, "merchant_log")}
    for offset, row in sorted(records.items()):
        if row["id"] is None:
            continue
        was_enabled, old_group = last_state.get(row["id"], (False, None))
        new_state = (
            (False, None)
            if row["is_delete"]
            else (row["liberado_operacao"] == 1, row["cod_grupo_ec"])
        )
        enabled, group = last_state[row["id"]] = new_state
        group_changed = None not in (group, old_group) and group != old_group
        event_flags = {
            "flood": True,
            "switch_off": was_enabled and not enabled,
            "move": group_changed,
        }
        for kind, occurred in event_flags.items():
            offsets[row["id"], row["sent_at"].date(), kind] += [offset] * occurred

    expected = []
    for (merchant_id, day, kind), day_offsets in offsets.items():
        history = [
            (id_, len(events))
            for (id_, date, event_kind), events in offsets.items()
            if event_kind == kind and date < day
        ]
        global_mean = (sum(n for _, n in history) + 1) / (len(history) + 1)
        daily_counts = [n for id_, n in history if id_ == merchant_id]
        mean = (sum(daily_counts) + PRIOR_DAYS * global_mean) / (
            len(daily_counts) + PRIOR_DAYS
        )
        observed = len(day_offsets)
        surprise = (
            -math.log10(math.exp(observed - mean) * (mean / observed) ** observed)
            if observed > mean
            else 0
        )
        if surprise >= 0.1:
            base_row = {
                "id": merchant_id,
                "day": day,
                "first_offset": min(day_offsets),
                "last_offset": max(day_offsets),
            }
            expected.append(
                {
                    **base_row,
                    "kind": kind,
                    "n_events": observed,
                    "expected": mean,
                    "surprise": surprise,
                }
            )
    assert_same_rows(
        merchant_change_anomalies(spark, awkward, min_surprise=0.1), expected
    )
