"""Derive history from a changelog: runs of equal records and validity spans.

A span is the half-open interval [``start``, ``end``), in microseconds since the epoch.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagflow.execution import stage
from tagflow.operators.changelog import timeline_by_id
from tagflow.operators.skew import Salting
from tagflow.operators.tables import drop_null_ids
from tagflow.operators.timeline import (
    Timeline,
    following,
    min_after,
    previous,
    sum_after,
    sum_before,
)

# Sentinels for spans with an unbounded start or end.
MIN_TIME = -(2**62)
MAX_TIME = 2**62

_BOUNDARY_COLUMNS = ("start", "end")

# Widths of the time cells used to bin spans for range joins, as powers of two in microseconds:
# 17 seconds, 4.8 hours or the full time range.
_CELL_BITS = (24, 34)
_FULL_RANGE_BITS = 63
_MAX_CELLS = 16


def collapse_runs(changelog: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Collapse each id's consecutive records with equal values into one row; deletes form runs too.

    Returns the first record of each run, plus ``n_records`` and ``closer``: the record that follows
    the run, or null if there is none.
    """
    columns = ["log_offset", "sent_at", "is_delete", *value_cols]
    state = F.struct("is_delete", *value_cols)
    run_starts = (
        timeline_by_id(changelog.select("id", *columns))
        .scan(earlier=previous(state), later=sum_after(F.lit(1)))
        .where(~state.eqNullSafe(F.col("earlier")))
        .with_columns(remaining=F.zeroifnull("later") + 1)
        .scan(closer=following(F.struct(*columns, "remaining")))
        .rows()
    )
    n_records = F.col("remaining") - F.zeroifnull("closer.remaining")
    return run_starts.select("id", *columns, "closer", n_records.alias("n_records"))


def effective_spans(changelog: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Return the validity span of each upsert, omitting those that were never their id's current row.

    A record is valid from its ``sent_at`` until any record of that id with a higher offset is sent.
    """
    projected = changelog.select(
        "id",
        "log_offset",
        "is_delete",
        *value_cols,
        F.unix_micros("sent_at").alias("start")
    )
    timeline = Timeline.of(
        drop_null_ids(projected), ["id"], "log_offset", looks_ahead=True
    )
    spans = timeline.scan(end=min_after(F.col("start"))).rows()
    spans = spans.withColumn("end", F.coalesce("end", F.lit(MAX_TIME)))
    is_effective = ~F.col("is_delete") & (F.col("start") < F.col("end"))
    return spans.where(is_effective).select("id", *value_cols, "start", "end")


def merge_spans(
    spans: DataFrame, keys: Sequence[str], sized_by: DataFrame
) -> DataFrame:
    """Merge overlapping and adjacent spans for each key."""
    boundaries = _running_coverage(
        _explode_span_boundaries(spans, keys), keys, sized_by
    ).where(
        (F.col("step") != 0)
        & ((F.col("covering") == 0) | (F.col("covering") == F.col("step")))
    )
    span_starts = (
        boundaries.scan(until=following(F.col("at")))
        .rows()
        .where(F.col("covering") > 0)
    )
    return span_starts.select(
        *keys,
        F.col("at").alias("start"),
        F.coalesce("until", F.lit(MAX_TIME)).alias("end")
    )


def count_covering_spans(
    points: DataFrame, spans: DataFrame, key: str, sized_by: DataFrame
) -> DataFrame:
    """Add ``covering`` to each point: the number of spans with the same key that contain its time, ``at``.

    Uses a running sum over span boundaries, which avoids a range join between points and spans.
    """
    points = stage(points)
    events = _explode_span_boundaries(spans, [key]).union(
        points.select(key, "at", F.lit(0))
    )
    coverage = _running_coverage(events, [key], sized_by).rows().where("asked")
    return points.join(coverage.select(key, "at", "covering"), [key, "at"])


def join_spans(
    points: DataFrame,
    spans: DataFrame,
    salting: Salting,
    point_by: Sequence[str],
    span_by: Sequence[str],
) -> DataFrame:
    """Range join each point to the spans that match on ``salting.key`` and contain its time, ``at``.

    Joining on the key alone would compare every point with every span of a frequently changing entity.
    For hot keys, each span is therefore binned at the finest cell width at which it overlaps only a few
    cells. A point probes one cell of each width, so it is compared only with nearby spans.
    """
    start = F.col("start")
    last = F.col("end") - 1
    is_hot_key = salting.is_heavy()
    in_span = F.col("at").between(start, last)
    if not salting.grids:
        # Spark would constant-fold the cell width out of the join and reshuffle already partitioned rows.
        return (
            salting.join(points, spans.where(start <= last), point_by, span_by)
            .where(in_span)
            .drop(*_BOUNDARY_COLUMNS)
        )
    candidate_bits = [
        F.when(
            is_hot_key
            & (F.shiftright(last, bits) - F.shiftright(start, bits) < _MAX_CELLS),
            bits,
        )
        for bits in _CELL_BITS
    ]
    binned_spans = (
        spans.where(start <= last)
        .withColumn("_bits", F.coalesce(*candidate_bits, F.lit(_FULL_RANGE_BITS)))
        .selectExpr(
            "*",
            "explode(sequence(shiftright(start, _bits), shiftright(`end` - 1, _bits))) AS _cell",
        )
    )
    probe_bits = F.when(is_hot_key, F.lit([*_CELL_BITS, _FULL_RANGE_BITS])).otherwise(
        F.lit([_FULL_RANGE_BITS])
    )
    binned_points = points.withColumn("_bits", F.explode(probe_bits)).selectExpr(
        "*", "shiftright(at, _bits) AS _cell"
    )
    candidates = salting.join(
        binned_points, binned_spans, point_by, span_by, also_on=["_bits", "_cell"]
    )
    return candidates.where(in_span).drop("_bits", "_cell", *_BOUNDARY_COLUMNS)


def _explode_span_boundaries(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    boundaries = spans.selectExpr(*keys, "stack(2, start, 1, `end`, -1) AS (at, step)")
    return boundaries.where(F.col("at") < MAX_TIME)


def _running_coverage(
    events: DataFrame, keys: Sequence[str], sized_by: DataFrame
) -> Timeline:
    tie_aggs = {"step": F.sum("step"), "asked": F.bool_or(F.col("step") == 0)}
    running_sums = Timeline.of(events, keys, "at", tie_aggs, sized_by).scan(
        earlier=sum_before(F.col("step"))
    )
    return running_sums.with_columns(covering=F.zeroifnull("earlier") + F.col("step"))
