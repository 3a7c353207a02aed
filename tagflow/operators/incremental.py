"""Propagate changes through rekeying and joins without computing the full old or new state.

The operators work on transitions: rows that hold an entity's value ``before`` and ``after`` a step
as structs, null where the entity is absent. An unchanged entity has the same value in both.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagflow.functions.columns import evaluate_once
from tagflow.operators.changelog import is_change
from tagflow.operators.skew import Salting
from tagflow.operators.tables import drop_null_ids

CHANGE_IMAGES = ("before", "after")


def transitions_at(
    changelog: DataFrame, value: Column, cutoffs: Sequence[Column]
) -> DataFrame:
    """Compute each id's ``value`` transitions between consecutive cutoffs in one scan and one shuffle.

    ``step`` 0 goes from the empty state to the state built from records sent before the first cutoff,
    step 1 from there to the state at the second cutoff, and so on.
    """
    step = F.coalesce(
        *[F.when(F.col("sent_at") < cutoff, i) for i, cutoff in enumerate(cutoffs)]
    )
    record = evaluate_once(F.struct("log_offset", value.alias("value"))).alias("row")
    records = (
        drop_null_ids(changelog)
        .where(F.col("sent_at") < cutoffs[-1])
        .select("id", step.alias("step"), record)
    )
    latest_aggs = [
        F.expr(f"max_by(row, row.log_offset) FILTER (WHERE step = {i})")
        for i in range(len(cutoffs))
    ]
    latest_by_step = records.groupBy("id").agg(
        *[agg.alias(f"step{i}") for i, agg in enumerate(latest_aggs)]
    )
    # A record from an earlier step may have a higher offset, in which case it remains current.
    states = [
        F.greatest(F.lit(None), *latest_by_step.columns[1 : i + 2])["value"]
        for i in range(len(cutoffs))
    ]
    return (
        latest_by_step.select("id", F.array(*states).alias("states"))
        .select("id", "states", F.posexplode("states").alias("step", "after"))
        .selectExpr("id", "get(states, step - 1) AS before", "after", "step")
        .where("before IS NOT NULL OR after IS NOT NULL")
    )


def rekey_transitions(transitions: DataFrame, key: str) -> DataFrame:
    """Rekey transitions by ``key``, a field of the ``before`` and ``after`` structs.

    A key change produces two rows flagged as ``moved``: a delete for the old key and an insert for the new one.
    """
    keys = F.expr(f"explode(array(after.{key}, nullif(before.{key}, after.{key})))")
    images = {
        image: F.expr(f"if({image}.{key} = {key}, {image}, NULL)")
        for image in CHANGE_IMAGES
    }
    key_changed = F.expr(f"coalesce(before.{key} != after.{key}, false)")
    return (
        transitions.withColumn(key, keys)
        .where(f"{key} IS NOT NULL")
        .withColumns({"moved": key_changed, **images})
    )


def join_transitions(
    left: DataFrame, right: DataFrame, salting: Salting, left_id: str, right_id: str
) -> DataFrame:
    """Return the transitions of an inner join for pairs in which at least one side changed.

    Each pair has the left value in ``before`` and ``after``, null when either side is absent, and the
    new right value in ``partner``. The ``lane`` join key separates two disjoint cases: changed left rows
    with all right rows, and unchanged left rows with changed right rows. Each affected pair is therefore
    produced exactly once, and two unchanged rows are never joined.
    """
    lanes = F.when(is_change(), F.expr("array(true, false)")).otherwise(
        F.expr("array(true)")
    )
    keyed_left = left.select(
        salting.key, left_id, *CHANGE_IMAGES, is_change().alias("lane")
    )
    keyed_right = right.withColumn("lane", F.explode(lanes)).selectExpr(
        salting.key,
        right_id,
        "before IS NOT NULL AS had_partner",
        "after AS partner",
        "lane",
    )
    return (
        salting.join(keyed_left, keyed_right, [left_id], [right_id], also_on=["lane"])
        .selectExpr(
            salting.key,
            left_id,
            right_id,
            "if(had_partner, before, NULL) AS before",
            "if(partner IS NULL, NULL, after) AS after",
            "partner",
        )
        .where("before IS NOT NULL OR after IS NOT NULL")
    )
