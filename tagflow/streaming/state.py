"""Latest-value state tables that return each batch's before and after images, as needed for retractions.

Spark's streaming aggregates emit only new values and cannot be joined with each other, and a
per-key state function would process all rows of a hot key or group in a single task. State is
therefore stored in tables, and each micro-batch runs as a pre-aggregated, salted batch query over them.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.execution import run_concurrently
from tagflow.functions.columns import all_not_null, evaluate_once
from tagflow.operators.changelog import is_change
from tagflow.operators.incremental import CHANGE_IMAGES, rekey_transitions
from tagflow.operators.skew import Salting
from tagflow.operators.tables import drop_null_ids
from tagflow.records import GROUP_KEY
from tagflow.rules import merchant_value, tag_value
from tagflow.sinks.batches import UpsertTable


class Members(NamedTuple):
    """Member rows (group, id, ``after``) and a much cheaper DataFrame for estimating group sizes."""

    rows: DataFrame
    sized_by: DataFrame


class VersionedStateTable:
    """Stores the latest ``value`` per id for a change log with the schema of ``template_df``.

    A deleted id is kept as a tombstone with a null value and its ``version``, so that an older,
    late-arriving record cannot overwrite the delete and restore the id.
    """

    def __init__(
        self,
        location: str,
        template_df: DataFrame,
        value: Column,
        version: Column | str = "log_offset",
        private: bool = True,
    ):
        self.value = value
        self._version = F.col(version) if isinstance(version, str) else version
        (_, self.value_type), (_, version_type) = template_df.select(
            value, version
        ).dtypes
        schema = (
            f"id bigint, before {self.value_type}, after {self.value_type}, "
            f"version_before {version_type}, version {version_type}"
        )
        self.stored = UpsertTable(
            template_df.sparkSession,
            location,
            schema,
            ["id"],
            bucketed=True,
            private=private,
        )

    def apply(self, changes: DataFrame, seq: int) -> DataFrame:
        """Upsert a batch and return the transitions for ids that received a newer version."""
        incoming = drop_null_ids(changes).select(
            "id",
            evaluate_once(self.value).alias("after"),
            self._version.alias("version"),
        )
        existing = self.stored.lookup(changes.select("id"), seq - 1)
        existing = existing.select(
            *incoming.columns, F.col("version").alias("version_before")
        )
        transitions = (
            incoming.unionByName(existing, allowMissingColumns=True)
            .groupBy("id")
            .agg(
                F.max_by("after", "version_before").alias("before"),
                F.max_by("after", "version").alias("after"),
                F.max("version_before").alias("version_before"),
                F.max("version").alias("version"),
            )
        )
        is_newer = ~F.col("version").eqNullSafe(F.col("version_before"))
        upserted = self.stored.upsert(transitions.where(is_newer), seq).drop("seq")
        if self.stored.is_empty(seq - 1):
            # With no prior state, a literal null lets the optimizer prune all retraction logic.
            return upserted.withColumn(
                "before", F.lit(None).cast(upserted.schema["before"].dataType)
            )
        return upserted


class GroupedStateTable(VersionedStateTable):
    """A versioned state table with a secondary index on the group key for looking up group members."""

    def __init__(
        self,
        location: str,
        template_df: DataFrame,
        value: Column,
        version: Column | str = "log_offset",
    ):
        super().__init__(location, template_df, value, version)
        schema = f"{GROUP_KEY} bigint, id bigint, after {self.value_type}"
        keys = [GROUP_KEY, "id"]
        self._by_group = UpsertTable(
            template_df.sparkSession,
            f"{location}_by_group",
            schema,
            keys,
            bucketed=True,
            private=True,
        )

    def apply(self, changes: DataFrame, seq: int) -> DataFrame:
        transitions = super().apply(changes, seq)
        self._by_group.upsert(
            rekey_transitions(transitions, GROUP_KEY)
            .where(is_change())
            .select(GROUP_KEY, "id", "after"),
            seq,
        )
        return transitions

    def members(self, groups: DataFrame, max_seq: int) -> Members:
        """Return the members of ``groups`` as of batch ``max_seq``, inclusive."""
        history = self._by_group.history(max_seq, groups)
        return Members(
            self._by_group.current(history, max_seq).where(all_not_null("after")),
            history.select(GROUP_KEY),
        )


class BatchTransitions(NamedTuple):
    """One batch's inputs to the status join: transitions keyed by group and the salting to apply."""

    tags: DataFrame
    merchants: DataFrame
    salting: Salting


class StatusState:
    """Merchant and tag state used to derive statuses. Tag records must use the status column names.

    ``serving`` and ``tag_value_expr`` set the values stored for merchants and tags, respectively.
    Both default to the fields a status needs.
    """

    def __init__(
        self,
        output: str,
        merchants: DataFrame,
        tags: DataFrame,
        version: Column | str = "log_offset",
        serving: Column | None = None,
        tag_value_expr: Column | None = None,
    ):
        self._spark: SparkSession = tags.sparkSession
        serving = merchant_value() if serving is None else serving
        tag_value_expr = tag_value() if tag_value_expr is None else tag_value_expr
        self.merchants = GroupedStateTable(
            f"{output}/merchant_state", merchants, serving, version
        )
        self.tags = GroupedStateTable(
            f"{output}/tag_state", tags, tag_value_expr, version
        )

    def step(
        self, merchant_changes: DataFrame, tag_changes: DataFrame, seq: int
    ) -> BatchTransitions:
        """Apply a batch and return transitions for the changed members and all members they join with."""

        def apply_changes(table: VersionedStateTable, changes: DataFrame) -> DataFrame:
            return rekey_transitions(
                table.apply(changes, seq).select("id", *CHANGE_IMAGES), GROUP_KEY
            ).where(is_change())

        merchants, tags = run_concurrently(
            self._spark,
            partial(apply_changes, self.merchants, merchant_changes),
            partial(apply_changes, self.tags, tag_changes),
        )
        merchant_groups = merchants.select(GROUP_KEY)
        tag_groups = tags.select(GROUP_KEY)
        prior_tags, prior_merchants = run_concurrently(
            self._spark,
            partial(self.tags.members, merchant_groups, seq - 1),
            partial(self.merchants.members, merchant_groups.union(tag_groups), seq - 1),
        )
        sizing_dfs = prior_tags.sized_by.union(
            tag_groups
        ), prior_merchants.sized_by.union(merchant_groups)
        salting = Salting.measure(GROUP_KEY, *sizing_dfs)
        return BatchTransitions(
            _with_unchanged(tags, prior_tags.rows),
            _with_unchanged(merchants, prior_merchants.rows),
            salting,
        )


def _with_unchanged(changed: DataFrame, members: DataFrame) -> DataFrame:
    unchanged = members.join(changed, [GROUP_KEY, "id"], "anti").withColumn(
        "moved", F.lit(False)
    )
    # Avoid a plain alias: Spark 4.1 can fail to optimize a union branch that selects the same struct twice.
    return changed.unionByName(
        unchanged.withColumn("before", evaluate_once(F.col("after")))
    )
