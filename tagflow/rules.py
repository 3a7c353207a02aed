"""Business logic shared by the batch and streaming jobs.

A tag has one status for each business code used by an enabled merchant in its group.
This includes inactive and blocked tags, because merchants rely on the status to decline them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagflow.execution import stage
from tagflow.functions.columns import all_not_null
from tagflow.operators import lookup
from tagflow.operators.changelog import is_change, is_matching_upsert
from tagflow.operators.incremental import (
    CHANGE_IMAGES,
    join_transitions,
    rekey_transitions,
)
from tagflow.operators.lists import collect_ordered_list
from tagflow.operators.skew import Salting
from tagflow.operators.tables import current_rows
from tagflow.records import GROUP_KEY, MERCHANT, STATUS

STATUS_KEY = ["id", "cod_ec"]
STATUS_VALUES = ["tipo_ident", "data_alteracao", "placa", "ativo", "bloqueado"]


def is_enabled() -> Column:
    """Return whether a merchant is enabled. Any flag value other than 1, including null, means disabled."""
    return F.col("liberado_operacao").eqNullSafe(1)


def is_allowed() -> Column:
    """Return whether a status is active and not blocked. The result is false if either flag is null."""
    return F.col("ativo").eqNullSafe(True) & F.col("bloqueado").eqNullSafe(False)


def with_status_names(tags: DataFrame) -> DataFrame:
    """Rename tag columns to match the status schema, where ``bloqueado`` reflects only the balance block."""
    return tags.withColumnRenamed("bloqueio_saldo", "bloqueado")


def to_status_records(tag_code_pairs: DataFrame, *extra_columns: str) -> DataFrame:
    """Project (tag, code) pairs onto the status schema, followed by any extra columns."""
    return tag_code_pairs.withColumn("id_ident", F.col("id")).select(
        *STATUS.columns, *extra_columns
    )


def get_current_tags(tag_log: DataFrame) -> DataFrame:
    """Return the group and status values of each current tag."""
    return current_rows(with_status_names(tag_log), GROUP_KEY, *STATUS_VALUES)


def get_enabled_merchants(merchant_log: DataFrame, *columns: str) -> DataFrame:
    """Return the id, group, enabled flag and given columns of the currently enabled merchants."""
    return current_rows(merchant_log, GROUP_KEY, "liberado_operacao", *columns).where(
        is_enabled()
    )


def build_rosters(merchants: DataFrame) -> DataFrame:
    """Return one row per group, with its merchants collected into ``ecs`` in ascending id order."""
    merchants_by_group = merchants.where(all_not_null(GROUP_KEY)).groupBy(GROUP_KEY)
    return merchants_by_group.agg(
        F.count("*").alias("n_ecs"),
        collect_ordered_list(F.struct(*MERCHANT.columns), "id").alias("ecs"),
    )


def get_group_codes(merchants: DataFrame) -> DataFrame:
    """Return the distinct merchant codes of each group."""
    return (
        merchants.where(all_not_null(GROUP_KEY, "cod_ec"))
        .select(GROUP_KEY, "cod_ec")
        .distinct()
    )


def join_enabled_codes(
    df: DataFrame, merchant_log: DataFrame, tag_log: DataFrame
) -> DataFrame:
    """Join tag-level rows, which must have an ``id`` column, to each enabled code of their group.

    The codes are broadcast if small enough, so tags stay partitioned by id regardless of group skew.
    The merchant log's row count, available from Parquet metadata, is an upper bound on the number of
    codes; the codes themselves are counted only if that bound exceeds the broadcast threshold.
    """
    codes = get_group_codes(get_enabled_merchants(merchant_log, "cod_ec"))
    max_rows = merchant_log.count()
    if max_rows > lookup.MAX_BROADCAST_ROWS:
        codes = stage(codes)
        max_rows = codes.count()
    if max_rows > lookup.MAX_BROADCAST_ROWS:
        return Salting.of_logs(GROUP_KEY, tag_log, merchant_log).join(
            df, codes, ["id"], ["cod_ec"]
        )
    return df.join(F.broadcast(codes), GROUP_KEY)


def status_table(merchant_log: DataFrame, tag_log: DataFrame) -> DataFrame:
    """Build the status table, with one row per current tag and enabled code of its group."""
    return to_status_records(
        join_enabled_codes(get_current_tags(tag_log), merchant_log, tag_log)
    )


def build_status_from_records(
    merchants: DataFrame, tags: DataFrame, salting: Salting
) -> DataFrame:
    """Build the status table from snapshots with one current record per merchant and per tag."""
    codes = get_group_codes(merchants.where(is_enabled()))
    return to_status_records(
        salting.join(with_status_names(tags), codes, ["id"], ["cod_ec"])
    )


def tag_value() -> Column:
    """Return a struct of the tag fields that statuses depend on, or null for a delete.

    Expects the column names produced by :func:`with_status_names`.
    """
    return F.when(
        ~F.col("is_delete"),
        F.struct(GROUP_KEY, F.struct(*STATUS_VALUES).alias("status")),
    )


def merchant_value() -> Column:
    """Return a struct of the merchant fields that statuses depend on, or null if disabled or deleted."""
    return F.when(is_matching_upsert(is_enabled()), F.struct(GROUP_KEY, "cod_ec"))


def get_affected_tags(
    tags: DataFrame, merchants: DataFrame, *step_keys: str
) -> DataFrame:
    """Return the transitions of tags that changed or belong to a group whose codes changed.

    ``step_keys`` are the columns that identify a step when there are several. ``merchants`` is read twice.
    Its row count bounds the number of groups; if it exceeds the broadcast threshold, the groups are
    counted before falling back to a join that shuffles all tags.
    """
    groups = (
        _compute_code_transitions(merchants, *step_keys)
        .where(is_change())
        .select(GROUP_KEY, *step_keys)
        .distinct()
    )
    max_rows = merchants.count()
    if max_rows > lookup.MAX_BROADCAST_ROWS:
        groups = stage(groups)
        max_rows = groups.count()
    groups = lookup.broadcast_if_small(
        groups.withColumn("is_affected", F.lit(True)), max_rows
    )
    flagged_tags = tags.join(groups, [GROUP_KEY, *step_keys], "left")
    return flagged_tags.where(is_change() | F.col("is_affected")).drop("is_affected")


def compute_status_transitions(
    tags: DataFrame, merchants: DataFrame, salting: Salting
) -> DataFrame:
    """Return the ``before`` and ``after`` status values of each (tag, code) pair that changed in a step.

    Takes the transitions of :func:`tag_value` and :func:`merchant_value`, keyed by group. A group keeps
    a code as long as at least one of its enabled merchants has it, and a tag that moves between two groups
    sharing a code keeps its status for that code. Only tags that moved are reshuffled to detect this case.
    """
    code_transitions = _compute_code_transitions(merchants)

    def to_status_transitions(tag_transitions: DataFrame) -> DataFrame:
        joined_df = join_transitions(
            tag_transitions, code_transitions, salting, "id", "cod_ec"
        )
        return joined_df.selectExpr(
            *STATUS_KEY, "before.status AS before", "after.status AS after"
        )

    moved_transitions = to_status_transitions(tags.where("moved")).groupBy(*STATUS_KEY)
    moved_transitions = moved_transitions.agg(
        *[F.max(image).alias(image) for image in CHANGE_IMAGES]
    )
    return (
        to_status_transitions(tags.where(~F.col("moved")))
        .union(moved_transitions)
        .where(is_change())
    )


def to_status_changes(transitions: DataFrame) -> DataFrame:
    """Add ``id_ident`` to the ``after`` image so that it contains every non-key status field."""
    return transitions.withColumn(
        "after", F.col("after").withField("id_ident", F.col("id"))
    )


def _compute_code_transitions(merchants: DataFrame, *step_keys: str) -> DataFrame:
    presence_flags = [
        F.when(F.count(image) > 0, True).alias(image) for image in CHANGE_IMAGES
    ]
    return (
        rekey_transitions(merchants, "cod_ec")
        .groupBy(GROUP_KEY, "cod_ec", *step_keys)
        .agg(*presence_flags)
    )
