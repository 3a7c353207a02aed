"""Convert tables into changelogs of upserts (``U``), inserts (``I``) and deletes (``D``)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagflow.functions.columns import all_not_null, null_unless
from tagflow.operators.tables import drop_null_ids
from tagflow.operators.timeline import Timeline, previous


def timeline_by_id(changelog: DataFrame) -> Timeline:
    """Build a timeline partitioned by id and ordered by offset."""
    return Timeline.of(drop_null_ids(changelog), ["id"], "log_offset")


def with_previous(changelog: DataFrame, *columns: str) -> DataFrame:
    """Add a ``previous`` struct with the given columns from the preceding record of the same id."""
    return timeline_by_id(changelog).scan(previous=previous(F.struct(*columns))).rows()


def is_matching_upsert(condition: Column) -> Column:
    """Return whether a record is an upsert that matches the condition; never null."""
    return ~F.col("is_delete") & F.coalesce(condition, F.lit(False))


def filter_changelog(
    changelog: DataFrame,
    condition: Column,
    value_cols: Sequence[str],
    minimal: bool = False,
) -> DataFrame:
    """Return the changelog of a filtered table, turning records that fail the condition into deletes.

    If ``minimal`` is set, omit deletes for ids that were not in the filtered table.
    """
    passes = F.col("passes")
    flagged = changelog.withColumn("passes", is_matching_upsert(condition))
    flagged = flagged.select(
        "log_offset", "id", "passes", *null_unless(passes, *value_cols)
    )
    if minimal:
        records = with_previous(flagged, "passes").where(
            passes | F.col("previous.passes")
        )
    else:
        records = drop_null_ids(flagged).distinct()
    return records.select(
        "log_offset", "id", F.when(passes, "U").otherwise("D").alias("op"), *value_cols
    )


def with_key_changes(changelog: DataFrame, key: Column, *columns: str) -> DataFrame:
    """Return each record with ``key`` as ``new_key`` and the same id's previous key as ``old_key``."""
    keyed = changelog.select("id", "log_offset", *columns, key.alias("new_key"))
    records = with_previous(keyed, "new_key")
    return records.withColumn("old_key", F.col("previous.new_key")).drop("previous")


def rekey_changelog(
    changelog: DataFrame, key: str, condition: Column, value_cols: Sequence[str]
) -> DataFrame:
    """Return the changelog of a filtered table, rekeyed by ``key``.

    An id is retracted from its previous key when it is deleted, fails the condition or changes key.
    """
    old_key = F.col("old_key")
    new_key = F.col("new_key")
    changes = with_key_changes(
        changelog, F.when(is_matching_upsert(condition), F.col(key)), *value_cols
    )
    keyed = explode_ops(
        changes, key, D=F.when(~old_key.eqNullSafe(new_key), old_key), U=new_key
    )
    return keyed.select(
        "log_offset", "op", key, "id", *null_unless(F.col("op") == "U", *value_cols)
    )


def explode_ops(df: DataFrame, output_col: str, **values_by_op: Column) -> DataFrame:
    """Emit each row once per operation with a non-null value, adding ``op`` and the value as ``output_col``."""
    op_structs = [
        F.struct(F.lit(op).alias("op"), value.alias(output_col))
        for op, value in values_by_op.items()
    ]
    return df.select("*", F.inline(F.array(*op_structs))).where(
        all_not_null(output_col)
    )


def rekey_records(
    changelog: DataFrame, key: str, value_cols: Sequence[str]
) -> DataFrame:
    """Assign each record an ``out_key``; a delete uses the key of its id's most recent upsert."""
    is_upsert = ~F.col("is_delete")
    projected = changelog.select(
        "log_offset", "id", *null_unless(is_upsert, *value_cols), "is_delete"
    )
    records = (
        timeline_by_id(projected)
        .scan(last_upsert=previous(F.when(is_upsert, F.struct(key))))
        .rows()
    )
    out_key = F.when(is_upsert, F.col(key)).otherwise(F.col("last_upsert")[key])
    return records.select(
        "log_offset", out_key.alias("out_key"), "id", *value_cols, "is_delete"
    )


def effective_changes(changelog: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Drop no-op records and list the columns modified by each update in ``changed``."""
    records = with_previous(
        changelog.select("log_offset", "id", "is_delete", *value_cols),
        "is_delete",
        *value_cols
    )
    exists = ~F.col("is_delete")
    existed = F.col("previous.is_delete").eqNullSafe(False)
    changed_cols = F.concat_ws(
        ",",
        *[
            F.when(~F.col(name).eqNullSafe(F.col("previous")[name]), name)
            for name in value_cols
        ]
    )
    diffs = records.withColumn("changed", F.when(exists & existed, changed_cols))
    op = F.when(~exists, "D").when(~existed, "I").otherwise("U")
    return diffs.where((exists != existed) | (F.col("changed") != "")).select(
        "log_offset", "id", op.alias("op"), "changed", *null_unless(exists, *value_cols)
    )


def compare_tables(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Full outer join two tables on their keys, with the values in ``before`` and ``after`` structs.

    A struct is null if the key is missing from that table. Other columns pass through unchanged.
    """
    before = old_df.withColumn("before", F.struct(*value_cols)).drop(*value_cols)
    after = new_df.withColumn("after", F.struct(*value_cols)).drop(*value_cols)
    return before.join(after, list(keys), "full")


def is_change() -> Column:
    """Return whether ``before`` and ``after`` differ, using a null-safe comparison."""
    return F.expr("before IS DISTINCT FROM after")


def change_op() -> Column:
    """Classify a change from ``before`` to ``after`` as an insert, delete or update."""
    return (
        F.when(F.isnull("before"), "I")
        .when(F.isnull("after"), "D")
        .otherwise("U")
        .alias("op")
    )
