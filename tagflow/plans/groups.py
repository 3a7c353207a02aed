"""Merchant group membership, as derived from the merchant log and as published on the roster topic."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.execution import stage
from tagflow.functions.columns import any_null, all_not_null
from tagflow.operators.lists import PAGE_SIZE, collect_list_pages, merge_pages_query
from tagflow.operators.skew import Salting
from tagflow.operators.tables import current_rows, latest_by_key, filter_upserts
from tagflow.operators.timeline import Timeline, previous
from tagflow.records import GROUP_KEY, MERCHANT, TAG
from tagflow.rules import get_enabled_merchants, is_enabled, build_rosters
from tagflow.sinks.tables import TableStore, register_query_view
from tagflow.sources.tables import load


def group_table_count(spark: SparkSession, data: str) -> DataFrame:
    """Count the currently enabled merchants in each group."""
    members_df = get_enabled_merchants(load(spark, data, "merchant_log")).where(
        all_not_null(GROUP_KEY)
    )
    return members_df.groupBy(GROUP_KEY).agg(F.count("*").alias("n_enabled"))


def group_list_log_pages(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Write each group's full history of merchant upserts as pages ordered by offset.

    Use this paginated output when a group's history is too large for a single row.
    """
    upserts_df = filter_upserts(load(spark, data, "merchant_log")).where(
        all_not_null(GROUP_KEY)
    )
    upserts_df = upserts_df.select("log_offset", *MERCHANT.columns)
    pages_df = collect_list_pages(
        upserts_df, GROUP_KEY, "log_offset", MERCHANT.columns, page_size
    )
    return TableStore(spark, output).write_named("group_list_log_pages", pages_df)


def group_list_log(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Return each group's full history of merchant upserts as one list ordered by offset.

    The lists are stored in pages, which the ``group_list_log`` view merges on read.
    """
    group_list_log_pages(spark, data, output)
    return _create_merchant_lists_view(spark, "group_list_log")


def group_list_table(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return each group's currently enabled merchants as one list sorted by ascending id.

    The lists are stored in pages, which the ``group_list_table`` view merges on read.
    """
    merchant_log = load(spark, data, "merchant_log")
    members_df = get_enabled_merchants(merchant_log, "cod_ec", "tipo_ec").where(
        all_not_null(GROUP_KEY)
    )
    pages_df = collect_list_pages(
        members_df, GROUP_KEY, "id", MERCHANT.columns, page_size, sized_by=merchant_log
    )
    TableStore(spark, output).write_named("group_list_table_pages", pages_df)
    return _create_merchant_lists_view(spark, "group_list_table")


def tag_group_nested(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Write each current tag with its group's enabled merchants to the ``tag_group_nested`` table."""
    nested_df = tags_with_rosters(
        load(spark, data, "merchant_log"), load(spark, data, "tag_log")
    )
    return TableStore(spark, output).write_named("tag_group_nested", nested_df)


def group_log_changes(spark: SparkSession, data: str) -> DataFrame:
    """Diff consecutive roster snapshots in the group topic into ``added`` and ``removed`` merchant events."""
    group_log = load(spark, data, "group_log").select(
        "log_offset", "sent_at", GROUP_KEY, _listed_ids()
    )
    snapshots_df = (
        Timeline.of(group_log, [GROUP_KEY], "log_offset")
        .scan(before=previous(F.col("ids")))
        .rows()
    )
    current_ids = F.col("ids")
    previous_ids = F.coalesce("before", F.array())

    def build_change_events(ids: Column, op: str) -> Column:
        return F.transform(
            ids,
            lambda merchant_id: F.struct(
                merchant_id.alias("id"), F.lit(op).alias("op")
            ),
        )

    added_ids = F.array_except(current_ids, previous_ids)
    removed_ids = F.array_except(previous_ids, current_ids)
    change_events = F.concat(
        build_change_events(added_ids, "added"),
        build_change_events(removed_ids, "removed"),
    )
    return snapshots_df.select(
        "log_offset", F.inline(change_events), GROUP_KEY, "sent_at"
    )


def group_log_drift(spark: SparkSession, data: str) -> DataFrame:
    """Reconcile each group's latest roster with its enabled merchants and return the mismatches.

    Members missing from the roster are ``not_listed``; stale entries are ``gone``, ``disabled`` or ``moved``.
    """
    rosters_df = load(spark, data, "group_log").select(
        GROUP_KEY, "log_offset", _listed_ids()
    )
    listed_df = latest_by_key(rosters_df, [GROUP_KEY]).select(
        GROUP_KEY, F.explode("ids").alias("id")
    )
    merchants_df = stage(
        current_rows(load(spark, data, "merchant_log"), GROUP_KEY, "liberado_operacao")
    )
    members_df = merchants_df.where(is_enabled() & all_not_null(GROUP_KEY)).select(
        GROUP_KEY, "id", F.lit(True).alias("belongs")
    )
    joined_df = listed_df.withColumn("is_listed", F.lit(True)).join(
        members_df, [GROUP_KEY, "id"], "full"
    )
    finding = (
        F.when(F.col("belongs"), "not_listed")
        .when(F.isnull("log_offset"), "gone")
        .when(~is_enabled(), "disabled")
        .otherwise("moved")
    )
    mismatches_df = joined_df.where(any_null(["is_listed", "belongs"])).join(
        merchants_df.drop(GROUP_KEY), "id", "left"
    )
    return mismatches_df.select(GROUP_KEY, "id", finding.alias("finding"))


def tags_with_rosters(merchant_log: DataFrame, tag_log: DataFrame) -> DataFrame:
    """Return one nested record for each current tag whose group has an enabled merchant."""
    rosters_df = build_rosters(get_enabled_merchants(merchant_log, "cod_ec", "tipo_ec"))
    tags_df = current_rows(tag_log, *TAG.values)
    # Each roster is a single row regardless of its size, so only the tag side can be salted.
    joined_df = (
        Salting.of_logs(GROUP_KEY, tag_log, merchant_log)
        .left_only()
        .join(tags_df, rosters_df, ["id"], [GROUP_KEY])
    )
    return joined_df.select("id", F.struct(*TAG.columns).alias("identificador"), "ecs")


def _create_merchant_lists_view(spark: SparkSession, name: str) -> DataFrame:
    query = f"SELECT {GROUP_KEY}, bigint(size(items)) AS n_ecs, items AS ecs FROM ({merge_pages_query(GROUP_KEY)})"
    return register_query_view(spark, name, query, f"{name}_pages")


def _listed_ids() -> Column:
    return F.coalesce(F.array_distinct(F.array_compact("ecs.id")), F.array()).alias(
        "ids"
    )
