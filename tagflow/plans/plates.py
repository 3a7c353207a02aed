"""Tag statuses, conflicts and relationships by license plate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.execution import stage
from tagflow.functions.columns import all_not_null, evaluate_once
from tagflow.functions.plates import normalize_plate
from tagflow.operators.graph import connected_components, find_forest_roots
from tagflow.operators.skew import Salting
from tagflow.operators.tables import current_rows, drop_null_ids, filter_upserts
from tagflow.operators.timeline import Timeline, previous
from tagflow.records import GROUP_KEY
from tagflow.rules import join_enabled_codes, is_allowed, with_status_names
from tagflow.sources.tables import load


def plate_status(spark: SparkSession, data: str) -> DataFrame:
    """Determine whether each plate is allowed at each merchant code, and which tag applies.

    Selects the most recently updated allowed tag, or the most recently updated tag if none is allowed.
    A plate's tags are pre-aggregated by group before the fan-out join.
    """
    tag_log = load(spark, data, "tag_log")
    tags = current_rows(
        with_status_names(tag_log), GROUP_KEY, "placa", "ativo", "bloqueado"
    )
    plate_tags = tags.select(
        GROUP_KEY,
        evaluate_once(normalize_plate("placa")).alias("plate"),
        "id",
        "log_offset",
        F.when(is_allowed(), F.col("log_offset")).alias("allowed_offset"),
        F.lit(1).alias("n_tags"),
    ).where(all_not_null("plate"))
    by_group = _merge_claims(plate_tags, "plate", GROUP_KEY)
    by_code = join_enabled_codes(by_group, load(spark, data, "merchant_log"), tag_log)
    return _merge_claims(by_code, "plate", "cod_ec").select(
        "plate",
        "cod_ec",
        all_not_null("allowed_offset").alias("allowed"),
        F.col("id").alias("tag_id"),
        "n_tags",
    )


def plate_conflicts(spark: SparkSession, data: str) -> DataFrame:
    """Return plates assigned to multiple active tags, with the conflicting tag ids."""
    tags = current_rows(load(spark, data, "tag_log"), GROUP_KEY, "placa", "ativo")
    plate_tags = (
        tags.where("ativo")
        .withColumn("plate", evaluate_once(normalize_plate("placa")))
        .where(all_not_null("plate"))
    )
    return (
        plate_tags.groupBy("plate", GROUP_KEY)
        .agg(F.collect_list("id").alias("ids"))
        .groupBy("plate")
        .agg(
            F.sum(F.size("ids")).alias("n_tags"),
            F.count(GROUP_KEY).alias("n_groups"),
            F.sort_array(F.flatten(F.collect_list("ids"))).alias("tag_ids"),
        )
        .where(F.col("n_tags") > 1)
    )


def tag_plate_clusters(spark: SparkSession, data: str) -> DataFrame:
    """Cluster tags into connected components, linking tags that have ever had the same plate.

    Each tag is linked only to the plate's lowest tag id, which connects them all without generating
    every pair. The cluster id is the lowest tag id in the cluster.
    """
    upserts = filter_upserts(drop_null_ids(load(spark, data, "tag_log")))
    tag_plates = stage(
        upserts.select(
            "id", evaluate_once(normalize_plate("placa")).alias("plate")
        ).distinct()
    )
    tags_with_plate = tag_plates.where(all_not_null("plate"))
    anchors = stage(tags_with_plate.groupBy("plate").agg(F.min("id").alias("anchor")))
    tags_with_anchor = Salting.measure("plate", tags_with_plate).join(
        tags_with_plate, anchors, ["id"], ["plate"]
    )
    edges = tags_with_anchor.select("id", "anchor").toDF("a", "b")
    # Attribute each plate to its anchor (lowest tag id) so it is counted once per cluster.
    plate_counts = (
        tag_plates.select("id", F.lit(0).alias("n_plates"))
        .union(anchors.select("anchor", F.lit(1)))
        .groupBy("id")
        .agg(F.sum("n_plates").alias("n_plates"))
    )
    members = stage(
        plate_counts.join(
            connected_components(edges).toDF("id", "component"), "id", "left"
        ).select("id", F.coalesce("component", "id").alias("cluster_id"), "n_plates")
    )
    cluster_sizes = members.groupBy("cluster_id").agg(
        F.count("*").alias("n_tags"), F.sum("n_plates").alias("n_plates")
    )
    salting = Salting.measure("cluster_id", members)
    members_with_sizes = salting.join(
        members.drop("n_plates"), cluster_sizes, ["id"], ["cluster_id"]
    )
    return members_with_sizes.select("id", "cluster_id", "n_tags", "n_plates")


def tag_replacement_chains(spark: SparkSession, data: str) -> DataFrame:
    """Return each tag's predecessor, root tag and depth in its replacement chain.

    A tag's predecessor is the tag that most recently had its first plate before it did.
    """
    upserts = filter_upserts(drop_null_ids(load(spark, data, "tag_log")))
    plate_records = upserts.select(
        "id", "log_offset", evaluate_once(normalize_plate("placa")).alias("plate")
    ).dropna()
    plate_timeline = Timeline.of(plate_records, ["plate"], "log_offset").scan(
        holder=previous(F.col("id"))
    )
    tags = stage(
        plate_timeline.rows()
        .groupBy("id")
        .agg(F.min_by("holder", "log_offset").alias("previous_id"))
    )
    roots = find_forest_roots(tags.dropna().toDF("node", "parent")).withColumnRenamed(
        "node", "id"
    )
    return tags.join(roots, "id", "left").select(
        "id",
        "previous_id",
        F.coalesce("root", "id").alias("root_id"),
        F.zeroifnull("depth").alias("depth"),
    )


def _merge_claims(plate_tags: DataFrame, *keys: str) -> DataFrame:
    """Aggregate plate tags by ``keys``, keeping the same value columns so the result can be re-aggregated."""
    return plate_tags.groupBy(*keys).agg(
        F.coalesce(
            F.max_by("id", "allowed_offset"), F.max_by("id", "log_offset")
        ).alias("id"),
        F.max("log_offset").alias("log_offset"),
        F.max("allowed_offset").alias("allowed_offset"),
        F.sum("n_tags").alias("n_tags"),
    )
