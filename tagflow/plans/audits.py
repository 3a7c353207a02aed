"""Data quality checks on the inputs and diagnostics for the status join."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagflow.execution import stage, run_concurrently
from tagflow.functions.columns import any_null, all_not_null, evaluate_once
from tagflow.functions.messages import encode_key
from tagflow.functions.times import parse_change_time, utc_day
from tagflow.operators.quantiles import exact_percentiles
from tagflow.operators.skew import Salting
from tagflow.operators.tables import current_rows, drop_null_ids, filter_upserts
from tagflow.operators.timeline import Timeline, following, max_before
from tagflow.records import GROUP_KEY, MERCHANT, TAG, Layout
from tagflow.rules import get_enabled_merchants, is_enabled
from tagflow.sinks.tables import TableStore
from tagflow.sources.tables import load
from tagflow.sources.topics import decode_messages

# Topic partitions are audited in blocks of 2^AUDIT_BLOCK_BITS offsets.
AUDIT_BLOCK_BITS = 16

# Allowed lateness values to evaluate, in seconds: none, a minute, an hour, a day, a week.
LATENESS_THRESHOLDS_SECONDS = (0, 60, 3_600, 86_400, 604_800)


def log_validation(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Split both logs into clean and quarantined records, and return one row per rule violation.

    Each log is read once and committed as one table, such as ``tag_log_checked``, so its partitions
    ``verdict=clean`` and ``verdict=quarantine`` together always cover the whole log.
    """
    has_invalid_flag = ~F.col("liberado_operacao").isin(0, 1)
    has_invalid_date = (
        all_not_null("data_alteracao") & parse_change_time("data_alteracao").isNull()
    )
    store = TableStore(spark, output)

    def validate_log(kind: str, layout: Layout, **value_rules: Column) -> DataFrame:
        records_df = _with_validation_results(
            load(spark, data, f"{kind}_log").distinct(), layout, **value_rules
        )
        validated_df = store.write(
            f"{kind}_log_checked", records_df, partition_by=["verdict"]
        )
        quarantine_df = validated_df.where(F.col("verdict") == "quarantine")
        rule_name = F.explode("broken_rules").alias("rule_name")
        return quarantine_df.select(_kind_column(kind), "log_offset", rule_name, "id")

    merchant_violations_df, tag_violations_df = run_concurrently(
        spark,
        lambda: validate_log("merchant", MERCHANT, bad_flag=has_invalid_flag),
        lambda: validate_log("tag", TAG, bad_date=has_invalid_date),
    )
    return merchant_violations_df.union(tag_violations_df)


def wire_partition_audit(
    spark: SparkSession, data: str, *, block_bits: int = AUDIT_BLOCK_BITS
) -> DataFrame:
    """Count missing, duplicate and out-of-order records in each partition of the landed raw topics.

    A topic has few partitions, each too large for a single task. Adjacent records are first compared
    within blocks of offsets, then the same comparison is applied to the block summaries.
    """
    messages_df = (
        load(spark, data, "merchant_wire")
        .select(_kind_column("merchant"), "*")
        .union(load(spark, data, "tag_wire").select(_kind_column("tag"), "*"))
    )
    partition_keys = ["kind", "partition_no"]
    records_df = messages_df.groupBy(
        *partition_keys, F.col("log_offset").alias("first_offset")
    ).agg(
        F.count("*").alias("n_rows"),
        F.lit(1).alias("n_records"),
        F.max("log_offset").alias("last_offset"),
        F.lit(0).alias("n_gaps"),
        F.lit(0).alias("n_backward"),
        F.max(F.isnull("msg_value").cast("int")).alias("n_null_values"),
        F.max("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
    )
    bucketed_df = records_df.withColumn(
        "block", F.shiftright("first_offset", block_bits)
    )
    audit_df = _merge_segments(
        _merge_segments(bucketed_df, [*partition_keys, "block"]), partition_keys
    )
    n_missing = F.col("last_offset") - F.col("first_offset") + 1 - F.col("n_records")
    return audit_df.select(
        *partition_keys,
        "n_rows",
        "n_records",
        "first_offset",
        "last_offset",
        n_missing.alias("n_missing"),
        "n_gaps",
        "n_backward",
        "n_null_values",
    )


def log_lateness(spark: SparkSession, data: str) -> DataFrame:
    """Count the records in each log that a consumer would drop at each allowed lateness threshold.

    Lateness is how far a record's ``sent_at`` falls behind the maximum ``sent_at`` at lower offsets.
    """
    sent_micros = F.unix_micros("sent_at").alias("sent")
    merchants_df = load(spark, data, "merchant_log").select(
        _kind_column("merchant"), "log_offset", sent_micros
    )
    tags_df = load(spark, data, "tag_log").select(
        _kind_column("tag"), "log_offset", sent_micros
    )
    timeline = Timeline.of(merchants_df.union(tags_df), ["kind"], "log_offset").scan(
        clock=max_before(F.col("sent"))
    )
    lateness = F.col("clock") - F.col("sent")
    dropped_counts = [
        F.struct(
            F.lit(threshold).alias("wait_s"),
            F.count_if(lateness > threshold * 1_000_000).alias("n_lost"),
        )
        for threshold in LATENESS_THRESHOLDS_SECONDS
    ]
    return (
        timeline.rows()
        .groupBy("kind")
        .agg(F.count("*").alias("n_records"), F.array(*dropped_counts).alias("losses"))
        .select("kind", F.inline("losses"), "n_records")
    )


def tag_wire_key_audit(
    spark: SparkSession, data: str, *, schema_id: int = TAG.schema_id
) -> DataFrame:
    """Find tags that span multiple topic partitions and count their missing and mismatched message keys."""
    decoded_df = decode_messages(
        load(spark, data, "tag_wire"), TAG.under(schema_id)
    ).where(F.col("verdict") == "ok")
    records_df = decoded_df.select(
        "partition_no",
        "log_offset",
        "id",
        (F.col("msg_key") == encode_key("id")).alias("key_fits"),
    ).distinct()
    return (
        records_df.groupBy("id")
        .agg(
            F.count_distinct("partition_no").alias("n_partitions"),
            F.count("*").alias("n_records"),
            F.count_if(F.isnull("key_fits")).alias("n_unkeyed"),
            F.count_if(~F.col("key_fits")).alias("n_miskeyed"),
        )
        .where(F.col("n_partitions") > 1)
    )


def stale_tag_overwrites(spark: SparkSession, data: str) -> DataFrame:
    """Find tags whose current record arrived out of order and overwrote a more recent change."""
    change_time = F.when(
        ~F.col("is_delete"), F.unix_seconds(parse_change_time("data_alteracao"))
    )
    log_df = drop_null_ids(load(spark, data, "tag_log")).withColumn("made", change_time)
    record = F.struct(
        "made",
        "log_offset",
        F.struct("ativo", "bloqueio_saldo", GROUP_KEY).alias("status"),
    )
    return (
        log_df.select("id", "log_offset", evaluate_once(record).alias("record"))
        .groupBy("id")
        .agg(
            F.max_by("record", "log_offset").alias("current"),
            F.max("record").alias("newest"),
        )
        .select(
            "id",
            F.col("current.log_offset").alias("current_offset"),
            F.col("newest.log_offset").alias("newest_offset"),
            (F.col("newest.made") - F.col("current.made")).alias("seconds_behind"),
            (~F.col("current.status").eqNullSafe(F.col("newest.status"))).alias(
                "status_differs"
            ),
        )
        .where(F.col("seconds_behind") > 0)
    )


def status_publish_lag(spark: SparkSession, data: str) -> DataFrame:
    """Compute daily counts and exact latency percentiles for tag changes published to the status topic.

    A change is identified by its tag id and raw change time string. Both topics are unioned into one
    timeline per change, and each tag record is matched to the first publication at or after it.
    """
    change_keys = ["id", "data_alteracao"]
    sent_micros = F.unix_micros("sent_at").alias("at")
    sent_df = filter_upserts(load(spark, data, "tag_log")).select(
        *change_keys, sent_micros, "log_offset"
    )
    published_df = load(spark, data, "status_log").select(
        *change_keys, sent_micros, F.lit(None)
    )
    timeline = Timeline.of(
        sent_df.union(published_df).where(all_not_null(*change_keys)),
        change_keys,
        "at",
        ties={
            "n_sent": F.count_distinct("log_offset"),
            "published_at": F.max(F.when(F.isnull("log_offset"), F.col("at"))),
        },
    ).scan(published_later=following(F.col("published_at")))
    lag_ms = F.expr("(coalesce(published_at, published_later) - at) div 1000").alias(
        "lag_ms"
    )
    lag_counts_df = stage(
        timeline.rows()
        .where(F.col("n_sent") > 0)
        .groupBy(utc_day(F.timestamp_micros("at")).alias("sent_day"), lag_ms)
        .agg(F.sum("n_sent").alias("n_sent"))
    )
    percentiles = {"p50_ms": 50, "p99_ms": 99, "max_ms": 100}
    return (
        lag_counts_df.groupBy("sent_day")
        .agg(F.sum("n_sent").alias("n_records"))
        .join(
            exact_percentiles(
                lag_counts_df, "sent_day", "lag_ms", "n_sent", percentiles
            ),
            "sent_day",
            "left",
        )
        .select(
            "sent_day",
            "n_records",
            F.zeroifnull("n").alias("n_published"),
            *percentiles,
        )
    )


def unmatched_members(spark: SparkSession, data: str) -> DataFrame:
    """Return the tags and enabled merchants that have no match in the status join, with the reason."""
    merchant_log = load(spark, data, "merchant_log")
    tag_log = load(spark, data, "tag_log")
    merchants_df = current_rows(merchant_log, GROUP_KEY, "liberado_operacao")
    members_df = stage(
        merchants_df.select(
            _kind_column("merchant"), "id", GROUP_KEY, is_enabled().alias("enabled")
        ).union(
            current_rows(tag_log, GROUP_KEY).select(
                _kind_column("tag"), "id", GROUP_KEY, F.lit(False)
            )
        )
    )
    is_tag = F.col("kind") == "tag"
    reason = (
        F.when(~F.bool_or(is_tag), "no_tag")
        .when(F.bool_and(is_tag), "no_merchant")
        .when(~F.bool_or("enabled"), "none_enabled")
    )
    group_reasons_df = (
        members_df.groupBy(GROUP_KEY).agg(reason.alias("reason")).dropna()
    )
    candidates_df = members_df.where(is_tag | F.col("enabled"))
    unmatched_df = Salting.measure(GROUP_KEY, candidates_df).join(
        candidates_df, group_reasons_df, ["id"], [GROUP_KEY]
    )
    null_group_df = candidates_df.where(F.isnull(GROUP_KEY)).withColumn(
        "reason", F.lit("no_group")
    )
    return unmatched_df.unionByName(null_group_df).select(
        "kind", "id", GROUP_KEY, "reason"
    )


def merchant_code_conflicts(spark: SparkSession, data: str) -> DataFrame:
    """Find business codes shared by multiple enabled merchants and count the tags with a status for each.

    A status references the code rather than the merchant, so these merchants accept tags from each other's groups.
    """
    enabled_df = get_enabled_merchants(
        load(spark, data, "merchant_log"), "cod_ec"
    ).where(all_not_null("cod_ec"))
    merchant_counts_df = enabled_df.groupBy("cod_ec", GROUP_KEY).agg(
        F.count("*").alias("n_merchants")
    )
    tag_counts_df = (
        current_rows(load(spark, data, "tag_log"), GROUP_KEY)
        .groupBy(GROUP_KEY)
        .agg(F.count("*").alias("n_tags"))
    )
    # Materialize the counts so the adaptive skew join can split groups with many codes.
    return (
        merchant_counts_df.join(stage(tag_counts_df), GROUP_KEY, "left")
        .groupBy("cod_ec")
        .agg(
            F.sum("n_merchants").alias("n_merchants"),
            F.count(GROUP_KEY).alias("n_groups"),
            F.zeroifnull(F.sum("n_tags")).alias("n_tags"),
        )
        .where(F.col("n_merchants") > 1)
    )


def group_fanout(spark: SparkSession, data: str) -> DataFrame:
    """Count each group's tags and merchants, and the status rows a rebuild would produce."""
    tags_df = current_rows(load(spark, data, "tag_log"), GROUP_KEY)
    merchants_df = current_rows(
        load(spark, data, "merchant_log"), GROUP_KEY, "cod_ec", "liberado_operacao"
    )
    merchant_counts_df = merchants_df.groupBy(GROUP_KEY).agg(
        F.count("*").alias("n_merchants"),
        F.count_if(is_enabled()).alias("n_enabled"),
        F.count_distinct(F.when(is_enabled(), F.col("cod_ec"))).alias("n_codes"),
    )
    group_sizes_df = stage(
        tags_df.groupBy(GROUP_KEY)
        .agg(F.count("*").alias("n_tags"))
        .join(merchant_counts_df, GROUP_KEY, "full")
        .where(all_not_null(GROUP_KEY))
        .fillna(0)
        .withColumn("n_status", F.col("n_tags") * F.col("n_codes"))
        .drop("n_codes")
    )
    total_statuses = group_sizes_df.agg(F.sum("n_status")).scalar()
    return group_sizes_df.withColumn(
        "status_share", F.try_divide("n_status", total_statuses)
    )


def _kind_column(kind: str) -> Column:
    return F.lit(kind).alias("kind")


def _with_validation_results(
    log_df: DataFrame, layout: Layout, **value_rules: Column
) -> DataFrame:
    """Add the ``broken_rules`` and ``verdict`` columns. Deletes only require an id."""
    value_rules = {"null_field": any_null(layout.values), **value_rules}
    violations = [
        F.when(F.isnull("id"), "no_id"),
        *[
            F.when(~F.col("is_delete") & is_violated, name)
            for name, is_violated in value_rules.items()
        ],
    ]
    verdict = F.when(F.size("broken_rules") == 0, "clean").otherwise("quarantine")
    return log_df.withColumn(
        "broken_rules", F.array_compact(F.array(*violations))
    ).withColumn("verdict", verdict)


def _merge_segments(segments_df: DataFrame, keys: list[str]) -> DataFrame:
    """Merge segment summaries per key, adding offset gaps and out-of-order timestamps at segment boundaries."""
    window = Window.partitionBy(*keys).orderBy("first_offset")
    boundary_checks = {
        "gap": F.col("first_offset") - 1 > F.lag("last_offset").over(window),
        "backward": F.col("first_sent_at") < F.lag("last_sent_at").over(window),
    }
    return (
        segments_df.withColumns(boundary_checks)
        .groupBy(*keys)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("n_rows", "n_records", "n_null_values")
            ],
            (F.sum("n_gaps") + F.count_if("gap")).alias("n_gaps"),
            (F.sum("n_backward") + F.count_if("backward")).alias("n_backward"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.min_by("first_sent_at", "first_offset").alias("first_sent_at"),
            F.max_by("last_sent_at", "last_offset").alias("last_sent_at"),
        )
    )
