"""Status table snapshots, deltas, backfills, reconciliation and exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.execution import settings, get_shuffle_partitions, stage
from tagflow.functions.columns import all_not_null
from tagflow.functions.times import instant, to_utc
from tagflow.operators.changelog import change_op, compare_tables, is_change
from tagflow.operators.history import effective_spans, join_spans, merge_spans
from tagflow.operators.incremental import rekey_transitions, transitions_at
from tagflow.operators.skew import Salting
from tagflow.operators.tables import (
    drop_null_ids,
    last_known_rows,
    latest_by_key,
    filter_upserts,
)
from tagflow.records import GROUP_KEY, STATUS
from tagflow.rules import (
    STATUS_KEY,
    STATUS_VALUES,
    get_affected_tags,
    to_status_records,
    join_enabled_codes,
    get_group_codes,
    get_enabled_merchants,
    get_current_tags,
    is_allowed,
    is_enabled,
    merchant_value,
    status_table,
    compute_status_transitions,
    tag_value,
    with_status_names,
)
from tagflow.sinks.tables import TableStore
from tagflow.sinks.topics import range_partition_by_key, partition_by_key
from tagflow.sources.tables import load

# AQE coalesces partitions by the size of the tag input and does not account for the join's fan-out.
_FANOUT_SPARK_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k"}


def tag_status(spark: SparkSession, data: str, output: str | None = None) -> DataFrame:
    """Rebuild the status table, with one row per current tag and enabled merchant code in its group."""
    status = status_table(
        load(spark, data, "merchant_log"), load(spark, data, "tag_log")
    )
    with settings(spark, _FANOUT_SPARK_CONF):
        return TableStore(spark, output).write("tag_status", status)


def tag_status_per_group(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Build statuses from only the latest tag record for each group."""
    merchant_log = load(spark, data, "merchant_log")
    tag_log = with_status_names(load(spark, data, "tag_log"))
    tags = last_known_rows(tag_log, GROUP_KEY, GROUP_KEY, "id", *STATUS_VALUES)
    codes = get_group_codes(get_enabled_merchants(merchant_log, "cod_ec"))
    joined = Salting.of_logs(GROUP_KEY, merchant_log).join(
        codes, tags, ["cod_ec"], ["id"]
    )
    status = to_status_records(joined, GROUP_KEY).select(GROUP_KEY, *STATUS.columns)
    return TableStore(spark, output).write(
        "tag_status_per_group", range_partition_by_key(status, *STATUS_KEY)
    )


def tag_status_as_of(
    spark: SparkSession, data: str, *, moment: str = "2024-04-01"
) -> DataFrame:
    """Return a point-in-time snapshot of the status table for disputes and audits."""
    before_cutoff = F.col("sent_at") < instant(moment)
    return status_table(
        load(spark, data, "merchant_log").where(before_cutoff),
        load(spark, data, "tag_log").where(before_cutoff),
    )


def tag_status_delta(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    earlier: str = "2024-06-01",
    later: str = "2024-06-08",
) -> DataFrame:
    """Compute the net status inserts, updates and deletes between two points in time.

    Only changed tags and merchants fan out; neither full snapshot is built.
    """
    if to_utc(later) < to_utc(earlier):
        raise ValueError(f"{later} lies before {earlier}")
    merchant_log = load(spark, data, "merchant_log")
    tag_log = with_status_names(load(spark, data, "tag_log"))
    cutoffs = [instant(earlier), instant(later)]
    merchants = stage(
        rekey_transitions(
            transitions_at(merchant_log, merchant_value(), cutoffs).where("step = 1"),
            GROUP_KEY,
        )
    )
    tags = get_affected_tags(
        rekey_transitions(
            transitions_at(tag_log, tag_value(), cutoffs).where("step = 1"), GROUP_KEY
        ),
        merchants,
    )
    transitions = compute_status_transitions(
        tags, merchants, Salting.of_logs(GROUP_KEY, tag_log, merchant_log)
    )
    delta = transitions.select(*STATUS_KEY, change_op(), "after.*")
    return TableStore(spark, output).write("tag_status_delta", delta)


def status_at_tag_change(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Backfill the status topic by joining each tag record to its group's enabled codes as of ``sent_at``.

    The validity intervals of merchants that share a code are merged first to avoid deduplicating
    the large join output.
    """
    merchant_log = load(spark, data, "merchant_log")
    tag_log = load(spark, data, "tag_log")
    code_keys = [GROUP_KEY, "cod_ec"]
    enabled_spans = effective_spans(
        merchant_log, [*code_keys, "liberado_operacao"]
    ).where(is_enabled())
    code_spans = merge_spans(
        enabled_spans.where(all_not_null(*code_keys)), code_keys, sized_by=merchant_log
    )
    tag_records = (
        filter_upserts(drop_null_ids(with_status_names(tag_log)))
        .select("log_offset", "sent_at", "id", GROUP_KEY, *STATUS_VALUES)
        .distinct()
        .withColumn("at", F.unix_micros("sent_at"))
    )
    salting = Salting.measure(GROUP_KEY, tag_log, merchant_log)
    joined = join_spans(
        tag_records, code_spans, salting, ["log_offset"], ["cod_ec", "start"]
    )
    position_columns = ["log_offset", "sent_at"]
    status = to_status_records(joined, *position_columns).select(
        *position_columns, *STATUS.columns
    )
    return TableStore(spark, output).write("status_at_tag_change", status)


def status_from_group_log(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Build one status per current tag and entry in its group's latest published merchant list."""
    tag_log = load(spark, data, "tag_log")
    group_log = load(spark, data, "group_log").select(
        GROUP_KEY, "log_offset", "ecs.cod_ec"
    )
    exploded_codes = F.posexplode("cod_ec").alias("ec_pos", "cod_ec")
    latest_entries = latest_by_key(group_log, [GROUP_KEY]).select(
        GROUP_KEY, exploded_codes
    )
    all_entries = group_log.select(GROUP_KEY, exploded_codes).withColumn(
        "id", F.xxhash64(GROUP_KEY, "ec_pos")
    )
    salting = Salting.of_logs(GROUP_KEY, tag_log, all_entries)
    joined = salting.join(get_current_tags(tag_log), latest_entries, ["id"], ["ec_pos"])
    status = to_status_records(joined, "ec_pos").select("id", "ec_pos", *STATUS.values)
    return TableStore(spark, output).write(
        "status_from_group_log", partition_by_key(status, "id", "ec_pos")
    )


def status_log_repair(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Compute the corrections that reconcile the status topic with the merchant and tag logs."""
    expected = status_table(
        load(spark, data, "merchant_log"), load(spark, data, "tag_log")
    )
    status_log = load(spark, data, "status_log").select(
        *STATUS_KEY, *STATUS_VALUES, "log_offset"
    )
    diff = compare_tables(
        latest_by_key(status_log, STATUS_KEY), expected, STATUS_KEY, STATUS_VALUES
    )
    corrections = diff.where(is_change()).select(
        *STATUS_KEY,
        change_op(),
        "after.*",
        F.col("log_offset").alias("published_offset"),
    )
    return TableStore(spark, output).write(
        "status_log_repair", partition_by_key(corrections, *STATUS_KEY)
    )


def merchant_tag_lists(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Export the allowed and denied tags for each merchant code and return the manifest.

    The manifest is computed from the written lists. Merchants validate their export against the two
    counts and the XOR checksum of allowed ids. Use :func:`read_tag_list` to read one code's list.
    """
    merchant_log = load(spark, data, "merchant_log")
    tag_log = load(spark, data, "tag_log")
    tags = get_current_tags(tag_log).select(
        "id", GROUP_KEY, "placa", is_allowed().alias("allowed")
    )
    bucket = F.pmod(F.xxhash64("cod_ec"), get_shuffle_partitions(spark)).cast("int")
    entries = (
        join_enabled_codes(tags, merchant_log, tag_log)
        .select("cod_ec", "id", "placa", "allowed", bucket.alias("folder"))
        .hint("rebalance", "folder")
        .sortWithinPartitions("folder", "cod_ec", "id")
    )
    store = TableStore(spark, output)
    tag_lists = store.write("merchant_tag_lists", entries, partition_by=["folder"])
    allowed = F.col("allowed")
    manifest = tag_lists.groupBy("cod_ec", "folder").agg(
        F.count_if(allowed).alias("n_allowed"),
        F.count_if(~allowed).alias("n_denied"),
        F.bit_xor(F.when(allowed, F.col("id")).otherwise(0)).alias("allowed_xor"),
    )
    return store.write("merchant_tag_manifest", manifest).drop("folder")


def read_tag_list(spark: SparkSession, output: str, code: int) -> DataFrame:
    """Read the exported tags for one merchant code.

    Only the partition listed in the manifest is scanned, and predicate pushdown limits the read
    to pages containing the code.
    """
    store = TableStore(spark, output)
    matches_code = F.col("cod_ec") == code
    bucket = (
        store.read("merchant_tag_manifest")
        .where(matches_code)
        .agg(F.max("folder"))
        .first()[0]
    )
    return (
        store.read("merchant_tag_lists")
        .where(matches_code & (F.col("folder") == bucket))
        .drop("folder")
    )
