"""Load JSON Lines feeds and export topics as JSON Lines."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.execution import cached, stage, run_concurrently
from tagflow.functions.columns import all_not_null
from tagflow.functions.strict_json import to_json_line
from tagflow.operators.changelog import compare_tables, is_change
from tagflow.operators.skew import Salting
from tagflow.operators.tables import current_rows, latest_by_key
from tagflow.records import GROUP_KEY, LAYOUTS, MERCHANT, STATUS, TAG, Layout
from tagflow.rules import build_status_from_records
from tagflow.sinks.batches import BatchLog
from tagflow.sinks.tables import TableStore
from tagflow.sinks.topics import partition_by_key, send_messages, with_message_columns
from tagflow.sources.feeds import (
    validate_lines,
    read_feed,
    filter_rejected_lines,
    filter_valid_lines,
)
from tagflow.sources.tables import MESSAGE_SCHEMA, load, table_location
from tagflow.sources.topics import (
    validate_messages,
    read_messages,
    filter_rejected_messages,
    usable,
)


def merchant_json_load(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    feed: str | None = None,
    forward_to: str | None = None,
    schema_id: int = MERCHANT.schema_id,
) -> DataFrame:
    """Load merchant JSON lines into the merchant topic and return each line's validation result.

    ``feed`` specifies text files to load instead of the landed table ``merchant_lines``. If ``forward_to``
    is set, the messages are also sent to that topic.
    """
    lines_df = read_feed(spark, feed or table_location(data, "merchant_lines"))
    return _load_lines(
        lines_df, "merchant", schema_id, TableStore(spark, output), forward_to
    )


def tag_json_load(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    feed: str | None = None,
    forward_to: str | None = None,
    schema_id: int = TAG.schema_id,
) -> DataFrame:
    """Load tag JSON lines into the tag topic and return each line's validation result.

    ``feed`` specifies text files to load instead of the landed table ``tag_lines``. If ``forward_to``
    is set, the messages are also sent to that topic.
    """
    lines_df = read_feed(spark, feed or table_location(data, "tag_lines"))
    return _load_lines(
        lines_df, "tag", schema_id, TableStore(spark, output), forward_to
    )


def tag_table_upsert(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    feed: str | None = None,
) -> DataFrame:
    """Upsert a batch of tag JSON lines into ``stored_tags``, bootstrapping it from the log on the first run.

    The last valid line for each id replaces its row. ``action`` is ``inserted``, ``updated`` or ``unchanged``.
    """
    store = TableStore(spark, output)
    if store.exists("stored_tags"):
        target_df = store.read("stored_tags").select(*TAG.columns)
    else:
        snapshot_df = current_rows(load(spark, data, "tag_log"), *TAG.values)
        target_df = store.write("stored_tags", snapshot_df.select(*TAG.columns))
    action = (
        F.when(F.col("before").isNull(), "inserted")
        .when(all_not_null("after") & is_change(), "updated")
        .otherwise("unchanged")
    )
    lines_df = read_feed(spark, feed or table_location(data, "tag_lines"))
    with cached(validate_lines(lines_df, TAG)) as validated_df:
        merged_df = (
            compare_tables(
                target_df,
                _get_latest_valid_records(validated_df, TAG),
                ["id"],
                TAG.values,
            )
            .withColumn("row", F.coalesce("after", "before"))
            .select("id", "row.*", action.alias("action"))
        )
        return store.write_all(
            stored_tags=merged_df,
            tag_lines_quarantine=filter_rejected_lines(validated_df),
        )[0]


def status_from_feeds(
    spark: SparkSession, merchant_feed: str, tag_feed: str, output: str | None = None
) -> DataFrame:
    """Build statuses from merchant and tag JSON Lines directories and write them as JSON Lines.

    The last valid line for each id is its current record. Returns the statuses read back from the output files.
    """
    store = TableStore(spark, output)
    feed_dfs = run_concurrently(
        spark, *[partial(read_feed, spark, feed) for feed in (merchant_feed, tag_feed)]
    )
    with (
        cached(validate_lines(feed_dfs[0], MERCHANT)) as merchant_lines_df,
        cached(validate_lines(feed_dfs[1], TAG)) as tag_lines_df,
    ):
        merchants_df = _get_latest_valid_records(merchant_lines_df, MERCHANT)
        tags_df = _get_latest_valid_records(tag_lines_df, TAG)
        status_df = build_status_from_records(
            merchants_df,
            tags_df,
            Salting.of_logs(GROUP_KEY, tag_lines_df, merchant_lines_df),
        )
        wire_df = status_df.toDF(*STATUS.wire_struct.names)
        written_df, _, _ = run_concurrently(
            spark,
            partial(store.write, "status_lines", wire_df, "json"),
            partial(
                store.write,
                "merchant_lines_quarantine",
                filter_rejected_lines(merchant_lines_df),
            ),
            partial(
                store.write, "tag_lines_quarantine", filter_rejected_lines(tag_lines_df)
            ),
        )
    return written_df.toDF(*STATUS.columns)


def status_topic_dump(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Export the entire decoded status topic as JSON Lines and return each line with its offset."""
    records_df = (
        load(spark, data, "status_log").select("log_offset", *STATUS.columns).distinct()
    )
    lines_df = stage(
        records_df.select(
            "log_offset",
            to_json_line(F.struct(*STATUS.columns), STATUS).alias("json_line"),
        )
    )
    TableStore(spark, output).write(
        "status_topic_dump", lines_df.orderBy("log_offset").select("json_line"), "text"
    )
    return lines_df


def print_topic(
    spark: SparkSession,
    topic: str,
    output: str | None = None,
    *,
    record: str = "status",
    schema_id: int | None = None,
) -> DataFrame:
    """Export the records of any raw topic as JSON Lines, ordered by partition and offset.

    ``record`` is ``merchant``, ``tag``, ``roster``, ``tag_with_roster`` or ``status``. Deletes are written as
    ``null``; messages that cannot be decoded are quarantined.
    """
    if record not in LAYOUTS:
        raise ValueError(f"record must be one of {', '.join(LAYOUTS)}, not {record!r}")
    layout = LAYOUTS[record] if schema_id is None else LAYOUTS[record].under(schema_id)
    store = TableStore(spark, output)
    with cached(
        validate_messages(read_messages(spark, topic).distinct(), layout)
    ) as validated_df:
        store.write("topic_quarantine", filter_rejected_messages(validated_df))
        json_line = F.coalesce(
            to_json_line(F.col("record"), layout), F.lit("null")
        ).alias("value")
        lines_df = (
            usable(validated_df).orderBy("partition_no", "log_offset").select(json_line)
        )
        return store.write("topic_lines", lines_df, "text")


def _load_lines(
    lines_df: DataFrame,
    kind: str,
    schema_id: int,
    store: TableStore,
    forward_to: str | None,
) -> DataFrame:
    """Parse and encode the lines once into a load report, then derive the topic and quarantine output from it.

    The ``<kind>_topic`` directory is a single-partition landed topic, and each load appends one commit.
    Offsets are the line numbers, shifted to start after the highest stored offset.
    """
    layout = LAYOUTS[kind].under(schema_id)
    encoded_df = with_message_columns(
        validate_lines(lines_df, layout), layout, key=None
    )
    rejected_text = F.when(F.col("verdict") != "ok", F.col("line_text"))
    report_df = store.write(
        f"{kind}_load_report", encoded_df.withColumn("line_text", rejected_text)
    )
    topic = BatchLog(store.spark, f"{store.output}/{kind}_topic", MESSAGE_SCHEMA)
    offset = F.col("line_no")
    if (
        topic.numbers
        and (max_offset := topic.read().agg(F.max("log_offset")).first()[0]) is not None
    ):
        offset = (
            offset
            - filter_valid_lines(report_df).agg(F.min("line_no")).first()[0]
            + max_offset
            + 1
        )
    metadata_cols = {
        "partition_no": F.lit(0),
        "log_offset": offset,
        "sent_at": F.current_timestamp(),
    }
    batch_id = max(topic.numbers, default=0) + 1
    run_concurrently(
        store.spark,
        partial(
            topic.append,
            filter_valid_lines(report_df).orderBy("line_no").withColumns(metadata_cols),
            batch_id,
        ),
        partial(
            store.write, f"{kind}_lines_quarantine", filter_rejected_lines(report_df)
        ),
    )
    if forward_to:
        send_messages(
            partition_by_key(filter_valid_lines(report_df), "id", "line_no"), forward_to
        )
    return report_df.select(
        "line_no", "verdict", *layout.columns, F.hex("msg_value").alias("value_hex")
    )


def _get_latest_valid_records(validated_df: DataFrame, layout: Layout) -> DataFrame:
    valid_df = filter_valid_lines(validated_df).select("line_no", *layout.columns)
    return latest_by_key(valid_df, ["id"], "line_no").drop("line_no")
