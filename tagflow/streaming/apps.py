"""Streaming applications that re-key the raw topics and derive statuses from them.

Both read each topic from ``kafka://host:port/topic`` or from landed files, quarantine invalid messages,
and store their outputs exactly once. If ``forward_to`` is set to a directory or to a Kafka address without
a topic, each output is also forwarded as messages to a topic of the same name.

Several records can share a group or tag id, so a header identifies which one a forwarded delete removes.
Consumers that keep only the latest value per key need ``composite_keys`` instead, which appends the
member's id or code to the key as eight more bytes. This also spreads a hot group across partitions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.functions.messages import encode_key
from tagflow.operators.incremental import rekey_transitions
from tagflow.records import GROUP_KEY, MERCHANT, STATUS, TAG
from tagflow.rules import (
    STATUS_KEY,
    to_status_changes,
    compute_status_transitions,
    with_status_names,
)
from tagflow.sinks.batches import BatchLog, ChangeLog
from tagflow.sinks.topics import (
    range_partition_by_key,
    partition_by_key,
    send_messages,
    with_message_columns,
)
from tagflow.sources.tables import MESSAGE_SCHEMA
from tagflow.sources.topics import MESSAGE_ORDER
from tagflow.streaming.deliveries import DeliveredOffsetStore
from tagflow.streaming.raw_topics import RawTopics, landed_topic_locations
from tagflow.streaming.run import StreamRun
from tagflow.streaming.state import StatusState, VersionedStateTable
from tagflow.streaming.status import status_log

_POSITION_SCHEMA = "log_offset bigint, partition_no int, kind string"
_KEYED_MESSAGE_SCHEMA = f"out_key bigint, id bigint, {MESSAGE_SCHEMA}"


def rekey_app(
    spark: SparkSession, data: str, run: StreamRun | None = None
) -> DataFrame:
    """Run :func:`run_rekey_app` on the landed topics in a data directory."""
    return run_rekey_app(
        spark, *landed_topic_locations(data), run or StreamRun.in_scratch(spark)
    )


def status_app(
    spark: SparkSession, data: str, run: StreamRun | None = None
) -> DataFrame:
    """Run :func:`run_status_app` on the landed topics in a data directory."""
    return run_status_app(
        spark, *landed_topic_locations(data), run or StreamRun.in_scratch(spark)
    )


def run_rekey_app(
    spark: SparkSession,
    merchants: str,
    tags: str,
    run: StreamRun,
    *,
    merchant_schema: int = MERCHANT.schema_id,
    tag_schema: int = TAG.schema_id,
    forward_to: str | None = None,
    composite_keys: bool = False,
) -> DataFrame:
    """Re-key the raw topics: merchants by id, enabled merchants by group and tags by group.

    Message values pass through byte for byte. The latest record for each merchant is stored in the
    ``latest_merchants`` table. Returns the union of the three outputs, with retractions applied.
    """
    layouts = MERCHANT.under(merchant_schema), TAG.under(tag_schema)
    topics = RawTopics(
        spark, run, merchant=(merchants, layouts[0]), tag=(tags, layouts[1])
    )
    offset_store = DeliveredOffsetStore(
        spark, run.location("handled_messages"), _POSITION_SCHEMA
    )
    logs = {
        n: BatchLog(spark, run.location(n), _KEYED_MESSAGE_SCHEMA)
        for n in ("merchants_by_id", "tags_by_group")
    }
    enabled_log = ChangeLog(
        spark,
        run.location("enabled_by_group"),
        _KEYED_MESSAGE_SCHEMA,
        ["out_key", "id"],
    )
    merchant_state = VersionedStateTable(
        run.location("latest_merchants"),
        topics.logs()[0],
        F.when(
            ~F.col("is_delete"), F.struct(*MERCHANT.values, *MESSAGE_ORDER, "msg_value")
        ),
        F.struct(*MESSAGE_ORDER),
        private=False,
    )

    def publish_latest_merchants() -> None:
        merchant_state.stored.publish(
            "latest_merchants", "id", "after.*", where="after IS NOT NULL"
        )

    def write_rekeyed(name: str, records: DataFrame, key: str, seq: int) -> None:
        keyed = records.withColumns({"out_key": F.col(key), "msg_key": encode_key(key)})
        written = logs[name].append(
            range_partition_by_key(keyed, "out_key", *MESSAGE_ORDER), seq
        )
        if forward_to:
            partition_key = F.coalesce("out_key", "id")
            if composite_keys and key != "id":
                written = _with_member_key(written, "id")
                partition_key = F.col("id")
            # Message order is only preserved within a task, so keep each key in a single partition.
            ordered = partition_by_key(
                written.withColumn("sender", partition_key), "sender", *MESSAGE_ORDER
            )
            send_messages(ordered, f"{forward_to}/{name}", "id")

    def update_merchants(records: DataFrame, _: DataFrame, seq: int) -> None:
        transitions = merchant_state.apply(records, seq)
        publish_latest_merchants()
        enabled_values = {
            column: _merchant_if_enabled(F.col(column))
            for column in ("before", "after")
        }
        changes = rekey_transitions(
            transitions.withColumns(enabled_values), GROUP_KEY
        ).withColumnRenamed(GROUP_KEY, "out_key")
        keyed = range_partition_by_key(
            changes.withColumn("msg_key", encode_key("out_key")), "out_key", "id"
        )
        written = enabled_log.emit(keyed, seq, "msg_key")
        if forward_to:
            _send_member_changes(
                written, f"{forward_to}/enabled_by_group", "id", composite_keys
            )

    def process_batch(batch: DataFrame, seq: int) -> None:
        topics.handle(
            offset_store.absent(batch, seq),
            seq,
            update_merchants,
            lambda records, *_: write_rekeyed("merchants_by_id", records, "id", seq),
            lambda _, records, seq: write_rekeyed(
                "tags_by_group", records, GROUP_KEY, seq
            ),
            lambda *_: offset_store.record(batch, seq),
        )

    run.follow(topics.stream, process_batch)
    publish_latest_merchants()
    merchants_by_id, tags_by_group, enabled_by_group = [
        output.read().select(
            F.lit(name).alias("output_name"),
            "partition_no",
            "log_offset",
            "out_key",
            "id",
            F.hex("msg_value").alias("value_hex"),
        )
        for name, output in {**logs, "enabled_by_group": enabled_log}.items()
    ]
    return merchants_by_id.union(tags_by_group).union(enabled_by_group)


def run_status_app(
    spark: SparkSession,
    merchants: str,
    tags: str,
    run: StreamRun,
    *,
    merchant_schema: int = MERCHANT.schema_id,
    tag_schema: int = TAG.schema_id,
    status_schema: int = STATUS.schema_id,
    forward_to: str | None = None,
    composite_keys: bool = False,
) -> DataFrame:
    """Publish each tag's status for every enabled merchant code in its group as the raw topics change.

    Each batch writes upserts and retractions keyed by tag id. There is at most one per tag and code, so no
    extra shuffle is needed to order them. Returns the current statuses with all changes applied.
    """
    layouts = MERCHANT.under(merchant_schema), TAG.under(tag_schema)
    topics = RawTopics(
        spark, run, merchant=(merchants, layouts[0]), tag=(tags, layouts[1])
    )
    state = StatusState(
        run.output, *map(with_status_names, topics.logs()), F.struct(*MESSAGE_ORDER)
    )
    status_sink = status_log(spark, run.location("tag_status"))

    def publish_statuses(
        merchant_rows: DataFrame, tag_rows: DataFrame, seq: int
    ) -> None:
        transitions = state.step(merchant_rows, with_status_names(tag_rows), seq)
        written = status_sink.emit(
            to_status_changes(
                compute_status_transitions(*transitions)
            ).sortWithinPartitions(*STATUS_KEY),
            seq,
        )
        if forward_to:
            messages = with_message_columns(written, STATUS.under(status_schema), "id")
            _send_member_changes(
                messages, f"{forward_to}/tag_status", "cod_ec", composite_keys
            )

    run.follow(
        topics.stream, lambda batch, seq: topics.handle(batch, seq, publish_statuses)
    )
    return status_sink.read()


def _send_member_changes(
    messages: DataFrame, topic: str, member_column: str, composite_keys: bool
) -> None:
    """Send changes without repartitioning. The batch must have at most one change per key and member."""
    send_messages(
        _with_member_key(messages, member_column) if composite_keys else messages,
        topic,
        member_column,
    )


def _with_member_key(messages: DataFrame, member_column: str) -> DataFrame:
    return messages.withColumn(
        "msg_key", F.concat("msg_key", encode_key(member_column))
    )


def _merchant_if_enabled(merchant: Column) -> Column:
    return F.when(merchant["liberado_operacao"] == 1, merchant)
