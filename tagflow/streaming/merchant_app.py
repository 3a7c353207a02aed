"""Read the raw merchant topic and publish each merchant's latest values to an output topic."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.functions.avro import to_avro
from tagflow.functions.messages import message_header, encode_key
from tagflow.operators.changelog import compare_tables, is_change
from tagflow.operators.tables import latest_by_key, filter_upserts
from tagflow.records import MERCHANT
from tagflow.sinks.batches import UpsertTable
from tagflow.sinks.tables import register_temp_view
from tagflow.sinks.topics import send_messages
from tagflow.streaming.raw_topics import RawTopics, landed_topic_locations
from tagflow.streaming.run import StreamRun

TABLE = "merchant_latest_values"


def merchant_table_app(
    spark: SparkSession, data: str, run: StreamRun | None = None
) -> DataFrame:
    """Run :func:`run_merchant_table_app` on the landed merchant topic in a data directory."""
    return run_merchant_table_app(
        spark, landed_topic_locations(data)[0], run or StreamRun.in_scratch(spark)
    )


def run_merchant_table_app(
    spark: SparkSession,
    merchants: str,
    run: StreamRun,
    *,
    merchant_schema: int = MERCHANT.schema_id,
    table_schema: int = 16,
    forward_to: str | None = None,
) -> DataFrame:
    """Maintain each merchant's latest values from the raw topic and publish changes as messages.

    The decoded stream is registered as ``merchant_stream`` and the result as ``merchant_latest_values``.
    Deletes are ignored. An id's records are ordered by offset within a partition, and timestamps are only
    compared between the latest records of its partitions. With clock skew, a newer record can make another
    partition's record the latest again, so the state keeps the latest record per id and partition.
    """
    topics = RawTopics(
        spark, run, merchant=(merchants, MERCHANT.under(merchant_schema))
    )
    register_temp_view("merchant_stream", topics.logs()[0])
    state_columns = ["log_offset", "sent_at", *MERCHANT.values]
    schema = f"{MERCHANT.ddl()}, partition_no int, log_offset bigint, sent_at timestamp"
    latest_per_partition = UpsertTable(
        spark,
        run.location("partition_heads"),
        schema,
        ["id", "partition_no"],
        bucketed=True,
        private=True,
    )
    table = UpsertTable(
        spark,
        run.location(TABLE),
        f"{MERCHANT.ddl()}, msg_key binary, msg_value binary",
        ["id"],
    )
    message_columns = {
        "msg_key": encode_key("id"),
        "msg_value": F.concat(
            message_header(MERCHANT.under(table_schema)), _encode_nullable_values()
        ),
    }

    def process_batch(records: DataFrame, seq: int) -> None:
        aggregates = {name: F.max_by(name, "log_offset") for name in state_columns}
        affected_ids = latest_per_partition.accumulate(
            filter_upserts(records).select(*latest_per_partition.keys, *state_columns),
            seq,
            aggregates,
        ).select("id")
        before, after = (
            _get_latest_across_partitions(
                latest_per_partition.lookup(affected_ids, as_of_seq)
            )
            for as_of_seq in (seq - 1, seq)
        )
        changed = compare_tables(before, after, ["id"], MERCHANT.values).where(
            is_change()
        )
        written = table.upsert(
            changed.select("id", "after.*").withColumns(message_columns), seq
        )
        table.publish(TABLE)
        if forward_to:
            send_messages(written, f"{forward_to}/{TABLE}")

    run.follow(
        topics.stream, lambda batch, seq: topics.handle(batch, seq, process_batch)
    )
    return table.publish(TABLE).selectExpr(
        *MERCHANT.columns, "hex(msg_key) AS key_hex", "hex(msg_value) AS value_hex"
    )


def _get_latest_across_partitions(latest_per_partition: DataFrame) -> DataFrame:
    return latest_by_key(
        latest_per_partition, ["id"], F.struct("sent_at", "partition_no")
    ).select(*MERCHANT.columns)


def _encode_nullable_values() -> Column:
    """Encode the value columns as Avro ``[null, type]`` unions by prefixing each with branch index 1."""
    fields = [
        field
        for name in MERCHANT.values
        for field in (F.lit(1).alias(f"{name}_branch"), F.col(name))
    ]
    return to_avro(F.struct(*fields))
