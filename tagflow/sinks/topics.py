"""Partitioning, serialization and publishing of records for topic consumers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagflow.functions.messages import encode_key, encode_value
from tagflow.records import Layout
from tagflow.sources.topics import is_kafka, parse_kafka_address


def partition_by_key(df: DataFrame, key: str, *order_by: str) -> DataFrame:
    """Hash-partition and sort so that each key's rows go to one file, in order. Not suitable for skewed keys."""
    return df.repartition(key).sortWithinPartitions(key, *order_by)


def range_partition_by_key(df: DataFrame, key: str, *order_by: str) -> DataFrame:
    """Range-partition and sort so that each key's rows stay contiguous, but a hot key can span consecutive files."""
    return df.repartitionByRange(key, *order_by).sortWithinPartitions(key, *order_by)


def with_message_columns(df: DataFrame, layout: Layout, key: str | None) -> DataFrame:
    """Add the serialized ``msg_key`` and ``msg_value`` columns.

    The value is null if any field is null. Consumers treat a null value as a tombstone, so such
    rows must be filtered out unless they are deletes.
    """
    message_key = encode_key(key) if key else F.lit(None).cast("binary")
    return df.withColumns({"msg_key": message_key, "msg_value": encode_value(layout)})


def send_messages(messages: DataFrame, location: str, *headers: str) -> None:
    """Append messages to ``kafka://host:port/topic`` or a Parquet directory, with at-least-once delivery.

    The ``headers`` columns are sent as string-valued message headers. Consumers use them to identify
    which of the records sharing a message key a delete applies to.
    """
    header_structs = [
        F.expr(f"named_struct('key', '{name}', 'value', binary(string({name})))")
        for name in headers
    ]
    header_array = F.array(*header_structs).cast(
        "array<struct<key: string, value: binary>>"
    )
    output_df = messages.select("msg_key", "msg_value", header_array.alias("headers"))
    if is_kafka(location):
        bootstrap_servers, topic = parse_kafka_address(location)
        writer = output_df.toDF("key", "value", "headers").write.format("kafka")
        writer.option("kafka.bootstrap.servers", bootstrap_servers).option(
            "topic", topic
        ).save()
    else:
        output_df.write.parquet(location, mode="append")
