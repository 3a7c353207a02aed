"""Read raw topic messages from Kafka and decode them."""

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.functions.columns import evaluate_once
from tagflow.functions.messages import (
    HEADER_BYTES,
    message_header,
    decode_key,
    decode_value,
)
from tagflow.records import Layout
from tagflow.sources.tables import MESSAGE_SCHEMA

MESSAGE_COLUMNS = ["partition_no", "log_offset", "sent_at", "msg_key", "msg_value"]

# Producers often omit the key, so records for one id can span several partitions and cannot be
# ordered by offset alone.
MESSAGE_ORDER = ["sent_at", "partition_no", "log_offset"]

_VALID_VERDICTS = ("ok", "delete")


def is_kafka(location: str) -> bool:
    return location.startswith("kafka://")


def parse_kafka_address(location: str) -> tuple[str, str]:
    """Parse ``kafka://host:port[,host:port]/topic`` into bootstrap servers and a topic name."""
    parts = urlsplit(location)
    topic = parts.path.strip("/")
    if not (parts.netloc and topic):
        raise ValueError(f"expected kafka://host:port/topic, got {location!r}")
    return parts.netloc, topic


def kafka_options(spark: SparkSession, location: str) -> dict[str, str]:
    """Return options to read a topic from the earliest offset, using all cores even if it has few partitions."""
    servers, topic = parse_kafka_address(location)
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "minPartitions": str(spark.sparkContext.defaultParallelism),
    }


def from_kafka(records: DataFrame) -> DataFrame:
    """Map rows from Spark's Kafka source to the landed topic schema."""
    return records.select(
        F.col("offset").alias("log_offset"),
        F.col("partition").alias("partition_no"),
        F.col("timestamp").alias("sent_at"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def read_messages(spark: SparkSession, location: str) -> DataFrame:
    """Batch-read all messages in a topic, from ``kafka://host:port/topic`` or from landed files."""
    if not is_kafka(location):
        return (
            spark.read.schema(MESSAGE_SCHEMA).parquet(location).select(*MESSAGE_COLUMNS)
        )
    return from_kafka(
        spark.read.format("kafka").options(**kafka_options(spark, location)).load()
    )


def validate_messages(messages: DataFrame, layout: Layout) -> DataFrame:
    """Add a ``verdict`` to every message and the decoded ``record`` to those marked ``ok``.

    A null value is a ``delete`` if its key decodes to a number, otherwise a ``bad_key``. Invalid non-null
    values are marked ``bad_frame``, ``unknown_schema`` or ``bad_body``. Malformed messages never fail the job.
    """
    value = F.col("msg_value")
    has_valid_frame = (F.length(value) >= HEADER_BYTES) & (
        F.substring(value, 1, 1) == F.lit(b"\x00")
    )
    validated = messages.withColumn(
        "record", evaluate_once(decode_value(value, layout))
    ).withColumn(
        "verdict",
        F.when(
            value.isNull(),
            F.when(decode_key("msg_key").isNull(), "bad_key").otherwise("delete"),
        )
        .when(~has_valid_frame, "bad_frame")
        .when(
            F.substring(value, 1, HEADER_BYTES) != message_header(layout),
            "unknown_schema",
        )
        .when(F.isnull("record"), "bad_body")
        .otherwise("ok"),
    )
    return validated.withColumn(
        "record", F.when(F.col("verdict") == "ok", F.col("record"))
    )


def decode_messages(messages: DataFrame, layout: Layout) -> DataFrame:
    """Add a ``verdict`` and the layout's columns to every message.

    Valid records populate all columns from the message value and ignore the key. Deletes populate
    only the first column, from the key.
    """
    fields = {name: F.col(f"record.{name}") for name in layout.columns}
    key = layout.columns[0]
    fields[key] = F.when(F.col("verdict") == "delete", decode_key("msg_key")).otherwise(
        fields[key]
    )
    return validate_messages(messages, layout).withColumns(fields).drop("record")


def usable(decoded: DataFrame) -> DataFrame:
    """Return the valid records and deletes from decoded messages as a changelog."""
    verdict = F.col("verdict")
    return decoded.where(verdict.isin(*_VALID_VERDICTS)).withColumn(
        "is_delete", verdict == "delete"
    )


def filter_rejected_messages(decoded: DataFrame, *extra_columns: str) -> DataFrame:
    """Return invalid messages to quarantine, with their raw bytes, verdict and any extra columns."""
    return decoded.where(~F.col("verdict").isin(*_VALID_VERDICTS)).select(
        *extra_columns, *MESSAGE_COLUMNS, "verdict"
    )
