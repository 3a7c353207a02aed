"""The input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from tagflow.records import MERCHANT, ROSTER, STATUS, TAG

_POSITION_SCHEMA = "log_offset bigint, sent_at timestamp"

MESSAGE_SCHEMA = "log_offset bigint, partition_no int, sent_at timestamp, msg_key binary, msg_value binary"
LINE_SCHEMA = "line_no bigint, line_text string"

SCHEMAS = {
    "merchant_log": f"{_POSITION_SCHEMA}, {MERCHANT.ddl()}, is_delete boolean",
    "tag_log": f"{_POSITION_SCHEMA}, {TAG.ddl()}, is_delete boolean",
    "group_log": f"{_POSITION_SCHEMA}, {ROSTER.ddl()}",
    "status_log": f"{_POSITION_SCHEMA}, {STATUS.ddl()}",
    "merchant_wire": MESSAGE_SCHEMA,
    "tag_wire": MESSAGE_SCHEMA,
    "group_wire": MESSAGE_SCHEMA,
    "status_wire": MESSAGE_SCHEMA,
    "merchant_lines": LINE_SCHEMA,
    "tag_lines": LINE_SCHEMA,
}


def table_location(data_dir: str, name: str) -> str:
    """Return a table's path under ``data_dir``, which may be a single Parquet file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Redelivered records are not deduplicated."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_location(data_dir, name))
