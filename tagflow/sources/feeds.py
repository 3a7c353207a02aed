"""Ordered reading and schema validation of JSON Lines feeds."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagflow.execution import stage
from tagflow.functions.columns import any_null, evaluate_once, null_unless
from tagflow.functions.strict_json import parse_json_record
from tagflow.records import Layout
from tagflow.sources.tables import LINE_SCHEMA


def read_feed(spark: SparkSession, location: str) -> DataFrame:
    """Read a feed as one row per line, with ``line_no`` and ``line_text`` columns.

    A location ending in ``.parquet`` contains lines that were numbered at ingestion. Any other location
    is read as text files, with lines numbered from 1 across all files in file name order.
    """
    if location.rstrip("/").endswith(".parquet"):
        return spark.read.schema(LINE_SCHEMA).parquet(location)
    return _with_line_numbers(spark.read.text(location, lineSep="\n"))


def _with_line_numbers(text_df: DataFrame) -> DataFrame:
    """Number lines without a global sort: position in the file split plus the line count of earlier splits.

    A single task reads each split sequentially, so row ids are consecutive within it. The ids are
    materialized because a second scan may split the files differently. Only the per-split line counts
    are sorted, and there is roughly one for every 128 MB of input.
    """
    split_keys = ["file", "start"]
    lines = stage(
        text_df.select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("start"),
            F.monotonically_increasing_id().alias("row"),
            F.col("value").alias("line_text"),
        )
    )
    cumulative_line_count = F.sum("n_lines").over(Window.orderBy(*split_keys))
    split_offsets = stage(
        lines.groupBy(*split_keys)
        .agg(F.count("*").alias("n_lines"), F.max("row").alias("last_row"))
        .select(*split_keys, (cumulative_line_count - F.col("last_row")).alias("shift"))
    )
    joined_df = lines.join(split_offsets, split_keys)
    return joined_df.select(
        (F.col("row") + F.col("shift")).alias("line_no"), "line_text"
    )


def validate_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Validate lines against a layout, adding a ``verdict`` and, for ``ok`` lines, the parsed columns.

    A line is ``blank``, ``malformed`` (not exactly one strict JSON object), ``invalid`` (a field is missing,
    null, of the wrong type or has an unpaired surrogate; types are never coerced) or ``ok``. Field names are
    case-sensitive, unknown fields are ignored regardless of size or depth, and duplicate keys take the last value.
    """
    line_text = F.col("line_text")
    parsed_df = lines.withColumn(
        "record", evaluate_once(parse_json_record(line_text, layout))
    )
    field_columns = {
        field.column: F.col(f"record.{field.wire_name}") for field in layout.fields
    }
    validated_df = parsed_df.withColumns(field_columns).withColumn(
        "verdict",
        F.when(line_text.rlike(r"\A[ \t\r\n]*+\z"), "blank")
        .when(F.isnull("record"), "malformed")
        .when(any_null(layout.columns), "invalid")
        .otherwise("ok"),
    )
    return validated_df.select(
        *lines.columns,
        "verdict",
        *null_unless(F.col("verdict") == "ok", *layout.columns),
    )


def filter_valid_lines(validated_df: DataFrame) -> DataFrame:
    return validated_df.where(F.col("verdict") == "ok")


def filter_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the malformed and invalid lines to quarantine, with their line number, text and verdict."""
    rejected_df = validated_df.where(F.col("verdict").isin("malformed", "invalid"))
    return rejected_df.select("line_no", "line_text", "verdict")
