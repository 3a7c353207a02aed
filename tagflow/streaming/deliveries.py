"""Deduplicate redelivered records, regardless of how often or how late they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagflow.sinks.batches import UpsertTable


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row only in its first batch. Use for narrow rows, as whole rows are kept in state.

    ``dropDuplicates`` would shuffle every duplicate of a record to one task. An aggregation combines
    duplicates before the shuffle; a row is new if all its occurrences have the same batch timestamp.
    """
    grouped = stream.withColumn("_batch_time", F.current_timestamp()).groupBy(
        *stream.columns
    )
    flagged = grouped.agg(
        (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    )
    return flagged.where("_is_new").drop("_is_new")


class DeliveredOffsetStore(UpsertTable):
    """Offsets of delivered records, used to deduplicate rows that are too wide for the state store."""

    def __init__(self, spark: SparkSession, location: str, position_schema: str):
        super().__init__(
            spark,
            location,
            position_schema,
            StructType.fromDDL(position_schema).names,
            private=True,
        )

    def record(self, batch: DataFrame, seq: int) -> None:
        self.upsert(
            batch.select(*self.keys).distinct().sortWithinPartitions(*self.keys), seq
        )
