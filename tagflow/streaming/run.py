"""Source, output, checkpoint and trigger configuration for running streaming jobs."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tagflow.execution import cached, create_scratch_dir, settings, short_lived_scratch
from tagflow.files import HadoopPath
from tagflow.functions.columns import all_not_null
from tagflow.sources.tables import MESSAGE_SCHEMA, SCHEMAS, table_location
from tagflow.sources.topics import MESSAGE_COLUMNS, from_kafka, is_kafka, kafka_options

# Late rows are never dropped, so state grows with the key count. Keep it in RocksDB, off the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_PAIRING_MARKER_PREFIX = "_stream-"

# Estimated message size, needed because Kafka limits a batch by message count rather than bytes.
_BYTES_PER_MESSAGE = 100


@dataclass(frozen=True)
class StreamRun:
    """Output and checkpoint locations, trigger interval and batch size limits for a streaming job.

    A job restarted with the same ``output`` and ``checkpoint`` resumes where it stopped. With an
    ``interval`` such as ``"10 seconds"`` it runs until stopped; otherwise it processes the available
    data and returns. Micro-batches are limited by ``batch_files`` if set, else by ``batch_bytes``. If
    neither is set, a micro-batch contains all available data.
    """

    output: str
    checkpoint: str
    interval: str | None = None
    batch_bytes: int | None = 16 * 2**30
    batch_files: int | None = None

    def __post_init__(self):
        require_locations(output=self.output, checkpoint=self.checkpoint)
        if self.output.rstrip("/") == self.checkpoint.rstrip("/"):
            raise ValueError("output and checkpoint must be different locations")

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "StreamRun":
        """Create a one-off run in a scratch directory that lasts until the application ends."""
        scratch_dir = create_scratch_dir(spark)
        return cls(f"{scratch_dir}/output", f"{scratch_dir}/checkpoint")

    def location(self, name: str) -> str:
        return f"{self.output.rstrip('/')}/{name}"

    def read_table(self, spark: SparkSession, data: str, name: str) -> DataFrame:
        """Read an input table as a stream, starting from its earliest record."""
        return self._read_files(spark, table_location(data, name), SCHEMAS[name])

    def read_topic(self, spark: SparkSession, location: str) -> DataFrame:
        """Stream raw messages from ``kafka://host:port/topic`` or landed files, starting from the earliest."""
        if not is_kafka(location):
            return self._read_files(spark, location, MESSAGE_SCHEMA).select(
                *MESSAGE_COLUMNS
            )
        reader = spark.readStream.format("kafka").options(
            **kafka_options(spark, location)
        )
        if self.batch_bytes:
            reader = reader.option(
                "maxOffsetsPerTrigger", max(1, self.batch_bytes // _BYTES_PER_MESSAGE)
            )
        return from_kafka(reader.load()).select(*MESSAGE_COLUMNS)

    def follow(
        self, stream: DataFrame, process_batch: Callable[[DataFrame, int], object]
    ) -> None:
        """Call ``process_batch`` with each micro-batch of new or updated rows and its 1-based sequence number.

        After a failure, the last batch is replayed with the same rows and sequence number.
        """
        spark = stream.sparkSession
        self._pair_locations(spark)
        aqe_conf = {
            "spark.sql.adaptive.enabled": spark.conf.get("spark.sql.adaptive.enabled")
        }

        def on_batch(batch_df: DataFrame, batch_id: int) -> None:
            # A stateful stream disables AQE even for the batch queries run here, so restore the setting.
            with settings(batch_df.sparkSession, aqe_conf), short_lived_scratch():
                process_batch(batch_df, batch_id + 1)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode("update")
            .foreachBatch(on_batch)
            .trigger(**trigger)
        )
        state_conf = {
            name: spark.conf.get(name, value) for name, value in _STATE_DEFAULTS.items()
        }
        with settings(spark, state_conf):
            query = writer.start(checkpointLocation=self.checkpoint)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def follow_both(
        self,
        left: DataFrame,
        right: DataFrame,
        process_batch: Callable[[DataFrame, DataFrame, int], object],
    ) -> None:
        """Run :meth:`follow` on two streams that share a checkpoint and batch sequence numbers."""
        left_structs = left.selectExpr("struct(*) AS one")
        right_structs = right.selectExpr("struct(*) AS other")

        def split_and_process(batch_df: DataFrame, seq: int) -> None:
            with cached(batch_df):
                process_batch(
                    *[
                        batch_df.where(all_not_null(side)).select(f"{side}.*")
                        for side in batch_df.columns
                    ],
                    seq,
                )

        self.follow(
            left_structs.unionByName(right_structs, allowMissingColumns=True),
            split_and_process,
        )

    def _read_files(self, spark: SparkSession, location: str, schema: str) -> DataFrame:
        if HadoopPath(spark, location).is_file():
            # The file source requires a directory or a glob, so express a single file as a glob.
            parent, separator, name = location.rpartition("/")
            location = f"{parent}{separator}{{{name}}}"
        if self.batch_files:
            rate_limit = {"maxFilesPerTrigger": self.batch_files}
        else:
            rate_limit = (
                {"maxBytesPerTrigger": self.batch_bytes} if self.batch_bytes else {}
            )
        # The default maxFileAge skips files more than a week older than the newest file seen.
        return (
            spark.readStream.schema(schema)
            .options(maxFileAge="36500d", **rate_limit)
            .parquet(location)
        )

    def _pair_locations(self, spark: SparkSession) -> None:
        """Check that the output and checkpoint share a stream marker, creating one on the first run.

        A new checkpoint restarts batch numbering at 1, so an existing output would skip its batches as replays.
        """
        directories = HadoopPath(spark, self.output), HadoopPath(spark, self.checkpoint)
        markers = [
            {n for n in directory.names() if n.startswith(_PAIRING_MARKER_PREFIX)}
            for directory in directories
        ]
        if markers[0] != markers[1]:
            raise ValueError(
                f"{self.output} and {self.checkpoint} do not belong to the same stream"
            )
        if not markers[0]:
            marker = f"{_PAIRING_MARKER_PREFIX}{uuid.uuid4().hex}"
            for directory in directories:
                directory.make(marker)


def require_locations(**locations: str | None) -> None:
    """Raise ``ValueError`` if any location is missing or blank."""
    if missing := [
        name for name, location in locations.items() if not (location or "").strip()
    ]:
        raise ValueError(f"missing location: {', '.join(missing)}")
