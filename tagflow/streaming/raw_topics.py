"""Shared logic for reading, decoding and quarantining raw topic messages."""

from collections.abc import Callable
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.execution import cached, run_concurrently
from tagflow.operators.tables import union_all
from tagflow.records import Layout
from tagflow.sinks.batches import UpsertTable
from tagflow.sources.tables import MESSAGE_SCHEMA, table_location
from tagflow.sources.topics import decode_messages, filter_rejected_messages, usable
from tagflow.streaming.run import StreamRun, require_locations


class RawTopics:
    """Unions topics, given as ``kind=(location, layout)``, into one ``stream`` with a shared quarantine table."""

    def __init__(
        self, spark: SparkSession, run: StreamRun, **topics: tuple[str, Layout]
    ):
        require_locations(
            **{f"{kind}s": location for kind, (location, _) in topics.items()}
        )
        self._spark = spark
        self._layouts = {kind: layout for kind, (_, layout) in topics.items()}
        self.stream = union_all(
            [
                run.read_topic(spark, location).withColumn("kind", F.lit(kind))
                for kind, (location, _) in topics.items()
            ]
        )
        schema = f"kind string, {MESSAGE_SCHEMA}, verdict string"
        keys = ["log_offset", "partition_no", "kind"]
        self._quarantine = UpsertTable(spark, run.location("quarantine"), schema, keys)

    def logs(self) -> list[DataFrame]:
        """Return a changelog stream of valid records and deletes for each topic."""
        return [usable(decoded) for decoded in self._decoded(self.stream)]

    def handle(
        self, messages: DataFrame, seq: int, *handlers: Callable[..., object]
    ) -> None:
        """Decode a batch once, quarantine invalid messages, and call each handler with the changelogs and ``seq``."""
        with ExitStack() as stack:
            decoded = [
                stack.enter_context(cached(topic)) for topic in self._decoded(messages)
            ]
            rejected = union_all(
                [filter_rejected_messages(topic, "kind") for topic in decoded]
            )
            jobs = [
                partial(handler, *map(usable, decoded), seq) for handler in handlers
            ]
            run_concurrently(
                self._spark, *jobs, partial(self._quarantine.insert, rejected, seq)
            )

    def _decoded(self, messages: DataFrame) -> list[DataFrame]:
        return [
            decode_messages(messages.where(F.col("kind") == kind), layout)
            for kind, layout in self._layouts.items()
        ]


def landed_topic_locations(data: str) -> list[str]:
    """Return the paths of the landed merchant and tag topics in a data directory."""
    return [table_location(data, name) for name in ("merchant_wire", "tag_wire")]
