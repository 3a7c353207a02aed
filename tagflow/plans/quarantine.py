"""Replay of quarantined messages once their schema version is known."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagflow.execution import stage, run_concurrently
from tagflow.functions.messages import encode_value
from tagflow.operators.skew import Salting
from tagflow.operators.tables import latest_by_key, union_all
from tagflow.records import MERCHANT, TAG, Layout
from tagflow.sinks.tables import TableStore
from tagflow.sources.tables import table_location
from tagflow.sources.topics import (
    MESSAGE_ORDER,
    decode_messages,
    read_messages,
    filter_rejected_messages,
    usable,
)

_POSITION_COLUMNS = ["partition_no", "log_offset"]


def quarantine_replay(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    merchant_schema: int = MERCHANT.schema_id,
    tag_schema: int = TAG.schema_id,
    new_merchant_schema: int = 51,
    new_tag_schema: int = 52,
    added_fields: str = "note string",
) -> DataFrame:
    """Merge quarantined records with a new schema version into the stored merchant and tag tables.

    The new schemas append ``added_fields``, a DDL string, to the base schemas. Tables that do not exist
    yet are loaded first. Returns the outcome of every message that has ever been quarantined.
    """
    store = TableStore(spark, output)
    added_schema = StructType.fromDDL(added_fields)

    def replay_topic(kind: str, base_layout: Layout, new_schema_id: int) -> DataFrame:
        topic = StoredTopic(store, kind, base_layout)
        topic.load_once(table_location(data, f"{kind}_wire"))
        topic.replay([base_layout.extended(new_schema_id, added_schema)])
        return topic.outcomes().select(F.lit(kind).alias("kind"), "*")

    merchant_outcomes, tag_outcomes = run_concurrently(
        spark,
        partial(
            replay_topic,
            "merchant",
            MERCHANT.under(merchant_schema),
            new_merchant_schema,
        ),
        partial(replay_topic, "tag", TAG.under(tag_schema), new_tag_schema),
    )
    return merchant_outcomes.union(tag_outcomes)


class StoredTopic:
    """Stores a raw topic as three tables: latest upsert or delete per id, quarantined and recovered messages."""

    def __init__(self, store: TableStore, kind: str, layout: Layout):
        self._tables, self._layout = store, layout
        self._latest = f"{kind}_latest"
        self._quarantine = f"{kind}_quarantine"
        self._recovered = f"{kind}_recovered"

    def load_once(self, topic: str) -> None:
        """Load the topic into the tables unless it has already been loaded."""
        if self._tables.exists(self._latest):
            return
        decoded = stage(
            decode_messages(read_messages(self._tables.spark, topic), self._layout)
        )
        records = self._records(decoded)
        self._tables.write_all(
            **{
                self._quarantine: filter_rejected_messages(decoded).distinct(),
                self._recovered: records.limit(0),
            }
        )
        self._tables.write(self._latest, _get_latest_records(records))

    def replay(self, layouts: Sequence[Layout]) -> None:
        """Recover messages using additional schema versions, each of which must include all base fields.

        A recovered record only overwrites an older one. The quarantine table is written last and the other
        two writes are idempotent, so an interrupted replay is safe to rerun. Nothing is written if no
        messages are recovered.
        """
        quarantine = self._tables.read(self._quarantine)
        recovered_dfs = [
            self._records(decode_messages(quarantine, layout)) for layout in layouts
        ]
        recovered = stage(union_all(recovered_dfs))
        if recovered.isEmpty():
            return
        merged_tables = {
            self._latest: _get_latest_records(
                self._tables.read(self._latest).union(recovered)
            ),
            self._recovered: self._tables.read(self._recovered)
            .union(recovered)
            .distinct(),
        }
        self._tables.write_all(**merged_tables)
        self._tables.write(
            self._quarantine, quarantine.join(recovered, _POSITION_COLUMNS, "anti")
        )

    def outcomes(self) -> DataFrame:
        """Label each message ever quarantined as ``rejected`` or, if recovered, ``current`` or ``superseded``."""
        recovered = self._tables.read(self._recovered)
        latest = self._tables.read(self._latest).select(
            "id", F.struct(*_POSITION_COLUMNS).alias("last")
        )
        is_current = F.struct(*_POSITION_COLUMNS) == F.col("last")
        accepted = Salting.measure("id", recovered).join(
            recovered, latest, _POSITION_COLUMNS, ["id"]
        )
        accepted = accepted.select(
            *_POSITION_COLUMNS,
            F.when(is_current, "current").otherwise("superseded").alias("outcome"),
            "id",
            F.hex(encode_value(self._layout)).alias("value_hex"),
            F.col("last.partition_no").alias("last_partition"),
            F.col("last.log_offset").alias("last_offset"),
        )
        rejected = self._tables.read(self._quarantine).select(
            *_POSITION_COLUMNS, F.lit("rejected").alias("outcome")
        )
        return accepted.unionByName(rejected, allowMissingColumns=True)

    def _records(self, decoded: DataFrame) -> DataFrame:
        return usable(decoded).select(
            *self._layout.columns, "is_delete", *MESSAGE_ORDER
        )


def _get_latest_records(records: DataFrame) -> DataFrame:
    return latest_by_key(records, ["id"], F.struct(*MESSAGE_ORDER))
