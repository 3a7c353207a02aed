"""Single-stream jobs that maintain latest-value tables and an archive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.execution import run_concurrently
from tagflow.functions.columns import null_unless
from tagflow.functions.times import utc_day
from tagflow.operators.tables import drop_null_ids, latest_by_key
from tagflow.records import MERCHANT, STATUS, TAG
from tagflow.rules import STATUS_KEY
from tagflow.sinks.batches import BatchLog, UpsertTable
from tagflow.sinks.tables import register_temp_view
from tagflow.sources.tables import SCHEMAS
from tagflow.sources.topics import decode_messages, usable
from tagflow.streaming.deliveries import DeliveredOffsetStore
from tagflow.streaming.run import StreamRun

LATEST_BY_OFFSET = """
SELECT id,
       max_by(cod_ec, log_offset) FILTER (WHERE cod_ec IS NOT NULL) AS cod_ec,
       max_by(tipo_ec, log_offset) FILTER (WHERE tipo_ec IS NOT NULL) AS tipo_ec,
       max_by(liberado_operacao, log_offset) FILTER (WHERE liberado_operacao IS NOT NULL)
           AS liberado_operacao,
       max_by(cod_grupo_ec, log_offset) FILTER (WHERE cod_grupo_ec IS NOT NULL) AS cod_grupo_ec
FROM merchant_stream
WHERE id IS NOT NULL AND NOT is_delete
GROUP BY id
"""


def maintain_table(
    name: str, aggregate_df: DataFrame, keys: list[str], run: StreamRun
) -> DataFrame:
    """Materialize a streaming aggregate as a table that can be queried in SQL as ``name``.

    The aggregate is held in Spark's state store, and each micro-batch upserts only the updated keys.
    """
    table = UpsertTable(
        aggregate_df.sparkSession, run.location(name), aggregate_df.schema.toDDL(), keys
    )

    def process_batch(batch_df: DataFrame, seq: int) -> None:
        table.upsert(batch_df, seq)
        table.publish(name)

    run.follow(aggregate_df, process_batch)
    return table.publish(name)


def merchant_latest_by_offset(
    spark: SparkSession,
    data: str,
    run: StreamRun | None = None,
    *,
    topic: str | None = None,
    schema_id: int = MERCHANT.schema_id,
) -> DataFrame:
    """Maintain each column's latest non-null value per id with a streaming query over ``merchant_stream``.

    Deletes are ignored, and a row may combine values from several records. If set, ``topic`` is a raw
    topic to read instead of the decoded log; undecodable messages are skipped. The topic must be keyed by
    id, since offsets are only ordered within a partition. For other topics, or to quarantine invalid
    messages, use ``merchant_table_app``.
    """
    run = run or StreamRun.in_scratch(spark)
    if topic:
        register_temp_view(
            "merchant_stream",
            usable(
                decode_messages(run.read_topic(spark, topic), MERCHANT.under(schema_id))
            ),
        )
    else:
        register_temp_view(
            "merchant_stream", run.read_table(spark, data, "merchant_log")
        )
    return maintain_table(
        "merchant_latest_by_offset", spark.sql(LATEST_BY_OFFSET), ["id"], run
    )


def stream_tag_table(
    spark: SparkSession, data: str, run: StreamRun | None = None
) -> DataFrame:
    """Maintain the latest record per tag. Deletes are kept as tombstones so late records cannot undo them."""
    run = run or StreamRun.in_scratch(spark)
    records = drop_null_ids(run.read_table(spark, data, "tag_log")).select(
        "id", "log_offset", "is_delete", *null_unless(~F.col("is_delete"), *TAG.values)
    )
    return maintain_table(
        "stream_tag_table", latest_by_key(records, ["id"]), ["id"], run
    )


def stream_status_consumer(
    spark: SparkSession, data: str, run: StreamRun | None = None
) -> DataFrame:
    """Consume the status topic into a lookup table of the latest status per tag and merchant code."""
    run = run or StreamRun.in_scratch(spark)
    records = run.read_table(spark, data, "status_log").select(
        *STATUS.columns, "log_offset", "sent_at"
    )
    return maintain_table(
        "status_lookup", latest_by_key(records, STATUS_KEY), STATUS_KEY, run
    )


def stream_tag_archive(
    spark: SparkSession, data: str, run: StreamRun | None = None
) -> DataFrame:
    """Archive every tag record exactly once, partitioned by the UTC date on which it was sent."""
    run = run or StreamRun.in_scratch(spark)
    schema = f"{SCHEMAS['tag_log']}, sent_day date"
    archive = BatchLog(
        spark, run.location("tag_archive"), schema, partition_by="sent_day"
    )
    offset_store = DeliveredOffsetStore(
        spark, run.location("archived_offsets"), "log_offset bigint"
    )

    def process_batch(batch_df: DataFrame, seq: int) -> None:
        new_records = offset_store.absent(batch_df, seq).withColumn(
            "sent_day", utc_day("sent_at")
        )
        # Rebalance so that small date partitions get a single file and large ones are split.
        rebalanced = new_records.hint("rebalance", "sent_day").sortWithinPartitions(
            "sent_day", "log_offset"
        )
        run_concurrently(
            spark,
            partial(archive.append, rebalanced, seq),
            partial(offset_store.record, batch_df, seq),
        )

    run.follow(run.read_table(spark, data, "tag_log"), process_batch)
    return archive.read().drop("seq")
