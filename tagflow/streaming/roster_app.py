"""Publish rosters and nested tag records as messages as the raw topics change."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.execution import stage, run_concurrently
from tagflow.functions.avro import to_avro
from tagflow.functions.columns import all_not_null
from tagflow.functions.messages import message_header, encode_key
from tagflow.operators.changelog import is_change, is_matching_upsert
from tagflow.operators.incremental import join_transitions
from tagflow.records import GROUP_KEY, MERCHANT, ROSTER, TAG, TAG_WITH_ROSTER, Layout
from tagflow.rules import is_enabled
from tagflow.sinks.batches import ChangeLog
from tagflow.sinks.topics import send_messages
from tagflow.sources.topics import MESSAGE_ORDER
from tagflow.streaming.raw_topics import RawTopics, landed_topic_locations
from tagflow.streaming.run import StreamRun
from tagflow.streaming.state import StatusState, BatchTransitions

# Maps each output to the name used for both its table and its topic.
OUTPUTS = {"roster": "rosters", "nested": "tag_rosters"}

_MESSAGE_SCHEMA = "out_key bigint, msg_key binary, n_ecs bigint, msg_value binary"


def roster_app(
    spark: SparkSession, data: str, run: StreamRun | None = None
) -> DataFrame:
    """Run :func:`run_roster_app` on the landed topics in a data directory."""
    return run_roster_app(
        spark, *landed_topic_locations(data), run or StreamRun.in_scratch(spark)
    )


def run_roster_app(
    spark: SparkSession,
    merchants: str,
    tags: str,
    run: StreamRun,
    *,
    merchant_schema: int = MERCHANT.schema_id,
    tag_schema: int = TAG.schema_id,
    roster_schema: int = ROSTER.schema_id,
    nested_schema: int = TAG_WITH_ROSTER.schema_id,
    forward_to: str | None = None,
) -> DataFrame:
    """Publish each group's roster of enabled merchants, and each tag with its group's roster, when they change.

    Each batch emits at most one message per key, with a tombstone (null value) if the record was removed.
    Returns the current messages, which are also published as the ``rosters`` and ``tag_rosters`` tables.
    An Avro record is the concatenation of its fields, so merchants and tags are encoded once and messages
    are built by concatenating their bytes.
    """
    topics = RawTopics(
        spark,
        run,
        merchant=(merchants, MERCHANT.under(merchant_schema)),
        tag=(tags, TAG.under(tag_schema)),
    )
    member = F.struct(GROUP_KEY, "body")
    state_values = F.when(is_matching_upsert(is_enabled()), member), F.when(
        ~F.col("is_delete"), member
    )
    state = StatusState(
        run.output,
        *_with_encoded_bodies(*topics.logs()),
        F.struct(*MESSAGE_ORDER),
        *state_values,
    )
    outputs = {
        name: ChangeLog(spark, run.location(name), _MESSAGE_SCHEMA, ["out_key"])
        for name in OUTPUTS.values()
    }

    def publish_changes(
        name: str, layout: Layout, changes: DataFrame, seq: int
    ) -> None:
        message = F.col("after").withField(
            "msg_value", F.concat(message_header(layout), "after.body")
        )
        written = outputs[name].emit(
            changes.withColumn("after", message),
            seq,
            encode_key("out_key").alias("msg_key"),
        )
        outputs[name].publish(name)
        if forward_to:
            send_messages(written, f"{forward_to}/{name}")

    def process_batch(merchant_rows: DataFrame, tag_rows: DataFrame, seq: int) -> None:
        transitions = state.step(*_with_encoded_bodies(merchant_rows, tag_rows), seq)
        encoded_rosters = stage(_lists(transitions.merchants))
        run_concurrently(
            spark,
            partial(
                publish_changes,
                OUTPUTS["roster"],
                ROSTER.under(roster_schema),
                _roster_changes(encoded_rosters),
                seq,
            ),
            partial(
                publish_changes,
                OUTPUTS["nested"],
                TAG_WITH_ROSTER.under(nested_schema),
                _nested_changes(transitions, encoded_rosters),
                seq,
            ),
        )

    run.follow(
        topics.stream, lambda batch, seq: topics.handle(batch, seq, process_batch)
    )
    columns = "out_key", "n_ecs", F.hex("msg_value").alias("value_hex")
    rosters, tag_rosters = (
        outputs[name].publish(name).select(F.lit(output).alias("output_name"), *columns)
        for output, name in OUTPUTS.items()
    )
    return rosters.union(tag_rosters)


def _with_encoded_bodies(
    merchants: DataFrame, tags: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add an Avro-encoded ``body``: a roster entry for merchants, and the fields preceding the roster for tags."""
    return (
        merchants.withColumn("body", to_avro(F.struct(*MERCHANT.columns))),
        tags.withColumn(
            "body", to_avro(F.struct("id", F.struct(*TAG.columns).alias("tag")))
        ),
    )


def _lists(merchants: DataFrame) -> DataFrame:
    """Build each group's encoded roster as ``after`` (null if empty), with ``changed`` and ``existed`` flags."""
    members = F.sort_array(
        F.collect_list(F.when(all_not_null("after"), F.struct("id", "after.body")))
    )
    rosters = merchants.groupBy(GROUP_KEY).agg(
        F.bool_or(is_change()).alias("changed"),
        F.bool_or(all_not_null("before")).alias("existed"),
        F.count("after").alias("n_ecs"),
        F.array_join(members["body"].cast("array<string>"), "")
        .cast("binary")
        .alias("items"),
    )
    body = F.concat(to_avro(F.col("n_ecs")), "items", F.lit(b"\x00"))
    return rosters.select(
        GROUP_KEY,
        "changed",
        "existed",
        _payload_column(F.col("n_ecs") > 0, F.col("n_ecs"), body),
    )


def _roster_changes(encoded_rosters: DataFrame) -> DataFrame:
    payload = _payload_column(
        all_not_null("after"),
        F.col("after.n_ecs"),
        F.concat(to_avro(F.col(GROUP_KEY)), "after.body"),
    )
    return encoded_rosters.where("changed").select(
        F.col(GROUP_KEY).alias("out_key"), payload
    )


def _nested_changes(step: BatchTransitions, encoded_rosters: DataFrame) -> DataFrame:
    """Join tag transitions to their group's roster and return the changes to the nested tag records.

    A changed roster's previous value only needs to differ from the new one, so a placeholder is used.
    A tag that moved has a row from both its old and new group, and these are merged into one.
    """
    placeholder = _payload_column(F.col("existed"), F.lit(0).cast("bigint"), F.lit(b""))
    roster_transitions = encoded_rosters.withColumn(
        "before", F.when(F.col("changed"), placeholder).otherwise(F.col("after"))
    )

    def join_rosters(tags: DataFrame) -> DataFrame:
        pairs = join_transitions(
            tags, roster_transitions, step.salting.left_only(), "id", "changed"
        )
        payload = _payload_column(
            all_not_null("after"),
            F.col("partner.n_ecs"),
            F.concat("after.body", "partner.body"),
        )
        return pairs.select(F.col("id").alias("out_key"), payload)

    moved_tag_changes = (
        join_rosters(step.tags.where("moved"))
        .groupBy("out_key")
        .agg(F.max("after").alias("after"))
    )
    return join_rosters(step.tags.where(~F.col("moved"))).union(moved_tag_changes)


def _payload_column(exists: Column, n_ecs: Column, body: Column) -> Column:
    return F.when(exists, F.struct(n_ecs.alias("n_ecs"), body.alias("body"))).alias(
        "after"
    )
