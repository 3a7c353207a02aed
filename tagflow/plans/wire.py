"""Jobs that decode the raw input topics and encode the output topics."""

from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.execution import cached, stage, run_concurrently
from tagflow.functions.avro import to_avro
from tagflow.functions.columns import any_null, null_unless
from tagflow.functions.messages import message_header, encode_key
from tagflow.functions.times import parse_change_time
from tagflow.operators.skew import Salting
from tagflow.operators.tables import current_rows, latest_by_key, filter_upserts
from tagflow.records import (
    GROUP_KEY,
    MERCHANT,
    ROSTER,
    STATUS,
    TAG,
    TAG_WITH_ROSTER,
    Layout,
)
from tagflow.rules import (
    STATUS_KEY,
    STATUS_VALUES,
    to_status_records,
    get_group_codes,
    get_enabled_merchants,
    get_current_tags,
    build_rosters,
    build_status_from_records,
)
from tagflow.sinks.tables import TableStore
from tagflow.sinks.topics import send_messages, with_message_columns
from tagflow.sources.tables import load
from tagflow.sources.topics import (
    MESSAGE_COLUMNS,
    MESSAGE_ORDER,
    decode_messages,
    filter_rejected_messages,
    usable,
)

_POSITION_COLUMNS = ["partition_no", "log_offset", "sent_at"]


def merchant_wire_decode(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    schema_id: int = MERCHANT.schema_id,
) -> DataFrame:
    """Decode the raw merchant topic into a changelog, with a validation verdict per message."""
    return _decode_topic(
        TableStore(spark, output), data, "merchant", MERCHANT.under(schema_id)
    )


def tag_wire_decode(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    schema_id: int = TAG.schema_id,
) -> DataFrame:
    """Decode the raw tag topic into a changelog, with a validation verdict per message."""
    changed_at = parse_change_time("data_alteracao")
    return _decode_topic(
        TableStore(spark, output),
        data,
        "tag",
        TAG.under(schema_id),
        changed_at=changed_at,
    )


def status_wire_decode(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    schema_id: int = 100_015,
) -> DataFrame:
    """Decode the raw status topic from the earliest offset, with a validation verdict per message."""
    return _decode_topic(
        TableStore(spark, output), data, "status", STATUS.under(schema_id)
    )


def group_wire_decode(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    schema_id: int = 100_013,
) -> DataFrame:
    """Decode the raw roster topic into nested records, however their Avro arrays are split into blocks."""
    n_ecs = F.array_size("ecs").cast("bigint")
    decoded_df = _decode_topic(
        TableStore(spark, output), data, "group", ROSTER.under(schema_id), n_ecs=n_ecs
    )
    return decoded_df.select(*_POSITION_COLUMNS, "verdict", GROUP_KEY, "n_ecs", "ecs")


def status_from_wire(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    merchant_schema: int = MERCHANT.schema_id,
    tag_schema: int = TAG.schema_id,
) -> DataFrame:
    """Build the status table directly from the raw topics, to verify or restore the state of ``status_app``.

    Rejected messages are written to ``merchant_wire_quarantine`` and ``tag_wire_quarantine``.
    """
    store = TableStore(spark, output)

    def load_current_records(kind: str, layout: Layout) -> DataFrame:
        with _decoded(load(spark, data, f"{kind}_wire"), layout) as decoded_df:
            store.write(
                f"{kind}_wire_quarantine",
                filter_rejected_messages(decoded_df).distinct(),
            )
            changelog = usable(decoded_df).select(
                *layout.columns, "is_delete", *MESSAGE_ORDER
            )
            return stage(
                filter_upserts(
                    latest_by_key(changelog, ["id"], F.struct(*MESSAGE_ORDER))
                ).select(*layout.columns)
            )

    merchants, tags = run_concurrently(
        spark,
        partial(load_current_records, "merchant", MERCHANT.under(merchant_schema)),
        partial(load_current_records, "tag", TAG.under(tag_schema)),
    )
    status_df = build_status_from_records(
        merchants, tags, Salting.measure(GROUP_KEY, tags, merchants)
    )
    return store.write("status_from_wire", status_df)


def status_topic_write(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    schema_id: int = STATUS.schema_id,
) -> DataFrame:
    """Publish the status table as messages keyed by tag id, quarantining statuses with null fields.

    An Avro record is the concatenation of its fields, so each tag and code is encoded once and
    the bytes are concatenated after the fan-out join.
    """
    merchant_log = load(spark, data, "merchant_log")
    tag_log = load(spark, data, "tag_log")
    salting = Salting.of_logs(GROUP_KEY, tag_log, merchant_log)
    codes = get_group_codes(get_enabled_merchants(merchant_log, "cod_ec"))
    has_nulls = any_null(STATUS_VALUES)
    with cached(get_current_tags(tag_log)) as tags, cached(codes):
        encoded_tags = tags.where(~has_nulls).select(
            "id",
            GROUP_KEY,
            encode_key("id").alias("msg_key"),
            to_avro(F.col("id")).alias("tag"),
            to_avro(F.struct(*STATUS_VALUES)).alias("values"),
        )
        encoded_codes = codes.withColumn("code", to_avro(F.col("cod_ec")))
        value = F.concat(
            message_header(STATUS.under(schema_id)), "tag", "code", "tag", "values"
        ).alias("msg_value")
        joined_df = salting.join(encoded_tags, encoded_codes, ["id"], ["cod_ec"])
        valid_df, rejected_df = TableStore(spark, output).write_all(
            status_topic=joined_df.select(*STATUS_KEY, "msg_key", value),
            status_quarantine=to_status_records(
                salting.join(tags.where(has_nulls), codes, ["id"], ["cod_ec"])
            ),
        )
    rejected_df = rejected_df.select(*STATUS_KEY, encode_key("id").alias("msg_key"))
    return valid_df.unionByName(rejected_df, allowMissingColumns=True).select(
        *STATUS_KEY, *_hex_message_columns(), F.isnull("msg_value").alias("rejected")
    )


def group_topic_write(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    schema_id: int = ROSTER.schema_id,
) -> DataFrame:
    """Publish each group's enabled merchants as one message, quarantining merchants with null fields."""
    has_nulls = any_null(MERCHANT.columns)
    layout = ROSTER.under(schema_id)
    with cached(
        get_enabled_merchants(load(spark, data, "merchant_log"), "cod_ec", "tipo_ec")
    ) as merchants:
        messages, _ = TableStore(spark, output).write_all(
            group_topic=with_message_columns(
                build_rosters(merchants.where(~has_nulls)), layout, GROUP_KEY
            ).drop("ecs"),
            group_quarantine=merchants.where(has_nulls).select(
                *MERCHANT.columns, "log_offset"
            ),
        )
    return messages.select(GROUP_KEY, "n_ecs", *_hex_message_columns())


def tag_roster_topic_write(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    schema_id: int = TAG_WITH_ROSTER.schema_id,
) -> DataFrame:
    """Publish each tag with its group's enabled merchants as one nested message, keyed by tag id.

    Tags and enabled merchants with null fields are quarantined. Each roster is encoded once and reused
    for all tags in its group.
    """
    merchant_log = load(spark, data, "merchant_log")
    tag_log = load(spark, data, "tag_log")
    salting = Salting.of_logs(GROUP_KEY, tag_log, merchant_log).left_only()
    tag_has_nulls = any_null(TAG.columns)
    merchant_has_nulls = any_null(MERCHANT.columns)
    with (
        cached(current_rows(tag_log, *TAG.values)) as tags,
        cached(get_enabled_merchants(merchant_log, "cod_ec", "tipo_ec")) as merchants,
    ):
        tag_avro = to_avro(F.struct("id", F.struct(*TAG.columns).alias("tag"))).alias(
            "head"
        )
        encoded_tags = tags.where(~tag_has_nulls).select("id", GROUP_KEY, tag_avro)
        encoded_rosters = build_rosters(
            merchants.where(~merchant_has_nulls)
        ).withColumn("ecs", to_avro(F.col("ecs")))
        value = F.concat(
            message_header(TAG_WITH_ROSTER.under(schema_id)), "head", "ecs"
        ).alias("msg_value")
        joined_df = salting.join(encoded_tags, encoded_rosters, ["id"], [GROUP_KEY])
        messages, _, _ = TableStore(spark, output).write_all(
            tag_roster_topic=joined_df.select(
                "id", "n_ecs", encode_key("id").alias("msg_key"), value
            ),
            tag_roster_tag_quarantine=tags.where(tag_has_nulls),
            tag_roster_merchant_quarantine=merchants.where(merchant_has_nulls),
        )
    return messages.select("id", "n_ecs", *_hex_message_columns())


def merchant_topic_replay(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    partitions: int = 64,
    schema_id: int = MERCHANT.schema_id,
) -> DataFrame:
    """Replay the merchant log into a raw topic keyed by id and return the decoded result.

    This reseeds a topic from its archive, preserving offsets and timestamps. Records that cannot be
    encoded in the wire format are quarantined.
    """
    is_invalid = F.isnull("id") | (~F.col("is_delete") & any_null(MERCHANT.values))
    changelog = load(spark, data, "merchant_log")
    layout = MERCHANT.under(schema_id)
    replay_columns = {
        "partition_no": F.pmod(F.hash("id"), partitions),
        "msg_value": F.when(~F.col("is_delete"), F.col("msg_value")),
    }
    messages = with_message_columns(
        changelog.where(~is_invalid).distinct(), layout, "id"
    ).withColumns(replay_columns)
    topic_df, _ = TableStore(spark, output).write_all(
        merchant_replay_topic=messages.select(*MESSAGE_COLUMNS),
        merchant_replay_quarantine=changelog.where(is_invalid).distinct(),
    )
    return usable(decode_messages(topic_df, layout)).select(*changelog.columns)


def send_table(spark: SparkSession, output: str, table: str, topic: str) -> DataFrame:
    """Send a stored table of messages, such as ``status_topic``, to a topic, in no particular order."""
    messages = TableStore(spark, output).read(table)
    send_messages(messages, topic)
    return messages


def _decoded(messages: DataFrame, layout: Layout) -> AbstractContextManager[DataFrame]:
    """Decode messages and cache them for a ``with`` block. Only rejected messages keep their raw bytes."""
    raw_columns = null_unless(F.col("verdict") != "ok", "msg_key", "msg_value")
    decoded_df = decode_messages(messages, layout)
    return cached(
        decoded_df.select(*_POSITION_COLUMNS, "verdict", *layout.columns, *raw_columns)
    )


def _decode_topic(
    store: TableStore, data: str, kind: str, layout: Layout, **derived_columns: Column
) -> DataFrame:
    columns = [*_POSITION_COLUMNS, "verdict", *layout.columns, *derived_columns]
    with _decoded(
        load(store.spark, data, f"{kind}_wire").distinct(), layout
    ) as decoded_df:
        valid_df, rejected_df = store.write_all(
            **{
                f"{kind}_decoded": usable(decoded_df)
                .withColumns(derived_columns)
                .select(*columns, "is_delete"),
                f"{kind}_wire_quarantine": filter_rejected_messages(decoded_df),
            }
        )
    return valid_df.unionByName(rejected_df, allowMissingColumns=True).select(*columns)


def _hex_message_columns() -> list[Column]:
    return [F.hex("msg_key").alias("key_hex"), F.hex("msg_value").alias("value_hex")]
