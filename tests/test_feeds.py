"""Test JSON Lines ingestion and export against Python's JSON parser."""

import json
import random
from operator import itemgetter
from pathlib import Path

import pytest

from tagflow.execution import settings
from tagflow.plans import feeds, wire
from tagflow.records import LAYOUTS, MERCHANT, STATUS, TAG
from tagflow.sinks.tables import TableStore
from tagflow.sources.feeds import validate_lines, read_feed
from tagflow.streaming.apps import run_rekey_app, run_status_app
from tagflow.streaming.run import StreamRun
from tests import by_hand
from tests.by_hand import select_columns
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    land_tables,
    make_merchant,
    read_table,
    collect_rows,
    make_tag,
    collect_sorted_tuples,
)

NON_ID_JSON_FIELDS = (
    '"CodEc": 2, "tipoEC": "POSTO", "liberadoOperacao": 1, "codGrupoEc": 3'
)

# Synthetic input lines, most of them deliberately malformed or invalid.
LINES_BY_VERDICT = {
    "ok": [
        f'{{"id": 1, {NON_ID_JSON_FIELDS}}}',
        f' \t{{{NON_ID_JSON_FIELDS}, "id": -0}}\r',
        f'{{"id": "first", "id": 9223372036854775807, {NON_ID_JSON_FIELDS}}}',
        f'{{"id": {{"a": [1], "a": 2}}, "id": -9223372036854775808, {NON_ID_JSON_FIELDS}}}',
        f'{{"\\u0069d": 1, {NON_ID_JSON_FIELDS}, "tipoEC": "S\\u00e3o \\"X\\" \\ud83d\\ude97 \\/"}}',
        f'{{"id": 1, {NON_ID_JSON_FIELDS}, "extra": {{"id": null, "id": 1e999}}, "seal": 0, "error": 1, "items": 2}}',
        f'{{"id": 1, {NON_ID_JSON_FIELDS}, "deep": {"[" * 1_500}{"]" * 1_500}, "long": {"9" * 1_100}}}',
        f'{{"{"n" * 60_000}" : {{"{"\\n" * 60_000}": 1}}, "id": 1, {NON_ID_JSON_FIELDS}, "tipoEC": "{"v" * 60_000}"}}',
        f'{{"id": 1, {NON_ID_JSON_FIELDS}, "tipoEC": "? \\u003f \\\\ud800", "\\ud800": "\\udc00"}}',
    ],
    "blank": ["", " \t\r"],
    "malformed": [
        *[
            f'{{"id": {number}, {NON_ID_JSON_FIELDS}}}'
            for number in ("01", "+1", "1.", "NaN", "-Infinity", "0x1")
        ],
        *[
            f'{{"id": 1, {NON_ID_JSON_FIELDS}}}{suffix}'
            for suffix in ("x", "{}", ",{}", "]}", ',{"seal":0}]}', "//", "\x00")
        ],
        *[
            f'{{"id": 1, {NON_ID_JSON_FIELDS}{suffix}'
            for suffix in ("", ",}", ', "x": "\\q"}', ', "x": "\t"}', ', "x": NaN}')
        ],
        *[
            f"{prefix}, {NON_ID_JSON_FIELDS}}}"
            for prefix in ("{'id': 1", "{id: 1", '\ufeff{"id": 1', '\x0c{"id": 1')
        ],
        *[
            f'[{{"id": 1, {NON_ID_JSON_FIELDS}}}]',
            "null",
            "7",
            '""',
            '"text"',
            "[]",
            "\u00a0",
            "1;2;POSTO",
        ],
        f'{{"id": 1, {NON_ID_JSON_FIELDS}, "{"n" * 60_000}\\q": 1}}',
    ],
    "invalid": [
        *[
            f'{{"id": {value}, {NON_ID_JSON_FIELDS}}}'
            for value in ("null", '"1"', "1.0", "1e2", "true", "[1]", 2**63)
        ],
        *[
            f'{{"id": 1, {NON_ID_JSON_FIELDS}, "tipoEC": {value}}}'
            for value in ("7", "null", "false", '{"a":1,"a":2}')
        ],
        *[
            f'{{"id": 1, {NON_ID_JSON_FIELDS}, "liberadoOperacao": {2**31}}}',
            f'{{"ID": 1, {NON_ID_JSON_FIELDS}}}',
            "{}",
        ],
        f'{{"CodEc": 1, {NON_ID_JSON_FIELDS}}}',
        *[
            f'{{"id": {value}, {NON_ID_JSON_FIELDS}}}'
            for value in ("9" * 1_100, "[" * 999 + "]" * 999)
        ],
        *[
            f'{{"id": 1, {NON_ID_JSON_FIELDS}, "tipoEC": "{text}"}}'
            for text in ("\\ud800", "a\\uDC00b", "\\ude97\\ud83d")
        ],
    ],
}


def read_part_file_lines(directory) -> list[list[str]]:
    return [
        part.read_bytes().decode().split("\n")[:-1]
        for part in sorted(Path(directory).glob("part-*"))
    ]


def expected_rejected_lines(lines: list[dict]) -> list[dict]:
    rejected = [line for line in lines if line["verdict"] in ("malformed", "invalid")]
    return select_columns(rejected, ["line_no", "line_text", "verdict"])


@pytest.mark.parametrize("verdict", LINES_BY_VERDICT)
def test_line_validation_matches_reference(spark, verdict):
    expected = [
        {"line_text": text, **by_hand.validate_line(text, MERCHANT)}
        for text in LINES_BY_VERDICT[verdict]
    ]
    assert {row["verdict"] for row in expected} == {verdict}
    lines_df = spark.createDataFrame(
        [(text,) for text in LINES_BY_VERDICT[verdict]], "line_text string"
    )
    assert_same_rows(validate_lines(lines_df, MERCHANT), expected)


def test_line_validation_matches_reference_on_fuzzed_input(spark):
    rng, texts = random.Random(0), []
    tokens = [
        *'"\\{}[],:. \t-+0e1/x',
        "null",
        "true",
        '"id"',
        '"tipoEC": ',
        "9" * 10,
        "\\u00",
        '\\"',
        "é",
    ]
    for _ in range(20_000):
        text = rng.choice(
            [line for line in LINES_BY_VERDICT["ok"] if len(line) < 1_000]
        )
        for _ in range(rng.randrange(1, 3)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice([*tokens, ""])
                + text[pos + rng.choice([0, 0, 1, 2, 7]) :]
            )
        texts.append(text)
    lines_df = spark.createDataFrame([(text,) for text in texts], "line_text string")
    expected = [
        {"line_text": text, **by_hand.validate_line(text, MERCHANT)} for text in texts
    ]
    assert_same_rows(validate_lines(lines_df, MERCHANT), expected)


def test_line_numbers_are_sequential_across_files_and_splits(spark, tmp_path):
    texts = ["" if i % 7 == 0 else f"line {i}\r{'x' * (i % 50)}" for i in range(600)]
    for name, chunk in (
        ("a", texts[:400]),
        ("b", []),
        ("c", texts[400:410]),
        ("d", texts[410:]),
    ):
        (tmp_path / f"{name}.jsonl").write_bytes(
            "".join(f"{text}\n" for text in chunk).encode()
        )
    small_splits_conf = {
        "spark.sql.files.maxPartitionBytes": "1500",
        "spark.sql.files.openCostInBytes": "0",
    }
    with settings(spark, small_splits_conf):
        assert collect_sorted_tuples(
            read_feed(spark, str(tmp_path)), "line_no", "line_text"
        ) == list(enumerate(texts, 1))


@pytest.mark.parametrize("kind", ["merchant", "tag"])
def test_json_load_writes_topic_and_quarantine(spark, data, tmp_path, kind):
    layout = LAYOUTS[kind]
    lines = by_hand.validate_feed(data, kind)
    payloads = {
        line["line_no"]: by_hand.message_value(line, layout)
        for line in lines
        if line["verdict"] == "ok"
    }
    expected = [
        {
            **line,
            "value_hex": (
                payloads[line["line_no"]].hex().upper()
                if line["verdict"] == "ok"
                else None
            ),
        }
        for line in select_columns(lines, ["line_no", "verdict", *layout.columns])
    ]
    assert_same_rows(
        getattr(feeds, f"{kind}_json_load")(spark, data, str(tmp_path)), expected
    )

    store = TableStore(spark, str(tmp_path))
    (topic_dir,) = (tmp_path / f"{kind}_topic").iterdir()
    rows_in_file_order = [
        row
        for part in sorted(topic_dir.glob("part-*"))
        for row in read_table(topic_dir, part.stem)
    ]
    messages = [
        (row["log_offset"], row["msg_key"], row["msg_value"])
        for row in rows_in_file_order
    ]
    assert messages == [
        (line_no, None, payload) for line_no, payload in payloads.items()
    ]
    assert_same_rows(
        store.read(f"{kind}_lines_quarantine"), expected_rejected_lines(lines)
    )


def test_upsert_merges_rows_and_is_idempotent(spark, data, tmp_path):
    lines = by_hand.validate_feed(data, "tag")
    existing = {
        row["id"]: row
        for row in select_columns(run_reference_sql(data, "tag_table"), TAG.columns)
    }
    merged = existing | {
        row["id"]: row for row in select_columns(by_hand.current(lines), TAG.columns)
    }

    def get_expected_action(row: dict) -> str:
        if row["id"] not in existing:
            return "inserted"
        return "unchanged" if existing[row["id"]] == row else "updated"

    first_result = feeds.tag_table_upsert(spark, data, str(tmp_path))
    assert_same_rows(
        first_result,
        [{**row, "action": get_expected_action(row)} for row in merged.values()],
    )
    second_result = feeds.tag_table_upsert(spark, data, str(tmp_path))
    assert_same_rows(
        second_result, [{**row, "action": "unchanged"} for row in merged.values()]
    )
    assert_same_rows(
        TableStore(spark, str(tmp_path)).read("tag_lines_quarantine"),
        expected_rejected_lines(lines),
    )


def test_status_from_feed_directories_writes_lines_and_quarantine(
    spark, data, tmp_path
):
    validated_feeds = {
        kind: by_hand.validate_feed(data, kind) for kind in ("merchant", "tag")
    }
    for kind, lines in validated_feeds.items():
        (tmp_path / kind).mkdir()
        for name, chunk in (("monday", lines[:90]), ("tuesday", lines[90:])):
            (tmp_path / kind / name).write_bytes(
                "".join(f"{line['line_text']}\n" for line in chunk).encode()
            )
    expected = by_hand.build_statuses(*map(by_hand.current, validated_feeds.values()))

    output_dir = str(tmp_path / "output")
    result = feeds.status_from_feeds(
        spark, str(tmp_path / "merchant"), str(tmp_path / "tag"), output_dir
    )
    assert_same_rows(result, expected)

    store = TableStore(spark, output_dir)
    written = [
        json.loads(line)
        for part in read_part_file_lines(store.location("status_lines"))
        for line in part
    ]
    assert len(written) == len(expected)
    assert {tuple(record) for record in written} == {
        (
            "id",
            "CodEc",
            "idIdent",
            "tipoIdent",
            "dataAlteracao",
            "placa",
            "ativo",
            "bloqueado",
        )
    }
    for kind, lines in validated_feeds.items():
        renumbered = [
            {**line, "line_no": line_no} for line_no, line in enumerate(lines, 1)
        ]
        assert_same_rows(
            store.read(f"{kind}_lines_quarantine"), expected_rejected_lines(renumbered)
        )


def test_topic_dump_is_deduplicated_and_ordered_by_offset(spark, data, tmp_path):
    def to_json_line(record: dict) -> str:
        payload = {field.wire_name: record[field.column] for field in STATUS.fields}
        return json.dumps(payload, ensure_ascii=False, separators=(",", ":")).replace(
            "\\u001f", "\\u001F"
        )

    expected = sorted(
        {
            row["log_offset"]: to_json_line(row)
            for row in read_table(data, "status_log")
        }.items()
    )
    result = feeds.status_topic_dump(spark, data, str(tmp_path))
    assert sorted(tuple(row.values()) for row in collect_rows(result)) == expected
    parts = read_part_file_lines(
        TableStore(spark, str(tmp_path)).location("status_topic_dump")
    )
    assert [line for part in parts for line in part] == [line for _, line in expected]


def test_status_app_consumes_loaded_topics(spark, awkward, tmp_path):
    feeds.merchant_json_load(
        spark, awkward, str(tmp_path), forward_to=str(tmp_path / "sent")
    )
    feeds.tag_json_load(spark, awkward, str(tmp_path))
    topic_paths = [str(tmp_path / f"{kind}_topic") for kind in ("merchant", "tag")]
    result = run_status_app(spark, *topic_paths, StreamRun.in_scratch(spark))
    validated_feeds = [
        by_hand.validate_feed(awkward, kind) for kind in ("merchant", "tag")
    ]
    assert_same_rows(
        result, by_hand.build_statuses(*map(by_hand.current, validated_feeds))
    )
    forwarded_df = spark.read.parquet(str(tmp_path / "sent"))
    stored_df = spark.read.parquet(topic_paths[0])
    assert collect_sorted_tuples(
        forwarded_df, "msg_key", "msg_value"
    ) == collect_sorted_tuples(stored_df, "msg_key", "msg_value")


def test_incremental_loads_append_to_topic_and_are_consumed(spark, tmp_path):
    output_dir = str(tmp_path / "output")
    run = StreamRun.in_scratch(spark)
    tags_path = f"{land_tables(tmp_path / 'data', tag_wire=[])}/tag_wire.parquet"
    for load_no, ids in enumerate([(1, 2), (), (3,)]):
        (tmp_path / f"feed{load_no}").write_text(
            "".join(
                f'\n{{"id": {merchant_id}, {NON_ID_JSON_FIELDS}}}'
                for merchant_id in ids
            )
        )
        feeds.merchant_json_load(
            spark,
            "",
            output_dir,
            feed=str(tmp_path / f"feed{load_no}"),
            schema_id=70_000,
        )
        result = run_rekey_app(
            spark,
            f"{output_dir}/merchant_topic",
            tags_path,
            run,
            merchant_schema=70_000,
        )
    merchants_by_id_df = result.where("output_name = 'merchants_by_id'")
    assert collect_sorted_tuples(merchants_by_id_df, "log_offset", "id") == [
        (2, 1),
        (3, 2),
        (4, 3),
    ]


def test_print_topic_writes_records_and_tombstones_in_order(spark, awkward, tmp_path):
    messages = sorted(
        by_hand.decode_topic(awkward, "tag"),
        key=itemgetter("partition_no", "log_offset"),
    )
    expected = [
        (
            {field.wire_name: message[field.column] for field in TAG.fields}
            if message["msg_value"]
            else None
        )
        for message in messages
        if message["id"] is not None
    ]
    feeds.print_topic(spark, f"{awkward}/tag_wire.parquet", str(tmp_path), record="tag")
    store = TableStore(spark, str(tmp_path))
    assert [
        json.loads(line)
        for part in read_part_file_lines(store.location("topic_lines"))
        for line in part
    ] == expected
    assert store.read("topic_quarantine").count() == len(messages) - len(expected)


def test_print_topic_uses_wire_names_for_nested_records(spark, tmp_path):
    data_dir = land_tables(
        tmp_path / "data", merchant_log=[make_merchant(0, 1)], tag_log=[make_tag(0, 7)]
    )
    wire.tag_roster_topic_write(spark, data_dir, str(tmp_path))
    topic_path = TableStore(spark, str(tmp_path)).location("tag_roster_topic")
    payload = json.loads(
        feeds.print_topic(spark, topic_path, record="tag_with_roster").first().value
    )
    assert (payload["id"], payload["Identificador"]["bloqueioSaldo"]) == (7, False)
    assert payload["Ecs"] == [
        {
            "id": 1,
            "CodEc": 121,
            "tipoEC": "PEDAGIO",
            "liberadoOperacao": 1,
            "codGrupoEc": 0,
        }
    ]
