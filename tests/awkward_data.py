"""Synthetic tables with a high density of edge cases.

A third of the rows share a hot id, group or plate, and one record is duplicated many times.
Timestamps tie, fall on day and month boundaries, and are out of order relative to offsets. Nullable
columns are often null, deletes carry stale values, and some messages and lines are deliberately corrupted.
"""

import json
import random
from datetime import timedelta

from tagflow.records import MERCHANT, TAG, Layout
from tests.by_hand import message_key, message_value, build_status
from tests.support import START_TIME, land_tables

_INPUT_LAYOUTS = {"merchant": MERCHANT, "tag": TAG}
_IDS = [-(2**63), -3, 0, *range(2, 30), 2**53 + 1, 2**63 - 1]
_TEXTS = ["TAG", "TAG", "tag ", "", 'a "b"\\c', "línea\nnueva\t\x01\x1f\x7f", "🚗"]
_PLATES = [
    "ABC1234",
    "abc-1234",
    "XYZ 1A23",
    "QQQ0000",
    "KKK9Z99",
    "SEM PLACA",
    "ßA1234",
    "ABC1234\n",
    "",
]
_TIMES = [
    "2024-01-05 10:00:00",
    "2024-02-29 23:59:59",
    "2024-03-10 02:30:00",
    "2024-06-30 00:00:00",
    "2023-02-29 00:00:00",
    "2024-01-05 25:00:00",
    "2024-01-05 10:00:00\n",
    "2024-1-5 10:00:00",
    "",
]
# Day offsets from January 1 on which a month or reporting window starts.
_BOUNDARIES = [0, 31, 91, 121, 152, 159, 182]


def write(output_dir, seed: int = 0) -> str:
    return land_tables(output_dir, **generate_tables(seed))


def generate_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    tables = {
        "merchant_log": _log(rng, "merchant", 300),
        "tag_log": _log(rng, "tag", 500),
    }
    tables["group_log"] = _generate_rosters(rng)
    tables["status_log"] = _generate_published_statuses(rng, tables["tag_log"])
    for entity, layout in _INPUT_LAYOUTS.items():
        tables[f"{entity}_wire"] = _generate_messages(rng, entity, layout)
    shuffled_tables = {
        name: _shuffle_with_duplicates(rng, rows) for name, rows in tables.items()
    }
    return shuffled_tables | {
        f"{entity}_lines": _lines(rng, entity, layout)
        for entity, layout in _INPUT_LAYOUTS.items()
    }


def _skewed_choice(rng, hot_value, other_values):
    return hot_value if rng.random() < 1 / 3 else rng.choice(other_values)


def _generate_record(rng, entity: str) -> dict:
    common = {
        "id": _skewed_choice(rng, 1, _IDS),
        "cod_grupo_ec": _skewed_choice(rng, 0, [-1, 1, 2, 2**40]),
    }
    if entity == "merchant":
        if rng.random() < 0.1:
            common["cod_grupo_ec"] = 8
        flag = rng.choice([1, 1, 1, 1, 0, 0, 2, -1])
        code = rng.randrange(6)
        return {
            **common,
            "cod_ec": code,
            "tipo_ec": rng.choice(_TEXTS),
            "liberado_operacao": flag,
        }
    if rng.random() < 0.1:
        common["cod_grupo_ec"] = 9
    return {
        **common,
        "tipo_ident": rng.choice(_TEXTS),
        "data_alteracao": rng.choice(_TIMES),
        "placa": _skewed_choice(rng, "HOT0001", _PLATES),
        **{
            flag: rng.random() < 0.5
            for flag in ("ativo", "bloqueio_temp", "bloqueio_saldo")
        },
    }


def _with_nulls(rng, record: dict) -> dict:
    return {
        name: None if rng.random() < 0.06 else value for name, value in record.items()
    }


def _generate_positions(rng, count: int):
    offset, sent_at = 2**32, START_TIME
    for index in range(count):
        offset += rng.choice([1, 1, 1, 2, 40])
        baseline_ts = START_TIME + timedelta(days=200 * index / count - 10)
        late_ts = baseline_ts - timedelta(days=rng.randrange(20))
        boundary_ts = START_TIME + timedelta(
            days=rng.choice(_BOUNDARIES), microseconds=rng.choice([-1, 0])
        )
        burst_ts = sent_at + timedelta(
            minutes=rng.choice([0, 5, 30]), microseconds=rng.choice([0, 0, 1])
        )
        sent_at = rng.choice(
            [*[baseline_ts] * 4, late_ts, boundary_ts, *[burst_ts] * 5]
        )
        yield {"log_offset": offset, "sent_at": sent_at}


def _log(rng, entity: str, count: int) -> list[dict]:
    rows, latest_by_id = [], {}
    for position in _generate_positions(rng, count):
        record = _with_nulls(rng, _generate_record(rng, entity))
        unchanged_fields = {
            name: value
            for name, value in latest_by_id.get(record["id"], {}).items()
            if rng.random() < 0.7
        }
        latest_by_id[record["id"]] = record = record | unchanged_fields
        rows.append({**position, **record, "is_delete": rng.random() < 0.12})
    return rows


def _generate_rosters(rng) -> list[dict]:
    rows = []
    for position in _generate_positions(rng, 80):
        entries = [
            _with_nulls(rng, _generate_record(rng, "merchant"))
            for _ in range(rng.randrange(9))
        ]
        entries += [None, dict.fromkeys(MERCHANT.columns)][: rng.randrange(3)]
        group = _skewed_choice(rng, 0, [-1, 1, 2, 5, 9])
        rows.append(
            {
                **position,
                "cod_grupo_ec": group,
                "ecs": None if rng.random() < 0.1 else entries,
            }
        )
    return rows


def _generate_published_statuses(rng, tag_log: list[dict]) -> list[dict]:
    rows = []
    for offset, record in enumerate(tag_log * 2):
        status = build_status(record, rng.randrange(7))
        if None not in status.values() and rng.random() < 0.5:
            delay = timedelta(
                microseconds=rng.choice([-1, 0, 999, 1000, rng.randrange(10**9)])
            )
            rows.append(
                {"log_offset": offset, "sent_at": record["sent_at"] + delay, **status}
            )
    return rows


def _generate_messages(rng, entity: str, layout: Layout) -> list[dict]:
    rows = []
    for position in _generate_positions(rng, 300):
        record = _generate_record(rng, entity)
        value = message_value(record, layout)
        byte_index = rng.randrange(len(value))
        corrupted = value[:byte_index] + rng.randbytes(1) + value[byte_index + 1 :]
        rows.append(
            {
                **position,
                "partition_no": rng.randrange(3),
                "msg_key": rng.choice(
                    [
                        *[message_key(record["id"])] * 3,
                        None,
                        b"",
                        b"text",
                        message_key(2),
                    ]
                ),
                "msg_value": rng.choice(
                    [
                        *[value] * 10,
                        None,
                        None,
                        value[:byte_index],
                        value + b"\x00",
                        corrupted,
                    ]
                ),
            }
        )
    return rows


def _lines(rng, entity: str, layout: Layout) -> list[dict]:
    rows = []
    for line_no in range(1, 600, 3):
        record = _generate_record(rng, entity)
        payload = {field.wire_name: record[field.column] for field in layout.fields}
        if rng.random() < 0.15:
            payload[rng.choice(list(payload))] = rng.choice(
                [None, "1", 1.0, 2**63, 2**31, True, [], 0]
            )
        text = json.dumps(payload, ensure_ascii=rng.random() < 0.5)
        invalid_lines = [
            text[: rng.randrange(len(text))],
            text + text,
            f"[{text}]",
            "",
            " \t",
        ]
        rows.append(
            {
                "line_no": line_no,
                "line_text": rng.choice([*[text] * 12, f" {text}\r", *invalid_lines]),
            }
        )
    return rng.sample(rows, len(rows))


def _shuffle_with_duplicates(rng, rows: list[dict]) -> list[dict]:
    duplicates = rng.choices(rows, k=len(rows) // 10) + [rows[len(rows) // 2]] * (
        len(rows) // 3
    )
    return rng.sample(rows + duplicates, len(rows) + len(duplicates))
