"""Test helpers for writing small synthetic input tables and comparing results."""

from collections import Counter
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tagflow.definitions import get_sql_definitions

START_TIME = datetime(2024, 1, 1, tzinfo=timezone.utc)

_LONG = pa.int64()
_TEXT = pa.string()
_FLAG = pa.bool_()
_POSITION_FIELDS = {"log_offset": _LONG, "sent_at": pa.timestamp("us", "UTC")}
_MERCHANT_FIELDS = {
    "id": _LONG,
    "cod_ec": _LONG,
    "tipo_ec": _TEXT,
    "liberado_operacao": pa.int32(),
    "cod_grupo_ec": _LONG,
}
_DESCRIPTION_FIELDS = {
    "tipo_ident": _TEXT,
    "data_alteracao": _TEXT,
    "placa": _TEXT,
    "ativo": _FLAG,
}
_TAG_FIELDS = {
    "id": _LONG,
    **_DESCRIPTION_FIELDS,
    "bloqueio_temp": _FLAG,
    "bloqueio_saldo": _FLAG,
    "cod_grupo_ec": _LONG,
}
_STATUS_FIELDS = {
    "id": _LONG,
    "cod_ec": _LONG,
    "id_ident": _LONG,
    **_DESCRIPTION_FIELDS,
    "bloqueado": _FLAG,
}
_MESSAGE_FIELDS = {
    **_POSITION_FIELDS,
    "partition_no": pa.int32(),
    "msg_key": pa.binary(),
    "msg_value": pa.binary(),
}
_LINE_FIELDS = {"line_no": _LONG, "line_text": _TEXT}

TABLE_SCHEMAS = {
    "merchant_log": {**_POSITION_FIELDS, **_MERCHANT_FIELDS, "is_delete": _FLAG},
    "tag_log": {**_POSITION_FIELDS, **_TAG_FIELDS, "is_delete": _FLAG},
    "group_log": {
        **_POSITION_FIELDS,
        "cod_grupo_ec": _LONG,
        "ecs": pa.list_(pa.struct(_MERCHANT_FIELDS)),
    },
    "status_log": {**_POSITION_FIELDS, **_STATUS_FIELDS},
    "merchant_wire": _MESSAGE_FIELDS,
    "tag_wire": _MESSAGE_FIELDS,
    "merchant_lines": _LINE_FIELDS,
    "tag_lines": _LINE_FIELDS,
}


def make_merchant(offset, merchant_id, code=None, flag=1, group=0, **overrides) -> dict:
    """Build a merchant record. `sent_at` defaults to `offset` minutes after START_TIME."""
    code = 120 + merchant_id if code is None else code
    values = {
        "cod_ec": code,
        "tipo_ec": "PEDAGIO",
        "liberado_operacao": flag,
        "cod_grupo_ec": group,
    }
    return {**delete(offset, merchant_id), "is_delete": False, **values, **overrides}


def make_tag(offset, tag_id, group=0, **overrides) -> dict:
    """Build a tag record, active and unblocked by default."""
    values = {
        "tipo_ident": "TAG",
        "data_alteracao": "2024-01-01 00:00:00",
        "placa": f"AAA{tag_id % 10_000:04d}",
        "ativo": True,
        "bloqueio_temp": False,
        "bloqueio_saldo": False,
        "cod_grupo_ec": group,
    }
    return {**delete(offset, tag_id), "is_delete": False, **values, **overrides}


def delete(offset, deleted_id, **overrides) -> dict:
    sent_at = START_TIME + timedelta(minutes=offset)
    return {
        "log_offset": offset,
        "sent_at": sent_at,
        "id": deleted_id,
        "is_delete": True,
        **overrides,
    }


def land_tables(data_dir, **tables: list[dict]) -> str:
    """Append one Parquet file to each of the given tables in a data directory."""
    for name, rows in tables.items():
        table_path = Path(data_dir) / f"{name}.parquet"
        table_path.mkdir(parents=True, exist_ok=True)
        part_path = table_path / f"part-{len(list(table_path.iterdir())):03d}.parquet"
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(TABLE_SCHEMAS[name])), part_path
        )
    return str(data_dir)


def read_table(data_dir, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def run_sql(data_dir, sql: str) -> list[dict]:
    """Run a DuckDB query against the tables in a data directory and return its rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'"
            )
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def run_reference_sql(data_dir, job: str) -> list[dict]:
    return run_sql(data_dir, get_sql_definitions()[job])


def collect_rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns: str) -> list[tuple]:
    """Collect the given columns of a small DataFrame as sorted tuples, nulls first."""
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def assert_same_rows(df, expected: list[dict]) -> None:
    """Compare rows as multisets, so that both missing and duplicated rows fail the assertion."""
    actual_counts = Counter(map(_to_hashable, collect_rows(df)))
    expected_counts = Counter(map(_to_hashable, expected))
    missing = list(expected_counts - actual_counts)
    unexpected = list(actual_counts - expected_counts)
    assert not (missing or unexpected), (
        f"{len(missing)} rows are missing, such as {missing[:2]}; "
        f"{len(unexpected)} are unexpected, such as {unexpected[:2]}"
    )


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple((name, _to_hashable(value[name])) for name in sorted(value))
    if isinstance(value, list):
        return tuple(map(_to_hashable, value))
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc)
    return round(value, 9) if isinstance(value, float) else value
