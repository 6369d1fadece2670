"""Helpers for building small test tables and comparing results."""

import math
import os
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallymap.schemas import TABLE_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_AUTO_INCREMENT_COLUMNS = ("line_no", "change_id", "location_id", "hit_id", "file_id")


def sample_data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named schema. Omitted values are null; omitted IDs auto-increment from 1."""
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in TABLE_SCHEMAS[name].items()}
    )
    rows = list(rows)
    assert not {column for row in rows for column in row} - set(schema.names)
    rows_with_ids = [
        {**dict.fromkeys(_AUTO_INCREMENT_COLUMNS, n), **row}
        for n, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(rows_with_ids, schema)


def table(spark: SparkSession, name: str, rows: Iterable[dict] = ()) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows))


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write every table to ``folder`` as Parquet and return its path. Tables not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def line(
    number: str | None, votes: int | None, place: str | None = "ESCOLA A", **other
) -> dict:
    """Build a tally line, deriving the office (mayor if two digits) and candidate ID from the ballot number."""
    return {
        "sg_uf": "QA",
        "cd_municipio": "001",
        "nr_zona": "1",
        "nr_secao": "1",
        "ds_cargo": "Prefeito" if len(number or "") == 2 else "Vereador",
        "sq_candidato": "-1" if number in ("95", "96") else f"c{number}",
        "nr_votavel": number,
        "nm_votavel": f"NOME {number}",
        "qt_votos": votes,
        "nm_local_votacao": place,
        "ds_local_votacao_endereco": "RUA 1",
        "counted_at": at(20, 5),
        **other,
    }


def place(
    lat: float | None, lon: float | None, name: str | None = "ESCOLA A", **other
) -> dict:
    return {
        "cd_municipio": "001",
        "name": name,
        "address": "RUA 1",
        "lat": lat,
        "lon": lon,
        **other,
    }


def municipality(code: str = "001", **other) -> dict:
    bbox = {"west": -44.0, "east": -43.0, "south": -23.0, "north": -22.0}
    return {
        "cd_municipio": code,
        "address_suffix": ", Vila - QA",
        "council_seats": 3,
        **bbox,
        **other,
    }


def geocoder_hit(
    address: str, lat: str | None = "-22.5", lon: str | None = "-43.5", **other
) -> dict:
    return {
        "address": address,
        "tier": 1,
        "hit_rank": 1,
        "lat": lat,
        "lon": lon,
        **other,
    }


def at(hour: int, minute: int = 0, day: int = 5) -> datetime:
    return datetime(2025, 10, day, hour, minute, tzinfo=UTC)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def collect_rows(df: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps in UTC."""
    if isinstance(df, DataFrame):
        df = (df.select(*columns) if columns else df).toArrow()
    return sorted(map(_normalize_value, df.to_pylist()), key=_sort_key)


def assert_rows(
    actual: Sequence[tuple], expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, comparing floats within ``tolerance``."""
    expected = sorted(map(_normalize_value, expected), key=_sort_key)
    for actual_row, expected_row in zip(sorted(actual, key=_sort_key), expected):
        assert _approx_equal(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the result of ``sql`` in DuckDB."""
    actual = df.toArrow()
    expected = pa.table(connect_duckdb(data_dir).sql(sql))
    assert actual.column_names == expected.column_names, actual.column_names
    for field, expected_field in zip(actual.schema, expected.schema):
        if not (pa.types.is_nested(field.type) or pa.types.is_timestamp(field.type)):
            assert (
                field.type == expected_field.type
            ), f"{field.name}: {field.type} != {expected_field.type}"
    assert_rows(collect_rows(actual), collect_rows(expected))


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime) and value.tzinfo is None:
        return value.replace(tzinfo=UTC)
    return value


def _sort_key(row: tuple) -> tuple:
    """Return a sort key that compares floats last, so rounding errors cannot reorder rows."""
    floats = [
        math.inf if math.isnan(value) else value
        for value in row
        if isinstance(value, float)
    ]
    return repr([0.0 if isinstance(value, float) else value for value in row]), floats


def _approx_equal(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        return len(actual) == len(expected) and all(
            _approx_equal(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
