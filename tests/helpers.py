"""Helpers for building test data and comparing results."""

import io
import math
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, date, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterflow.plans import get_reference_sql
from meterflow.sources import inputs
from meterflow.sources.tables import Table


def at(timestamp: str) -> datetime:
    return datetime.fromisoformat(timestamp).replace(tzinfo=UTC)


def march(day: int, time: str = "00:00") -> datetime:
    return at(f"2024-03-{day:02d} {time}")


def march_day(day: int) -> date:
    return date(2024, 3, day)


@contextmanager
def settings(spark, changes):
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class Crash(Exception):
    pass


@contextmanager
def crash_after_writes(chosen=lambda tag: True):
    """Simulate a failure between steps by raising `Crash` after each table's first write whose tag matches `chosen`."""
    original_write = Table._write
    crashed_paths = set()

    def write_then_crash(table, df, mode, tag, *args):
        folder = original_write(table, df, mode, tag, *args)
        if chosen(tag or "") and table.path not in crashed_paths:
            crashed_paths.add(table.path)
            raise Crash(table.path)
        return folder

    with patch.object(Table, "_write", write_then_crash):
        yield


def physical_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples in schema order, or from dicts that may omit columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema: str, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_log(
    topic: str, sensor: str, entries, site_id: int = 1, first_seq: int = 1
) -> list[dict]:
    """Build readings from (ts, value) pairs in arrival order, with `received_at` equal to `ts`."""
    return [
        {
            "site_id": site_id,
            "topic": topic,
            "sensor": sensor,
            "ts": ts,
            "value": value,
            "seq": seq,
            "received_at": ts,
        }
        for seq, (ts, value) in enumerate(entries, first_seq)
    ]


# Water readings on either side of each lateness boundary. Values are powers of two, so a sum identifies its readings.
WATER_EDGE_CASES = make_log(
    "water",
    "W1",
    [
        (march(1, "10:00"), 1.0),
        (march(1, "09:00"), 2.0),
        (march(2, "00:00"), 4.0),
        (march(1, "23:59"), 8.0),
        (march(4, "23:59"), 16.0),
        (march(1, "00:01"), 32.0),
        (march(5, "00:00"), 64.0),
        (march(1, "23:00"), 128.0),
        (march(1, "05:00"), 256.0),
        (march(3, "12:00"), 512.0),
    ],
)


def make_readings_df(spark, *logs):
    return make_df(
        spark, inputs.READINGS_SCHEMA, [row for rows in logs for row in rows]
    )


def _cast_to_utc(table: pa.Table) -> pa.Table:
    utc = pa.timestamp("us", "UTC")
    return table.cast(
        pa.schema(
            [
                (f.name, utc if pa.types.is_timestamp(f.type) else f.type)
                for f in table.schema
            ]
        )
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by float columns last, so rounding errors cannot affect the order if the other columns form a key."""
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = _cast_to_utc(table).sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def collect_rows(df, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, with timestamps in UTC."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or all(
            map(_values_equal, row, expected_row)
        ), f"{row} instead of {expected_row}"
    assert len(actual) == len(expected)


def create_database(data_dir) -> duckdb.DuckDBPyConnection:
    """Create an in-memory DuckDB database with a view for each input table."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in inputs.SCHEMAS:
        path = Path(inputs.table_path(data_dir, name))
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def assert_matches_sql(result, query, data_dir, allow_empty: bool = True) -> None:
    """Assert that the schema and rows of `result` match the output of the reference SQL for `query`."""
    with create_database(data_dir) as connection:
        expected = connection.sql(get_reference_sql(query)).to_arrow_table()
    assert (
        allow_empty or expected.num_rows
    ), "the input gives this query nothing to find"
    actual = result.toArrow()
    assert _cast_to_utc(actual).schema == _cast_to_utc(expected).schema
    assert_same_rows(_sorted_rows(actual), _sorted_rows(expected))
