"""Shared test helpers."""

from __future__ import annotations

import io
import json
import re
import time
from collections.abc import Callable, Iterable, Sequence
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from phrasewatch.sources.tables import SCHEMAS

BASE_TIME = datetime(2025, 3, 10, 12, tzinfo=UTC)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after `BASE_TIME`."""
    return BASE_TIME + timedelta(seconds=seconds)


def make_payload(log: object, timestamp: object = 12.5) -> str:
    return json.dumps({"timestamp": timestamp, "log": log})


def make_arrow_table(schema: str, values: Iterable[Sequence]) -> pa.Table:
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[type_name])
        for name, type_name in map(str.split, schema.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in values],
        arrow_schema,
    )


def make_df(spark: SparkSession, schema: str, values: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows. `schema` is a DDL string or the name of an input table."""
    return spark.createDataFrame(make_arrow_table(SCHEMAS.get(schema, schema), values))


def make_message_rows(
    timed_lines: Iterable[tuple[float, str | None]], first_id: int = 1
) -> list[tuple]:
    """Build `log_messages` rows from (seconds after `BASE_TIME`, line) pairs. A None line produces a malformed payload."""
    return [
        (
            message_id,
            0,
            message_id,
            timestamp_at(seconds),
            "host",
            (
                "not json"
                if log is None
                else make_payload(log, timestamp_at(seconds).timestamp())
            ),
        )
        for message_id, (seconds, log) in enumerate(timed_lines, first_id)
    ]


def rows(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    table = (result.select(*columns) if columns else result).toArrow()
    records = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def wait_until(condition: Callable[[], object], timeout_seconds: float = 120) -> None:
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline, "the condition was not met in time"
        time.sleep(0.2)


def physical_plan(result: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        result.explain("formatted")
    return output.getvalue()


def estimate_size_in_bytes(result: DataFrame) -> float:
    """Return the Spark optimizer's size estimate for a DataFrame."""
    with redirect_stdout(io.StringIO()) as output:
        result.explain("cost")
    size, unit = re.search(r"sizeInBytes=(\S+) (\w)", output.getvalue()).groups()
    return float(size) * 1024 ** "BKMGTPE".index(unit)


class FileStreamSource:
    """A directory-backed streaming source for one input table. Each `deliver` call adds one Parquet file."""

    def __init__(
        self, spark: SparkSession, folder: Path, table: str = "log_messages"
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._schema = SCHEMAS.get(table, table)
        self._delivered = 0
        folder.mkdir()

    def stream(self, **options: object) -> DataFrame:
        return (
            self._spark.readStream.schema(self._schema)
            .options(**options)
            .parquet(str(self._folder))
        )

    def deliver(self, values: Sequence[Sequence]) -> None:
        staging_path = self._folder / "_arriving"
        pq.write_table(make_arrow_table(self._schema, values), staging_path)
        staging_path.rename(self._folder / f"{self._delivered}.parquet")
        self._delivered += len(values)

    def deliver_lines(
        self, *timed_lines: tuple[float, str | None], partition: int = 0
    ) -> None:
        messages = make_message_rows(timed_lines, first_id=self._delivered + 1)
        self.deliver(
            [(message_id, partition, *rest) for message_id, _, *rest in messages]
        )


class InputTables:
    """A directory of Parquet input tables, each registered as a DuckDB view of the same name."""

    def __init__(self, folder: Path) -> None:
        self.folder = str(folder)
        self._duckdb = duckdb.connect()
        self._duckdb.execute("SET TimeZone = 'UTC'; SET enable_progress_bar = false")
        for table_path in Path(folder).glob("*.parquet"):
            self._duckdb.read_parquet(str(table_path)).create_view(table_path.stem)

    def query(self, sql: str) -> pa.Table:
        return self._duckdb.sql(sql).to_arrow_table()

    def rows(self, sql: str) -> list[tuple]:
        return normalize_rows(self.query(sql))


def normalize_rows(table: pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, with timestamps converted to epoch microseconds."""
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    records = zip(*(column.to_pylist() for column in columns))
    return sorted(
        records,
        key=lambda row: (
            repr([value for value in row if not isinstance(value, float)]),
            repr(row),
        ),
    )


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order and floating-point rounding."""

    def get_column_types(table: pa.Table) -> list[tuple]:
        return [(field.name, field.type.id) for field in table.schema]

    assert get_column_types(actual) == get_column_types(expected), (
        actual.schema,
        expected.schema,
    )
    for actual_row, expected_row in zip(
        normalize_rows(actual), normalize_rows(expected)
    ):
        if actual_row != expected_row:
            approx_row = tuple(
                pytest.approx(value, rel=1e-12) if isinstance(value, float) else value
                for value in expected_row
            )
            assert actual_row == approx_row, (actual_row, expected_row)
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
