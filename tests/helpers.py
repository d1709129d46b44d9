"""Helpers for comparing job output with reference SQL and building small input tables."""

import math
import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, date, datetime
from decimal import Decimal
from inspect import signature
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse import sql
from tillhouse.sources.schemas import RAW_TABLES, to_ddl


def get_data_dir(name: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def day(text: str) -> date:
    return date.fromisoformat(text)


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_as_map(df: DataFrame, key_column: str, value_column: str) -> dict:
    rows = collect_rows(df)
    result = {row[key_column]: row[value_column] for row in rows}
    assert len(result) == len(rows), f"{key_column} is not unique"
    return result


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in RAW_TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(query))


def get_reference_rows(name: str, data_dir: str) -> list[dict]:
    return run_sql(sql.build_query(name), data_dir).to_pylist()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order. Only floating-point columns have a tolerance."""
    assert actual.column_names == expected.column_names
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]

    def split_rows(table: pa.Table) -> list[tuple[tuple, tuple]]:
        return [
            (tuple(row[n] for n in exact_columns), tuple(row[n] for n in float_columns))
            for row in table.to_pylist()
        ]

    actual_rows = split_rows(actual)
    expected_rows = split_rows(expected)
    actual_keys, expected_keys = (
        Counter(key for key, _ in rows) for rows in (actual_rows, expected_rows)
    )
    extra = list(actual_keys - expected_keys)
    missing = list(expected_keys - actual_keys)
    message = f"{len(extra)} extra, e.g. {extra[:2]}; {len(missing)} missing, e.g. {missing[:2]}"
    assert not extra and not missing, message
    expected_floats = dict(expected_rows)
    for key, values in actual_rows:
        for value, expected_value in zip(values, expected_floats[key]):
            assert math.isclose(value, expected_value, rel_tol=1e-9, abs_tol=1e-9), (
                key,
                value,
                expected_value,
            )


def assert_matches_sql(actual: pa.Table, name: str, data_dir: str) -> None:
    assert_same_rows(actual, run_sql(sql.build_query(name), data_dir))


def run_cases_concurrently(
    request, run_case: Callable
) -> Iterator[dict[tuple, Future]]:
    """Submit `run_case` for every selected test case that uses the calling fixture, and yield the futures.

    Cases run concurrently because query planning dominates a job's runtime on small data. The
    futures are keyed by each case's values for the parameters of `run_case`.
    """
    test_items = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    cases = [
        tuple(item.callspec.params[name] for name in signature(run_case).parameters)
        for item in test_items
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_case, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


def _coerce_value(value: object, data_type: pa.DataType) -> object:
    if isinstance(value, Mapping):
        return {
            field.name: _coerce_value(value.get(field.name), field.type)
            for field in data_type
        }
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_timestamp(data_type):
        return at(value)
    if isinstance(value, str) and pa.types.is_date(data_type):
        return day(value)
    return value


def write_raw_tables(output_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all raw tables to `output_dir`. Omitted tables are empty and omitted fields are null."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, columns in RAW_TABLES.items():
        schema = to_arrow_schema(StructType.fromDDL(to_ddl(columns)))
        rows = [_coerce_value(row, pa.struct(schema)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
