"""Test helpers for building small input tables and comparing results."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from martkit.expected import get_expected_sql
from martkit.sources.schemas import INPUT_SCHEMAS


def make_arrow_table(name_or_schema, rows):
    """Build an Arrow table from tuples or dicts, given an input table name or a Spark schema.

    Omitted columns are null; dates and timestamps may be ISO strings.
    """
    schema = to_arrow_schema(
        INPUT_SCHEMAS[name_or_schema]
        if isinstance(name_or_schema, str)
        else name_or_schema
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    columns = [
        [_coerce_value(row.get(field.name), field.type) for row in records]
        for field in schema
    ]
    return pa.table(columns, schema=schema)


def write_tables(folder, **rows_by_table):
    """Write every input table to ``folder`` as Parquet; unspecified tables are empty."""
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def run_sql(statement, folder, **dataframes):
    """Run DuckDB SQL over the tables in ``folder`` and any named Spark DataFrames."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        for name, df in dataframes.items():
            connection.register(name, df.toArrow())
        return pa.table(connection.sql(statement))


def fetch_sql_rows(statement, folder, **dataframes):
    return _to_tuples(run_sql(statement, folder, **dataframes))


def collect_rows(df, *columns):
    """Collect a DataFrame, or selected columns, as tuples sorted ascending with nulls last."""
    rows = _to_tuples((df.select(*columns) if columns else df).toArrow())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def assert_matches_sql(spark, job, folder):
    """Assert that a job's columns, types and rows match its reference SQL, ignoring row order."""
    assert_same_table(
        job(spark, folder).toArrow(), run_sql(get_expected_sql(job), folder)
    )


def assert_same_table(actual, expected):
    assert _columns(actual) == _columns(expected)
    actual_rows = _to_multiset(actual)
    expected_rows = _to_multiset(expected)
    extra = list((actual_rows - expected_rows).items())
    missing = list((expected_rows - actual_rows).items())
    assert not extra and not missing, f"surplus: {extra[:5]}, missing: {missing[:5]}"


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_consecutive_keys(df, key):
    keys = [value for (value,) in collect_rows(df, key)]
    assert keys == list(range(1, len(keys) + 1))


def assert_count_near_expected(count, expected):
    """Assert that a random count is within about six standard deviations of its expected value."""
    assert abs(count - expected) <= 6 * expected**0.5 + 6, (count, expected)


def _coerce_value(value, arrow_type):
    if value is None:
        return None
    if pa.types.is_decimal(arrow_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_timestamp(arrow_type):
        return datetime.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_date(arrow_type):
        return date.fromisoformat(value)
    return value


def _columns(table):
    return [(field.name, str(field.type)) for field in table.schema]


def _to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _to_multiset(table):
    return Counter(
        tuple(
            float(f"{value:.12g}") if isinstance(value, float) else value
            for value in row
        )
        for row in _to_tuples(table)
    )
