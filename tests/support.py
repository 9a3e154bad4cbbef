"""Helpers for building small inputs and comparing results."""

import contextlib
import io
import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from watchtally import schemas
from watchtally.operators.catalog import clean_catalog
from watchtally.sources.tables import TABLE_SCHEMAS


def arrow_table(records, schema):
    return pa.Table.from_pylist(
        [dict(zip(schema.names, record)) for record in records], to_arrow_schema(schema)
    )


def frame(spark, records, schema):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(records, schema), schema)


def lines_frame(spark, values):
    return frame(spark, [(value,) for value in values], "value STRING")


def delivered_lines_frame(spark, records):
    """Build a DataFrame of log lines from ``(value, received_at)`` tuples with ISO timestamp strings."""
    parsed_records = [
        (value, "server", datetime.fromisoformat(received_at))
        for value, received_at in records
    ]
    return frame(spark, parsed_records, schemas.DELIVERED_LINES)


def plays_frame(spark, records):
    """Build a DataFrame of plays from ``(user_id, movie_id, duration_minutes, played_at)`` tuples."""
    return frame(spark, records, schemas.PLAYS)


def catalog_frame(spark, records):
    """Build a cleaned catalog DataFrame from raw records, which may omit trailing fields."""
    return clean_catalog(frame(spark, records, schemas.RAW_CATALOG))


def changes_frame(spark, records):
    """Build a DataFrame of catalog changes from ``(change_id, day, id, ...)`` tuples.

    ``day`` is a day of January 2026. A tuple with no fields after ``id`` represents a delete.
    """
    changes = [
        (change_id, datetime(2026, 1, day), len(record) == 1, *record)
        for change_id, day, *record in records
    ]
    return frame(spark, changes, schemas.CATALOG_CHANGES)


def play_line(played_at, user_id, movie_id, minutes):
    return f"[INFO] {played_at}|User:{user_id}|Play:Movie_{movie_id}|Dur:{minutes}"


def write_lines(path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def list_data_files(folder):
    """Return the relative paths of all Parquet files under ``folder``."""
    return {str(file.relative_to(folder)) for file in Path(folder).rglob("*.parquet")}


def sort_records(records):
    """Sort records by their non-float fields first, so that floating-point error does not change the order."""

    def sort_key(record):
        fields = [(value is not None, value) for value in record]
        return [
            (True, 0.0) if isinstance(value, float) else (is_not_null, value)
            for is_not_null, value in fields
        ], fields

    return sorted(map(tuple, records), key=sort_key)


def to_sorted_records(table):
    return sort_records(zip(*(column.to_pylist() for column in table.columns)))


def rows(df):
    return to_sorted_records(df.toArrow())


def run_sql(data_dir, query):
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def sql_rows(data_dir, query):
    return to_sorted_records(run_sql(data_dir, query))


def assert_same_rows(actual, expected, tolerance=1e-9):
    actual = sort_records(actual)
    expected = sort_records(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert all(
                _is_close(a, b, tolerance)
                for a, b in zip(actual_row, expected_row, strict=True)
            ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _is_close(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_matches_sql(df, data_dir, query):
    """Assert that ``df`` has the same column names, types and rows as the DuckDB result, ignoring row order."""
    actual, expected = tables = df.toArrow(), run_sql(data_dir, query)
    columns = [[(field.name, field.type) for field in table.schema] for table in tables]
    assert columns[0] == columns[1], columns
    sort_keys = [(name, "ascending") for name in actual.column_names]
    if actual.sort_by(sort_keys).columns != expected.sort_by(sort_keys).columns:
        assert_same_rows(to_sorted_records(actual), to_sorted_records(expected))


def get_query_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


@contextlib.contextmanager
def settings(spark, values):
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
