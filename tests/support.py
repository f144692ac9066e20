"""Shared test helpers for building small tables, running DuckDB queries, and comparing rows."""

import math
import uuid
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quadrille.config import DEFAULTS, apply_overrides
from quadrille.sources.schemas import TABLE_SCHEMAS

NAN, INF = math.nan, math.inf
# Small models for tests that check pipeline behavior rather than model quality.
SMALL_MODELS_CONFIG = apply_overrides(
    DEFAULTS,
    {
        "credit": {"trees": 10, "max_depth": 3},
        "price": {"trees": 30, "max_depth": 3},
        "autoencoder": {"epochs": 3},
        "forest": {"trees": 20},
        "lstm": {"epochs": 2, "hidden_size": 8},
    },
)


def make_date(day_offset):
    return date(2025, 1, 1) + timedelta(days=day_offset)


def make_timestamp(hours):
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(hours=hours)


def make_arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def append_table_file(base_dir, table_name, rows):
    """Append tuples or an Arrow table to a table under `base_dir` as a new Parquet file."""
    path = Path(base_dir, f"{table_name}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    arrow_table = (
        rows
        if isinstance(rows, pa.Table)
        else make_arrow_table(rows, TABLE_SCHEMAS[table_name])
    )
    # Write, then rename, so a running stream never reads a partial file. Spark ignores underscore-prefixed files.
    pq.write_table(arrow_table, path / "_incoming")
    (path / "_incoming").rename(path / f"{uuid.uuid4().hex}.parquet")
    return str(base_dir)


def read_arrow_table(base_dir, table_name):
    return pq.read_table(Path(base_dir, f"{table_name}.parquet"))


def copy_tables(source_dir, target_dir, *table_names):
    for table_name in table_names:
        append_table_file(
            target_dir, table_name, read_arrow_table(source_dir, table_name)
        )
    return str(target_dir)


def run_sql(base_dir, sql):
    """Run a DuckDB query against the tables under `base_dir` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(base_dir, f"{table}.parquet")
            if path.exists():
                connection.execute(
                    f"CREATE TABLE {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return pa.table(connection.sql(sql)).to_pylist()


def to_dicts(rows):
    return rows.toArrow().to_pylist() if isinstance(rows, DataFrame) else list(rows)


def to_sorted_tuples(rows):
    """Return the rows as plain tuples in a deterministic order."""
    return sorted(
        (
            tuple(row.values()) if isinstance(row, dict) else tuple(row)
            for row in to_dicts(rows)
        ),
        key=_sort_key,
    )


def assert_same_rows(actual, expected):
    """Assert that values and types match, ignoring row order and float rounding. Also check columns for dict rows."""
    actual, expected = to_dicts(actual), to_dicts(expected)
    assert len(actual) == len(expected)
    if expected and isinstance(expected[0], dict):
        assert list(actual[0]) == list(expected[0])
    diffs = [
        pair
        for pair in zip(
            to_sorted_tuples(actual), to_sorted_tuples(expected), strict=True
        )
        if not _values_equal(*pair)
    ]
    assert (
        not diffs
    ), f"{len(diffs)} rows differ; the first is\n{diffs[0][0]} instead of\n{diffs[0][1]}"


@contextmanager
def settings(spark, values):
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def stop(*args, **kwargs):
    """Simulate a process crash when patched in place of a pipeline step."""
    raise InterruptedError


def remove_batch_commit(output_dir, batch_id):
    """Delete a batch's commit log entry to simulate a stream crashing between the write and the commit."""
    [commits_dir] = output_dir.glob("**/*.progress/commits")
    for path in commits_dir.glob(f"*{batch_id}*"):
        path.unlink()


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(row):
    """Sort by exact values first so that floating-point error cannot reorder rows."""
    inexact_values = [value for value in row if isinstance(value, float | list)]
    return repr([value for value in row if not isinstance(value, float | list)]), repr(
        inexact_values
    )


def _values_equal(actual, expected):
    if type(actual) is not type(expected):
        return False
    if isinstance(actual, tuple | list):
        return len(actual) == len(expected) and all(
            map(_values_equal, actual, expected)
        )
    if isinstance(actual, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
