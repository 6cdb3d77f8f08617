"""Helpers for building small inputs and comparing results."""

import math
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tarn.session import create_small_dataframe
from tarn.sources.run_log import read_run_log
from tarn.sources.schemas import RAW_SCHEMAS


def create_raw_df(spark, table, rows):
    """Create a DataFrame with a raw table's schema from dicts; missing columns are null."""
    columns = StructType.fromDDL(RAW_SCHEMAS[table]).names
    values = [[row.get(column) for column in columns] for row in rows]
    return create_small_dataframe(spark, values, RAW_SCHEMAS[table])


def read_table_rows(data_dir, table):
    """Read a Parquet table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def evaluate_column_function(spark, function, values, data_type="STRING"):
    """Apply a column function to ``values`` and return the results in input order."""
    df = create_small_dataframe(
        spark, list(enumerate(values)), f"place INT, value {data_type}"
    )
    results = df.repartition(2).select("place", function(df.value)).collect()
    return [result for _, result in sorted(results, key=lambda row: row[0])]


def run_sql(data_dir, sql):
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def _sort_key(row):
    non_float_values = [value for value in row if not isinstance(value, float)]
    return repr(non_float_values), [value for value in row if isinstance(value, float)]


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected):
    """Assert that the rows match, ignoring order, with a 1e-9 relative tolerance for floats."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row!r} != {expected_row!r}"
    assert len(actual) == len(expected)


def assert_matches_sql(actual_df, data_dir, sql):
    """Assert that ``actual_df`` has the same columns and rows as the DuckDB result of ``sql``."""
    columns, rows = run_sql(data_dir, sql)
    assert actual_df.columns == columns
    assert_same_rows(actual_df, rows)


def read_log_messages(spark, lake, log=None):
    """Return the messages in a lake's run log, ordered by entry number."""
    if log is not None:
        log.flush()
    entries = read_run_log(spark, lake.run_log).orderBy("entry_no").collect()
    return [entry.message for entry in entries]


def get_data_file_mtimes(data_dir):
    """Map each Parquet file under ``data_dir`` to its modification time."""
    return {path: path.stat().st_mtime_ns for path in Path(data_dir).rglob("*.parquet")}


def corrupt_files(paths):
    """Deliberately corrupt files in a test's own lake so that any job reading them fails."""
    for path in paths:
        path.write_bytes(b"x" * path.stat().st_size)


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
