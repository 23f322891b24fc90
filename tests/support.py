"""Helpers for building small DataFrames and comparing results."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.sources import stored

FIRST_DAY = date(2024, 1, 1)
_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "timestamp_ntz": "TIMESTAMP",
    "array<double>": "DOUBLE[]",
}


def create_arrow_table(schema: str, rows: Iterable[Sequence | dict]) -> pa.Table:
    """Create an Arrow table from tuples or dicts. Columns missing from a dict are null."""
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


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that reading it needs no Python worker."""
    return spark.createDataFrame(
        create_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def day(offset: int) -> date:
    """Return the date ``offset`` days after Monday, 1 January 2024."""
    return FIRST_DAY + timedelta(days=offset)


def create_series_df(
    spark: SparkSession, step: int = 1, **values: Iterable[float]
) -> DataFrame:
    """Create a DataFrame with one time series per keyword argument and a row every ``step`` days."""
    rows = [
        (name, day(index * step), float(y))
        for name, ys in values.items()
        for index, y in enumerate(ys)
    ]
    return create_df(spark, "series_id string, ds date, y double", rows)


def run_sql(data_dir: str, query: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection.sql(query)


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that column names, types and values match the DuckDB query result, ignoring row order."""
    expected = run_sql(data_dir, query)
    assert df.columns == expected.columns
    assert [_DUCKDB_TYPES.get(dtype, dtype.upper()) for _, dtype in df.dtypes] == list(
        map(str, expected.types)
    )
    assert_same_rows(df, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} differs from {expected_row}"


def roc_auc(labels: Sequence[bool], scores: Sequence[float]) -> float:
    """Return the fraction of positive-negative pairs where the positive scores higher, counting ties as half."""
    labels, scores = np.asarray(labels, bool), np.asarray(scores)
    negative_scores = np.sort(scores[~labels])
    negatives_below = (
        sum(
            np.searchsorted(negative_scores, scores[labels], side)
            for side in ("left", "right")
        )
        / 2
    )
    return negatives_below.mean() / len(negative_scores)


def average_precision(labels: Sequence[bool], scores: Sequence[float]) -> float:
    """Return the mean precision obtained by using each positive's score as an inclusive threshold."""
    labels, scores = np.asarray(labels, bool), np.asarray(scores)
    true_positives, predicted_positives = (
        len(subset) - np.searchsorted(np.sort(subset), scores[labels])
        for subset in (scores[labels], scores)
    )
    return (true_positives / predicted_positives).mean()


def write_text(folder: str, name: str, text: str, encoding: str = "utf-8") -> str:
    """Write text to a file without newline translation and return its path."""
    path = Path(folder, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode(encoding))
    return str(path)


class Crash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def crash_before_commit(table: str = "") -> Iterator[None]:
    """Simulate a crash between writing data files and committing, for tables whose path ends in ``table``."""
    original_commit = stored.StoredTable._mark_committed

    def commit_or_crash(self, name: str, **kwargs) -> None:
        if self.path.endswith(table):
            raise Crash
        original_commit(self, name, **kwargs)

    with patch.object(stored.StoredTable, "_mark_committed", commit_or_crash):
        yield


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_io_record_counts(spark: SparkSession, job_group: str) -> tuple[int, int]:
    """Return the number of records a job group read from and wrote to files, according to Spark's task metrics."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]
    return sum(stage.inputRecords() for stage in stages), sum(
        stage.outputRecords() for stage in stages
    )


def _is_close(got, wanted) -> bool:
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    """Sort by exact values first, so floating-point noise cannot reorder rows that differ in those values."""
    exact_values = [
        "" if isinstance(value, float | list) else repr(value) for value in row
    ]
    return exact_values, [
        (math.isnan(value), f"{value:.6e}") for value in row if isinstance(value, float)
    ]
