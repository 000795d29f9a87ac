"""Shared test helpers for building small inputs and comparing results."""

import math
import os
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from deskgauge.definitions import with_definitions
from deskgauge.feeds import FEEDS
from deskgauge.sources.keyed_table import TableSpec
from deskgauge.streaming.runner import StreamJob


def get_data_dir(scale_factor: str) -> str:
    """Return the shared test data directory for a scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def fetch_sql_rows(data_dir: str, statement: str) -> list[tuple]:
    """Run a DuckDB statement and return its rows. It may use the library's SQL definitions."""
    return collect_rows(
        connect_duckdb(data_dir).sql(with_definitions(statement)).to_arrow_table()
    )


def get_expected_table_rows(data_dir: str, spec: TableSpec) -> list[tuple]:
    """Run the table's SQL definition on the CSV exports and return the top-ranked row per key."""
    feed_aliases = ", ".join(
        f"exported_{feed.name} as {feed.entity}_feed" for feed in FEEDS
    )
    return fetch_sql_rows(
        data_dir,
        f"""-- uses: {feed_aliases}, {spec.name}
        SELECT DISTINCT ON ({", ".join(spec.key)}) * FROM {spec.name}
        ORDER BY {", ".join(spec.prefer)}""",
    )


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(*(_normalize_column(column).to_pylist() for column in table.columns))
    )


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that two multisets of rows are equal within floating-point tolerance."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual,
        key=_row_sort_key,
    )
    expected = sorted(expected, key=_row_sort_key)
    for found, wanted in zip(actual, expected):
        assert len(found) == len(wanted) and all(
            map(_values_match, found, wanted)
        ), f"{found} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that a DataFrame's column names, types and rows match a DuckDB statement's result."""
    actual = df.toArrow()
    expected = connect_duckdb(data_dir).sql(statement).to_arrow_table()
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def list_data_files(directory: Path) -> set[str]:
    """Return the relative paths of all Parquet files under a directory."""
    return {str(path.relative_to(directory)) for path in directory.rglob("*.parquet")}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as ``explain`` prints it. After an action, this is the final plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def capture_started_queries(
    monkeypatch: pytest.MonkeyPatch,
) -> dict[str, StreamingQuery]:
    """Patch ``StreamJob.start`` to record each new streaming query by name in the returned dict."""
    started_queries = {}
    original_start = StreamJob.start

    def start_and_capture(job, name, writer):
        started_queries[name] = original_start(job, name, writer)
        return started_queries[name]

    monkeypatch.setattr(StreamJob, "start", start_and_capture)
    return started_queries


def roc_area(labeled_scores: Iterable[tuple[bool, float]]) -> float:
    """Compute ROC AUC from (label, score) pairs, giving ties half credit."""
    pdf = pd.DataFrame(labeled_scores, columns=["outcome", "probability"])
    positive_scores = pdf.probability[pdf.outcome].to_numpy()[:, None]
    negative_scores = pdf.probability[~pdf.outcome].to_numpy()
    return float(
        (positive_scores > negative_scores).mean()
        + (positive_scores == negative_scores).mean() / 2
    )


def run_concurrently(
    request: pytest.FixtureRequest, task: Callable[[str], object]
) -> dict[str, Future]:
    """Precompute ``task(name)`` concurrently for each selected test using the calling fixture.

    Small Spark jobs are dominated by planning, so this is much faster than running them serially.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    names = [
        item.callspec.params["name"] for item in tests if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(task, name) for name in names}


@contextmanager
def override_spark_conf(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring it on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _normalize_column(column: pa.ChunkedArray) -> pa.ChunkedArray:
    if pa.types.is_timestamp(column.type):
        return column.cast(pa.timestamp("us"))
    if pa.types.is_list(column.type):
        return column.cast(pa.list_(column.type.value_type))
    return column


def _get_column_types(table: pa.Table) -> list[tuple]:
    return [
        (name, _normalize_column(column).type)
        for name, column in zip(table.column_names, table.columns)
    ]


def _row_sort_key(row: tuple) -> tuple:
    non_float_key = [
        (value is None, repr(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_key, [
        (isinstance(value, float), _round_for_sort(value)) for value in row
    ]


def _round_for_sort(value: object) -> float:
    return float(f"{value:.7g}") if isinstance(value, float) else 0.0


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
