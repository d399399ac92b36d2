"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache, partial
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from tastemesh.sources.location import Location
from tastemesh.sources.tables import SCHEMAS, literal_table

TOLERANCE = 1e-8


def ratings_table(
    spark: SparkSession, ratings: Mapping[tuple[int, int], float]
) -> DataFrame:
    rows = [(user, item, float(rating)) for (user, item), rating in ratings.items()]
    return literal_table(spark, rows, "user_id bigint, item_id bigint, rating double")


def pairs_table(spark: SparkSession, pairs: Iterable[tuple]) -> DataFrame:
    return literal_table(spark, pairs, SCHEMAS["test_pairs"])


def similarity_table(
    spark: SparkSession, scores: Mapping[tuple[int, int], float]
) -> DataFrame:
    rows = [(a, b, float(score)) for (a, b), score in scores.items()]
    return literal_table(spark, rows, "item_a bigint, item_b bigint, similarity double")


def log_table(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """A rating log from `(seq_no, user, item, rating[, rated_at])` tuples."""
    return literal_table(spark, [(*row, None)[:5] for row in rows], SCHEMAS["ratings"])


def collect_by_key(df: DataFrame, n_keys: int = 2) -> dict:
    """Collect rows into a dict keyed by the first `n_keys` columns.

    Keys must be unique. Single-column keys and values are unwrapped from their tuples.
    """

    def unwrap(values: Sequence) -> object:
        return values[0] if len(values) == 1 else tuple(values)

    rows = df.collect()
    result = {unwrap(row[:n_keys]): unwrap(row[n_keys:]) for row in rows}
    assert len(result) == len(rows), "keys repeat"
    return result


def read_output_lines(output_dir: object) -> list[str]:
    """Read all lines from the part files of a text output, in filename order."""
    part_files = sorted(Path(str(output_dir)).glob("part-*"))
    return [
        line for part_file in part_files for line in part_file.read_text().splitlines()
    ]


def is_close(actual: object, expected: object) -> bool:
    if isinstance(expected, (list, tuple)) and isinstance(actual, (list, tuple)):
        return len(actual) == len(expected) and all(map(is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=TOLERANCE, abs_tol=TOLERANCE)
    return actual == expected


def assert_approx_equal(actual: Mapping, expected: Mapping) -> None:
    """Assert that keys match exactly and values match within floating-point tolerance."""
    assert actual.keys() == expected.keys()
    mismatches = {
        k: (actual[k], expected[k])
        for k in expected
        if not is_close(actual[k], expected[k])
    }
    assert not mismatches


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the same columns, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert [_normalize_type(t) for t in actual.schema.types] == [
        _normalize_type(t) for t in expected.schema.types
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or is_close(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


@contextmanager
def started_together(
    request: pytest.FixtureRequest, run: Callable[..., object]
) -> Iterator[dict[str, Future]]:
    """Call `run` concurrently with the parameters of each selected test using the calling fixture.

    Small Spark jobs spend most of their time waiting on stages, so running several at once is
    much faster. Yields futures keyed by test name; tests with the same parameters share a future.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    submit_once = cache(partial(pool.submit, run))
    try:
        yield {test.name: submit_once(**test.callspec.params) for test in tests}
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def stopping_before(name: str) -> Iterator[None]:
    """Inject a failure just before publishing to a directory called `name` or its direct child.

    The enclosed block is expected to raise the injected `InterruptedError`.
    """
    original_publish = Location.publish

    def publish_or_fail(location: Location, write: Callable) -> None:
        if name in Path(location.path).parts[-2:]:
            raise InterruptedError(location.path)
        original_publish(location, write)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "publish", publish_or_fail)
        yield


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of rows read from files by the Spark jobs that `action` triggers."""
    return _sum_stage_metric(spark, action, "inputRecords")


def rows_written(spark: SparkSession, action: Callable[[], object]) -> int:
    return _sum_stage_metric(spark, action, "outputRecords")


def rows_shuffled(spark: SparkSession, action: Callable[[], object]) -> int:
    return _sum_stage_metric(spark, action, "shuffleWriteRecords")


def bytes_shuffled(spark: SparkSession, action: Callable[[], object]) -> int:
    return _sum_stage_metric(spark, action, "shuffleWriteBytes")


def _sum_stage_metric(
    spark: SparkSession, action: Callable[[], object], metric: str
) -> int:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        s
        for job_id in tracker.getJobIdsForGroup(job_group)
        for s in tracker.getJobInfo(job_id).stageIds
    }
    attempts = (store.lastStageAttempt(s) for s in stage_ids if tracker.getStageInfo(s))
    return sum(getattr(attempt, metric)() for attempt in attempts)


def _normalize_type(column_type: pa.DataType) -> object:
    if pa.types.is_list(column_type):
        return [_normalize_type(column_type.value_type)]
    return "timestamp" if pa.types.is_timestamp(column_type) else column_type


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return rows sorted by non-float columns, since float rounding may differ between engines."""
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    sort_indices = [
        i for i, t in enumerate(table.schema.types) if not pa.types.is_floating(t)
    ]
    return sorted(
        rows, key=lambda row: [(row[i] is None, row[i]) for i in sort_indices]
    )
