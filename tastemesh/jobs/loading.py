"""Entry points for validating raw text files and loading them into typed Parquet tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tastemesh.jobs.run import Input, JobReport, job_run
from tastemesh.operators.ratings import pair_counts
from tastemesh.operators.reshaping import union_with_label
from tastemesh.operators.similarities import get_latest_scores
from tastemesh.sources.location import Location
from tastemesh.sources.records import (
    PAIRS,
    RATINGS,
    SIMILARITIES,
    FailurePolicy,
    summarize_files,
)


def load_ratings(
    spark: SparkSession,
    path: str,
    output: str,
    *,
    stop_on: FailurePolicy = FailurePolicy.NOTHING,
) -> JobReport:
    """Write a rating log with one row per valid line, using the line number as `seq_no`."""
    return _load(spark, "ratings", Input(path, RATINGS), output, stop_on, lambda df: df)


def load_pairs(
    spark: SparkSession,
    path: str,
    output: str,
    *,
    stop_on: FailurePolicy = FailurePolicy.NOTHING,
) -> JobReport:
    """Write the distinct pairs to predict, with each pair's input line count in `n_lines`."""
    transform = partial(pair_counts, name="n_lines")
    return _load(spark, "pairs", Input(path, PAIRS), output, stop_on, transform)


def load_similarities(
    spark: SparkSession,
    path: str,
    output: str,
    *,
    stop_on: FailurePolicy = FailurePolicy.NOTHING,
) -> JobReport:
    """Write the latest score for each pair, flagged as `usable` if `item_a < item_b`."""

    def transform(df: DataFrame) -> DataFrame:
        return get_latest_scores(df).withColumn("usable", expr("item_a < item_b"))

    return _load(
        spark, "similarities", Input(path, SIMILARITIES), output, stop_on, transform
    )


def validate(
    spark: SparkSession, inputs: Mapping[str, Input], output: str
) -> DataFrame:
    """Write and return a summary of header, accepted and malformed lines per `source` and file."""
    with job_run(spark, output, inputs, FailurePolicy.NOTHING) as run:
        reports = {
            name: summarize_files(records.lines)
            for name, records in run.records.items()
        }
        return (run.output / "validation").publish_table(
            union_with_label(reports, "source")
        )


def _load(
    spark: SparkSession,
    name: str,
    source: Input,
    output: str,
    stop_on: FailurePolicy,
    transform: Callable[[DataFrame], DataFrame],
) -> JobReport:
    with job_run(spark, output, {name: source}, stop_on) as run:

        def write_table(_: Location) -> dict[str, int]:
            return {
                "n_rows": run.table(
                    name, lambda: transform(run.records[name].accepted)
                ).count()
            }

        return run.step(name, write_table)
