"""Plans for validating and cleaning input data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemesh.operators.profiling import profile_data_quality
from tastemesh.operators.reshaping import union_with_label
from tastemesh.operators.similarities import filter_pairs_by_threshold
from tastemesh.plans.dataset import Dataset
from tastemesh.sources import records
from tastemesh.sources.scored_pairs import SIMILARITY_FILE

LINE_TABLES = {
    "rating_lines": records.RATINGS,
    "pair_lines": records.PAIRS,
    "similarity_lines": records.SIMILARITIES,
}


def validate_input_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report each raw file's malformed line count and first malformed line number.

    A line is malformed if it would fail a job in strict mode.
    """
    dataset = Dataset(spark, data_dir)
    reports = {
        name: records.summarize_files(
            records.parse_numbered_lines(dataset.table(name), layout)
        )
        for name, layout in LINE_TABLES.items()
    }
    output_dir = dataset.output(output, "validate_input_files")
    return (output_dir / "validation").publish_table(
        union_with_label(reports, "source")
    )


def ratings_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, duplicate, conflicting, out-of-range and late rows in the rating log."""
    return profile_data_quality(Dataset(spark, data_dir).log)


def publish_similarity_file(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write stored similarities >= 0.5 to a cleaned similarity file and read it back."""
    dataset = Dataset(spark, data_dir)
    target = dataset.output(output, "publish_similarity_file") / "similarities"
    return SIMILARITY_FILE.publish(
        filter_pairs_by_threshold(dataset.table("stored_similarities")), target
    )
