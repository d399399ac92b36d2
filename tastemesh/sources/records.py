"""Comma-separated input files: ratings, pairs to predict and item similarities.

Files are read as text instead of with the CSV reader because the formats have no quoting, headers
may repeat anywhere, and later lines override earlier ones, so line order must be preserved.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from enum import Enum
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from tastemesh.functions import parsing
from tastemesh.functions.numeric import is_finite
from tastemesh.sources.scratch import materialize, materialize_with_metrics
from tastemesh.sources.tables import BYTES_PER_BATCH


@dataclass(frozen=True)
class RecordLayout:
    """The leading fields of a line: two bigint ids and an optional double. The rest are ignored."""

    ids: tuple[str, str]
    number: str | None
    has_header: bool

    @property
    def columns(self) -> list[str]:
        return [*self.ids, self.number] if self.number else list(self.ids)


RATINGS = RecordLayout(("user_id", "item_id"), "rating", has_header=True)
PAIRS = RecordLayout(("user_id", "item_id"), None, has_header=True)
SIMILARITIES = RecordLayout(("item_a", "item_b"), "similarity", has_header=False)


class FailurePolicy(Enum):
    """Which malformed lines fail a job. The others are quarantined and counted."""

    NOTHING = "nothing"
    NON_NUMERIC = "non-numeric"
    ANY_DAMAGE = "any-damage"


class MalformedInputError(ValueError):
    """Raised when an input contains malformed lines that the failure policy does not allow."""


@dataclass(frozen=True)
class Records:
    """The parsed lines of one input, numbered from 1 across its files in name order."""

    lines: DataFrame
    layout: RecordLayout
    n_damaged: int
    n_non_numeric: int

    @property
    def accepted(self) -> DataFrame:
        """The typed fields of the valid lines, with the line number as `seq_no`."""
        valid = self.lines.filter("NOT is_header AND problem IS NULL")
        return valid.selectExpr("line_no AS seq_no", *self.layout.columns)

    @property
    def damaged(self) -> DataFrame:
        """The line number, file name, raw text and parse error of each malformed line."""
        malformed = self.lines.filter("problem IS NOT NULL")
        return malformed.select(
            "line_no", "file_name", "line_text", "problem", "non_numeric"
        )

    def check(self, policy: FailurePolicy) -> None:
        """Raise `MalformedInputError` for the first line that violates `policy`, if any."""
        if self.n_non_numeric or (
            self.n_damaged and policy is FailurePolicy.ANY_DAMAGE
        ):
            check_malformed_lines(self.damaged, policy)


def check_malformed_lines(malformed: DataFrame, policy: FailurePolicy) -> None:
    """Raise `MalformedInputError` if any of the rows from `Records.damaged` violates `policy`."""
    if policy is FailurePolicy.NOTHING:
        return
    fatal = (
        malformed
        if policy is FailurePolicy.ANY_DAMAGE
        else malformed.filter("non_numeric")
    )
    first = fatal.orderBy("line_no").first()
    if first is not None:
        raise MalformedInputError(
            f"{fatal.count()} unreadable line(s); the first is input line {first.line_no}, "
            f"in {first.file_name} ({first.problem}): {first.line_text!r}"
        )


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Rating files as a log of `seq_no, user_id, item_id, rating`. Any damaged line raises."""
    return _read_fail_fast(spark, path, RATINGS)


def read_test_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Test files as `seq_no, user_id, item_id`. Any damaged line raises."""
    return _read_fail_fast(spark, path, PAIRS)


def read_similarities(spark: SparkSession, path: str) -> DataFrame:
    """Read similarity files as `seq_no, item_a, item_b, similarity`. Fail on malformed lines."""
    return _read_fail_fast(spark, path, SIMILARITIES)


def read_records(spark: SparkSession, path: str, layout: RecordLayout) -> Records:
    """Read, parse and number the lines of a file, directory or glob in one pass over the text.

    The header is the first line of the first file. Line numbers are derived from per-split line
    counts, so the lines are not shuffled and no file has to fit in one task.
    """
    text = spark.read.text(path, lineSep="\n")
    header = _read_first_line(text) if layout.has_header else None
    parsed = parse_lines(
        with_row_order(_normalize_lines(text)), layout, header
    ).withColumns(
        {
            "line_text": expr("if(problem IS NULL, NULL, line_text)"),
            "split_id": xxhash64("file_path", "split_start"),
        }
    )
    parsed = materialize(parsed, "lines")
    splits = parsed.groupBy("file_path", "split_start", "split_id").agg(
        expr("count(*) AS n_lines"),
        expr("max(row_order) AS last_row"),
        expr("count(problem) AS n_damaged"),
        expr("count_if(non_numeric) AS n_non_numeric"),
    )
    last_line_no = "sum(n_lines) OVER (ORDER BY file_path, split_start)"
    offsets, (n_malformed, n_non_numeric) = materialize_with_metrics(
        splits.withColumn("shift", expr(f"{last_line_no} - last_row")).drop(
            "file_path"
        ),
        "splits",
        "sum(n_damaged)",
        "sum(n_non_numeric)",
    )
    numbered = (
        parsed.join(offsets.select("split_id", "shift"), "split_id")
        .withColumn("line_no", expr("row_order + shift"))
        .drop("file_path", "split_start", "split_id", "row_order", "shift")
    )
    return Records(numbered, layout, n_malformed, n_non_numeric)


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of the text files that arrive in the directory `path`."""
    reader = spark.readStream.schema("value string")
    if files_per_batch is None:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _normalize_lines(reader.text(path, lineSep="\n"))


def with_row_order(lines: DataFrame) -> DataFrame:
    """Add `row_order`, which increases within each file split. Call this before any shuffle."""
    return lines.withColumn("row_order", monotonically_increasing_id())


def parse_lines(
    lines: DataFrame, layout: RecordLayout, header: str | None
) -> DataFrame:
    """Parse `line_text` into the layout's typed columns and add validation columns.

    Unparseable fields are null. `is_header` flags lines equal to `header`. For other lines,
    `problem` is the first failed check ('too_few_fields', 'bad_id', 'bad_number') or null, and
    `non_numeric` distinguishes non-numeric text from values that are only missing or non-finite.
    """
    fields = {name: f"get(fields, {i})" for i, name in enumerate(layout.columns)}
    split = lines.withColumn("fields", parsing.split_fields("line_text", len(fields)))
    values = {name: parsing.parse_id(fields[name]) for name in layout.ids}
    if layout.number:
        values[layout.number] = parsing.parse_number(fields[layout.number])
    typed = split.withColumns(
        {**values, "is_header": col("line_text").eqNullSafe(header)}
    )

    too_few_fields = expr(f"size(fields) < {len(fields)}")
    parse_error = when(too_few_fields, "too_few_fields").when(
        expr(" OR ".join(f"{name} IS NULL" for name in layout.ids)), "bad_id"
    )
    validation_cols = {}
    if layout.number:
        finite_value = when(is_finite(layout.number), col(layout.number))
        parse_error = parse_error.when(finite_value.isNull(), "bad_number")
        validation_cols[layout.number] = finite_value
    non_numeric = lit(False)
    for name, field in fields.items():
        parse_failed = expr(f"{name} IS NULL AND {field} IS NOT NULL")
        non_numeric |= parse_failed & ~parsing.is_missing_value(field)
    is_data = expr("NOT is_header")
    validation_cols.update(
        problem=when(is_data, parse_error), non_numeric=is_data & non_numeric
    )
    return typed.withColumns(validation_cols).drop("fields")


def parse_numbered_lines(lines: DataFrame, layout: RecordLayout) -> DataFrame:
    """Parse lines that already have a `line_no`. The header, if any, is the lowest-numbered one."""
    first = (
        lines.orderBy("line_no").select("line_text").first()
        if layout.has_header
        else None
    )
    return parse_lines(lines, layout, first.line_text if first else None)


def summarize_files(parsed: DataFrame) -> DataFrame:
    """Count header, valid and malformed lines per file, and find the first malformed line."""
    return parsed.groupBy("file_name").agg(
        expr("count(*) AS n_lines"),
        expr("count_if(is_header) AS n_headers"),
        expr("count_if(NOT is_header AND problem IS NULL) AS n_accepted"),
        expr("count(problem) AS n_damaged"),
        expr("min(if(problem IS NULL, NULL, line_no)) AS first_damaged"),
    )


def _read_fail_fast(spark: SparkSession, path: str, layout: RecordLayout) -> DataFrame:
    records = read_records(spark, path, layout)
    records.check(FailurePolicy.ANY_DAMAGE)
    return records.accepted


def _normalize_lines(text: DataFrame) -> DataFrame:
    """Select file metadata and `line_text` from a text scan, stripping the CR of a CRLF ending."""
    return text.selectExpr(
        "_metadata.file_path AS file_path",
        "_metadata.file_name AS file_name",
        "_metadata.file_block_start AS split_start",
        "if(endswith(value, '\\r'), left(value, length(value) - 1), value) AS line_text",
    )


def _read_first_line(text: DataFrame) -> str | None:
    for uri in sorted(text.inputFiles()):
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))
        lines = _normalize_lines(
            text.sparkSession.read.text(escaped_path, lineSep="\n")
        )
        first = lines.filter("split_start = 0").first()
        if first is not None:
            return first.line_text
    return None
