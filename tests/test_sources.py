"""Tests for text file parsing, output publishing and scratch tables."""

from __future__ import annotations

import gzip
import math
import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemesh.session import run_concurrently
from tastemesh.sources import scratch
from tastemesh.sources.records import (
    PAIRS,
    RATINGS,
    SIMILARITIES,
    MalformedInputError,
    FailurePolicy,
    parse_lines,
    read_ratings,
    read_records,
    read_similarities,
    read_test_pairs,
)
from tastemesh.sources.tables import literal_table
from tests.support import collect_by_key, session_settings

HEADER = "user,item,rating"

# Synthetic lines, most intentionally malformed, mapped to the expected (problem, non_numeric).
EXPECTED_PARSE_RESULTS = {
    "1,2,3": (None, False),
    ' +01 ,\t-2, 5E-1 ,"stray quote': (None, False),
    HEADER: (None, False),
    HEADER.upper(): ("bad_id", True),
    "": ("too_few_fields", False),
    "1,2": ("too_few_fields", False),
    "1;2;3": ("too_few_fields", True),
    ",2,3": ("bad_id", False),
    "1.0,2,3": ("bad_id", True),
    "1,9223372036854775808,3": ("bad_id", True),
    "1,2, ": ("bad_number", False),
    "1,2,NaN": ("bad_number", False),
    "1,2,-Infinity": ("bad_number", False),
    "1,2,1e999": ("bad_number", False),
    "1,2,4.5f": ("bad_number", True),
    "1,2,4 ": ("bad_number", True),
}


def parse_rating_lines(spark, lines):
    lines_df = literal_table(spark, [(line,) for line in lines], "line_text string")
    return parse_lines(lines_df, RATINGS, HEADER)


def parse_line_reference(line):
    user, item, rating = (field.strip(" \t") for field in line.split(","))
    try:
        values = int(user), int(item), float(rating)
    except ValueError:
        return None
    in_range = all(
        -(2**63) <= value < 2**63 for value in values[:2]
    ) and math.isfinite(values[2])
    return (
        values
        if in_range and re.fullmatch("[-+.eE0-9]+", user + item + rating)
        else None
    )


def test_malformed_lines_are_classified_by_error_type(spark):
    parse_results = parse_rating_lines(spark, EXPECTED_PARSE_RESULTS).select(
        "line_text", "problem", "non_numeric"
    )
    assert collect_by_key(parse_results, 1) == EXPECTED_PARSE_RESULTS


FIELD_STRATEGY = st.text("0123456789+-.eEfd_ \t\x0b", max_size=5) | st.integers(
    -(2**64), 2**64
).map(str)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(FIELD_STRATEGY, min_size=40, max_size=80))
def test_numeric_parsing_matches_python_reference(spark, fields):
    lines = {line for field in fields for line in (f"{field},1,1", f"1,1,{field}")}
    valid_df = (
        parse_rating_lines(spark, lines)
        .filter("problem IS NULL")
        .select("line_text", *RATINGS.columns)
    )
    expected = {line: parse_line_reference(line) for line in lines}
    assert collect_by_key(valid_df, 1) == {
        line: values for line, values in expected.items() if values
    }


def test_lines_are_numbered_across_splits_and_files_in_name_order(spark, tmp_path):
    lines = [f"{i},{i},{i % 5}" for i in range(900)]
    (tmp_path / "0 empty.csv").write_text("")
    (tmp_path / "c.csv").write_text("\n".join(lines[800:]))
    with gzip.open(tmp_path / "b.csv.gz", "wt") as gzip_file:
        gzip_file.write("\n".join([HEADER, *lines[700:800]]))
    (tmp_path / "a [1]%.csv").write_bytes(
        "\r\n".join([HEADER, *lines[:700], ""]).encode()
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        records = read_records(spark, str(tmp_path), RATINGS)
    line_numbers = collect_by_key(records.accepted.select("user_id", "seq_no"), 1)
    assert line_numbers == {i: i + (2 if i < 700 else 3) for i in range(900)}
    assert records.n_damaged == 0


def test_layouts_parse_only_declared_fields(spark, tmp_path):
    path = tmp_path / "lines.txt"
    path.write_text("1, 2, 0.5\n3, 4, unknown\n1, 2, 0.5\n5, 6, 0.25")
    pairs = read_records(spark, str(path), PAIRS).accepted
    similarities = read_records(spark, str(path), SIMILARITIES).accepted
    assert collect_by_key(pairs, 1) == {2: (3, 4), 4: (5, 6)}
    assert collect_by_key(similarities, 1) == {
        1: (1, 2, 0.5),
        3: (1, 2, 0.5),
        4: (5, 6, 0.25),
    }


def test_readers_return_typed_rows_or_raise(spark, tmp_path):
    path = tmp_path / "lines.csv"
    path.write_text(f"{HEADER}\n1,10,4.5,1700000000\n{HEADER}\n2,20,3")
    assert collect_by_key(read_ratings(spark, str(path)), 1) == {
        2: (1, 10, 4.5),
        4: (2, 20, 3.0),
    }
    assert collect_by_key(read_test_pairs(spark, str(path)), 1) == {
        2: (1, 10),
        4: (2, 20),
    }
    with pytest.raises(MalformedInputError, match="^2 unreadable"):
        read_similarities(spark, str(path))


def test_failure_policy_reports_first_violating_line(spark, tmp_path):
    # Intentionally malformed lines: a missing rating, then a non-numeric ID.
    (tmp_path / "r.csv").write_text(f"{HEADER}\n1,2,3\n1,3,\nu1,4,2\n")
    records = read_records(spark, str(tmp_path / "*.csv"), RATINGS)
    records.check(FailurePolicy.NOTHING)
    with pytest.raises(
        MalformedInputError, match="^1 unreadable .* line 4, in r.csv .bad_id"
    ):
        records.check(FailurePolicy.NON_NUMERIC)
    with pytest.raises(
        MalformedInputError, match="^2 unreadable .* line 3, in r.csv .bad_number"
    ):
        records.check(FailurePolicy.ANY_DAMAGE)


def test_failed_write_leaves_no_partial_output(location, tmp_path):
    def write_and_fail(staging):
        (staging / "part.json").write_json(1)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        location.publish(write_and_fail)
    assert list(tmp_path.iterdir()) == []


def test_published_output_is_never_overwritten(spark, location):
    location.publish_table(spark.range(3))
    assert location.publish_table(spark.range(5)).count() == 3
    with pytest.raises(FileExistsError):
        location.publish(lambda staging: None)


def test_incomplete_output_is_backed_up_and_rewritten(spark, location, tmp_path):
    (location / "half.json").write_json("half")
    assert location.publish_table(spark.range(5)).count() == 5
    assert len(list(tmp_path.glob("_unfinished-*/half.json"))) == 1


def test_claim_rejects_directory_with_unrelated_files(location):
    (location / "notes.json").write_json("mine")
    with pytest.raises(FileExistsError, match="not empty"):
        location.claim({"job": "any"})


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def create_table_dir(name):
        return Path(
            scratch.materialize(spark.range(2), name).inputFiles()[0].split(":")[1]
        ).parent

    unscoped_dir = create_table_dir("outside")
    with scratch.scratch_scope(spark):
        (scoped_dir,) = run_concurrently(spark, [lambda: create_table_dir("inside")])
        assert (
            scoped_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and scoped_dir.exists()
        )
    assert unscoped_dir.exists() and not scoped_dir.exists()


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
