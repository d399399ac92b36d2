"""Tests for the file-based jobs and their CLI."""

from __future__ import annotations

import json
from pathlib import Path
from types import SimpleNamespace

import pytest

from tastemesh import cli
from tastemesh.jobs import loading, splitting
from tastemesh.sources.location import Location
from tastemesh.sources.records import MalformedInputError, FailurePolicy
from tastemesh.sources.scratch import get_checkpoint_root
from tastemesh.stores.ratings import MeanStore
from tests import brute_force
from tests.datasets import EXAMPLE_PAIRS, EXAMPLE_RATINGS, write_part
from tests.support import collect_by_key, read_output_lines

EXPECTED_SIMILAR_ITEMS = brute_force.similar_items(EXAMPLE_RATINGS)


@pytest.fixture
def files(tmp_path):
    """Write the example inputs, with a superseded rating, a repeated header and two invalid rows."""
    header = "user,item,rating,time"
    ratings = [
        f"{user},{item},{rating},0" for (user, item), rating in EXAMPLE_RATINGS.items()
    ]
    contents = {
        "ratings": [header, "2,40,0.5,0", ",10,4,0", header, *ratings, "2,40,NaN,0"],
        "pairs": ["user,item", *(f"{user},{item}" for user, item in EXAMPLE_PAIRS * 2)],
        "similarities": [
            f"{a}, {b}, {score}" for (a, b), score in EXPECTED_SIMILAR_ITEMS.items()
        ],
    }
    for name, lines in contents.items():
        (tmp_path / name).write_text("\n".join(lines))
    return SimpleNamespace(
        **{name: str(tmp_path / name) for name in [*contents, "output"]}
    )


def append_line(path, line):
    Path(path).write_text(f"{Path(path).read_text()}\n{line}")


def test_output_is_not_reused_when_input_changes(spark, files):
    report = loading.load_pairs(spark, files.pairs, files.output)
    assert collect_by_key(spark.read.parquet(report.output)) == dict.fromkeys(
        EXAMPLE_PAIRS, 2
    )
    append_line(files.pairs, "5,5")
    with pytest.raises(FileExistsError, match="other inputs or settings"):
        loading.load_pairs(spark, files.pairs, files.output)


def test_detects_input_file_modified_in_place(spark, tmp_path, files):
    (tmp_path / "folder").mkdir()
    (tmp_path / "folder" / "a.csv").write_text("header\n1,1,4.0")
    loading.load_ratings(spark, str(tmp_path / "folder"), files.output)
    (tmp_path / "folder" / "a.csv").write_text("header\n1,1,1.0")
    with pytest.raises(FileExistsError, match="other inputs or settings"):
        loading.load_ratings(spark, str(tmp_path / "folder"), files.output)


def test_stricter_failure_policy_is_enforced_on_rerun(spark, files):
    report = loading.load_ratings(spark, files.ratings, files.output)
    paths = (files.ratings, files.output)
    assert (
        loading.load_ratings(spark, *paths, stop_on=FailurePolicy.NON_NUMERIC) == report
    )
    with pytest.raises(MalformedInputError, match="input line 3"):
        loading.load_ratings(spark, *paths, stop_on=FailurePolicy.ANY_DAMAGE)


def test_make_test_split_writes_test_pairs_file(spark, tmp_path, files):
    write_part(
        tmp_path, "ratings", 0, [*((i, 1, i, 3.0) for i in range(9)), (9, None, 1, 1.0)]
    )
    counts = splitting.make_test_split(
        spark, f"{tmp_path}/ratings.parquet", files.output
    )
    assert list(counts.values()) == [8, 1, 1, 1]
    assert read_output_lines(f"{files.output}/test_pairs") == ["user_id,item_id", "1,8"]
    assert (
        splitting.make_test_split(spark, f"{tmp_path}/ratings.parquet", files.output)
        == counts
    )


def test_load_similarities_keeps_latest_score_and_flags_reversed_pairs(spark, files):
    append_line(files.similarities, "10, 20, -0.25\n20, 10, 0.75")
    report = loading.load_similarities(spark, files.similarities, files.output)
    loaded = collect_by_key(spark.read.parquet(report.output))
    assert (loaded[10, 20], loaded[20, 10]) == ((-0.25, True), (0.75, False))


def test_cli_prints_report(spark, files, capsys):
    args = ["user-based", files.ratings, files.pairs, files.output]
    assert cli.main([*args, "--neighbors", "all", "--signed-offsets"], spark) == 0
    stdout = capsys.readouterr().out
    histogram = ">=0 and <1: 4\n>=1 and <2: 1\n>=2 and <3: 0\n>=3 and <4: 2\n>=4: 1\n"
    assert f"{histogram}RMSE: 2.22556" in stdout and "\nTime: " in stdout


def test_cli_forwards_search_options(spark, files):
    options = [
        "--family",
        "seeded",
        "--hashes",
        "30",
        "--bands",
        "30",
        "--threshold",
        "0.8",
    ]
    assert (
        cli.main(["similar-items", files.ratings, files.output, *options], spark) == 0
    )
    assert (
        json.loads(Path(files.output, "similar_items.json").read_text())["n_rows"] == 2
    )


def test_strict_loading_and_validation_fail_on_malformed_rows(spark, files, capsys):
    strict_args = [
        "load-ratings",
        files.ratings,
        files.output,
        "--stop-on",
        "any-damage",
    ]
    assert cli.main(strict_args, spark) == 1
    assert "input line 3" in capsys.readouterr().err
    assert (
        cli.main(["validate", f"{files.output}-1", "--ratings", files.ratings], spark)
        == 1
    )
    assert "ratings ratings: 2" in capsys.readouterr().err
    assert (
        cli.main(["validate", f"{files.output}-2", "--pairs", files.pairs], spark) == 0
    )


def test_cli_runs_plan_by_name(spark, sample_dir, tmp_path, capsys):
    result_path = str(tmp_path / "result")
    output_dir = str(tmp_path / "tables")
    args = ["plan", "holdout_split", sample_dir, "--output", output_dir]
    assert cli.main([*args, "--result", result_path], spark) == 0
    n_train = spark.read.parquet(f"{output_dir}/train").count()
    assert (
        spark.read.parquet(result_path).filter("split = 'train'").count() == n_train > 0
    )
    assert cli.main(args, spark) == 0
    assert "|user_id" in capsys.readouterr().out


def test_cli_merges_incremental_batches(spark, tmp_path, capsys):
    write_part(tmp_path, "ratings", 0, [(8, 1, 1, 2.0), (9, 1, 2, 3.0)])
    write_part(tmp_path, "new_ratings", 0, [(1, 1, 1, 5.0), (2, 2, 1, None)])
    history_path, batch_path = (
        str(tmp_path / f"{name}.parquet") for name in ("ratings", "new_ratings")
    )
    for command in ("merge-ratings", "merge-similar-items"):
        assert (
            cli.main(
                [command, history_path, str(tmp_path / command), "--history"], spark
            )
            == 0
        )
        assert cli.main([command, batch_path, str(tmp_path / command)], spark) == 0
    assert (
        capsys.readouterr().out == "set aside: 0\nset aside: 1\npairs: 1\nrescored: 1\n"
    )
    means = collect_by_key(
        MeanStore(Location(spark, tmp_path / "merge-ratings")).read()
    )
    assert means["user", 1] == (2, 4.0)

    write_part(tmp_path, "ratings", 1, [(10, 7, 5, 2.0), (11, 7, 6, 3.0)])
    assert (
        cli.main([command, history_path, str(tmp_path / command), "--history"], spark)
        == 0
    )
    assert capsys.readouterr().out == "added: 1\n"


def test_cli_ingests_files_from_landing_directory(spark, tmp_path, capsys):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "monday.csv").write_text(
        "who,what,stars\n1,1,4\n1,2,3\n1,1,5\n"
    )
    paths = [f"{tmp_path}/landing", f"{tmp_path}/store"]
    assert cli.main(["watch-ratings", *paths, "--header", "who,what,stars"], spark) == 0
    assert capsys.readouterr().out == "ratings: 2\n"
    assert spark.read.parquet(f"{tmp_path}/store/quarantine/*").isEmpty()


def test_cli_rejects_invalid_options_before_starting_spark(capsys):
    with pytest.raises(SystemExit):
        cli.main(["similar-items", "ratings.csv", "output", "--bands", "3"])
    assert "equal bands" in capsys.readouterr().err
