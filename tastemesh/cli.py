"""Command-line interface: `python -m tastemesh <command> ...`."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tastemesh.factorization.model import DEFAULT_PARAMS, AlsParams
from tastemesh.functions.hashing import PositionalHashes, SeededHashes
from tastemesh.jobs import erasing, loading, merging, recommender, splitting
from tastemesh.jobs.run import Input
from tastemesh.operators.jaccard import DEFAULT_THRESHOLD
from tastemesh.operators.lsh import FOUR_BANDS, Banding
from tastemesh.operators.user_based import DEFAULT_NEIGHBORS
from tastemesh.plans.catalog import discover_plans, writes_tables
from tastemesh.session import build_session
from tastemesh.sources.location import Location
from tastemesh.sources.records import (
    PAIRS,
    RATINGS,
    SIMILARITIES,
    MalformedInputError,
    FailurePolicy,
)
from tastemesh.sources.scratch import scratch_scope
from tastemesh.streaming.ratings import RATING_FILE_HEADER

HASH_FAMILIES = {"positional": PositionalHashes(), "seeded": SeededHashes()}
LAYOUTS = {"ratings": RATINGS, "pairs": PAIRS, "similarities": SIMILARITIES}

_PATH_HELP = {
    "ratings": "files of 'user,item,rating' lines under a header",
    "pairs": "files of 'user,item' lines under a header: the pairs to hold out and predict",
    "similarities": "files of 'item, item, score' lines without a header",
    "model": "the folder 'model' in the output of a model-based run",
    "path": "the files to load",
    "output": "a new folder, or that of an unfinished run to resume",
    "log": "a Parquet table of seq_no, user_id, item_id, rating and rated_at",
    "landing": "the folder in which rating files arrive",
    "store": "the folder that the table is kept in",
    "users": "a Parquet table with the user_id of each account to erase",
}
_MAX_DISPLAY_ROWS = 20


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, print its report, and return the exit status."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    try:
        job_kwargs = _build_job_kwargs(options)
    except ValueError as error:
        parser.error(str(error))
    try:
        print(_describe(job(spark or build_session(), **job_kwargs)))
    except (MalformedInputError, FileExistsError, FileNotFoundError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _build_job_kwargs(options: dict) -> dict:
    """Convert flat CLI options into the config objects that the jobs expect."""
    if "family" in options:
        family = HASH_FAMILIES[options.pop("family")]
        banding = Banding(options.pop("hashes"), options.pop("bands"), family)
        options["banding"] = None if options.pop("exact") else banding
    if "rank" in options:
        param_names = ("rank", "iterations", "regularization", "seed")
        options["params"] = AlsParams(*(options.pop(name) for name in param_names))
    if "stop_on" in options:
        options["stop_on"] = FailurePolicy(options["stop_on"])
    return options


def _describe(result: object) -> str:
    if isinstance(result, list):
        return "\n\n".join(map(str, result))
    if isinstance(result, dict):
        return (
            "\n".join(f"{name}: {count}" for name, count in result.items())
            or "No changes."
        )
    return str(result)


def _validate_inputs(spark: SparkSession, output: str, **paths: str | None) -> str:
    """Count the malformed lines in each input file, and fail if there are any."""
    inputs = {name: Input(path, LAYOUTS[name]) for name, path in paths.items() if path}
    if not inputs:
        raise FileNotFoundError("name at least one input to validate")
    malformed = loading.validate(spark, inputs, output).filter("n_damaged > 0")
    top_files = malformed.orderBy(malformed.n_damaged.desc(), "file_name").take(
        _MAX_DISPLAY_ROWS
    )
    if top_files:
        details = "".join(
            f"\n  {row.source} {row.file_name}: {row.n_damaged}" for row in top_files
        )
        raise MalformedInputError(
            f"damaged lines, listed in full under {output}:{details}"
        )
    return "No damaged lines."


def _run_plan(
    spark: SparkSession,
    name: str,
    data_dir: str,
    result: str | None,
    output: str | None,
) -> str:
    """Run a predefined analysis on a directory of Parquet tables."""
    plan = discover_plans()[name]
    with scratch_scope(spark):
        df = (
            plan(spark, data_dir, output)
            if writes_tables(plan)
            else plan(spark, data_dir)
        )
        if result is None:
            df.show(_MAX_DISPLAY_ROWS, truncate=False)
            return "Give --result to keep the rows."
        Location(spark, result).publish(lambda staging: df.write.parquet(staging.path))
        return f"{name}: rows are in {result}"


class _CommandRegistry:
    """Registers subcommands whose parsed options are passed to a job as keyword arguments."""

    def __init__(self, parser: argparse.ArgumentParser) -> None:
        self._subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(
        self,
        name: str,
        job: Callable,
        *paths: str,
        stop_on: FailurePolicy | None = None,
    ) -> argparse.ArgumentParser:
        command = self._subparsers.add_parser(
            name,
            help=_get_docstring_summary(job),
            description=_get_docstring_summary(job),
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        command.set_defaults(job=job)
        for path in paths:
            command.add_argument(path, help=_PATH_HELP[path])
        if stop_on is not None:
            command.add_argument(
                "--stop-on",
                choices=[policy.value for policy in FailurePolicy],
                default=stop_on.value,
                help="which damaged lines stop the job; the others are quarantined",
            )
        return command


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tastemesh", description="Rating jobs on Spark."
    )
    commands = _CommandRegistry(parser)
    _add_search_commands(commands)
    _add_prediction_commands(commands)
    _add_load_commands(commands)
    _add_merge_commands(commands)
    _add_plan_commands(commands)
    return parser


def _add_search_commands(commands: _CommandRegistry) -> None:
    for name, job, inputs in (
        ("similar-items", recommender.run_similar_items, ["ratings"]),
        (
            "search-and-predict",
            recommender.run_search_and_predict,
            ["ratings", "pairs"],
        ),
    ):
        add_option = commands.add(
            name, job, *inputs, "output", stop_on=FailurePolicy.NON_NUMERIC
        ).add_argument
        add_option(
            "--hashes",
            type=int,
            default=FOUR_BANDS.n_hashes,
            help="min-hashes per item",
        )
        add_option(
            "--bands",
            type=int,
            default=FOUR_BANDS.n_bands,
            help="equal bands to cut them into",
        )
        add_option(
            "--family",
            choices=HASH_FAMILIES,
            default="positional",
            help="the hash functions",
        )
        add_option(
            "--threshold",
            type=float,
            default=DEFAULT_THRESHOLD,
            help="the least Jaccard",
        )
        add_option(
            "--exact", action="store_true", help="hash nothing, and find every pair"
        )
    paths = ("ratings", "pairs", "output")
    commands.add(
        "compare-hashing",
        recommender.run_hashing_comparison,
        *paths,
        stop_on=FailurePolicy.NOTHING,
    )


def _add_prediction_commands(commands: _CommandRegistry) -> None:
    def add_command(name: str, job: Callable, *extra_inputs: str) -> Callable:
        paths = ("ratings", "pairs", *extra_inputs, "output")
        return commands.add(
            name, job, *paths, stop_on=FailurePolicy.NON_NUMERIC
        ).add_argument

    add_option = add_command("model-based", recommender.run_model_based)
    defaults = DEFAULT_PARAMS
    add_option(
        "--rank", type=int, default=defaults.rank, help="factors per user and item"
    )
    add_option(
        "--iterations",
        type=int,
        default=defaults.iterations,
        help="passes over both sides",
    )
    add_option(
        "--regularization",
        type=float,
        default=defaults.regularization,
        help="weight per rating",
    )
    add_option(
        "--seed", type=int, default=defaults.seed, help="seed of the random start"
    )
    paths = ("model", "pairs", "output")
    commands.add(
        "score-pairs",
        recommender.run_saved_model,
        *paths,
        stop_on=FailurePolicy.NON_NUMERIC,
    )

    neighbor_kwargs = {
        "dest": "k",
        "type": _parse_neighborhood_size,
        "help": "a number, or 'all'",
    }
    add_option = add_command("user-based", recommender.run_user_based)
    add_option("--neighbors", default=DEFAULT_NEIGHBORS, **neighbor_kwargs)
    add_option(
        "--signed-offsets",
        action="store_true",
        help="let neighbours also lower the mean",
    )

    add_option = add_command("item-based", recommender.run_item_based, "similarities")
    add_option("--neighbors", default="all", **neighbor_kwargs)

    commands.add(
        "all",
        recommender.run_all,
        "ratings",
        "pairs",
        "output",
        stop_on=FailurePolicy.NOTHING,
    )


def _add_load_commands(commands: _CommandRegistry) -> None:
    for name, job in (
        ("load-ratings", loading.load_ratings),
        ("load-pairs", loading.load_pairs),
        ("load-similarities", loading.load_similarities),
    ):
        commands.add(name, job, "path", "output", stop_on=FailurePolicy.NOTHING)
    commands.add("make-test-split", splitting.make_test_split, "log", "output")
    validate = commands.add("validate", _validate_inputs, "output")
    for name in LAYOUTS:
        validate.add_argument(f"--{name}", help=_PATH_HELP[name])


def _add_merge_commands(commands: _CommandRegistry) -> None:
    for name, job in (
        ("merge-ratings", merging.merge_ratings),
        ("merge-similar-items", merging.merge_similar_items),
    ):
        merge = commands.add(name, job, "log", "store")
        merge.add_argument(
            "--history", action="store_true", help="the log precedes all deliveries"
        )
    watch = commands.add(
        "watch-ratings", merging.watch_rating_files, "landing", "store"
    )
    watch.add_argument("--interval", help="keep watching, with a batch this often")
    watch.add_argument(
        "--header", default=RATING_FILE_HEADER, help="the files' header line"
    )
    erase = commands.add("erase-users", erasing.erase_listed_users, "users")
    erase.add_argument("--rating-store", help="the folder that merge-ratings keeps")
    erase.add_argument(
        "--similar-item-store", help="the folder that merge-similar-items keeps"
    )


def _add_plan_commands(commands: _CommandRegistry) -> None:
    plans = discover_plans()
    command = commands.add("plan", _run_plan)
    command.description = "\n".join(
        f"{name}\n    {_get_docstring_summary(plan)}" for name, plan in plans.items()
    )
    command.formatter_class = argparse.RawDescriptionHelpFormatter
    command.add_argument(
        "name", choices=plans, metavar="name", help="one of the plans above"
    )
    command.add_argument(
        "data_dir", help="the folder with ratings.parquet and the other tables"
    )
    command.add_argument(
        "--result", help="a new folder for the plan's rows; else a few are shown"
    )
    command.add_argument(
        "--output", help="the folder for a plan's own tables, model or stream"
    )


def _parse_neighborhood_size(text: str) -> int | None:
    if text != "all" and int(text) < 1:
        raise argparse.ArgumentTypeError("give a positive number or 'all'")
    return None if text == "all" else int(text)


def _get_docstring_summary(function: Callable) -> str:
    return (function.__doc__ or "").partition("\n")[0]
