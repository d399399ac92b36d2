"""Intermediate tables in the cluster's shared checkpoint directory.

A result used by several query plans is written once as Parquet. Unlike a cache, the table survives
executor loss, truncates the lineage, and gives the planner an accurate size for choosing join
strategies. Its upstream shuffle files are released as soon as it is written.
"""

from __future__ import annotations

import atexit
import math
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import expr, lit

from tastemesh.session import is_local, releasing_shuffles, get_shuffle_partitions
from tastemesh.sources.location import Location, TemporaryLocation

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Approximate limit on the rows shuffled per batch, for work that can be batched.
MAX_ROWS_PER_BATCH = 200_000_000

_current_scope: ContextVar[Location | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_root(spark: SparkSession) -> Location:
    """Return the shared scratch root, and set it as the context's checkpoint directory if unset.

    Only a local session may leave it unconfigured; it then uses a temp directory deleted on exit.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = _create_temp_root()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return Location(spark, root)


def new_scratch_location(spark: SparkSession, name: str) -> TemporaryLocation:
    """Return a unique path for intermediate data, inside the current `scratch_scope` if any."""
    return TemporaryLocation(
        Location(spark, _current_scope.get() or get_checkpoint_root(spark)), name
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the block on exit.

    DataFrames built in the block must not be used after it.
    """
    scope_dir = TemporaryLocation(get_checkpoint_root(spark), "scope")
    try:
        with scratch_in(scope_dir):
            yield
    finally:
        scope_dir.discard()


@contextmanager
def scratch_in(folder: TemporaryLocation) -> Iterator[None]:
    """Write the block's intermediate tables to `folder`. The caller is responsible for cleanup."""
    token = _current_scope.set(folder)
    try:
        yield
    finally:
        _current_scope.reset(token)


def materialize(
    rows: DataFrame, name: str, spark: SparkSession | None = None
) -> DataFrame:
    """Eagerly write `rows` to a scratch table and read it back, using `spark` if given."""
    return _write(rows, new_scratch_location(spark or rows.sparkSession, name))


def materialize_alone(
    spark: SparkSession, name: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build`, then delete the intermediate tables it created."""
    location = new_scratch_location(spark, name)
    with scratch_scope(spark):
        return _write(build(), location)


def materialize_bucketed(rows: DataFrame, name: str, key: str) -> DataFrame:
    """Materialize `rows` with one bucket per shuffle partition, so joins on `key` skip its shuffle.

    Each task writes one file per bucket it has rows for. Spark reads bucketing metadata only from
    the catalog, so the table is registered under a random name until this function returns.
    """
    spark = rows.sparkSession
    table_name = f"tastemesh_{uuid.uuid4().hex}"
    writer = _build_writer(rows).bucketBy(get_shuffle_partitions(spark), key)
    try:
        with releasing_shuffles(spark):
            writer.saveAsTable(
                table_name,
                "parquet",
                path=new_scratch_location(spark, name).qualified(),
            )
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def run_in_batches(
    spark: SparkSession,
    key: str,
    n_rows: float,
    build: Callable[[Column], DataFrame],
    min_batches: int = 1,
) -> DataFrame:
    """Hash `key` into batches, call `build` with each batch's predicate, and union the results.

    `n_rows` is the total number of rows to shuffle. With multiple batches, each is materialized
    before the next starts, so only one batch's intermediate data is on disk at a time.
    """
    n_batches = max(math.ceil(n_rows / MAX_ROWS_PER_BATCH), min_batches)
    if n_batches <= 1:
        return build(lit(True))
    batch_id = expr(f"pmod(xxhash64('batch', {key}), {n_batches})")
    builders = (partial(build, batch_id == i) for i in range(n_batches))
    return reduce(
        DataFrame.union, [materialize_alone(spark, "batch", b) for b in builders]
    )


def materialize_with_metrics(
    rows: DataFrame, name: str, *aggregates: str
) -> tuple[DataFrame, list]:
    """Materialize `rows` and observe numeric aggregates during the write (0 for empty input)."""
    observation = Observation()
    columns = {f"m{i}": expr(aggregate) for i, aggregate in enumerate(aggregates)}
    observed = rows.observe(
        observation, *(column.alias(key) for key, column in columns.items())
    )
    table = materialize(observed, name)
    metrics = observation.get
    return table, [metrics[key] or 0 for key in columns]


def _write(rows: DataFrame, location: Location) -> DataFrame:
    with releasing_shuffles(rows.sparkSession):
        _build_writer(rows).parquet(location.path)
    return location.spark.read.schema(rows.schema).parquet(location.path)


def _build_writer(rows: DataFrame) -> DataFrameWriter:
    # Dictionary-encoding ids is slow, and makes the planner underestimate a table's size in joins.
    id_cols = (column for column, dtype in rows.dtypes if dtype == "bigint")
    writer = rows.write.options(
        **{f"parquet.enable.dictionary#{col}": False for col in id_cols}
    )
    return writer.option("compression", "zstd")


def _create_temp_root() -> str:
    temp_dir = tempfile.mkdtemp(prefix="tastemesh-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
