"""Schemas and readers for the tables in a data directory, each stored as `<name>.parquet`."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_RATING_LOG_SCHEMA = (
    "seq_no bigint, user_id bigint, item_id bigint, rating double, rated_at timestamp"
)
_RAW_LINES_SCHEMA = "line_no bigint, file_name string, line_text string"

SCHEMAS = {
    "ratings": _RATING_LOG_SCHEMA,
    "new_ratings": f"{_RATING_LOG_SCHEMA}, delivery_no int",
    "test_pairs": "user_id bigint, item_id bigint",
    "user_pairs": "user_a bigint, user_b bigint",
    "stored_similarities": "seq_no bigint, item_a bigint, item_b bigint, similarity double",
    "rating_lines": _RAW_LINES_SCHEMA,
    "pair_lines": _RAW_LINES_SCHEMA,
    "similarity_lines": _RAW_LINES_SCHEMA,
}

# Approximate micro-batch size when processing a backlog of files.
BYTES_PER_BATCH = 64 * 1024**3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read a table as a stream that also picks up files added to it later."""
    # A streaming source path cannot be a single file, but a glob can match a file or a directory.
    pattern = f"{data_dir}/{{{name}}}.parquet"
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return reader.parquet(pattern)


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of known size from local rows. Reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
