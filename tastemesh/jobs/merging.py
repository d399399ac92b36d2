"""Entry points for merging incremental batches of ratings into stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemesh.sources.location import Location
from tastemesh.sources.records import stream_lines
from tastemesh.sources.scratch import scratch_scope
from tastemesh.sources.tables import SCHEMAS
from tastemesh.stores.ratings import DELIVERIES, HISTORY, MeanStore
from tastemesh.stores.similar_items import SimilarItemStore
from tastemesh.streaming.ratings import RATING_FILE_HEADER, RatingFileIngest


def merge_ratings(
    spark: SparkSession, log: str, store: str, *, history: bool = False
) -> dict[str, int]:
    """Upsert a Parquet log into the current ratings table and update the user and item means.

    Incremental batches take precedence over a log marked as `history`, regardless of `seq_no`.
    """
    mean_store = MeanStore(Location(spark, store))
    with scratch_scope(spark):
        n_rejected = mean_store.merge(
            _read_log(spark, log), HISTORY if history else DELIVERIES
        )
    return {"set aside": n_rejected}


def merge_similar_items(
    spark: SparkSession, log: str, store: str, *, history: bool = False
) -> dict[str, int]:
    """Merge a Parquet log into the similar-item store and return counts of the changed pairs.

    Mark the first log as `history` to build the initial table. The set of rated user-item pairs is
    independent of order, so any later history is merged like an incremental batch.
    """
    similarity_store = SimilarItemStore(Location(spark, store))
    with scratch_scope(spark):
        if history and not similarity_store.exists():
            similarity_store.initialize(_read_log(spark, log))
            return {"pairs": similarity_store.read().count()}
        changes = similarity_store.merge(_read_log(spark, log))
        return dict(sorted(changes.groupBy("status").count().collect()))


def watch_rating_files(
    spark: SparkSession,
    landing: str,
    store: str,
    *,
    interval: str | None = None,
    header: str = RATING_FILE_HEADER,
) -> dict[str, int]:
    """Ingest rating files from a landing directory into a table of current ratings.

    Lines equal to `header` are skipped. With a trigger `interval`, such as '1 minute', the stream
    runs until it is stopped.
    """
    job = RatingFileIngest(Location(spark, store), header)
    lines = stream_lines(spark, landing)
    if interval is not None:
        job.start(lines, interval).awaitTermination()
    return {"ratings": job.catch_up(lines).count()}


def _read_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMAS["ratings"]).parquet(path)
