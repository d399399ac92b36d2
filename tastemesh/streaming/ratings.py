"""Streaming jobs that maintain the latest ratings and mean rating per item."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tastemesh.operators.ratings import PAIR, filter_by_kind, filter_valid_rows
from tastemesh.sources.location import Location
from tastemesh.sources.records import RATINGS, parse_lines, with_row_order
from tastemesh.stores.ratings import MeanStore
from tastemesh.stores.table import VersionedTable
from tastemesh.streaming.job import StreamJob

RATING_FILE_HEADER = "user_id,item_id,rating,rated_at"


class RatingFileIngest(StreamJob):
    """Upserts `rating` and `n_lines` per user-item pair from text files read by `stream_lines`.

    The rating comes from the pair's last line in file name order, regardless of arrival order.
    Malformed lines are written to `quarantine/<batch>`; lines equal to `header` are skipped.
    """

    def __init__(self, location: Location, header: str = RATING_FILE_HEADER) -> None:
        super().__init__(location)
        self.header = header
        self._ratings = VersionedTable(location / "ratings", PAIR)

    def prepare(self, batch: DataFrame) -> DataFrame:
        return parse_lines(with_row_order(batch), RATINGS, self.header)

    def apply(self, batch: DataFrame, label: str) -> None:
        malformed = batch.filter("problem IS NOT NULL").select(
            "file_name", "line_text", "problem"
        )
        self.append("quarantine", malformed, label)
        ratings = batch.filter("NOT is_header AND problem IS NULL").selectExpr(
            *PAIR,
            "(file_path, split_start, row_order, rating) AS line",
            "1L AS n_lines",
        )
        if self._ratings.exists():
            ratings = ratings.unionByName(self._ratings.lookup(ratings))
        merged = ratings.groupBy(PAIR).agg(
            expr("max(line) AS line"), expr("sum(n_lines) AS n_lines")
        )
        self._ratings.merge(merged, label=label)

    def result(self) -> DataFrame:
        return self._ratings.read().select(*PAIR, "line.rating", "n_lines")


class LatestRatings(StreamJob):
    """Maintains the latest rating by `rated_at` and the `n_versions` count per user-item pair.

    Events are deduplicated on `seq_no`. Null timestamps sort first, and the higher `seq_no` wins ties.
    """

    output_mode = "update"

    def __init__(self, location: Location) -> None:
        super().__init__(location)
        self._ratings = VersionedTable(location / "ratings", PAIR)

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            filter_valid_rows(stream)
            .dropDuplicates(["seq_no"])
            .groupBy(PAIR)
            .agg(
                expr("max((rated_at, seq_no, rating)) AS latest"),
                expr("count(*) AS n_versions"),
            )
            .select(
                *PAIR, "latest.rating", "latest.rated_at", "latest.seq_no", "n_versions"
            )
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        self._ratings.merge(batch, label=label)

    def result(self) -> DataFrame:
        return self._ratings.read()


class ItemMeans(StreamJob):
    """Maintains the rater count `n` and `mean_rating` per item.

    A rating is superseded by one with a higher `seq_no` for the same user and item.
    """

    def __init__(self, location: Location) -> None:
        super().__init__(location)
        self._means = MeanStore(location, kinds=["item"])

    def apply(self, batch: DataFrame, label: str) -> None:
        self._means.merge(batch)

    def result(self) -> DataFrame:
        return filter_by_kind(self._means.read(), "item")
