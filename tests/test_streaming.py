"""Streams give the batch result however their input is cut up and wherever they are stopped."""

from __future__ import annotations

import random
from pathlib import Path

import pytest

from tastemesh.factorization.model import AlsParams
from tastemesh.functions.hashing import PositionalHashes
from tastemesh.plans import streams, streams_sql
from tastemesh.sources.records import stream_lines
from tastemesh.sources.tables import stream_table
from tastemesh.streaming.prediction import OnlineFactors
from tastemesh.streaming.ratings import RATING_FILE_HEADER, RatingFileIngest
from tastemesh.streaming.similarity import ItemSignatures
from tests import datasets
from tests.support import (
    assert_matches_sql,
    collect_by_key,
    log_table,
    started_together,
)

STREAMING_CASES = {
    streams.stream_latest_ratings: ("new_ratings", streams_sql.LATEST_RATINGS),
    streams.stream_item_means: ("ratings", streams_sql.CURRENT_ITEM_MEANS),
    streams.stream_minhash_signatures: ("ratings", streams_sql.CHAINED_SIGNATURES),
    streams.stream_similar_items: ("new_ratings", streams_sql.FINAL_SIMILAR_ITEMS),
    streams.stream_prediction_requests: ("test_pairs", streams_sql.ANSWERED_REQUESTS),
    streams.stream_daily_error: ("new_ratings", streams_sql.DAILY_ERROR),
}


def delete_checkpoint_commit(output, batch_id):
    """Leave the checkpoint as a stop would, after a batch's output but before its commit."""
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        Path(str(output), "checkpoint", "commits", name).unlink()


@pytest.fixture(scope="module")
def interrupted_runs(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")

    def run(plan):
        streamed, sql = STREAMING_CASES[plan]
        folder = root / plan.__name__ / "data"
        output = str(root / plan.__name__ / "output")
        tables = datasets.make_edge_case_tables()
        rows = tables.pop(streamed)
        random.Random(1).shuffle(rows)
        data_dir = datasets.write_tables(folder, tables)
        for batch_id in range(3):
            datasets.write_part(folder, streamed, 10 + batch_id, rows[batch_id::3])
            result = plan(spark, data_dir, output)
            if batch_id == 1:
                delete_checkpoint_commit(output, batch_id)
        assert_matches_sql(result, sql, data_dir)

    with started_together(request, run) as futures:
        yield futures


@pytest.mark.parametrize("plan", STREAMING_CASES, ids=lambda plan: plan.__name__)
def test_shuffled_batches_with_a_replay_give_the_batch_result(
    request, interrupted_runs, plan
):
    interrupted_runs[request.node.name].result()


def test_the_last_file_by_name_wins_whenever_it_lands(spark, location, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()

    def catch_up():
        return collect_by_key(
            RatingFileIngest(location).catch_up(stream_lines(spark, str(landing), 1))
        )

    assert catch_up() == {}
    # The line with a word for a rating is damage made up for the test.
    (landing / "b.csv").write_text(f"{RATING_FILE_HEADER}\n1,1,5\n1,1,2\n2,2,good\n")
    assert catch_up() == {(1, 1): (2.0, 2)}
    delete_checkpoint_commit(location, 0)
    (landing / "a.csv").write_text("1,1,3\n2,2,3\n")
    (landing / "c.csv").write_text("2,2,1\n")
    assert catch_up() == {(1, 1): (2.0, 3), (2, 2): (1.0, 2)}
    quarantined = RatingFileIngest(location).appended("quarantine").collect()
    assert quarantined == [("b.csv", "2,2,good", "bad_number")]


def test_signatures_refuse_hashes_that_new_users_would_shift(location):
    with pytest.raises(ValueError, match="positions shift"):
        ItemSignatures(location, family=PositionalHashes())


def test_online_factors_move_only_touched_vectors_and_only_once(
    spark, location, tmp_path
):
    history = log_table(spark, datasets.to_log_rows(datasets.random_ratings(seed=14)))
    job = OnlineFactors(location, history, AlsParams(rank=3, iterations=3))
    before = collect_by_key(job.result())
    arrivals = [(1, 3, 4, 5.0), (2, 500, 600, 4.0), (3, 5, 6, None)]
    datasets.write_part(tmp_path, "new_ratings", 0, arrivals)

    after = collect_by_key(
        job.catch_up(stream_table(spark, str(tmp_path), "new_ratings"))
    )
    moved = {key for key, value in after.items() if before.get(key) != value}
    assert moved == {("user", 3), ("item", 4), ("user", 500), ("item", 600)}
    newcomers = zip(after["user", 500][1], after["item", 600][1], strict=True)
    assert sum(a * b for a, b in newcomers) == pytest.approx(4.0, abs=0.3)

    delete_checkpoint_commit(location, 0)
    restarted = OnlineFactors(location, history)
    assert (
        collect_by_key(
            restarted.catch_up(stream_table(spark, str(tmp_path), "new_ratings"))
        )
        == after
    )
