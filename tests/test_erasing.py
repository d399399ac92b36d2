"""Tests for erasing user data from the rating, mean and similar-item stores."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tastemesh.cli import main
from tastemesh.jobs.erasing import erase_users
from tastemesh.sources.tables import literal_table
from tastemesh.stores.ratings import HISTORY, MeanStore
from tastemesh.stores.similar_items import SimilarItemStore
from tests.support import collect_by_key, log_table, stopping_before

# Users 8 and 9 are erased. Their ratings lower the similarity of items 10 and 11 and are the
# only overlap between items 12 and 13.
LOG = [
    (1, 1, 10, 4.0),
    (2, 1, 11, 2.0),
    (3, 2, 12, 3.0),
    (4, 8, 10, 1.0),
    (5, 9, 10, 1.0),
    (6, 8, 12, 5.0),
    (7, 8, 13, 5.0),
    (8, 9, None, 5.0),
    (9, None, 10, 5.0),
]
REVISION = [(1, 8, 12, 0.5)]


@pytest.fixture
def stores(spark, location):
    mean_store = MeanStore(location / "rated")
    similar_item_store = SimilarItemStore(location / "similar")
    mean_store.merge(log_table(spark, LOG), HISTORY)
    mean_store.merge(log_table(spark, REVISION))
    similar_item_store.initialize(log_table(spark, LOG))
    return mean_store, similar_item_store


@pytest.fixture
def users(spark):
    return literal_table(spark, [(8,), (9,), (9,), (77,), (None,)], "user_id bigint")


def assert_erased(mean_store, similar_item_store):
    assert collect_by_key(mean_store.ratings.read()) == {
        (1, 10): 4.0,
        (1, 11): 2.0,
        (2, 12): 3.0,
    }
    assert [row.seq_no for row in mean_store.ratings.set_aside().collect()] == [9]
    assert collect_by_key(mean_store.read()) == {
        ("user", 1): (2, 3.0),
        ("user", 2): (1, 3.0),
        ("item", 10): (1, 4.0),
        ("item", 11): (1, 2.0),
        ("item", 12): (1, 3.0),
    }
    assert collect_by_key(similar_item_store.read()) == {(10, 11): 1.0}


def test_erased_users_remain_only_in_reported_directories(
    spark, stores, users, tmp_path, capsys
):
    users.write.parquet(str(tmp_path / "users"))
    command = ["erase-users", str(tmp_path / "users")]
    for option, store in zip(
        ("--rating-store", "--similar-item-store"), stores, strict=True
    ):
        command += [option, store.location.path]
    assert main(command, spark) == 0
    assert_erased(*stores)

    reported_dirs = {Path(line) for line in capsys.readouterr().out.splitlines()[1:]}
    files = set((tmp_path / "output").rglob("*.parquet"))
    unreported_tables = (
        pq.read_table(file) for file in files if reported_dirs.isdisjoint(file.parents)
    )
    assert {
        row.get("user_id") for table in unreported_tables for row in table.to_pylist()
    } == {1, 2, None}

    assert main(command, spark) == 0
    assert set((tmp_path / "output").rglob("*.parquet")) == files


def test_interrupted_erasure_completes_on_rerun(stores, users):
    mean_store, similar_item_store = stores
    for store, table in [
        (mean_store, "current"),
        (mean_store, "set_aside"),
        (similar_item_store, "interactions"),
    ]:
        with stopping_before(table):
            erase_users(users, [store])
        assert not store.read().isEmpty()
    erase_users(users, stores)
    assert_erased(mean_store, similar_item_store)


def test_missing_store_raises_file_not_found(location, users):
    with pytest.raises(FileNotFoundError):
        erase_users(users, [MeanStore(location)])
