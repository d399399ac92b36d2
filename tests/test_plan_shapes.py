"""Tests that similarity and neighborhood physical plans use only native, distributed operators."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

from tastemesh.plans import neighborhood, similarity

FORBIDDEN_OPERATORS = re.compile(
    "Cartesian|NestedLoop|Python|InArrow|InPandas|Exchange SinglePartition"
)


@pytest.mark.parametrize(
    "plan",
    [
        similarity.exact_similar_items,
        neighborhood.user_based_signed_offsets,
        neighborhood.item_based_top_neighbors,
    ],
)
def test_plan_has_no_cross_join_python_udf_or_single_partition_exchange(
    spark, sample_dir, monkeypatch, capsys, plan
):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain()
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    plan(spark, sample_dir).explain()
    explain_output = capsys.readouterr().out
    assert explain_output.count("Physical Plan") > 1
    assert not FORBIDDEN_OPERATORS.findall(explain_output)
