"""Helpers for combining small result tables into one report."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tastemesh.sources.tables import literal_table


def union_with_label(
    tables: Mapping[str, DataFrame] | Mapping[float, DataFrame], label_col: str
) -> DataFrame:
    """Union tables with the same schema, adding each table's key as the first column, `label_col`."""
    labelled = (df.select(lit(key).alias(label_col), "*") for key, df in tables.items())
    return reduce(DataFrame.unionByName, labelled)


def fill_missing_groups(
    summary: DataFrame, groups: Sequence[Sequence], schema: str
) -> DataFrame:
    """Return one summary row for each of `groups`, filling missing counts (`n_...`) with 0."""
    expected = literal_table(summary.sparkSession, groups, schema)
    count_cols = [name for name in summary.columns if name.startswith("n_")]
    return expected.join(summary, expected.columns, "left").fillna(0, count_cols)
