"""Skew-tolerant joins for data where one user, item or bucket has a large share of the rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from tastemesh.functions.bitmaps import Bitmap
from tastemesh.sources.scratch import materialize_with_metrics

# Broadcast up to this many lookup rows to avoid shuffling the probed lists.
MAX_BROADCAST_LOOKUPS = 500_000

_PROBED_BITS = Bitmap("probed")


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on integer keys so that adaptive query execution can split skewed partitions.

    Spark splits a skewed partition only if both inputs come straight from a shuffle and nothing
    downstream relies on the join's partitioning. Joining rows to an aggregate on the same key, the
    most common join here, does not qualify. Applying a no-op to the keys hides the input and output
    partitioning from the optimizer. A side that Spark measures as small is still broadcast.
    """
    keys = [on] if isinstance(on, str) else list(on)
    opaque_keys = {key: expr(f"{key} | 0") for key in keys}
    return (
        left.withColumns(opaque_keys)
        .join(right.withColumns(opaque_keys), keys, how)
        .withColumns(opaque_keys)
    )


def count_by(df: DataFrame, key: str, name: str) -> DataFrame:
    """Count the rows for each value of `key`, in a column called `name`."""
    return df.groupBy(key).agg(expr(f"count(*) AS {name}"))


def filter_by_any_id(df: DataFrame, ids: Mapping[str, DataFrame]) -> DataFrame:
    """Keep rows where at least one column named in `ids` matches its table of distinct ids."""
    flagged = df
    for column, target_ids in ids.items():
        flags = target_ids.toDF(column).withColumn(f"names_{column}", lit(True))
        flagged = skew_join(flagged, flags, column, "left")
    return flagged.filter(" OR ".join(f"names_{column}" for column in ids)).select(
        df.columns
    )


def walk_list(
    pairs: DataFrame,
    walked: DataFrame,
    probed: DataFrame,
    keys: tuple[str, str],
    element: str,
) -> DataFrame:
    """Join `pairs` to `walked` on `keys[0]`, then to `probed` on `keys[1]` and `element`."""
    return skew_join(skew_join(pairs, walked, keys[0]), probed, [keys[1], element])


def intersect_lists(
    pairs: DataFrame,
    left: DataFrame,
    right: DataFrame,
    keys: tuple[str, str],
    element: str,
) -> DataFrame:
    """Return the elements common to both lists for each pair of keys.

    `left` lists the elements of `keys[0]` and `right` those of `keys[1]`, one row per element. Each
    pair scans its shorter list and probes the longer one, so a list that many pairs refer to is not
    replicated for each of them. A bitmap of the longer list filters out most non-matching lookups
    before the shuffle. The result has the columns of all three inputs.
    """
    routed, (n_left_lookups, n_right_lookups) = materialize_with_metrics(
        _choose_probe_side(pairs, left, right, keys, element),
        "routed_pairs",
        "sum(if(walk_left, n_walked, 0))",
        "sum(if(walk_left, 0, n_walked))",
    )

    def scan_and_probe(
        condition: str,
        lists: Sequence[DataFrame],
        join_keys: Sequence[str],
        n_lookups: int,
    ) -> DataFrame:
        scanned, probed = lists
        expanded = skew_join(routed.filter(condition), scanned, join_keys[0])
        lookups = expanded.filter(_PROBED_BITS.may_contain(element)).drop(
            "walk_left", "n_walked", *_PROBED_BITS.columns
        )
        if n_lookups <= MAX_BROADCAST_LOOKUPS:
            return probed.join(broadcast(lookups), [join_keys[1], element])
        return skew_join(lookups, probed.hint("merge"), [join_keys[1], element])

    left_matches = scan_and_probe("walk_left", (left, right), keys, n_left_lookups)
    return left_matches.unionByName(
        scan_and_probe("NOT walk_left", (right, left), keys[::-1], n_right_lookups)
    )


def _choose_probe_side(
    pairs: DataFrame,
    left: DataFrame,
    right: DataFrame,
    keys: tuple[str, str],
    element: str,
) -> DataFrame:
    """Annotate each pair with the list to scan, its length, and the bitmap of the list to probe."""
    left_bits = Bitmap("left")
    right_bits = Bitmap("right")
    with_stats = pairs
    for lists, key, bits in zip(
        (left, right), keys, (left_bits, right_bits), strict=True
    ):
        size = expr(f"count(*) AS n_{bits.name}")
        with_stats = skew_join(
            with_stats, lists.groupBy(key).agg(size, *bits.aggregate(element)), key
        )
    word_columns = zip(
        left_bits.columns, right_bits.columns, _PROBED_BITS.columns, strict=True
    )
    return with_stats.selectExpr(
        *pairs.columns,
        "n_left <= n_right AS walk_left",
        "least(n_left, n_right) AS n_walked",
        *(
            f"if(n_left <= n_right, {right_word}, {left_word}) AS {alias}"
            for left_word, right_word, alias in word_columns
        ),
    )
