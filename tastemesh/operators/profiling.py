"""Size, growth and data quality metrics for profiling a rating log before a long run."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hll_sketch_estimate, hll_union_agg, when

from tastemesh.functions.dates import month_label, utc_month
from tastemesh.functions.numeric import FIVE_STAR_SCALE, RatingScale, is_finite
from tastemesh.operators.joins import count_by
from tastemesh.operators.ordering import with_preceding_max
from tastemesh.operators.ratings import PAIR, union_by_kind, has_both_ids

# 2^15 registers give a standard error of about 0.6%.
SKETCH_BITS = 15


def matrix_shape(interactions: DataFrame) -> DataFrame:
    """Return one row with the exact matrix dimensions, density, and maximum user and item degrees."""
    degrees = union_by_kind(*(count_by(interactions, key, "n") for key in PAIR))
    totals = degrees.selectExpr(
        "count_if(kind = 'user') AS n_users",
        "count_if(kind = 'item') AS n_items",
        "coalesce(sum(n) FILTER (WHERE kind = 'user'), 0) AS n_pairs",
        "coalesce(max(n) FILTER (WHERE kind = 'user'), 0) AS max_user_items",
        "coalesce(max(n) FILTER (WHERE kind = 'item'), 0) AS max_item_users",
    )
    return totals.selectExpr(
        "n_users",
        "n_items",
        "n_pairs",
        "try_divide(n_pairs, double(n_users) * n_items) AS density",
        "max_user_items",
        "max_item_users",
    )


def matrix_growth(log: DataFrame) -> DataFrame:
    """Return cumulative counts by UTC month: exact rows, approximate distinct users, items and pairs.

    A single pass builds HyperLogLog sketches for each month. The running totals merge only those
    few sketches, so an unpartitioned window is sufficient.
    """
    sketch_exprs = {
        "n_users": "user_id",
        "n_items": "item_id",
        "n_pairs": "xxhash64(user_id, item_id)",
    }
    monthly = (
        log.filter(has_both_ids() & col("rated_at").isNotNull())
        .groupBy(utc_month("rated_at").alias("month_start"))
        .agg(
            F.expr("count(*) AS n_rows"),
            *(
                F.expr(f"hll_sketch_agg({expr}, {SKETCH_BITS}) AS {c}")
                for c, expr in sketch_exprs.items()
            ),
        )
    )
    window = Window.orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        month_label("month_start").alias("month"),
        F.sum("n_rows").over(window).alias("n_rows"),
        *(
            hll_sketch_estimate(hll_union_agg(c).over(window)).alias(c)
            for c in sketch_exprs
        ),
    )


def profile_data_quality(
    log: DataFrame,
    scale: RatingScale = FIVE_STAR_SCALE,
    allowed_lateness: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Return one row counting missing, duplicate, conflicting, out-of-range and late ratings.

    A row is late if its event time is more than `allowed_lateness` behind an earlier-arriving row.
    """
    events = log.selectExpr(
        "seq_no", *PAIR, "rating", "unix_micros(rated_at) AS micros"
    )
    lateness_micros = allowed_lateness // timedelta(microseconds=1)
    per_pair = (
        with_preceding_max(events, "seq_no", "micros", "newest_before")
        .withColumn("has_ids", has_both_ids())
        .withColumn("usable", when(has_both_ids() & is_finite("rating"), col("rating")))
        .groupBy(PAIR)
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count_if(NOT has_ids) AS n_missing_id"),
            F.expr("count_if(has_ids AND usable IS NULL) AS n_bad_rating"),
            F.expr("least(count(usable), 1) AS n_pairs"),
            F.expr("greatest(count(usable) - 1, 0) AS n_superseded"),
            F.expr("if(min(usable) < max(usable), 1L, 0L) AS n_conflicting"),
            F.expr(
                f"count_if(usable NOT BETWEEN {scale.low}D AND {scale.high}D) AS n_off_scale"
            ),
            F.expr(f"count_if(micros < newest_before - {lateness_micros}L) AS n_late"),
        )
        .drop(*PAIR)
    )
    return per_pair.selectExpr(
        *(f"coalesce(sum({c}), 0) AS {c}" for c in per_pair.columns)
    )
