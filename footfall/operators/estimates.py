"""Approximate aggregations using mergeable sketches, which shuffle kilobytes per group instead of every id."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    spark_partition_id,
)

from footfall.functions.events import count_events
from footfall.functions.sketches import distinct_sketch
from footfall.functions.time import day_of, period_starts
from footfall.operators.commerce import join_category
from footfall.operators.pairs import generate_pairs
from footfall.operators.traffic import explode_location_levels
from footfall.runtime import materialize_with_metrics
from footfall.vocabulary import PAGE_VIEW, LOCATION_COLUMNS

_OVERLAP_PRECISION_BITS = 14
_SKETCHES_PER_TILE = 16
_PERCENTILE_ACCURACY = 10_000
_MAX_TRACKED_ITEMS = 6000
_MERGE_TASKS = 256


def estimate_location_visitors(events: DataFrame) -> DataFrame:
    """Count page views and estimate visitors and sessions per day and location. Rollups merge city-level sketches."""
    keys = ["event_date", *LOCATION_COLUMNS]
    city_sketches = events.groupBy(*keys).agg(
        count_events(PAGE_VIEW).alias("pv"),
        distinct_sketch("uid").alias("uv"),
        distinct_sketch("sid").alias("sn"),
    )
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(f"{name}_estimate")
        for name in ("uv", "sn")
    )
    return (
        explode_location_levels(city_sketches)
        .groupBy(*keys)
        .agg(F.sum("pv").alias("pv"), *estimates)
    )


def build_daily_province_sketches(events: DataFrame) -> DataFrame:
    """Build an HLL sketch of distinct `visitors` per day and province."""
    return events.groupBy("event_date", "province").agg(
        distinct_sketch("uid").alias("visitors")
    )


def period_visitors(
    sketches: DataFrame, periods: tuple[str, ...] = ("week", "month", "year")
) -> DataFrame:
    """Estimate distinct visitors per period and province by merging the daily sketches."""
    return (
        sketches.select("*", inline(period_starts("event_date", periods)))
        .groupBy("date_type", "period_start", "province")
        .agg(
            count("*").alias("active_days"),
            hll_sketch_estimate(hll_union_agg("visitors")).alias("uv_estimate"),
        )
    )


def estimate_duration_quantiles(
    sessions: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute the session count and approximate duration percentiles per session start date."""
    estimates = percentile_approx(
        "duration_s",
        [percentile / 100 for percentile in percentiles],
        _PERCENTILE_ACCURACY,
    )
    return sessions.groupBy(day_of("start_ms").alias("event_date")).agg(
        count("*").alias("session_count"),
        *(
            estimates[index].alias(f"p{percentile}_s")
            for index, percentile in enumerate(percentiles)
        ),
    )


def find_heavy_hitters(
    events: DataFrame,
    fields: Sequence[str] = ("uid", "ip", "gid", "kw"),
    min_share: float = 0.005,
) -> DataFrame:
    """Find the values that account for at least `min_share` of each field's non-null entries, in a single pass.

    Each task tracks a few thousand values per field in a frequent-items sketch. Counts are never
    underestimated, and are overestimated by less than 0.05% of the total. Sketches are merged in two stages
    so that no single task receives all of them.
    """
    sketches = (
        events.unpivot([], list(fields), "field_name", "value")
        .dropna()
        .withColumn("merger", spark_partition_id() % _MERGE_TASKS)
        .groupBy("field_name", "merger")
        .agg(
            expr(f"approx_top_k_accumulate(value, {_MAX_TRACKED_ITEMS}) AS sketch"),
            count("*").alias("entries"),
        )
        .groupBy("field_name")
        .agg(
            expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_ITEMS}) AS sketch"),
            F.sum("entries").alias("total"),
        )
    )
    top_items = inline(
        expr(
            f"approx_top_k_estimate(sketch, {min(int(2 / min_share), _MAX_TRACKED_ITEMS)})"
        )
    )
    return sketches.select(
        "field_name",
        top_items.alias("field_value", "count_estimate"),
        col("total").alias("field_total"),
    ).filter(col("count_estimate") / col("field_total") >= min_share)


def estimate_category_overlap(events: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate the size of the visitor intersection and union for every pair of categories.

    Only the per-category sketches are paired, so the cost of that step is proportional to the output size.
    """
    category_sketches, metrics = materialize_with_metrics(
        join_category(events, products, spread_by="access_time")
        .groupBy(col("category_id").alias("category"))
        .agg(distinct_sketch("uid", _OVERLAP_PRECISION_BITS).alias("sketch"))
        .withColumn("visitors", hll_sketch_estimate("sketch")),
        "category-audiences",
        count=count("*"),
    )
    keyed_sketches = category_sketches.withColumns(
        {"shop": lit(0), "categories": lit(metrics["count"])}
    )
    visitor_counts = (col("visitors_a"), col("visitors_b"))
    union_size = hll_sketch_estimate(hll_union("sketch_a", "sketch_b"))
    return (
        generate_pairs(
            keyed_sketches, "category", "shop", "categories", _SKETCHES_PER_TILE
        )
        .withColumn(
            "union_estimate",
            least(greatest(union_size, *visitor_counts), sum(visitor_counts)),
        )
        .withColumn("shared_estimate", sum(visitor_counts) - col("union_estimate"))
        .select("category_a", "category_b", "shared_estimate", "union_estimate")
    )
