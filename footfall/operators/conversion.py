"""Conversion rates and time to first order. Each metric is derived from a single per-visitor aggregation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    product,
    sqrt,
    struct,
    try_divide,
    when,
)

from footfall.functions.events import is_event
from footfall.functions.numbers import floor_div
from footfall.functions.time import DAY_MS
from footfall.runtime import materialize
from footfall.vocabulary import ORDER


def compute_first_order_curve(events: DataFrame) -> DataFrame:
    """Compute the cumulative share of visitors who have ordered, by country and whole days since first visit.

    Uses the Kaplan-Meier estimator. A visitor with no order is `at_risk` until the end of the observation
    period and is then `censored`, so recent visitors do not bias the curve downwards.
    """
    visitors = events.groupBy("uid").agg(
        F.min(struct("access_time", "en", "country")).alias("first"),
        F.min(when(is_event(ORDER), col("access_time"))).alias("order_ms"),
    )
    wait_ms = coalesce("order_ms", events.agg(F.max("access_time")).scalar()) - col(
        "first.access_time"
    )
    cumulative_window = Window.partitionBy("country").orderBy("wait_days")
    at_risk_window = Window.partitionBy("country").orderBy(desc("wait_days"))
    return (
        visitors.select(
            "first.country", floor_div(wait_ms, DAY_MS).alias("wait_days"), "order_ms"
        )
        .groupBy("country", "wait_days")
        .agg(count("*").alias("at_risk"), count("order_ms").alias("ordered"))
        .withColumns(
            {
                "at_risk": F.sum("at_risk").over(at_risk_window),
                "censored": expr("at_risk - ordered"),
            }
        )
        .withColumn(
            "ordered_share",
            1 - product(1 - col("ordered") / col("at_risk")).over(cumulative_window),
        )
    )


def evaluate_ab_test(events: DataFrame) -> DataFrame:
    """Compute visitors, conversions, conversion rate and the pooled z-score against the control for each `arm`.

    Any event with an `arm` is an exposure. Visitors are assigned to the arm of their first exposure and
    convert if they order at or after it. The arm that sorts first is the control. The z-score is null for
    the control and when the pooled variance is zero.
    """
    exposure = when(col("arm").isNotNull(), struct("access_time", "arm"))
    arm_stats = materialize(
        events.groupBy("uid")
        .agg(
            F.min(exposure).alias("first"),
            F.max(when(is_event(ORDER), col("access_time"))).alias("order_ms"),
        )
        .filter(col("first").isNotNull())
        .groupBy(col("first.arm").alias("arm"))
        .agg(
            count("*").alias("visitors"),
            count_if(expr("order_ms >= first.access_time")).alias("converted"),
        )
        .withColumn("rate", col("converted") / col("visitors")),
        "arms",
    )
    control = col("control")
    pooled_rate = (col("converted") + control["converted"]) / (
        col("visitors") + control["visitors"]
    )
    std_error = sqrt(
        pooled_rate
        * (1 - pooled_rate)
        * (1 / col("visitors") + 1 / control["visitors"])
    )
    z_score = when(
        col("arm") != control["arm"],
        try_divide(col("rate") - control["rate"], std_error),
    )
    with_control = arm_stats.withColumn(
        "control", arm_stats.agg(F.min(struct(*arm_stats.columns))).scalar()
    )
    return with_control.select(*arm_stats.columns, z_score.alias("z_score"))
