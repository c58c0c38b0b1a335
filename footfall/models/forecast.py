"""Seasonal forecasting of hourly visitors per country."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    explode,
    lit,
    median,
    pmod,
    sequence,
    when,
)

from footfall.functions.numbers import floor_div
from footfall.functions.time import HOUR_MS
from footfall.runtime import materialize_with_metrics

_HOURS_PER_WEEK = 7 * 24

# Each country's seasonality is shrunk towards the site-wide profile, using this prior weight in visitors.
_SITE_SEASONALITY_WEIGHT = 500


def forecast_hourly_visitors(
    events: DataFrame, cutoff_ms: int, history_weeks: int = 7
) -> DataFrame:
    """Return actual and forecast hourly visitors for the week after the cutoff, per country seen before it.

    The forecast is a daily level multiplied by the country's hour-of-day seasonality. The level is the median
    for that weekday over the past weeks, which makes it robust to outliers such as sale days.
    """
    hour = col("hour")
    hourly_visitors, metrics = materialize_with_metrics(
        events.filter(col("access_time") < cutoff_ms + _HOURS_PER_WEEK * HOUR_MS)
        .groupBy(
            "country", floor_div(col("access_time") - cutoff_ms, HOUR_MS).alias("hour")
        )
        .agg(count_distinct("uid").alias("uv")),
        "hourly-visitors",
        first_hour=F.min(hour),
    )
    first_day = min(max((metrics["first_hour"] or 0) // 24, -7 * history_weeks), -1)
    grid = (
        hourly_visitors.filter(hour < 0)
        .select("country")
        .distinct()
        .withColumn(
            "hour",
            explode(
                sequence(lit(24 * first_day).cast("long"), lit(_HOURS_PER_WEEK - 1))
            ),
        )
        .join(hourly_visitors, ["country", "hour"], "left")
        .fillna(0, ["uv"])
        .withColumns(
            {
                "hour_of_day": pmod(hour, lit(24)),
                "weekday": pmod(floor_div(hour, 24), lit(7)),
            }
        )
    )

    history = hourly_visitors.filter(hour.between(24 * first_day, -1))
    site_seasonality = history.groupBy(pmod(hour, lit(24)).alias("hour_of_day")).agg(
        F.sum("uv").alias("site_uv")
    )
    site_share = coalesce(col("site_uv") / history.agg(F.sum("uv")).scalar(), lit(0.0))

    def country_window(*keys):
        return Window.partitionBy("country", *keys)

    historical_uv = F.sum(when(hour < 0, col("uv")))
    seasonality = (
        historical_uv.over(country_window("hour_of_day"))
        + _SITE_SEASONALITY_WEIGHT * col("site_share")
    ) / (historical_uv.over(country_window()) + _SITE_SEASONALITY_WEIGHT)
    level = coalesce(
        *(
            median("day_total").over(window)
            for window in (country_window("weekday"), country_window())
        )
    )
    return (
        grid.join(site_seasonality, "hour_of_day", "left")
        .withColumn("site_share", site_share)
        .repartition("country")
        .withColumn(
            "day_total", historical_uv.over(country_window(floor_div(hour, 24)))
        )
        .withColumn("forecast_uv", level * seasonality)
        .filter(hour >= 0)
        .select(
            "country",
            (cutoff_ms + hour * HOUR_MS).alias("hour_ms"),
            col("uv").alias("actual_uv"),
            "forecast_uv",
        )
    )
