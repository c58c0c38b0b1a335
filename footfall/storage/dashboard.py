"""JSON export for the dashboard's daily visitors chart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, sort_array, struct, to_json

from footfall.files import Files


def export_daily_visitors(daily_uv_df: DataFrame, path: str) -> None:
    """Overwrite the file at `path` with JSON of the form `[{"day": "2024-11-03", "uvCount": "17"}, ...]`.

    `daily_uv_df` has one (event_date, uv_count) row per day, so the output stays small regardless of traffic volume.
    """
    point = struct(
        col("event_date").cast("string").alias("day"),
        col("uv_count").cast("string").alias("uvCount"),
    )
    (json_text,) = daily_uv_df.agg(to_json(sort_array(collect_list(point)))).first()
    Files(daily_uv_df.sparkSession, path).replace_text(path, json_text)


def read_daily_visitors(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported JSON file as (event_date, uv_count) rows."""
    points = spark.read.schema("day string, uvCount string").json(path, mode="FAILFAST")
    return points.select(
        col("day").cast("date").alias("event_date"),
        col("uvCount").cast("long").alias("uv_count"),
    )
