"""Reader for the goods catalog, which maps products to categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from footfall.storage.database import Database

# Exclusive bounds for valid product IDs; rows outside this range are placeholders.
GOODS_ID_BOUNDS = (0, 2147483647)


def read_goods(
    spark: SparkSession, source: str | Database, table: str = "goods_catalog"
) -> DataFrame:
    """Read the catalog as (goods_id, gid, category_id) from a Parquet path or a database table.

    `gid` is the ID in the string form used by events. It is the join key, so `007` does not match product 7.
    Database reads are partitioned by ID range, and the ID bounds filter is pushed down.
    """
    lower_bound, upper_bound = GOODS_ID_BOUNDS
    bounds_filter = f"goods_id > {lower_bound} AND goods_id < {upper_bound}"
    if isinstance(source, Database):
        catalog_df = source.read_in_ranges(table, "goods_id", where=bounds_filter)
    else:
        catalog_df = spark.read.parquet(source).filter(bounds_filter)
    goods_id = col("goods_id").cast("long")
    return catalog_df.select(
        goods_id.alias("goods_id"),
        goods_id.cast("string").alias("gid"),
        col("cat_id").cast("long").alias("category_id"),
    )
