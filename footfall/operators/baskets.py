"""Market basket analysis of products that co-occur in sessions."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    greatest,
    lit,
    posexplode,
    size,
    sort_array,
)

from footfall.functions.events import has_session_id, is_cart_addition, is_product_view
from footfall.operators.pairs import find_overlapping_pairs
from footfall.runtime import materialize, materialize_with_metrics


def find_co_carted_pairs(events: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Return product pairs that co-occur in at least `min_baskets` session carts, with their lift."""
    baskets = _get_session_products(events, is_cart_addition())
    total_baskets = baskets.agg(count_distinct("group")).scalar()
    pairs = find_overlapping_pairs(
        baskets, lambda _: lit(min_baskets), lambda overlap, *_: overlap >= min_baskets
    )
    marginal_product = col("groups_a").cast("double") * col("groups_b")
    return pairs.select(
        col("item_a").alias("gid_a"),
        col("item_b").alias("gid_b"),
        col("shared").alias("pair_baskets"),
        col("groups_a").alias("baskets_a"),
        col("groups_b").alias("baskets_b"),
        (col("shared").cast("double") * total_baskets / marginal_product).alias("lift"),
    )


def find_similar_products(
    events: DataFrame, threshold: Fraction = Fraction(3, 10), min_sessions: int = 3
) -> DataFrame:
    """Return all product pairs whose sets of viewing sessions have a Jaccard similarity of at least `threshold`."""
    numerator, denominator = threshold.as_integer_ratio()

    def min_overlap(session_count: Column) -> Column:
        subset_bound = session_count * numerator / denominator
        min_size_bound = (
            (session_count + min_sessions) * numerator / (numerator + denominator)
        )
        return ceil(greatest(subset_bound, min_size_bound))

    def meets_threshold(
        overlap: Column, sessions_a: Column, sessions_b: Column
    ) -> Column:
        return overlap * denominator >= (sessions_a + sessions_b - overlap) * numerator

    pairs = find_overlapping_pairs(
        _get_session_products(events, is_product_view()),
        min_overlap,
        meets_threshold,
        min_sessions,
    )
    return pairs.selectExpr(
        "item_a AS gid_a",
        "item_b AS gid_b",
        "shared / (groups_a + groups_b - shared) AS similarity",
    )


def mine_frequent_itemsets(
    events: DataFrame, min_support: Fraction = Fraction(1, 1000), min_baskets: int = 3
) -> DataFrame:
    """Return itemsets of two or more products that meet both `min_support` (a fraction of baskets) and `min_baskets`.

    Itemsets grow by one product per level (Eclat; Zaki, 2000). For each frequent `prefix` it contains, a basket
    keeps only the items (`options`) known to extend that prefix to a frequent itemset. The number of frequent
    products is at most the mean basket size divided by `min_support`, which bounds those lists even for a crawler.
    MLlib's FP-growth is not used because its recursion overflows the stack on such large baskets.
    """
    basket_items = _get_session_products(events, is_cart_addition())
    min_count = max(
        min_baskets,
        math.ceil(basket_items.select("group").distinct().count() * min_support),
    )
    candidates = basket_items.withColumn("prefix", array().cast("array<string>"))
    levels = []
    while True:
        counts = candidates.groupBy("prefix", "item").agg(
            count("*").alias("basket_count")
        )
        frequent_itemsets, metrics = materialize_with_metrics(
            counts.filter(col("basket_count") >= min_count), "sets", sets=count("*")
        )
        levels.append(frequent_itemsets)
        # Apriori property: a frequent itemset of size k + 1 needs all k + 1 of its size-k subsets to be frequent.
        if metrics["sets"] <= len(levels):
            break
        basket_extensions = (
            candidates.join(frequent_itemsets, ["prefix", "item"], "left_semi")
            .groupBy("group", "prefix")
            .agg(sort_array(collect_list("item")).alias("options"))
            .filter(size("options") > 1)
        )
        candidates = (
            materialize(basket_extensions, "basket-options")
            .select("*", posexplode("options").alias("position", "chosen"))
            .select(
                "group",
                array_append("prefix", col("chosen")).alias("prefix"),
                explode(F.slice("options", col("position") + 2, size("options"))).alias(
                    "item"
                ),
            )
        )
    return (
        reduce(DataFrame.union, levels)
        .filter(size("prefix") > 0)
        .selectExpr(
            "concat_ws(',', prefix, item) AS goods_ids",
            "size(prefix) + 1 AS set_size",
            "basket_count",
        )
    )


def _get_session_products(events: DataFrame, condition: Column) -> DataFrame:
    session_products = events.filter(has_session_id() & condition).select(
        col("gid").alias("item"), col("sid").alias("group")
    )
    return materialize(session_products.distinct(), "session-products")
