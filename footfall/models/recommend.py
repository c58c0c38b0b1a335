"""Product recommendations from implicit feedback: views, cart additions and orders."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    length,
    lit,
    sequence,
    size,
    when,
)

from footfall.functions.events import is_event
from footfall.operators.commerce import join_category
from footfall.operators.skew import (
    join_group_stats,
    skew_join,
    with_row_number,
    top_n_per_group,
)
from footfall.runtime import materialize, materialize_with_metrics
from footfall.vocabulary import ADD_TO_CART, ORDER, PAYMENT

# At this total interest, a visitor's history has half the weight of global popularity; longer ones approach equal weight.
_INTEREST_SHRINKAGE = 3


def recommend(events: DataFrame, goods: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` unseen products for each visitor with a history in `events`, ranked from 1.

    Scores are a mixture of global popularity and within-category popularity, weighted by the visitor's category
    affinity. Each candidate pool (`shelf`), either a category or the whole catalogue, has the same order for all
    visitors, so its best unseen products are among the first `n` plus the number the visitor has seen in it.
    Scoring only those gives the exact ranking at a cost that scales with history size, not visitors times products.
    """
    event_weight = (
        when(is_event(ORDER, PAYMENT), 3).when(is_event(ADD_TO_CART), 2).otherwise(1)
    )
    interactions = (
        events.filter(col("gid").isNotNull())
        .groupBy("uid", "gid")
        .agg(F.max(event_weight).alias("interest"))
    )
    history, metrics = materialize_with_metrics(
        join_category(materialize(interactions, "interests"), goods, spread_by="uid"),
        "histories",
        interest=F.sum("interest"),
    )
    # Every row belongs to its category's pool and to the global pool, whose key is an empty array.
    pool_keys = array(array("category_id"), array())

    products = history.groupBy("gid", "category_id").agg(
        F.sum("interest").alias("popularity")
    )
    ranked_products = with_row_number(
        products.select("gid", "popularity", explode(pool_keys).alias("shelf")),
        ["shelf", desc("popularity"), length("gid"), "gid"],
        "slot",
    )
    pool_stats = materialize(
        ranked_products.groupBy("shelf").agg(
            F.min("slot").alias("first"),
            F.max("slot").alias("last"),
            F.sum("popularity").alias("shelf_popularity"),
        ),
        "shelves",
    )

    total_interest = F.max("interest").over(Window.partitionBy("uid"))
    affinity = when(
        size("shelf") > 0, col("interest") / (total_interest + _INTEREST_SHRINKAGE)
    ).otherwise(0)
    visitor_affinities = (
        history.withColumn("shelf", explode(pool_keys))
        .groupBy("uid", "shelf")
        .agg(count("*").alias("seen"), F.sum("interest").alias("interest"))
        .withColumn("leaning", affinity)
    )
    candidate_ranges = join_group_stats(
        visitor_affinities, pool_stats, ["shelf"], size="shelf_popularity"
    ).select(
        "uid",
        (
            1 / (metrics["interest"] or 1) + col("leaning") / col("shelf_popularity")
        ).alias("rate"),
        "first",
        least("last", col("first") + col("seen") + (n - 1)).alias("last"),
    )
    candidates = skew_join(
        _explode_slots(materialize(candidate_ranges, "candidates")),
        ranked_products,
        "slot",
        spread_by="uid",
    )
    scored = candidates.select("uid", "gid", expr("rate * popularity AS score"))
    unseen = (
        scored.unionByName(
            history.select("uid", "gid", "interest"), allowMissingColumns=True
        )
        .groupBy("uid", "gid")
        .agg(F.max("score").alias("score"), count("interest").alias("seen"))
        .filter("seen = 0")
    )
    ranked = top_n_per_group(unseen, ["uid"], [desc("score"), length("gid"), "gid"], n)
    return ranked.select("uid", "rank_no", "gid")


def _explode_slots(ranges: DataFrame, chunk_size: int = 1000) -> DataFrame:
    """Return one row per `slot` from `first` to `last`, repartitioning in chunks first to avoid skew from crawlers."""
    chunks = ranges.withColumn(
        "start", explode(sequence("first", "last", lit(chunk_size)))
    ).repartition("uid", "start")
    return chunks.withColumn(
        "slot",
        explode(sequence("start", least("last", col("start") + (chunk_size - 1)))),
    )
