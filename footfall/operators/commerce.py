"""Product and category analytics: funnels, top products by region, search keywords and abandoned carts.

Where possible, events are pre-aggregated by product before joining the catalogue. Each hot product then
contributes a single row to the join, which avoids skew even if the catalogue is too large to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    nullif,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from footfall.functions.events import (
    count_events,
    has_session_id,
    is_cart_addition,
    is_event,
    is_search,
)
from footfall.functions.numbers import floor_div
from footfall.functions.text import not_blank, normalize_keyword
from footfall.functions.time import DAY_MS, MINUTE_MS
from footfall.operators.skew import skew_join, top_n_per_group
from footfall.vocabulary import ADD_TO_CART, ORDER, PAGE_VIEW, PAYMENT

# Maps each funnel count column to its event name. Key order sets the sort priority when ranking categories.
FUNNEL_COUNT_EVENTS = {
    "click_count": PAGE_VIEW,
    "cart_count": ADD_TO_CART,
    "order_count": ORDER,
    "pay_count": PAYMENT,
}
FUNNEL_STAGES = {
    "viewed": PAGE_VIEW,
    "carted": ADD_TO_CART,
    "ordered": ORDER,
    "paid": PAYMENT,
}


def join_category(
    df: DataFrame, products: DataFrame, spread_by: str | None = None
) -> DataFrame:
    """Add `category_id` by joining on `gid`, dropping rows whose product is unknown or has no category.

    The catalogue size is unbounded, so no broadcast hint is used. Unless `df` is already aggregated by
    product, pass a `spread_by` column to salt the join and distribute hot products across tasks.
    """
    categories = products.filter(col("category_id").isNotNull()).select(
        "gid", "category_id"
    )
    return (
        skew_join(df, categories, "gid", spread_by)
        if spread_by
        else df.join(categories, "gid")
    )


def get_active_categories(events: DataFrame, products: DataFrame) -> DataFrame:
    """Return the distinct categories that have at least one event of any type."""
    return (
        join_category(events.select("gid").distinct(), products)
        .select("category_id")
        .distinct()
    )


def compute_category_funnel(
    events: DataFrame, products: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count click, cart, order and payment events per active category, regardless of event order."""
    product_counts = events.groupBy(*group_cols, "gid").agg(
        *(
            count_events(event_name).alias(name)
            for name, event_name in FUNNEL_COUNT_EVENTS.items()
        )
    )
    return (
        join_category(product_counts, products)
        .groupBy(*group_cols, "category_id")
        .agg(*(F.sum(name).alias(name) for name in FUNNEL_COUNT_EVENTS))
    )


def get_top_categories(
    funnel: DataFrame, group_cols: Sequence[str] = (), n: int = 5
) -> DataFrame:
    """Return the top `n` rows of a category funnel, breaking ties by lowest category id."""
    sort_cols = [*map(desc, FUNNEL_COUNT_EVENTS), "category_id"]
    return (
        top_n_per_group(funnel, group_cols, sort_cols, n).drop("rank_no")
        if group_cols
        else funnel.orderBy(*sort_cols).limit(n)
    )


def get_top_sessions(
    events: DataFrame, products: DataFrame, categories: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top `n` sessions by product clicks for each category in `categories`."""
    clicks = events.filter(is_event(PAGE_VIEW) & has_session_id())
    counts = (
        join_category(
            clicks,
            products.join(categories, "category_id", "left_semi"),
            spread_by="access_time",
        )
        .groupBy("category_id", "sid")
        .agg(count("*").alias("click_count"))
    )
    ranked = top_n_per_group(counts, ["category_id"], [desc("click_count"), "sid"], n)
    return ranked.select("category_id", "rank_no", "sid", "click_count")


def count_carts_by_city(events: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count cart additions per province, city and product."""
    return (
        events.filter(is_cart_addition())
        .groupBy(*group_cols, "province", "city", "gid")
        .agg(_cart_count_agg())
    )


def count_carts_by_province(
    events: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count cart additions per province and product, and list their cities. Supports streaming input.

    The collected set is bounded by the number of cities in a province, regardless of event volume.
    """
    return (
        events.filter(is_cart_addition())
        .groupBy(*group_cols, "province", "gid")
        .agg(_cart_count_agg(), _city_infos_agg())
    )


def roll_up_city_carts(
    cart_counts: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Roll up the output of `count_carts_by_city` to match that of `count_carts_by_province`."""
    return cart_counts.groupBy(*group_cols, "province", "gid").agg(
        F.sum("cart_count").alias("cart_count"), _city_infos_agg()
    )


def get_top_products(
    cart_counts: DataFrame, group_cols: Sequence[str] = (), n: int = 3
) -> DataFrame:
    """Return the top `n` products per province from `count_carts_by_province`, breaking ties by id in string order."""
    product_counts = cart_counts.withColumnRenamed("gid", "product_id")
    return top_n_per_group(
        product_counts, [*group_cols, "province"], [desc("cart_count"), "product_id"], n
    ).drop("rank_no")


def get_top_keywords(events: DataFrame, n: int = 10) -> DataFrame:
    """Return the `n` most searched keywords per province, with their distinct visitor counts."""
    counts = (
        events.filter(is_search())
        .groupBy("province", normalize_keyword("kw").alias("keyword"))
        .agg(count("*").alias("searches"), count_distinct("uid").alias("visitors"))
    )
    ranked = top_n_per_group(counts, ["province"], [desc("searches"), "keyword"], n)
    return ranked.select("province", "rank_no", "keyword", "searches", "visitors")


def compute_ordered_funnel(events: DataFrame, products: DataFrame) -> DataFrame:
    """Count the (session, product) pairs that reach each funnel stage in order, per category.

    A stage is reached by its earliest event at or after the previous stage. Each pair's events are bucketed
    by minute, and each bucket is reduced to a transition table from stages completed before it to stages
    completed after it. The tables are applied in time order, so no task has to collect all events of a long session.
    """
    num_stages = len(FUNNEL_STAGES)
    stage = (
        array_position(array(*map(lit, FUNNEL_STAGES.values())), col("en"))
        .cast("int")
        .alias("stage")
    )

    def advance_stage(initial_stage: Column) -> Column:
        return aggregate(
            "steps",
            initial_stage,
            lambda acc, step: acc + (step == acc + 1).cast("int"),
        )

    minute_buckets = (
        events.filter(
            has_session_id()
            & col("gid").isNotNull()
            & is_event(*FUNNEL_STAGES.values())
        )
        .groupBy("sid", "gid", floor_div("access_time", MINUTE_MS).alias("minute"))
        .agg(
            sort_array(collect_set(struct("access_time", stage)))["stage"].alias(
                "steps"
            )
        )
        .withColumn(
            "outcomes", transform(sequence(lit(0), lit(num_stages)), advance_stage)
        )
    )
    sorted_transitions = sort_array(collect_list(struct("minute", "outcomes")))[
        "outcomes"
    ]
    product_counts = (
        minute_buckets.groupBy("sid", "gid")
        .agg(
            aggregate(
                sorted_transitions, lit(0), lambda acc, transitions: transitions[acc]
            ).alias("passed")
        )
        .groupBy("gid")
        .agg(
            *(
                count_if(col("passed") > index).alias(name)
                for index, name in enumerate(FUNNEL_STAGES)
            )
        )
    )
    return (
        join_category(product_counts.filter(col("viewed") > 0), products)
        .groupBy("category_id")
        .agg(*(F.sum(name).alias(name) for name in FUNNEL_STAGES))
    )


def abandoned_carts(events: DataFrame, idle_ms: int = DAY_MS) -> DataFrame:
    """Return (visitor, product) pairs last carted at least `idle_ms` before the latest event and not purchased since."""
    latest_event_ms = events.agg(F.max("access_time")).scalar()
    last_cart_ms = col("last_cart_ms")
    last_purchase_ms = col("last_purchase_ms")
    return (
        events.filter(is_event(ADD_TO_CART, ORDER, PAYMENT) & not_blank("gid"))
        .groupBy("uid", "gid")
        .agg(
            F.max(when(is_event(ADD_TO_CART), col("access_time"))).alias(
                "last_cart_ms"
            ),
            count_events(ADD_TO_CART).alias("cart_count"),
            F.max(when(is_event(ORDER, PAYMENT), col("access_time"))).alias(
                "last_purchase_ms"
            ),
        )
        .filter(
            (last_cart_ms <= latest_event_ms - idle_ms)
            & (last_purchase_ms.isNull() | (last_purchase_ms < last_cart_ms))
        )
        .drop("last_purchase_ms")
    )


def _city_infos_agg() -> Column:
    return array_join(sort_array(collect_set(nullif("city", lit("")))), ",").alias(
        "city_infos"
    )


def _cart_count_agg() -> Column:
    return count("*").alias("cart_count")
