"""Page graph algorithms: PageRank, click distance from the home page and order probability."""

import math
from itertools import count, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
)

from footfall.functions.events import has_session_id, is_event, is_page_view_with_url
from footfall.functions.web import extract_page_url
from footfall.operators.graph import (
    Graph,
    encode_edges,
    assign_node_ids,
    previous_node_value,
)
from footfall.operators.navigation import (
    VIEW_SORT_COLUMNS,
    page_views,
    with_previous_view,
)
from footfall.operators.skew import join_group_stats
from footfall.runtime import materialize
from footfall.vocabulary import ORDER

STEPS_PER_PASS = 12

# Plain power iteration always converges, so extrapolation is limited to the first few passes.
_EXTRAPOLATED_PASSES = 8

# A page converges slowly if a superstep leaves more than this fraction of the gap between its bounds.
_SLOW_CONVERGENCE_RATE = 0.95

# A page's current score, followed by its scores from previous supersteps, most recent first.
_SCORE_HISTORY_COLUMNS = ("score", *(f"score_{lag}" for lag in range(1, 8)))

# The two absorbing states of a session. They cannot collide with page names, which never contain `?`.
_ORDERED, _LEFT = "?ordered", "?left"


def build_link_graph(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the viewed pages as (page, node) and the referrer links between them as (node, source, views)."""
    referrals = materialize(
        page_views(events)
        .groupBy("page", extract_page_url("referrer").alias("source"))
        .agg(F.count("*").alias("views")),
        "referrals",
    )
    pages = assign_node_ids(referrals.select("page").distinct())
    return pages, encode_edges(
        referrals.withColumnRenamed("page", "node").filter("node != source"),
        pages,
        "page",
    )


def compute_page_rank(
    events: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the weighted PageRank of every page to within a relative error of `tolerance`. Scores sum to 1.

    The teleport term only scales the solution, so it is fixed at 1 per page. Instead of summing the mass of
    dangling nodes after every superstep, scores are rescaled to match that term between multi-step passes.
    """
    pages, links = build_link_graph(events)
    edges = materialize(_normalize_edge_weights(links, "source", "views"), "links")
    has_outlinks = col("node").isin(edges.select("source").distinct())
    scores = pages.select("node").withColumns(
        {
            "score": lit(1 / (1 - damping)),
            "jumps": when(has_outlinks, 1 - damping).otherwise(1.0),
        }
    )
    carry_forward_aggs = [
        previous_node_value("jumps").alias("jumps"),
        *(
            previous_node_value(new).alias(old)
            for new, old in pairwise(_SCORE_HISTORY_COLUMNS)
        ),
    ]
    delta_exprs = [
        f"(({new} - {old}) / score)" for new, old in pairwise(_SCORE_HISTORY_COLUMNS)
    ]
    with Graph(pages, edges) as graph:
        for pass_index in count():
            scores, metrics = graph.propagate(
                scores.withColumns(
                    dict.fromkeys(_SCORE_HISTORY_COLUMNS[1:], col("score"))
                ),
                STEPS_PER_PASS,
                update=[
                    (1 + damping * _weighted_sum("score")).alias("score"),
                    *carry_forward_aggs,
                ],
                total=F.sum("score"),
                jumping=F.sum(col("score") * col("jumps")),
                change=expr("max(abs(score - score_1))"),
                relative_change=expr("max(abs(score / score_1 - 1))"),
                products=expr(
                    f"array({', '.join(f'sum({a} * {b})' for a in delta_exprs for b in delta_exprs)})"
                ),
            )
            if (
                not metrics["nodes"]
                or _compute_error_bound(metrics, damping) <= tolerance
            ):
                return pages.join(scores, "node").select(
                    "page", (col("score") / metrics["total"]).alias("score")
                )
            if pass_index < _EXTRAPOLATED_PASSES:
                rescaled = _extrapolate_scores(metrics["products"]) * (
                    metrics["nodes"] / metrics["jumping"]
                )
                scores = scores.withColumn("score", greatest(rescaled, lit(1.0)))


def compute_click_distance(events: DataFrame, home_page: str) -> DataFrame:
    """Compute each page's shortest-path distance from `home_page` and its predecessor, breaking ties by page name."""
    pages, links = build_link_graph(events)
    distances = pages.select("node", when(col("page") == home_page, 0).alias("clicks"))
    with Graph(pages, links.withColumn("weight", lit(1))) as graph:
        while True:
            distances, metrics = graph.propagate(
                distances,
                STEPS_PER_PASS,
                update=[
                    F.min(col("clicks") + col("weight")).alias("clicks"),
                    previous_node_value("clicks").alias("before"),
                ],
                changed=count_if(~col("clicks").eqNullSafe(col("before"))),
            )
            if not metrics["changed"]:
                break
            graph.bypass(
                distances.filter("clicks IS NULL"),
                col("weight") + col("onward_weight"),
                F.min("weight"),
            )

    pages = pages.join(distances, "node").select("node", "page", "clicks")
    predecessors = (
        links.join(pages.withColumnRenamed("node", "source").dropna(), "source")
        .groupBy("node")
        .agg(F.min(struct("clicks", "page"))["page"].alias("via_page"))
    )
    return pages.join(predecessors, "node", "left").selectExpr(
        "page", "clicks AS click_count", "IF(clicks > 0, via_page, NULL) AS via_page"
    )


def order_chance(events: DataFrame, tolerance: float = 1e-3) -> DataFrame:
    """Compute the probability that a random walk from each page ends in an order (absorbing Markov chain).

    Transition probabilities come from page views before each session's first order, if any. Lower and upper
    bounds are iterated together until they agree within the relative `tolerance`. Reloads (self-transitions)
    do not affect the probabilities, so they are excluded from the walk.
    """
    transitions = materialize(_count_transitions_until_order(events), "moves")
    ordered_self_loop = transitions.sparkSession.range(1).select(
        lit(_ORDERED), lit(_ORDERED), lit(1)
    )
    pages = assign_node_ids(
        transitions.union(ordered_self_loop)
        .groupBy(col("node").alias("page"))
        .agg(F.sum("moves").alias("page_views"))
    )
    edges = _normalize_edge_weights(
        transitions.filter("node != source"), "node", "moves"
    ).union(ordered_self_loop)

    low, high = col("low"), col("high")
    bounds = pages.select(
        "node",
        (col("page") == _ORDERED).cast("double").alias("low"),
        lit(1.0).alias("high"),
    )
    update = [_weighted_sum(name).alias(name) for name in ("low", "high")]
    update += [
        previous_node_value(name).alias(f"{name}_before") for name in ("low", "high")
    ]
    # A probability of 0 is final once a superstep finds no new page with a path to an order.
    is_unconverged = (low > 0) & (
        (col("low_before") == 0) | (high - low > tolerance * low)
    )
    is_slow = (
        high - low > _SLOW_CONVERGENCE_RATE * (col("high_before") - col("low_before"))
    ) & (high - low > tolerance)
    convergence_aggs = {
        "unsettled": count_if(is_unconverged),
        "widest_slow_gap": F.max(when(is_slow, high - low)),
    }
    with Graph(pages, encode_edges(edges, pages, "page")) as graph:
        while True:
            bounds, metrics = graph.propagate(
                bounds, STEPS_PER_PASS, update, **convergence_aggs
            )
            if not metrics["unsettled"]:
                break
            if metrics["widest_slow_gap"]:
                # Every page upstream of a nearly closed cycle converges slowly, but gaps are widest in the cycle itself.
                slowest_nodes = bounds.filter(
                    is_slow & (high - low >= metrics["widest_slow_gap"] / 2)
                )
                graph.bypass(
                    slowest_nodes, col("weight") * col("onward_weight"), F.sum("weight")
                )

    probability = (
        when(low > 0, least((low + high) / 2, lit(1.0)))
        .otherwise(0.0)
        .alias("order_chance")
    )
    return (
        pages.filter(col("page") != _ORDERED)
        .join(bounds, "node")
        .select("page", "page_views", probability)
    )


def _count_transitions_until_order(events: DataFrame) -> DataFrame:
    """Count transitions (`moves`) from the page `node` to `source`, which is the next page or an absorbing state."""
    session_events = events.filter(
        has_session_id() & (is_page_view_with_url() | is_event(ORDER))
    )
    order_ms = col("order_ms")
    session_ends = materialize(
        session_events.groupBy("sid").agg(
            F.min(when(is_event(ORDER), col("access_time"))).alias("order_ms"),
            F.max("access_time").alias("last_ms"),
            F.count("*").alias("size"),
        ),
        "session-endings",
    ).withColumn("end_ms", coalesce(order_ms, col("last_ms") + 1))

    views = join_group_stats(
        page_views(session_events).select("sid", *VIEW_SORT_COLUMNS, "page"),
        session_ends,
        ["sid"],
        size="size",
    )
    absorbing_states = session_ends.select(
        "sid", "end_ms", lit(""), when(order_ms.isNull(), _LEFT).otherwise(_ORDERED)
    )
    states = (
        views.filter("access_time < end_ms")
        .select("sid", *VIEW_SORT_COLUMNS, "page")
        .union(absorbing_states)
    )
    return (
        with_previous_view(materialize(states, "steps"))
        .filter(col("previous").isNotNull())
        .groupBy(col("previous.page").alias("node"), col("page").alias("source"))
        .agg(F.count("*").alias("moves"))
    )


def _normalize_edge_weights(
    edges: DataFrame, endpoint_col: str, count_col: str
) -> DataFrame:
    """Normalize `count_col` into a `weight` that sums to 1 over the edges with the same `endpoint_col`."""
    totals = edges.groupBy(endpoint_col).agg(
        F.sum(count_col).alias("total"), F.count("*").alias("degree")
    )
    with_totals = join_group_stats(edges, totals, [endpoint_col], size="degree")
    return with_totals.select(
        "node", "source", (col(count_col) / col("total")).alias("weight")
    )


def _weighted_sum(column: str) -> Column:
    return F.sum(col("weight") * col(column))


def _extrapolate_scores(inner_products: list[float]) -> Column:
    """Return the linear combination of recent scores that minimizes the residual (reduced rank extrapolation).

    This speeds up convergence for pages that link only to each other, which converge slowest.
    `inner_products` is the flattened Gram matrix of the recent score deltas.
    """
    gram = np.reshape(inner_products, (len(_SCORE_HISTORY_COLUMNS) - 1, -1))
    weights = np.linalg.solve(
        gram + 1e-13 * gram.trace() * np.eye(len(gram)), np.ones(len(gram))
    )
    return sum(
        float(weight) * col(name)
        for weight, name in zip(weights / weights.sum(), _SCORE_HISTORY_COLUMNS)
    )


def _compute_error_bound(metrics: dict, damping: float) -> float:
    """Return an upper bound on the relative error of any score, based on the last superstep's deltas.

    Uses the tighter of two bounds. The first holds because deltas are amplified in the same way as the
    teleport term. The second scales with the mean number of links a random walk has followed since its last
    teleport, which is bounded because every page holds at least (1 - damping) / nodes of the probability
    mass. The factor of 2 accounts for the final normalization.
    """
    walk_length_bound = math.log((1 - damping) / metrics["nodes"], damping) + 1 / (
        1 - damping
    )
    return 2 * min(metrics["change"], metrics["relative_change"] * walk_length_bound)
