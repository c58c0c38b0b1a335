"""Segments of visitors who behave alike, by k-means over the logarithms of their activity counts.

Most visitors share their counts with many others, so the clustering runs on the distinct points, weighted.
MLlib's k-means ignores weights when it seeds, and would spend centres on a handful of crawlers. Here several
weighted k-means++ trials advance together, each step being one aggregation over all points, and only centres are
collected. Random draws are hashes of the points, so reruns give the same groups on any cluster.
"""

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count_distinct,
    explode,
    from_json,
    lit,
    log,
    log1p,
    min_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from footfall.functions.events import count_events
from footfall.runtime import cached, materialize
from footfall.vocabulary import ADD_TO_CART, PAGE_VIEW, PAYMENT, SEARCH

COUNTED_EVENTS = {
    "page_views": PAGE_VIEW,
    "searches": SEARCH,
    "carts": ADD_TO_CART,
    "payments": PAYMENT,
}
COUNTS = ("sessions", *COUNTED_EVENTS)

_NUM_RESTARTS = 8
_MAX_ITERATIONS = 50
_CONVERGENCE_TOLERANCE = 0.01


def segment_visitors(events: DataFrame, segments: int = 5) -> DataFrame:
    """Each visitor's activity counts and `segment`, numbered from 0 in rising order of activity."""
    visitors = materialize(
        events.groupBy("uid").agg(
            count_distinct("sid").alias("sessions"),
            *(
                count_events(name).alias(column)
                for column, name in COUNTED_EVENTS.items()
            ),
        ),
        "visitor-counts",
    )
    point = array(*map(log1p, COUNTS))
    with cached(
        visitors.groupBy(*COUNTS).count().withColumn("point", point).hint("rebalance")
    ) as points:
        if points.isEmpty():
            return visitors.withColumn("segment", lit(0))
        centres = _refine_centroids(points, _init_centroids(points, segments))
    in_order = _array_literal(centres[np.argsort(centres.sum(axis=1), kind="stable")])
    return (
        visitors.withColumn("point", point)
        .withColumn("segment", _nearest_centroid(in_order)["segment"])
        .drop("point")
    )


def _init_centroids(points: DataFrame, segments: int) -> np.ndarray:
    """The first centres of every trial. A point is drawn in proportion to its weight times its squared distance."""
    centres = np.zeros((_NUM_RESTARTS, 0, len(COUNTS)))
    for number in range(segments):
        distance = coalesce(
            _nearest_centroid(_array_literal(centres)[col("trial")])["distance"],
            lit(1.0),
        )
        uniform = (
            pmod(xxhash64(*COUNTS, "trial", lit(number)), lit(2**52)) + 1
        ) / 2**52
        # Of independent exponential waiting times, each is the shortest with a chance in proportion to its rate.
        wait = -log(uniform) / (col("count") * distance)
        drawn = (
            _replicate_per_trial(points)
            .filter(distance > 0)
            .groupBy("trial")
            .agg(min_by("point", wait))
            .collect()
        )
        if not drawn:
            break
        centres = np.concatenate(
            [centres, [[point] for _, point in sorted(drawn)]], axis=1
        )
    return centres


def _refine_centroids(points: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Move centres to the means of their visitors until the best trial has settled, and return its centres."""
    weight = col("count")
    nearest = col("nearest")
    trial = col("trial")
    means = [
        F.sum(col("point")[axis] * weight) / F.sum(weight)
        for axis in range(len(COUNTS))
    ]
    best, before = centres[0], centres
    for step in range(_MAX_ITERATIONS):
        regrouped = when(
            nearest["segment"]
            != _nearest_centroid(_array_literal(before)[trial])["segment"],
            weight,
        ).otherwise(0)
        assigned = _replicate_per_trial(points).withColumn(
            "nearest", _nearest_centroid(_array_literal(centres)[trial])
        )
        sums = [F.sum(weight), F.sum(regrouped), F.sum(weight * nearest["distance"])]
        found = np.zeros((*centres.shape[:2], len(sums) + len(means)))
        for number, segment, *figures in (
            assigned.groupBy(trial, nearest["segment"]).agg(*sums, *means).collect()
        ):
            found[number, segment] = figures
        (visitors, moved, spread), complete = found[..., :3].sum(axis=1).T, found[
            ..., 0
        ].all(axis=1)
        if not complete.any():
            break
        leader = np.where(complete, np.round(spread / visitors, 9), np.inf).argmin()
        best = centres[leader]
        if step and moved[leader] <= _CONVERGENCE_TOLERANCE * visitors[leader]:
            break
        before = centres
        centres = np.round(found[..., 3:], 9)
    return best


def _replicate_per_trial(points: DataFrame) -> DataFrame:
    return points.withColumn("trial", explode(sequence(lit(0), lit(_NUM_RESTARTS - 1))))


def _nearest_centroid(centres: Column) -> Column:
    """The squared `distance` from `point` to the nearest of `centres`, and that centre's number as `segment`."""

    def option(centre: Column, number: Column) -> Column:
        distance = sum(
            (col("point")[axis] - centre[axis]) ** 2 for axis in range(len(COUNTS))
        )
        return struct(distance.alias("distance"), number.alias("segment"))

    return array_min(transform(centres, option))


def _array_literal(numbers: np.ndarray) -> Column:
    return from_json(
        lit(json.dumps(numbers.tolist())),
        "array<" * numbers.ndim + "double" + ">" * numbers.ndim,
    )
