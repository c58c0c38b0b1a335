"""Frequent sequential pattern mining over session events."""

import math
from fractions import Fraction
from itertools import accumulate

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    ceil,
    col,
    collect_list,
    concat,
    count,
    flatten,
    least,
    lit,
    log2,
    map_from_arrays,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from footfall.functions.events import has_session_id, is_event
from footfall.functions.numbers import floor_div
from footfall.functions.time import DAY_MS, MINUTE_MS
from footfall.runtime import materialize, materialize_with_metrics, get_parallelism

_STEPS_MINED_PER_TASK = 1_000_000
_PRUNING_LENGTH_THRESHOLD = 200

# Sequences are encoded as strings with one character per step. Frequent event names map to code points from this one up.
FIRST_SYMBOL = ord("a")


def mine_frequent_sequences(
    events: DataFrame, min_support: Fraction = Fraction(1, 20), min_sessions: int = 3
) -> DataFrame:
    """Find event name subsequences, not necessarily contiguous, that occur in at least `min_support` of sessions."""
    session_events = events.filter(has_session_id())
    name_counts, length_counts = _compute_sequence_stats(session_events)
    min_count = max(min_sessions, math.ceil(sum(length_counts.values()) * min_support))
    # The number of frequent names is at most the mean session length divided by `min_support`.
    frequent_names = sorted(
        row.en for row in name_counts.filter(col("count") >= min_count).collect()
    )
    if not frequent_names:
        return session_events.limit(0).selectExpr(
            "en AS event_names", "0 AS step_count", "0L AS session_count"
        )
    cumulative_counts = zip(length_counts, accumulate(length_counts.values()))
    max_pattern_length = next(
        length
        for length, session_count in cumulative_counts
        if session_count >= min_count
    )

    sequences, metrics = materialize_with_metrics(
        _build_sequences(session_events, frequent_names, max_pattern_length),
        "sequences",
        count=count("*"),
    )
    itemsets = sequences.repartition(get_parallelism(events.sparkSession)).select(
        transform(
            split("steps", ""), lambda step: array(F.ascii(step) - FIRST_SYMBOL)
        ).alias("sequence")
    )
    patterns = PrefixSpan(
        minSupport=(min_count - 0.5) / metrics["count"],
        maxPatternLength=max_pattern_length,
        maxLocalProjDBSize=_STEPS_MINED_PER_TASK,
    ).findFrequentSequentialPatterns(itemsets)
    return patterns.select(
        array_join(
            transform(flatten("sequence"), lambda step: lit(frequent_names)[step]), ">"
        ).alias("event_names"),
        size("sequence").alias("step_count"),
        col("freq").alias("session_count"),
    )


def prune_sequence(
    steps: Column, alphabet_size: int, max_pattern_length: int
) -> Column:
    """Drop redundant steps while preserving all subsequences of up to `max_pattern_length` steps.

    Greedy leftmost matching reaches a step only after a minimum number of pattern steps. This cost is tracked
    for each of the `alphabet_size` symbols, and steps whose cost exceeds the limit are dropped (Simon's
    congruence; Fleischer and Kufleitner, 2018). Segments can be pruned separately and then concatenated.
    """

    def update_state(state: Column, step: Column) -> Column:
        symbol = F.ascii(step) - FIRST_SYMBOL
        cost = state["costs"][symbol]
        costs = transform(
            state["costs"],
            lambda old_cost, index: when(index == symbol, cost + 1).otherwise(
                least(old_cost, cost + 1)
            ),
        )
        next_state = struct(
            costs.alias("costs"), concat(state["kept"], step).alias("kept")
        )
        return when(cost <= max_pattern_length, next_state).otherwise(state)

    initial_state = struct(
        array_repeat(lit(1), alphabet_size).alias("costs"), lit("").alias("kept")
    )
    return aggregate(split(steps, ""), initial_state, update_state)["kept"]


def _compute_sequence_stats(events: DataFrame) -> tuple[DataFrame, dict[int, int]]:
    """Count sessions per event name, and per session length rounded up to a power of two (longest first)."""
    length = when(col("en").isNull(), F.pow(2, ceil(log2("steps"))).cast("long")).alias(
        "length"
    )
    per_session = events.groupingSets([["sid", "en"], ["sid"]], "sid", "en").agg(
        count("*").alias("steps")
    )
    counts = materialize(per_session.groupBy("en", length).count(), "session-census")
    return counts.filter("en IS NOT NULL"), dict(
        sorted(counts.filter("en IS NULL").drop("en").collect(), reverse=True)
    )


def _build_sequences(
    events: DataFrame, frequent_names: list[str], max_pattern_length: int
) -> DataFrame:
    """Encode each session's frequent events as a time-ordered string.

    Steps are aggregated per minute, then per day, then per session, and pruned at every stage, so a long
    session is never held in memory in full.
    """
    steps = col("steps")
    pruned = when(
        F.length(steps) > _PRUNING_LENGTH_THRESHOLD,
        prune_sequence(steps, len(frequent_names), max_pattern_length),
    ).otherwise(steps)
    ordered_steps = array_join(
        sort_array(collect_list(struct("time", "steps")))["steps"], ""
    )

    symbols = lit([chr(FIRST_SYMBOL + index) for index in range(len(frequent_names))])
    symbol = map_from_arrays(lit(frequent_names), symbols)[col("en")]
    segments = events.filter(is_event(*frequent_names)).select(
        "sid", col("access_time").alias("time"), symbol.alias("steps")
    )
    for bucket_cols in (
        [floor_div("time", MINUTE_MS)],
        [floor_div("time", DAY_MS)],
        [],
    ):
        merged = segments.groupBy("sid", *bucket_cols).agg(
            F.min("time").alias("time"), ordered_steps.alias("steps")
        )
        segments = merged.select("sid", "time", pruned.alias("steps"))
    return segments.select("steps")
