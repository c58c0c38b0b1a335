"""Exact streaming distinct counts, with a per-batch cost proportional to batch size rather than daily volume.

Keeping a set of visitors per location would put an entire country in one state row. Instead, each visitor and
session in a group has its own small state row, which distributes state evenly across the cluster. Each
micro-batch converts the rows it updated into deltas, which are added to a table with one row per group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    posexplode,
    unix_millis,
    when,
)

from footfall.functions.events import count_events
from footfall.vocabulary import FIRST_VISIT, PAGE_VIEW

_GROUP, _VISITOR, _SESSION = 0, 1, 2
_RUNNING_TOTAL_COLUMNS = ("nu", "pv")


def track_key_counts(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Maintain a running count per key and flag keys whose count before the current batch was zero or one.

    Adds `events`, `was_unseen` and `was_single`. A streaming aggregation emits only updated totals, so each row
    is tagged with the batch timestamp, which Spark keeps constant within a batch and restores on replay. A key
    is new if all its timestamps are equal, and previously had one row if all but one are from the current batch.
    """
    batch_ts = unix_millis(current_timestamp()).cast("decimal(18, 0)")
    min_ts = col("_least")
    max_ts = col("_greatest")
    one_prior_row = batch_ts.isin(min_ts, max_ts) & (
        col("_sum") == min_ts + max_ts + (col("events") - 2) * batch_ts
    )
    return (
        df.withColumn("_stamp", batch_ts)
        .groupBy(*keys)
        .agg(
            count("*").alias("events"),
            F.min("_stamp").alias("_least"),
            F.max("_stamp").alias("_greatest"),
            F.sum("_stamp").alias("_sum"),
            *aggregates,
        )
        .withColumns(
            {
                "was_unseen": min_ts == max_ts,
                "was_single": (min_ts != max_ts) & one_prior_row,
            }
        )
        .drop("_least", "_greatest", "_sum")
    )


def track_flow_counts(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Maintain running counts per group, visitor and session, as the stateful stage of the traffic metrics."""
    return track_key_counts(
        events.select(
            *keys,
            "en",
            posexplode(array(lit(""), "uid", "sid")).alias("kind", "member"),
        ).filter(col("member").isNotNull()),
        [*keys, "kind", "member"],
        count_events(FIRST_VISIT).alias("nu"),
        count_events(PAGE_VIEW).alias("pv"),
    ).drop("member")


def flow_update_aggregates() -> list[Column]:
    """Return aggregates for one batch of `track_flow_counts`: totals for `nu` and `pv`, deltas for the rest."""
    kind, is_new = col("kind"), col("was_unseen")
    bounces_added = count_if((kind == _SESSION) & (col("events") == 1))
    bounces_retracted = count_if((kind == _SESSION) & col("was_single"))
    return [
        *(
            F.max(when(kind == _GROUP, col(name)).otherwise(0)).alias(name)
            for name in _RUNNING_TOTAL_COLUMNS
        ),
        count_if((kind == _VISITOR) & is_new).alias("uv"),
        count_if((kind == _SESSION) & is_new).alias("sn"),
        (bounces_added - bounces_retracted).alias("bounces"),
    ]


def apply_changes(
    stored: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge a batch into the stored counters. Deltas are summed; `nu` and `pv` never decrease, so take the max."""
    measures = (name for name in stored.columns if name not in keys)
    return (
        stored.unionByName(changes)
        .groupBy(*keys)
        .agg(
            *(
                (F.max if name in _RUNNING_TOTAL_COLUMNS else F.sum)(name).alias(name)
                for name in measures
            )
        )
    )
