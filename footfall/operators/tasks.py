"""Report tasks: stored report requests, each defining a time range in a JSON parameter."""

from __future__ import annotations

import json
import logging
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    concat,
    explode,
    from_json,
    get,
    getbit,
    inline,
    lit,
    posexplode,
    size,
    when,
)

from footfall.functions.time import UTC, day_of, parse_local_time
from footfall.operators.selection import filter_time_ranges, with_zone_metadata

log = logging.getLogger(__name__)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Bits in a long, excluding the sign bit. Tasks are split into blocks of this size, with one bitmask per block.
_MASK_BITS = 63


@dataclass(frozen=True)
class Tasks:
    """Validated tasks as (task_id, start_ms, end_ms, problem) rows. `problem` is null for valid tasks.

    `ranges` maps each valid task id to its time range. The ranges are job arguments and are embedded in the
    query plan as literals.
    """

    checked: DataFrame
    ranges: Mapping[int, tuple[int, int]]
    zone: str

    @property
    def valid(self) -> DataFrame:
        return self.checked.filter(col("problem").isNull()).drop("problem")

    @property
    def invalid(self) -> DataFrame:
        return self.checked.filter(col("problem").isNotNull()).select(
            "task_id", "problem"
        )

    def ids(self) -> list[int]:
        """Return the sorted valid task ids, which identify the result table partitions that a run overwrites."""
        return sorted(self.ranges)

    def events(self, events: DataFrame) -> DataFrame:
        """Return one row per event and valid task covering it, with `task_id` and the event date in `zone`."""
        return self.per_task(self.segmented(events))

    def segmented(self, events: DataFrame) -> DataFrame:
        """Filter events to the valid task ranges, adding `segment` and the event date in `zone`.

        The ranges are applied as a scan filter, so each event appears once. Their boundaries split time into
        segments, each with a fixed list of tasks, and events are assigned to segments by binary search. This
        avoids a join or shuffle regardless of the number of tasks.
        """
        events = filter_time_ranges(events, self.ranges.values()).withColumn(
            "segment", lit(0)
        )
        segment_starts = _json_literal(self._edges, "array<bigint>")
        segment = col("segment")
        for power in reversed(range(len(self._edges).bit_length())):
            should_advance = get(segment_starts, segment + 2**power) <= col(
                "access_time"
            )
            events = events.withColumn(
                "segment", segment + when(should_advance, 2**power).otherwise(0)
            )
        return with_zone_metadata(
            events.withColumn("event_date", day_of("access_time", self.zone)), self.zone
        )

    def per_task(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per task covering its segment, replacing `segment` with `task_id`."""
        task_ids = get(
            _json_literal(self._holders, "array<array<bigint>>"), col("segment")
        )
        return df.withColumn("task_id", explode(task_ids)).drop("segment")

    def totals(self, counts_df: DataFrame, *group_cols: str) -> DataFrame:
        """Roll up per-segment counts by `task_id` and `group_cols`, summing all other columns."""
        sums = (
            F.sum(name).alias(name)
            for name in counts_df.columns
            if name not in ("segment", *group_cols)
        )
        return self.per_task(counts_df).groupBy("task_id", *group_cols).agg(*sums)

    def distinct(self, df: DataFrame, *columns: str) -> DataFrame:
        """Return the distinct combinations of `task_id` and `columns`, matching rows to tasks by `segment`.

        To reduce shuffle size, each combination is shuffled with a bitmask of its tasks instead of once per task.
        """
        ids = self.ids()
        blocks = [
            ids[start : start + _MASK_BITS] for start in range(0, len(ids), _MASK_BITS)
        ]
        masks = _json_literal(
            [_build_bitmasks(subset, ids) for subset in self._holders],
            "array<array<struct<block: int, mask: long>>>",
        )
        return (
            df.select(*columns, inline(get(masks, col("segment"))))
            .groupBy(*columns, "block")
            .agg(bit_or("mask").alias("mask"))
            .select(
                "*",
                posexplode(
                    get(_json_literal(blocks, "array<array<bigint>>"), "block")
                ).alias("bit", "task_id"),
            )
            .filter(getbit("mask", "bit") == 1)
            .select("task_id", *columns)
        )

    @cached_property
    def _edges(self) -> list[int]:
        return sorted(
            {boundary for bounds in self.ranges.values() for boundary in bounds}
        )

    @cached_property
    def _holders(self) -> list[list[int]]:
        """The ids of the tasks covering each segment. Segment `i` starts at `_edges[i]`."""
        task_ids_by_segment = [[] for _ in self._edges]
        for task_id, (start, end) in self.ranges.items():
            for segment in range(
                bisect_left(self._edges, start), bisect_left(self._edges, end)
            ):
                task_ids_by_segment[segment].append(task_id)
        return task_ids_by_segment


def load_tasks(
    tasks_df: DataFrame, task_ids: Iterable[int | str] | None = None, zone: str = UTC
) -> Tasks:
    """Validate the (task_id, task_param) rows, optionally filtered to `task_ids`, and log invalid tasks.

    A non-numeric or unknown id raises `ValueError`, since it indicates a caller error.
    """
    if task_ids is not None:
        requested_ids = {_parse_task_id(value) for value in task_ids}
        tasks_df = tasks_df.filter(col("task_id").isin(sorted(requested_ids)))
        unknown_ids = requested_ids - {
            row[0] for row in tasks_df.select("task_id").collect()
        }
        if unknown_ids:
            raise ValueError(f"unknown task ids: {sorted(unknown_ids)}")

    validated_df = validate_tasks(tasks_df, zone)
    ranges = {}
    for task in validated_df.collect():
        if task.problem:
            log.warning("skipping task %d: %s", task.task_id, task.problem)
        else:
            ranges[task.task_id] = task.start_ms, task.end_ms
    return Tasks(validated_df, ranges, zone)


def validate_tasks(tasks_df: DataFrame, zone: str = UTC) -> DataFrame:
    """Parse and validate `startDate` and `endDate` in each task's JSON. Empty and reversed ranges are valid."""
    # Spark's JSON parser ignores content after the first value. Parsing a two-element array detects that content.
    wrapped_json = concat(lit("["), "task_param", lit(",null]"))
    parsed_array = from_json(
        wrapped_json,
        "array<struct<startDate: string, endDate: string>>",
        _STRICT_JSON_OPTIONS,
    )
    is_object = (size(parsed_array) == 2) & col("task_param").rlike(r"\}\s*\z")

    def parse_bound(name: str) -> Column:
        return parse_local_time(col("parameters")[name], zone)

    validation_error = (
        when(col("parameters").isNull(), "task_param is not a JSON object")
        .when(
            col("start_ms").isNull(),
            "startDate is not a time written yyyy-MM-dd HH:mm:ss",
        )
        .when(
            col("end_ms").isNull(), "endDate is not a time written yyyy-MM-dd HH:mm:ss"
        )
    )
    return (
        tasks_df.withColumn("parameters", when(is_object, get(parsed_array, 0)))
        .withColumns(
            {"start_ms": parse_bound("startDate"), "end_ms": parse_bound("endDate")}
        )
        .select(
            col("task_id").cast("long").alias("task_id"),
            "start_ms",
            "end_ms",
            validation_error.alias("problem"),
        )
    )


def _build_bitmasks(subset: list[int], sorted_ids: list[int]) -> list[dict[str, int]]:
    """Encode a `subset` of `sorted_ids` as bitmasks, with one `mask` per non-empty `block` of ids."""
    masks = Counter()
    for task_id in subset:
        block, bit = divmod(bisect_left(sorted_ids, task_id), _MASK_BITS)
        masks[block] |= 1 << bit
    return [{"block": block, "mask": mask} for block, mask in masks.items()]


def _json_literal(values: list, data_type: str) -> Column:
    return from_json(lit(json.dumps(values)), data_type)


def _parse_task_id(value: int | str) -> int:
    if not re.fullmatch("-?[0-9]{1,18}", str(value)):
        raise ValueError(f"task id {value!r} is not a number")
    return int(value)
