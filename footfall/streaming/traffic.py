"""Streaming traffic counters. Every beacon, including duplicates, is counted under the date it was sent."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count_if,
    date_add,
    hll_sketch_estimate,
    lit,
    timestamp_millis,
    when,
)

from footfall.functions.events import count_events
from footfall.functions.sketches import distinct_sketch
from footfall.functions.time import HOUR_MS, UTC, day_of, midnight_ms
from footfall.operators.geo import AddressRules
from footfall.operators.parsing import decode_events, with_access_time
from footfall.operators.traffic import explode_location_levels
from footfall.runtime import cached, run_concurrently
from footfall.sources.feeds import union_feeds
from footfall.storage.dashboard import export_daily_visitors
from footfall.storage.schemas import TableSpec
from footfall.storage.star_schema import StarSchema
from footfall.storage.warehouse import Warehouse, get_partition_values
from footfall.streaming import counters
from footfall.streaming.job import ForeachBatchJob
from footfall.vocabulary import PAGE_VIEW, LOCATION_COLUMNS

_LOCATION_DDL = "country string, province string, city string"
_MEASURES_DDL = (
    "nu bigint, uv bigint, pv bigint, sn bigint, bounces bigint, late_events bigint"
)

LOCATION_FLOW = TableSpec(
    "location_flow",
    f"event_date date, {_LOCATION_DDL}, {_MEASURES_DDL}",
    partition_by="event_date",
)
COUNTRY_FLOW = TableSpec(
    "country_flow", f"event_date date, country string, {_MEASURES_DDL}"
)
LATE_EVENTS = TableSpec(
    "late_events",
    f"event_date date, {_LOCATION_DDL}, received_ms bigint, access_time bigint, "
    "uid string, sid string, en string, line string",
    partition_by="event_date",
)
DAILY_VISITORS = TableSpec("daily_uv", "event_date date, uv_count bigint")
VISITOR_ESTIMATES = TableSpec(
    "uv_estimates", "event_date date, country string, pv bigint, uv_estimate bigint"
)


@dataclass(frozen=True)
class DayClosing:
    """Close each day `grace_ms` after it ends to keep the streaming state bounded.

    An event received after its day closed is written to a side table and counted only in `late_events`. A day's
    state is evicted once the slowest of `feeds` has been read past the close time, so a lagging or unavailable
    feed keeps its days open and loses no data. `disorder` is the watermark delay: how far out of arrival order
    the lines of one feed may be. Only a line that exceeds this delay, or comes from an unlisted feed, can be read
    after its day's state was evicted; such lines are also written to the side table.
    """

    feeds: Collection[int]
    grace_ms: int = 2 * HOUR_MS
    disorder: str = "10 minutes"

    def with_progress(self, lines_df: DataFrame) -> DataFrame:
        """Return the input lines with a per-feed watermark on `arrival`.

        Spark uses the minimum watermark and checkpoints only that value, so after a restart it waits for data
        from every feed. Each branch scans the source, so unlisted feeds share the first branch without advancing
        its watermark.
        """
        feed_col, branches = col("feed"), []
        for index, feed_id in enumerate(set(self.feeds)):
            is_current_feed = feed_col == feed_id
            branch_df = lines_df.filter(
                is_current_feed
                if index
                else is_current_feed | ~feed_col.isin(list(self.feeds))
            )
            watermark_time = when(is_current_feed, col("arrival")).otherwise(
                timestamp_millis(lit(0))
            )
            branches.append(
                branch_df.withColumn("_progress", watermark_time).withWatermark(
                    "_progress", self.disorder
                )
            )
        return union_feeds(branches).drop("_progress") if branches else lines_df


class CountryFlow(ForeachBatchJob):
    """Exact daily traffic counters per country.

    Without `closing`, an event updates its event date regardless of how late it arrives, and state is never evicted.
    """

    spec = COUNTRY_FLOW
    keys = ("event_date", "country")

    def __init__(
        self,
        home: Warehouse,
        rules: AddressRules,
        closing: DayClosing | None = None,
        zone: str = UTC,
    ):
        super().__init__(home)
        self._rules = rules
        self._closing = closing
        self._zone = zone
        self._totals = home.table(self.spec)
        self.late_events = home.table(LATE_EVENTS)

    def transform(self, lines_df: DataFrame) -> DataFrame:
        if not self._closing:
            return counters.track_flow_counts(
                self._under_each_group(self._events(lines_df)), self.keys
            )

        # Spark evicts state by the minimum watermark. That is an arrival-time watermark, so a future-dated event
        # cannot close a day early; the watermark on `closes_at` only marks that column as the state expiry time.
        closes_at = timestamp_millis(
            midnight_ms(date_add("event_date", 1), self._zone) + self._closing.grace_ms
        )
        lines_df = lines_df.withColumn("arrival", timestamp_millis("received_ms"))
        on_time_df = (
            self._events(lines_df)
            .withColumn("closes_at", closes_at)
            .filter("arrival < closes_at")
        )
        updates_df = counters.track_flow_counts(
            self._under_each_group(on_time_df.withWatermark("closes_at", "0 seconds")),
            ["closes_at", *self.keys],
        )
        # Any line may belong to an evicted day, so emit all of them as raw text. `publish` decodes the late ones.
        timestamped_df = with_access_time(self._closing.with_progress(lines_df))
        raw_df = timestamped_df.withColumn(
            "event_date", day_of("access_time", self._zone)
        ).select(
            "event_date",
            "received_ms",
            "line",
            (col("arrival") >= closes_at).alias("received_late"),
        )
        return updates_df.drop("closes_at").unionByName(
            raw_df, allowMissingColumns=True
        )

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self._closing:
            self._apply(self._changes(batch_df, is_late=lit(False)), batch_id)
            return
        is_update = col("kind").isNotNull()
        is_on_time = col("received_late").eqNullSafe(False)
        is_replay = self.late_events.has_applied(batch_id)
        with cached(batch_df):
            updates_df = batch_df.filter(is_update)
            # The aggregation ignores days whose state was evicted, so those days have raw lines but no state updates.
            day_statuses = (
                batch_df.dropna(subset="event_date")
                .groupBy("event_date")
                .agg(
                    bool_or(is_update).alias("counted"),
                    bool_and(is_update | is_on_time).alias("all_in_time"),
                )
                .collect()
            )
            if not day_statuses:
                return
            if all(day.counted and day.all_in_time for day in day_statuses):
                self._apply(self._changes(updates_df, is_late=lit(False)), batch_id)
                return

            was_counted = is_on_time & col("event_date").isin(
                [day.event_date for day in day_statuses if day.counted]
            )
            uncounted_df = batch_df.filter(~is_update & ~was_counted).select(
                "received_ms", "line"
            )
            with cached(
                self._events(uncounted_df).select(*LATE_EVENTS.schema.names)
            ) as events_df:
                # An event with no arrival time is neither on time nor late; it only ensures that its group has a row.
                is_late = col("received_ms").isNotNull()
                if not is_replay:
                    self.late_events.append(events_df.filter(is_late), batch_id)
                expanded_df = self._under_each_group(
                    events_df.filter(is_late)
                ).unionByName(events_df.filter(~is_late))
                self._apply(
                    self._changes(
                        updates_df.unionByName(expanded_df, allowMissingColumns=True),
                        is_late,
                    ),
                    batch_id,
                )

    def result(self) -> DataFrame:
        return (
            self._totals.read()
            if self._closing
            else self._totals.read().drop("late_events")
        )

    def _events(self, lines_df: DataFrame) -> DataFrame:
        return self._rules.locate(decode_events(lines_df, self._zone))

    def _under_each_group(self, events_df: DataFrame) -> DataFrame:
        return events_df

    def _changes(self, df: DataFrame, is_late: Column) -> DataFrame:
        return df.groupBy(*self.keys).agg(
            *counters.flow_update_aggregates(), count_if(is_late).alias("late_events")
        )

    def _apply(self, changes_df: DataFrame, batch_id: int) -> list:
        """Merge a batch's changes into the totals and return the affected partitions."""
        return self._totals.merge(
            changes_df, partial(counters.apply_changes, keys=self.keys), batch_id
        )


class LocationFlow(CountryFlow):
    """Daily traffic counters per country, province and city, upserted into `star_schema` (if given) after each batch."""

    spec = LOCATION_FLOW
    keys = ("event_date", *LOCATION_COLUMNS)

    def __init__(
        self,
        home: Warehouse,
        rules: AddressRules,
        star_schema: StarSchema | None = None,
        closing: DayClosing | None = None,
        zone: str = UTC,
    ):
        super().__init__(home, rules, closing, zone)
        self._star = star_schema
        if star_schema:
            star_schema.reserve_fact_ids()

    def _under_each_group(self, events_df: DataFrame) -> DataFrame:
        return explode_location_levels(events_df)

    def _apply(self, changes_df: DataFrame, batch_id: int) -> list:
        update_totals = partial(super()._apply, changes_df, batch_id)
        if not self._star:
            return update_totals()
        with cached(changes_df):
            # count() materializes the cache, so the state is updated only once even though several jobs read the changes.
            if not changes_df.count():
                return []
            partitions, _ = run_concurrently(
                self.home.spark,
                update_totals,
                lambda: self._star.add_members(changes_df),
            )
            updated_totals_df = self._totals.read(partitions).join(
                changes_df, list(self.keys), "left_semi"
            )
            self._star.upsert_facts(updated_totals_df.filter(col("uv") > 0))
        return partitions


class DailyVisitors(ForeachBatchJob):
    """Exact site-wide distinct visitors per day, exported for the dashboard after each batch."""

    def __init__(
        self, home: Warehouse, export_path: str | None = None, zone: str = UTC
    ):
        super().__init__(home)
        self.export_path = export_path or f"{home.path}/daily_uv.json"
        self._zone = zone
        self._series = home.table(DAILY_VISITORS)

    def transform(self, lines_df: DataFrame) -> DataFrame:
        updates_df = counters.track_key_counts(
            decode_events(lines_df, self._zone), ["event_date", "uid"]
        )
        return updates_df.select("event_date", "was_unseen")

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        changes_df = batch_df.groupBy("event_date").agg(
            count_if("was_unseen").alias("uv_count")
        )
        self._series.merge(
            changes_df, partial(counters.apply_changes, keys=["event_date"]), batch_id
        )
        export_daily_visitors(self.result(), self.export_path)

    def result(self) -> DataFrame:
        return self._series.read()


class VisitorEstimates(ForeachBatchJob):
    """Exact page views and approximate visitors per day and country, using an HLL sketch of a few kilobytes per group."""

    _KEYS = ("event_date", "country")

    def __init__(self, home: Warehouse, rules: AddressRules, zone: str = UTC):
        super().__init__(home)
        self._rules, self._zone = rules, zone
        self._estimates = home.table(VISITOR_ESTIMATES)

    def transform(self, lines_df: DataFrame) -> DataFrame:
        events_df = self._rules.locate(decode_events(lines_df, self._zone))
        return events_df.groupBy(*self._KEYS).agg(
            count_events(PAGE_VIEW).alias("pv"),
            hll_sketch_estimate(distinct_sketch("uid")).alias("uv_estimate"),
        )

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        self._estimates.upsert(batch_df, self._KEYS)

    def result(self) -> DataFrame:
        return self._estimates.read()
