"""The event store: one row per millisecond timestamp, visitor and event name, partitioned by event date."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, collect_set, lit, struct, to_json, when, xxhash64

from footfall.files import Files
from footfall.functions.numbers import floor_div
from footfall.functions.query_string import with_parameter_map
from footfall.functions.time import HOUR_MS, UTC
from footfall.operators.geo import AddressRules
from footfall.operators.parsing import with_event_columns, with_event_details
from footfall.operators.quality import deduplicate_events
from footfall.operators.selection import with_zone_metadata, get_time_zone
from footfall.runtime import materialize_with_metrics
from footfall.storage.schemas import EVENTS
from footfall.storage.warehouse import Warehouse, get_partition_values
from footfall.vocabulary import EVENT_KEY, LOCATION_COLUMNS, UNKNOWN

_ROWS_PER_TASK = 200_000


class EventStore:
    """The event table of a warehouse. Write cost scales with the affected date partitions, not the full history.

    The first write sets the time zone of the date partitions, and `read` attaches it as metadata for partition pruning.
    """

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table(EVENTS)
        self._files = Files(warehouse.spark, warehouse.path)
        self._zone_file = f"{warehouse.path}/{EVENTS.name}/zone"

    @property
    def zone(self) -> str:
        return (
            self._files.read_text(self._zone_file)
            if self._files.exists(self._zone_file)
            else UTC
        )

    def claim_zone(self, zone: str) -> None:
        """Set the store's time zone if it has none, and raise `ValueError` if it already uses a different one."""
        if not self._files.exists(self._zone_file):
            self._files.create_text(self._zone_file, zone)
        if self.zone != zone:
            raise ValueError(
                f"this event store keeps its days in the zone {self.zone}, not {zone}"
            )

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        return with_zone_metadata(self.table.read(days), self.zone)

    def replace_days(self, events: DataFrame, days: Iterable[date | str] = ()) -> None:
        """Overwrite the partitions for `days` and for every date in `events`. The `params` column is optional."""
        self.claim_zone(get_time_zone(events))
        events = (
            events
            if "params" in events.columns
            else events.withColumn("params", lit(None))
        )
        self.table.replace(events.hint("rebalance", "event_date"), days)

    def merge(self, events: DataFrame, keys: DataFrame, days: Collection[date]) -> None:
        """Upsert deduplicated `events` that fall on `days`. Each fully replaces any stored event with the same key.

        `keys` holds the events' keys and dates and is cheaper to compute. Only keys for existing partitions are
        shuffled to find matches. Partitions without matches are appended to, and those that already contain identical
        events are skipped, so a rerun writes nothing. The rest are rewritten without the replaced events.
        """
        matched_keys, matched_days, days_with_new_keys = self._match(keys, days)
        unchanged_days = self._unchanged_days(events, matched_days - days_with_new_keys)
        if unchanged_days.issuperset(days):
            return
        days_to_rewrite = matched_days - unchanged_days
        retained_df = self.table.read(days_to_rewrite).join(
            matched_keys, list(EVENT_KEY), "left_anti"
        )
        upserts_df = EVENTS.conform(events).filter(
            ~col("event_date").isin(unchanged_days)
        )
        self.table.append(retained_df.unionByName(upserts_df), dropping=days_to_rewrite)

    def _match(
        self, keys: DataFrame, days: Collection[date]
    ) -> tuple[DataFrame, set[date], set[date]]:
        """Return the already stored keys, their dates, and the stored dates that gain new keys, using a single join."""
        stored_days = set(self.table.partitions())
        stored_date = col("stored_on")
        new_keys_observation = Observation()
        joined_df = (
            keys.filter(
                col("event_date").isin([day for day in days if str(day) in stored_days])
            )
            .join(
                self.table.read(days).selectExpr(*EVENT_KEY, "event_date AS stored_on"),
                list(EVENT_KEY),
                "left",
            )
            .observe(
                new_keys_observation,
                collect_set(when(stored_date.isNull(), col("event_date"))).alias(
                    "days"
                ),
            )
        )
        matched_df, metrics = materialize_with_metrics(
            joined_df.filter(stored_date.isNotNull()).drop("event_date"),
            "replaced-events",
            days=collect_set(stored_date),
        )
        return (
            matched_df.select(*EVENT_KEY),
            set(metrics["days"]),
            set(new_keys_observation.get["days"]),
        )

    def _unchanged_days(self, events: DataFrame, days: set[date]) -> set[date]:
        """Return the subset of `days` on which all `events` match stored rows, compared by a hash of all columns."""

        def compute_row_hashes(df: DataFrame) -> DataFrame:
            return df.select(
                *EVENT_KEY, "event_date", xxhash64(to_json(struct("*"))).alias("digest")
            )

        if not days:
            return days
        incoming_hashes = compute_row_hashes(
            EVENTS.conform(events).filter(col("event_date").isin(days))
        )
        stored_hashes = compute_row_hashes(self.table.read(days))
        return days.difference(
            get_partition_values(
                incoming_hashes.join(stored_hashes, stored_hashes.columns, "left_anti"),
                "event_date",
            )
        )


def deduplicate_requests(events: DataFrame, estimated_count: int) -> DataFrame:
    """Deduplicate decoded events by key, keeping the columns `to_store_schema` needs to rebuild each retained event.

    Only the raw request columns are shuffled, once, into evenly sized time ranges based on `estimated_count`. This
    both co-locates duplicates and enables file skipping for time range filters on the store.
    """
    num_partitions = max(
        events.sparkSession.sparkContext.defaultParallelism,
        estimated_count // _ROWS_PER_TASK + 1,
    )
    partitioned_df = events.select(*EVENT_KEY, "ip", "query").repartitionByRange(
        num_partitions, *EVENT_KEY
    )
    return deduplicate_events(
        with_event_details(partitioned_df), carry=["query"]
    ).select(*partitioned_df.columns)


def repartition_by_hour(requests: DataFrame) -> DataFrame:
    """Rebalance requests by hour, splitting skewed hours across tasks, so time range filters can skip whole files."""
    return requests.withColumn("hour", floor_div("access_time", HOUR_MS)).hint(
        "rebalance", "hour"
    )


def to_store_schema(
    requests: DataFrame, rules: AddressRules | None, zone: str = UTC
) -> DataFrame:
    """Convert requests to the store schema: known parameters as columns, all parameters in `params`, and location.

    This does not shuffle, so repartition by time first, while the rows are still narrow. Without `rules`, every
    location is `unknown` until geolocation is rerun on the store.
    """
    events = with_parameter_map(with_event_columns(requests, zone), "params")
    return (
        rules.locate(events)
        if rules
        else events.withColumns({column: lit(UNKNOWN) for column in LOCATION_COLUMNS})
    )
