"""Backfill the locations of stored events after the IP geolocation rules change."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, collect_set

from footfall.operators.geo import AddressRules
from footfall.runtime import materialize_with_metrics
from footfall.storage.event_store import EventStore
from footfall.vocabulary import EVENT_KEY, LOCATION_COLUMNS

_OLD_LOCATION_COLUMNS = {level: f"old_{level}" for level in LOCATION_COLUMNS}


def backfill_locations(store: EventStore, rules: AddressRules) -> DataFrame:
    """Update event locations in the store in place, and return the changes.

    Only daily partitions with changes are rewritten, so a run with unchanged rules does not modify the store.
    """
    changes, metrics = materialize_with_metrics(
        find_location_changes(store.read(), rules),
        "relocated",
        days=collect_set("event_date"),
    )
    if metrics["days"]:
        store.replace_days(with_corrected_locations(store.read(metrics["days"]), rules))
    return changes


def with_corrected_locations(events: DataFrame, rules: AddressRules) -> DataFrame:
    """Recompute each event's location columns from its IP address using `rules`."""
    return rules.locate(events.drop(*LOCATION_COLUMNS)).select(*events.columns)


def find_location_changes(events: DataFrame, rules: AddressRules) -> DataFrame:
    """Return the events whose location would change under `rules`, with their old and new locations."""
    return (
        rules.locate(events.withColumnsRenamed(_OLD_LOCATION_COLUMNS))
        .filter(array(*LOCATION_COLUMNS) != array(*_OLD_LOCATION_COLUMNS.values()))
        .select(
            *EVENT_KEY,
            "ip",
            *_OLD_LOCATION_COLUMNS.values(),
            *LOCATION_COLUMNS,
            "event_date",
        )
    )
