"""Traffic star schema: a fact table of daily metrics with date and location dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit

from footfall.operators import dimensions
from footfall.operators.skew import with_row_number
from footfall.runtime import cached, run_concurrently
from footfall.storage.database import Database, DatabaseTable
from footfall.storage.schemas import DATE_DIMENSION, FLOW_FACTS, LOCATION_DIMENSION
from footfall.storage.warehouse import ParquetTable, Warehouse
from footfall.vocabulary import LOCATION_COLUMNS

FACT_KEY = ("date_id", "location_id")


class StarSchema:
    """The fact table and its two dimension tables, stored in a warehouse or a database.

    Dimensions are committed before the facts that reference them and every step is idempotent, so an
    interrupted run leaves at worst some unreferenced dimension rows, and a rerun completes it.
    """

    def __init__(self, store: Warehouse | Database):
        self._spark = store.spark
        self._highest_in_facts = dict.fromkeys(FACT_KEY)
        self.dates = store.table(DATE_DIMENSION)
        self.locations = store.table(LOCATION_DIMENSION)
        self.facts = store.table(FLOW_FACTS)

    def load(self, dates: DataFrame, locations: DataFrame, facts: DataFrame) -> None:
        """Populate the empty tables from an existing star schema."""
        run_concurrently(
            self._spark,
            lambda: self.dates.append(dates),
            lambda: self.locations.append(locations),
            lambda: self.facts.append(facts),
        )

    def reserve_fact_ids(self) -> None:
        """Reserve the surrogate keys used by facts, so new dimension rows never inherit a deleted row's facts."""
        self._highest_in_facts = (
            self.facts.read()
            .agg(*(F.max(name).alias(name) for name in FACT_KEY))
            .first()
            .asDict()
        )

    def add_days(self, dates: DataFrame) -> None:
        """Insert missing dates from the single-column DataFrame `dates` into the date dimension."""
        self._extend(
            self.dates, dimensions.build_date_dimension(dates), ["calendar"], "date_id"
        )

    def add_places(self, locations: DataFrame) -> None:
        """Insert missing (country, province, city) combinations into the location dimension."""
        self._extend(
            self.locations,
            locations.select(*LOCATION_COLUMNS),
            LOCATION_COLUMNS,
            "location_id",
        )

    def add_members(self, flow: DataFrame) -> None:
        """Insert missing dates and locations from the daily metrics into the dimension tables."""
        run_concurrently(
            self._spark,
            lambda: self.add_days(flow.select("event_date")),
            lambda: self.add_places(flow),
        )

    def as_facts(self, flow: DataFrame) -> DataFrame:
        """Convert daily metrics to fact rows. Their dates and locations must already exist in the dimensions."""
        return dimensions.build_flow_facts(
            flow, self.dates.read(), self.locations.read()
        )

    def upsert_facts(self, flow: DataFrame) -> None:
        """Upsert daily metrics whose dimension rows already exist, preserving `created` on update."""
        self.facts.upsert(self.as_facts(flow), FACT_KEY, keep=["created"])

    def publish(self, flow: DataFrame) -> None:
        """Insert missing dimension rows, then upsert the daily metrics. `flow` is evaluated several times."""
        self.add_members(flow)
        self.upsert_facts(flow)

    def read(self) -> DataFrame:
        """Return the facts joined with their date and location attributes."""
        return (
            self.facts.read()
            .join(self.dates.read().select("date_id", "calendar"), "date_id")
            .join(self.locations.read(), "location_id")
            .select(
                "calendar",
                *LOCATION_COLUMNS,
                *(name for name in FLOW_FACTS.schema.names if name not in FACT_KEY),
            )
        )

    def _extend(
        self,
        table: ParquetTable | DatabaseTable,
        source_df: DataFrame,
        key: Sequence[str],
        id_column: str,
    ) -> None:
        """Append missing members of `source_df`, assigning surrogate keys in `key` order from the next free ID."""
        dim_df = table.read()
        with cached(dimensions.find_missing_members(source_df, dim_df, key)) as new_df:
            if new_df.count():
                max_id = greatest(
                    F.max(id_column), lit(self._highest_in_facts[id_column])
                )
                table.append(
                    with_row_number(
                        new_df,
                        key,
                        id_column,
                        first=(dim_df.agg(max_id).first()[0] or 0) + 1,
                    )
                )
