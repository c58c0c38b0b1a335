"""Data quality checks for the tracking tag: detect missing, misfired and incomplete beacons in stored events."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    explode,
    lit,
    struct,
    when,
)

from footfall.functions.events import is_event
from footfall.functions.time import MINUTE_MS
from footfall.operators.skew import skew_join
from footfall.storage.schemas import TableSpec
from footfall.storage.warehouse import Warehouse
from footfall.vocabulary import ADD_TO_CART, EVENT_KEY, FIRST_VISIT, ORDER, PAYMENT

FINDINGS = TableSpec(
    "tracking_findings",
    "access_time bigint, uid string, en string, check_name string, event_date date",
    "event_date",
)
DAILY_CHECKS = TableSpec(
    "tracking_checks",
    "event_date date, check_name string, checked bigint, failed bigint, failed_visitors bigint",
)

# Event types that each check applies to. An empty tuple means all events.
CHECK_EVENT_TYPES = {
    "no_session": (),
    "bad_clock": (),
    "unknown_goods": (ADD_TO_CART, ORDER, PAYMENT),
    "late_launch": (FIRST_VISIT,),
    "order_without_cart": (ORDER,),
    "payment_without_order": (PAYMENT,),
}
MAX_CLOCK_DRIFT_MS = 5 * MINUTE_MS


def audit_tracking(
    events: DataFrame, goods: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Overwrite the findings and daily counts in `warehouse`, and return the counts (one row per day and check)."""
    findings_table = warehouse.table(FINDINGS)
    counts_table = warehouse.table(DAILY_CHECKS)
    findings_table.replace(
        find_failed_checks(events, goods), findings_table.partitions()
    )

    keys = ["event_date", "check_name"]
    checks = explode(
        array_compact(
            array(*(when(_check_applies(name), name) for name in CHECK_EVENT_TYPES))
        )
    )
    checked = (
        events.groupBy("event_date", "en").count().withColumn("check_name", checks)
    )
    checked = checked.groupBy(*keys).agg(F.sum("count").alias("checked"))
    failed = findings_table.read().groupBy(*keys)
    failed = failed.agg(
        count("*").alias("failed"), count_distinct("uid").alias("failed_visitors")
    )
    counts_table.replace(checked.join(failed, keys, "left").fillna(0))
    return counts_table.read()


def find_failed_checks(events: DataFrame, goods: DataFrame) -> DataFrame:
    """Return one row per event and failed check, with the event key, `check_name` and `event_date`."""
    access_time = col("access_time")
    first_ms = col("first_ms")
    client_time = when(col("ct").rlike(r"\A[0-9]{1,18}\z"), col("ct").try_cast("long"))
    catalogue = goods.select("gid", "category_id")
    purchase_key = when(col("gid").isNotNull(), struct("uid", "gid"))

    def filter_for_check(name: str) -> DataFrame:
        return events.filter(_check_applies(name)).withColumn("check_name", lit(name))

    def with_first_seen(
        name: str, reference_events: DataFrame, join_key: Column
    ) -> DataFrame:
        first_seen = reference_events.groupBy(join_key.alias("subject")).agg(
            F.min(access_time).alias("first_ms")
        )
        return skew_join(
            filter_for_check(name).withColumn("subject", join_key),
            first_seen,
            "subject",
            "access_time",
            "left",
        )

    checks = [
        (filter_for_check("no_session"), col("sid").isNotNull()),
        (
            filter_for_check("bad_clock"),
            F.abs(client_time - access_time) <= MAX_CLOCK_DRIFT_MS,
        ),
        (
            skew_join(
                filter_for_check("unknown_goods"),
                catalogue,
                "gid",
                "access_time",
                "left",
            ),
            col("category_id").isNotNull(),
        ),
        (with_first_seen("late_launch", events, col("uid")), first_ms == access_time),
        (
            with_first_seen(
                "order_without_cart", events.filter(is_event(ADD_TO_CART)), purchase_key
            ),
            first_ms <= access_time,
        ),
        (
            with_first_seen(
                "payment_without_order", events.filter(is_event(ORDER)), purchase_key
            ),
            first_ms <= access_time,
        ),
    ]
    failed_dfs = (df.filter(~is_valid.eqNullSafe(True)) for df, is_valid in checks)
    return reduce(
        DataFrame.union,
        (df.select(*EVENT_KEY, "check_name", "event_date") for df in failed_dfs),
    )


def _check_applies(check_name: str) -> Column:
    return (
        is_event(*CHECK_EVENT_TYPES[check_name])
        if CHECK_EVENT_TYPES[check_name]
        else lit(True)
    )
