"""Streaming jobs for product and category rankings and order-to-payment matching."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    max_by,
    row_number,
    sequence,
    struct,
)

from footfall.functions.events import is_event
from footfall.functions.numbers import floor_div
from footfall.functions.text import not_blank
from footfall.functions.time import HOUR_MS, MINUTE_MS, day_of
from footfall.operators import attribution, commerce
from footfall.operators.geo import AddressRules
from footfall.operators.parsing import decode_events
from footfall.runtime import cached, run_concurrently
from footfall.storage.batch_log import BatchLog
from footfall.storage.schemas import TableSpec
from footfall.storage.warehouse import Warehouse, get_partition_values
from footfall.streaming.job import ForeachBatchJob
from footfall.vocabulary import ORDER, PAGE_VIEW, PAYMENT

PRODUCT_RANKING = TableSpec(
    "top_products",
    "province string, product_id string, cart_count bigint, city_infos string",
)
CATEGORY_CLICKS = TableSpec(
    "category_clicks",
    "window_start_ms bigint, rank_no int, category_id bigint, click_count bigint, window_date date",
    partition_by="window_date",
)
ORDERS = TableSpec(
    "orders",
    "uid string, gid string, order_ms bigint, paid_ms bigint, hour bigint",
    "hour",
)
PAYMENTS = TableSpec(
    "payments",
    "uid string, gid string, en string, access_time bigint, hour bigint",
    "hour",
)

_PURCHASE_KEY = ["uid", "gid"]
_ORDER_KEY = [*_PURCHASE_KEY, "order_ms"]


class TopProducts(ForeachBatchJob):
    """Maintains the top `n` products per province by cumulative add-to-cart count.

    Counts never decrease, so each micro-batch only needs to rank the previous top `n` together with the
    products it updated.
    """

    def __init__(self, home: Warehouse, rules: AddressRules, n: int = 3):
        super().__init__(home)
        self._rules, self._n = rules, n
        self._ranking = home.table(PRODUCT_RANKING)

    def transform(self, lines: DataFrame) -> DataFrame:
        return commerce.count_carts_by_province(
            self._rules.locate(decode_events(lines))
        )

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        candidates = (
            self._ranking.read()
            .unionByName(batch_df.withColumnRenamed("gid", "product_id"))
            .groupBy("province", "product_id")
            .agg(
                F.max("cart_count").alias("cart_count"),
                max_by("city_infos", "cart_count").alias("city_infos"),
            )
        )
        self._ranking.replace(commerce.get_top_products(candidates, n=self._n))

    def result(self) -> DataFrame:
        return self._ranking.read()


class TrendingCategories(ForeachBatchJob):
    """Maintains the top `n` categories by clicks per sliding window.

    Windows last `slides * slide_ms` and start every `slide_ms`. Clicks are pre-aggregated per product before
    being joined to the catalogue and exploded into windows. The table keeps the count of every category,
    because a late click can move any of them into the top `n`.
    """

    def __init__(
        self,
        home: Warehouse,
        goods: DataFrame,
        n: int = 3,
        slide_ms: int = 15 * MINUTE_MS,
        slides: int = 4,
    ):
        super().__init__(home)
        self._goods = goods
        self._n = n
        self._slide_ms = slide_ms
        self._slides = slides
        self._clicks = home.table(CATEGORY_CLICKS)

    def transform(self, lines: DataFrame) -> DataFrame:
        clicks = decode_events(lines).filter(is_event(PAGE_VIEW))
        return clicks.select(
            "gid", floor_div("access_time", self._slide_ms).alias("slide")
        )

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        starts = F.transform(
            sequence(col("slide") - (self._slides - 1), "slide"),
            lambda s: s * self._slide_ms,
        )
        clicks = (
            commerce.join_category(
                batch_df.groupBy("gid", "slide").count(), self._goods
            )
            .select(explode(starts).alias("window_start_ms"), "category_id", "count")
            .groupBy(
                day_of("window_start_ms").alias("window_date"),
                "window_start_ms",
                "category_id",
            )
            .agg(F.sum("count").alias("click_count"))
        )
        self._clicks.merge(clicks, self._add_and_rank, batch_id)

    def result(self) -> DataFrame:
        return self._clicks.read().filter(col("rank_no") <= self._n).drop("window_date")

    @staticmethod
    def _add_and_rank(existing_df: DataFrame, clicks: DataFrame) -> DataFrame:
        rank_window = Window.partitionBy("window_start_ms").orderBy(
            desc("click_count"), "category_id"
        )
        return (
            existing_df.drop("rank_no")
            .unionByName(clicks)
            .repartition("window_start_ms")
            .groupBy("window_date", "window_start_ms", "category_id")
            .agg(F.sum("click_count").alias("click_count"))
            .withColumn("rank_no", row_number().over(rank_window))
        )


class OrderPayments(ForeachBatchJob):
    """Maintains a table of orders with their payment time, or null if unpaid.

    An order and its payment can arrive in either order, even days apart, so a stream-stream join would need
    unbounded state. Instead, both are stored in hourly partitions. Each micro-batch reads only the partitions
    within `window_ms` of its events and appends the orders that are new or now match an earlier payment.
    """

    def __init__(self, home: Warehouse, window_ms: int = attribution.PAYMENT_WINDOW_MS):
        super().__init__(home)
        self._window_ms = window_ms
        self._orders = BatchLog(home, ORDERS)
        self._payments = BatchLog(home, PAYMENTS)

    def transform(self, lines: DataFrame) -> DataFrame:
        events = decode_events(lines).filter(
            is_event(ORDER, PAYMENT) & not_blank("gid")
        )
        return PAYMENTS.conform(
            events.withColumn("hour", floor_div("access_time", HOUR_MS))
        )

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.distinct()) as new_df:
            changed_orders = self._changed_orders(new_df).withColumn(
                "hour", floor_div("order_ms", HOUR_MS)
            )
            run_concurrently(
                self.home.spark,
                lambda: self._orders.append(changed_orders, batch_id),
                lambda: self._payments.append(
                    new_df.filter(is_event(PAYMENT)), batch_id
                ),
            )

    def result(self) -> DataFrame:
        return (
            self._orders.read()
            .groupBy(*_ORDER_KEY)
            .agg(F.min("paid_ms").alias("paid_ms"))
        )

    def _changed_orders(self, new_df: DataFrame) -> DataFrame:
        ts = col("access_time")
        hour_range = sequence(
            floor_div(ts - self._window_ms, HOUR_MS),
            floor_div(ts + self._window_ms, HOUR_MS),
        )
        hours = get_partition_values(new_df, explode(hour_range))
        keys_df = new_df.select(*_PURCHASE_KEY).distinct()
        orders = self._orders.read(hours).join(keys_df, _PURCHASE_KEY, "left_semi")
        payments = self._payments.read(hours).join(keys_df, _PURCHASE_KEY, "left_semi")
        events = (
            new_df.union(payments)
            .union(orders.select(*_PURCHASE_KEY, lit(ORDER), "order_ms", "hour"))
            .distinct()
        )
        existing_df = orders.groupBy(*_ORDER_KEY).agg(
            struct(F.min("paid_ms").alias("paid_ms")).alias("known")
        )
        return (
            attribution.match_orders_to_payments(events, self._window_ms)
            .join(existing_df, _ORDER_KEY, "left")
            .filter("known IS NULL OR paid_ms < coalesce(known.paid_ms, paid_ms + 1)")
        )
