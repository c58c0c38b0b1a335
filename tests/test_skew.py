"""Tests that the skew-resistant operators match the equivalent plain window function or join."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, last, lit, nullif, spark_partition_id

from footfall.operators import commerce, sessions, skew
from footfall.runtime import materialize, clone_session
from tests.support import collect_sorted_rows, session_setting


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame with key 0 in a third of the rows, duplicate times and mostly null values."""
    return spark.range(3000).selectExpr(
        "id",
        "IF(id % 3 = 0, 0, id % 50) AS key",
        "hash(id) % 700 AS time",
        "IF(hash(id, 1) % 9 = 0, id, NULL) AS value",
    )


@pytest.mark.parametrize("value", ["value", "always"])
def test_previous_value_matches_window_across_time_slices(rows, value):
    rows = rows.withColumn("always", col("id"))
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("time", "id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = rows.withColumn(
        "previous", last(value, ignorenulls=True).over(preceding_window)
    )
    assert collect_sorted_rows(
        skew.with_previous_value(rows, ["key"], ["time", "id"], value, slice_ms=10)
    ) == collect_sorted_rows(expected_df)


def test_running_total_matches_window_across_range_buckets(rows):
    amounts_df = rows.groupBy("key", "time").agg(F.sum("id").alias("amount"))
    key_window = Window.partitionBy("key")
    expected_df = amounts_df.select(
        "*",
        F.sum("amount").over(key_window.orderBy("time")),
        F.sum("amount").over(key_window),
    )
    assert collect_sorted_rows(
        skew.with_running_total(amounts_df, ["key"], "time", "amount", width=16)
    ) == collect_sorted_rows(expected_df)


def test_salted_join_neither_adds_nor_drops_rows(rows):
    group_stats_df = rows.groupBy("key").count().filter("key != 1")
    joined_df = skew.join_group_stats(
        rows, group_stats_df, ["key"], size="count", rows_per_salt=100
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        rows.join(group_stats_df, "key")
    )


@pytest.fixture
def small_partitions(spark):
    """Disable AQE partition coalescing and auto-broadcast joins so small test data spans multiple partitions."""
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
            yield


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_matches_plain_join(spark, rows, how, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 100)
    rows = rows.withColumn("key", nullif("key", lit(2)))
    lookup_df = spark.range(60).selectExpr("id % 40 AS key", "id AS found")
    assert collect_sorted_rows(
        skew.skew_join(rows, lookup_df, "key", "id", how)
    ) == collect_sorted_rows(rows.join(lookup_df, "key", how))


def test_join_category_distributes_hot_key_without_broadcast_or_aqe(
    spark, small_partitions, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 200)
    non_aqe_session = clone_session(spark, {"spark.sql.adaptive.enabled": "false"})
    events_df = non_aqe_session.range(30_000).selectExpr(
        "id AS access_time", "string(IF(id % 3 = 0, 0, id % 1000)) AS gid"
    )
    goods_df = non_aqe_session.range(1000).selectExpr(
        "string(id) AS gid", "id % 7 AS category_id"
    )
    joined_df = commerce.join_category(events_df, goods_df, spread_by="access_time")
    rows_per_partition = Counter(
        partition_id
        for (partition_id,) in joined_df.select(spark_partition_id()).collect()
    )
    assert (
        rows_per_partition.total() == 30_000
        and max(rows_per_partition.values()) < 30_000 / 5
    )


def test_row_numbers_are_consecutive_across_partitions(rows, small_partitions):
    numbered_df = skew.with_row_number(rows, [desc("id")], "number", first=11)
    assert len(numbered_df.inputFiles()) > 1
    assert collect_sorted_rows(numbered_df, "id", "number") == [
        (n, 3010 - n) for n in range(3000)
    ]


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: skew.with_previous_value(df, ["uid"], ["access_time"], "en"),
        lambda df: skew.with_running_total(
            df, ["uid"], "access_time", "id", width=100_000
        ),
        lambda df: skew.join_group_stats(
            df, df.groupBy("uid").count(), ["uid"], "count", rows_per_salt=100
        ),
        sessions.sessionize,
    ],
    ids=["previous", "running total", "join", "sessionize"],
)
def test_hot_key_is_distributed_across_partitions(spark, small_partitions, operator):
    single_visitor_df = spark.range(30_000).selectExpr(
        "id", "'busy' AS uid", "id * 9000 AS access_time", "'e_pv' AS en"
    )
    events_df = materialize(single_visitor_df, "one-visitor")
    rows_per_partition = Counter(
        row.task
        for row in operator(events_df)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert max(rows_per_partition.values()) < 30_000 / 4
