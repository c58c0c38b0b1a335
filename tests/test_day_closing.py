"""Test what the streaming counters scan and decode when day closing is enabled. All log lines are synthetic."""

from datetime import date

import pytest

from footfall.streaming import traffic
from tests.support import (
    T0,
    make_beacon_line,
    collect_sorted_rows,
    make_ip_rule_line,
    load_rules_from_lines,
)
from tests.test_streaming import HOUR_MS, StreamInputDir

LOG_DATE = date(2024, 12, 1)


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamInputDir(spark, tmp_path / "inbox")


def create_day_closing_job(spark, warehouse, feeds) -> traffic.CountryFlow:
    job = traffic.CountryFlow(
        warehouse,
        load_rules_from_lines(spark, make_ip_rule_line(1, 10)),
        closing=traffic.DayClosing(feeds),
    )
    job.state_partitions = 2
    return job


def test_lines_are_decoded_and_geolocated_once_and_unlisted_feeds_add_no_scan(
    spark, warehouse, inbox
):
    job = create_day_closing_job(spark, warehouse, feeds=range(4))
    plans = []
    publish = job.publish

    def publish_and_capture_plan(df, batch):
        publish(df, batch)
        plans.extend(
            query._jsq.explainInternal(False) for query in spark.streams.active
        )

    job.publish = publish_and_capture_plan
    inbox.put_rows(
        [
            (feed, feed, T0, LOG_DATE, make_beacon_line(uid=f"u{feed}"))
            for feed in range(4)
        ]
    )
    job.catch_up(inbox.lines)

    plan_nodes = plans[0].splitlines()
    assert (
        sum("FileScan" in node and "received_ms" in node for node in plan_nodes)
        == 1 + 4
    )
    assert sum("&sid=" in node for node in plan_nodes) == 1
    assert sum("BroadcastHashJoin" in node for node in plan_nodes) == 1
    assert collect_sorted_rows(job.result(), "uv", "pv", "late_events") == [(4, 4, 0)]


@pytest.mark.parametrize("feeds", [[], [0, 1]])
def test_edge_case_rows_are_counted_or_routed_to_late_events_once(
    spark, warehouse, inbox, feeds
):
    job = create_day_closing_job(spark, warehouse, feeds)
    late_received_ms = T0 + 26 * HOUR_MS
    late_line = make_beacon_line(uid="a%20b", sid=None)
    inbox.put_rows(
        [
            (0, None, T0, LOG_DATE, make_beacon_line(uid="no-feed")),
            (1, 7, T0, LOG_DATE, make_beacon_line(uid="unlisted-feed")),
            (2, 1, -1, LOG_DATE, make_beacon_line(uid="before-1970")),
            (3, 1, None, LOG_DATE, make_beacon_line(ip="0.0.0.99")),
            *[(4, 1, late_received_ms, LOG_DATE, late_line)] * 2,
            *(
                (5, 0, late_received_ms, LOG_DATE, line)
                for line in (
                    None,
                    "",
                    "garbage",
                    make_beacon_line(uid=None),
                    make_beacon_line(kw="%zz"),
                )
            ),
            (6, 0, T0, LOG_DATE, make_beacon_line(72 * HOUR_MS, en=None)),
            (7, 0, T0, LOG_DATE, f"0.0.0.5|{'9' * 15}|server|/hit.gif?en=e_pv&uid=u"),
        ]
    )
    job.catch_up(inbox.lines)

    assert collect_sorted_rows(job.result()) == [
        (LOG_DATE, "C", 0, 3, 3, 1, 0, 2),
        (LOG_DATE, "unknown", 0, 0, 0, 0, 0, 0),
    ]
    assert (
        collect_sorted_rows(job.late_events.read())
        == [
            (
                LOG_DATE,
                "C",
                "P",
                "X",
                late_received_ms,
                T0,
                "a b",
                None,
                "e_pv",
                late_line,
            )
        ]
        * 2
    )


def test_rejected_line_advances_its_feed_watermark(spark, warehouse, inbox):
    job = create_day_closing_job(spark, warehouse, feeds=[0, 1])
    state_row_counts = []
    inbox.put(make_beacon_line())
    for feeds in ([1, 7], [0, 1]):
        for feed in feeds:
            inbox.put("garbage", received=50 * HOUR_MS, feed=feed)
        inbox.put(make_beacon_line(), feed=7)
        state_row_counts.append(
            job.catch_up(inbox.lines).lastProgress.stateOperators[0].numRowsTotal
        )
    assert state_row_counts == [3, 0]
