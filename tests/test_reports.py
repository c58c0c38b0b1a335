"""Tests for the session, product and traffic reports and their report tasks, using hand-computed cases."""

import json
import random
import re
from datetime import date, datetime, timedelta

import pytest

from footfall.jobs.reports import TaskReports, record_invalid_tasks
from footfall.operators import audience, commerce, selection, sessions, traffic
from footfall.operators.tasks import load_tasks
from footfall.sources import dataset
from footfall.storage.event_store import EventStore
from footfall.storage.schemas import INVALID_TASKS
from tests.support import (
    T0,
    event,
    create_events_df,
    create_df,
    get_query_plan,
    collect_sorted_rows,
)


def make_task_rows(ranges):
    """Build task rows from `ranges`, which maps task IDs to (start, end) offsets in milliseconds from T0."""

    def format_timestamp(offset_ms):
        return str(datetime(2024, 12, 1) + timedelta(milliseconds=offset_ms))

    return [
        (
            task_id,
            json.dumps(
                {"startDate": format_timestamp(start), "endDate": format_timestamp(end)}
            ),
        )
        for task_id, (start, end) in ranges.items()
    ]


def test_duration_histogram_bucket_boundaries(spark):
    durations_s = [0, 3, 4, 6, 7, 9, 10, 30, 31, 60, 61, 180, 181, 600, 601, 1800, 1801]
    events = [
        event(offset_ms, sid=str(duration_s))
        for duration_s in durations_s
        for offset_ms in (0, 1000 * duration_s + 999)
    ]
    spans_df = sessions.compute_session_spans(create_events_df(spark, events))
    counts = dict(
        sessions.compute_histogram(
            spans_df, "duration_s", sessions.DURATION_RANGES, "range"
        ).collect()
    )
    assert counts == dict(zip(sessions.DURATION_RANGES, [2] * 8 + [1]))


def test_depth_histogram_bucket_boundaries_and_zero_page_views(spark):
    depths = [0, 1, 3, 4, 6, 7, 9, 10, 30, 31, 60, 61]
    events = [
        event(n, sid=str(depth), en="e_pv" if n else "e_l")
        for depth in depths
        for n in range(depth + 1)
    ]
    spans_df = sessions.compute_session_spans(create_events_df(spark, events))
    counts = dict(
        sessions.compute_histogram(
            spans_df, "page_views", sessions.DEPTH_RANGES, "range"
        ).collect()
    )
    assert counts == dict(zip(sessions.DEPTH_RANGES, [2] * 5 + [1]))


def test_gap_of_exactly_two_minutes_does_not_split_session(spark):
    result_df = sessions.sessionize(
        create_events_df(spark, [event(0), event(120_000), event(240_001)])
    )
    assert collect_sorted_rows(result_df, "session_no", "session_start_ms") == [
        (1, T0),
        (1, T0),
        (2, T0 + 240_001),
    ]


def test_top_products_breaks_ties_lexicographically(spark):
    events = [
        event(en="e_ad", gid=gid, city=city)
        for gid in ("2", "3", "10", "11")
        for city in ("b", "", "a")
    ]
    top_products_df = commerce.get_top_products(
        commerce.count_carts_by_province(create_events_df(spark, events))
    )
    assert collect_sorted_rows(top_products_df) == [
        ("P", gid, 3, "a,b") for gid in ("10", "11", "2")
    ]


def test_category_with_only_non_funnel_events_has_zero_counts(spark):
    goods_df = create_df(spark, "gid string, category_id bigint", [("7", 1), ("8", 2)])
    events_df = create_events_df(
        spark, [event(en="e_share", gid="7"), event(gid="007"), event(gid="08")]
    )
    assert collect_sorted_rows(
        commerce.compute_category_funnel(events_df, goods_df)
    ) == [(1, 0, 0, 0, 0)]


def test_cross_city_session_bounces_at_city_level_only(spark):
    flow_df = traffic.compute_daily_flow(
        create_events_df(spark, [event(0, city="X"), event(1, city="Y")])
    )
    day = date(2024, 12, 1)
    assert collect_sorted_rows(flow_df) == [
        (day, "C", "P", "X", 0, 1, 1, 1, 1),
        (day, "C", "P", "Y", 0, 1, 1, 1, 1),
        (day, "C", "P", "all", 0, 1, 2, 1, 0),
        (day, "C", "all", "all", 0, 1, 2, 1, 0),
    ]


def test_scan_events_includes_start_and_excludes_end(spark):
    events_df = create_events_df(spark, [event(-1), event(0), event(999), event(1000)])
    assert collect_sorted_rows(
        selection.scan_events(events_df, T0, T0 + 1000), "access_time"
    ) == [(T0,), (T0 + 999,)]


@pytest.mark.parametrize(
    "task_id, complaint",
    [("abc", "not a number"), ("1.0", "not a number"), (404, "unknown")],
)
def test_load_tasks_rejects_invalid_task_ids(spark, odd_data, task_id, complaint):
    with pytest.raises(ValueError, match=complaint):
        load_tasks(dataset.table(spark, odd_data, "report_tasks"), [1, task_id])


def test_invalid_tasks_are_logged_and_skipped(spark, caplog):
    tasks_df = create_df(
        spark,
        "task_id bigint, task_param string",
        [(1, json.dumps({"startDate": "2024-12-01 00:00:00"}))],
    )
    tasks = load_tasks(tasks_df)
    assert tasks.ids() == []
    assert "skipping task 1: endDate" in caplog.text


def test_scan_events_treats_none_as_unbounded(spark):
    events_df = create_events_df(spark, [event(-T0 - 1), event(0), event(10**13)])
    counts = [
        selection.scan_events(events_df, *bounds).count()
        for bounds in [(None, None), (T0, None), (None, T0)]
    ]
    assert counts == [3, 2, 1]


def test_many_tasks_push_down_time_ranges_and_record_all_invalid_tasks(
    spark, warehouse, caplog
):
    gap_ms = 55 * 86_400_000
    ranges = {
        n: (n % 2 * gap_ms + n // 2 * 1000, n % 2 * gap_ms + n // 2 * 1000 + 3000)
        for n in range(200)
    }
    task_rows = make_task_rows(ranges)
    tasks = load_tasks(
        create_df(
            spark,
            "task_id bigint, task_param string",
            task_rows + [(n, "{") for n in range(200, 270)],
        )
    )
    event_offsets = [
        base + offset_ms
        for base in (0, gap_ms // 2, gap_ms)
        for offset_ms in (-1, 0, 2999, 3000, 50_500, 101_999, 102_000)
    ]
    store = EventStore(warehouse)
    store.replace_days(create_events_df(spark, map(event, event_offsets)))

    selected_df = tasks.events(store.read())

    pushed_filters = next(
        line
        for line in get_query_plan(selected_df).splitlines()
        if line.startswith("PushedFilters")
    )
    assert [int(bound) - T0 for bound in re.findall(r"\d{13}", pushed_filters)] == [
        0,
        101_999,
        gap_ms,
        gap_ms + 101_999,
    ]
    assert "Join" not in get_query_plan(selected_df)
    expected = [
        (n, T0 + offset_ms)
        for n, (start, end) in ranges.items()
        for offset_ms in event_offsets
        if start <= offset_ms < end
    ]
    assert collect_sorted_rows(selected_df, "task_id", "access_time") == expected
    record_invalid_tasks(tasks, warehouse)
    assert collect_sorted_rows(warehouse.table(INVALID_TASKS).read(), "task_id") == [
        (n,) for n in range(200, 270)
    ]
    assert caplog.text.count("skipping task") == 70


def test_overlapping_task_reports_match_per_task_aggregation(spark):
    rng, hour_ms = random.Random(1), 3_600_000
    ranges = {
        7 * n - 50: (rng.randrange(40) * hour_ms, rng.randrange(10, 50) * hour_ms)
        for n in range(150)
    }
    tasks = load_tasks(
        create_df(spark, "task_id bigint, task_param string", make_task_rows(ranges))
    )
    choices = {
        "uid": [None, *"abcdefghijklmnop"],
        "sid": [None, *"abcdefghijklmnop"],
        "en": ["e_l", "e_pv", "e_ad", "e_ord", "e_pay"],
        "gid": [None, *"12345"],
        "province": [None, "P", "Q"],
        "city": [None, "", "X", "Y"],
        "b_n": [None, "B"],
    }
    event_offsets = [rng.randrange(52) * hour_ms - rng.randrange(2) for _ in range(300)]
    events_df = create_events_df(
        spark,
        [
            event(offset_ms, **{k: rng.choice(v) for k, v in choices.items()})
            for offset_ms in event_offsets
        ],
    )
    goods_df = create_df(
        spark,
        "gid string, category_id bigint",
        [("1", 1), ("2", 1), ("3", 2), ("4", None)],
    )

    reports = TaskReports(tasks, events_df, goods_df)
    task_events_df = tasks.events(events_df)
    group_cols = ["task_id"]

    for report_df, expected_df in [
        (
            reports.session_statistics,
            sessions.compute_session_stats(
                sessions.compute_session_spans(task_events_df, group_cols),
                tasks.valid.select(group_cols),
            ),
        ),
        (
            reports.daily_new_users(),
            audience.count_new_users(task_events_df, [*group_cols, "event_date"]),
        ),
        (
            reports.province_uv(),
            audience.count_visitors(task_events_df, [*group_cols, "province"]),
        ),
        (
            reports.daily_browser_uv(),
            audience.count_visitors(task_events_df, [*group_cols, "event_date", "b_n"]),
        ),
        (
            reports.top5_categories(),
            commerce.get_top_categories(
                commerce.compute_category_funnel(task_events_df, goods_df, group_cols),
                group_cols,
            ),
        ),
        (
            reports.area_top3_products(),
            commerce.get_top_products(
                commerce.count_carts_by_province(task_events_df, group_cols), group_cols
            ),
        ),
    ]:
        assert report_df.dtypes == expected_df.dtypes
        assert collect_sorted_rows(report_df) == collect_sorted_rows(expected_df) != []
