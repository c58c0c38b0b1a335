"""Query tests on small inputs with hand-computed results, covering nulls, ties and boundary values."""

import math
from datetime import date, timedelta

import pytest

from footfall.plans.catalog import QUERIES
from tests.support import (
    T0,
    assert_same_rows,
    make_beacon_line,
    event,
    collect_sorted_rows,
    make_ip_rule_line,
    write_input_tables,
)

DAY_MS = 86_400_000


def day(offset_days: int) -> date:
    return date(2024, 12, 1) + timedelta(offset_days)


def log(*lines: str, received_offset_ms: int = 0) -> list[tuple]:
    return [
        (line_id, 0, T0 + received_offset_ms, day(0), line)
        for line_id, line in enumerate(lines)
    ]


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that runs a query on the given events. Products 1-7 map to categories 1-7; 8 has none."""

    def run_query(query_name, *events, **tables):
        goods = [
            (goods_id, goods_id if goods_id < 8 else None) for goods_id in range(1, 9)
        ]
        data_dir = write_input_tables(
            tmp_path, event_log=events, goods_catalog=goods, **tables
        )
        return collect_sorted_rows(QUERIES[query_name](spark, data_dir))

    return run_query


def test_session_summary(result):
    assert result(
        "session_summary",
        event(0, city="Y"),
        event(0, en="e_s", province="Q", city="A", kw="b,x"),
        event(0, en="e_s", uid="v", province="Q", kw=" a"),
        event(1, en="e_s", kw="\u3000\t"),
        event(2, en="e_s", kw="\u00a0"),
        event(3, en="e_ad", gid="9", kw="not a search"),
        event(1999, en="e_ad", gid="9"),
        event(5, sid="t", en="E_PV", gid="1"),
        event(9000, sid=None),
    ) == [
        ("s", "C", "P", "Y", 1, 1, " a,b,x,\u00a0", "9,9"),
        ("t", "C", "P", "X", 0, 0, None, None),
    ]


def test_first_visits(result):
    assert result(
        "first_visits",
        event(-1, city="Y"),
        event(-1, en="e_ad", sid=None),
        event(5, en="e_l"),
        event(0, uid="v"),
    ) == [
        ("u", T0 - 1, day(-1), None, "C", "P", "X", True),
        ("v", T0, day(0), "s", "C", "P", "X", False),
    ]


def test_landing_and_exit_pages(result):
    assert result(
        "landing_and_exit_pages",
        event(0, url="/a?x"),
        event(0, uid="v", url="/b#y"),
        event(1, en="e_ord"),
        event(2, sid="t", url="/a"),
        event(3, sid=None, url="/a"),
        event(4, sid=None, url="/seen-only-without-a-session"),
    ) == [("/a", 2, 2, 1, 1, 1), ("/b", 1, 0, 1, 0, 0)]


def test_page_transitions(result):
    assert result(
        "page_transitions",
        event(0, url="/a"),
        event(10, url="/a?reloaded"),
        event(10, uid="v", url="/b"),
        event(5, en="e_s", url="/not-a-view"),
        event(6, url=None),
        event(7, sid=None, url="/c"),
    ) == [("/a", "/a", 1, 0.5, 10.0), ("/a", "/b", 1, 0.5, 0.0)]


def test_ordered_goods_funnel(result):
    assert result(
        "ordered_goods_funnel",
        *(
            event(0, en=event_name, gid="1")
            for event_name in ("e_pv", "e_ad", "e_ord", "e_pay")
        ),
        *(
            event(offset_ms, en=event_name, gid="2")
            for offset_ms, event_name in enumerate(
                ("e_pv", "e_ord", "e_ad", "e_pay"), start=1
            )
        ),
        event(5, en="e_ad", gid="3"),
        event(6, gid="007"),
        event(7, gid="8"),
        event(8, gid="4", sid=None),
    ) == [(1, 1, 1, 1, 1), (2, 1, 1, 0, 0)]


def test_abandoned_carts(result):
    assert result(
        "abandoned_carts",
        event(-9, en="e_ad", gid="left"),
        event(-1, en="e_ord", gid="left"),
        event(0, en="e_ad", gid="left"),
        event(-2, en="e_ad", gid="paid at once"),
        event(-2, en="e_pay", gid="paid at once", sid=None),
        event(1, en="e_ad", gid="too recent"),
        event(-3, en="e_ad", gid=" "),
        event(DAY_MS),
    ) == [("u", "left", T0, 2)]


def test_search_cart_attribution(result):
    assert result(
        "search_cart_attribution",
        event(-1, en="e_ad", gid="1"),
        event(0, en="e_s", uid="a", kw="lesser visitor"),
        event(0, en="e_s", uid="z", kw=" Red\t\u3000SHOES "),
        event(0, en="e_ad", gid="1"),
        event(1, en="e_s", kw=" "),
        event(2, en="e_ad", gid="2"),
        event(3, en="e_ad", gid=""),
        event(4, en="e_s", kw="no session", sid=None),
    ) == [("lesser visitor", 1, 0, 0), ("red shoes", 1, 2, 1)]


def test_payment_source_attribution(result):
    assert result(
        "payment_source_attribution",
        event(0, referrer="https://Ads.Example:80/x"),
        event(0, en="e_pay"),
        event(1, referrer="https://shop.example/"),
        event(2, referrer="no-scheme.example"),
        event(7 * DAY_MS, en="e_pay", sid=None),
        event(7 * DAY_MS + 1, en="e_pay"),
    ) == [
        (day(0), "ads.example", 1, 1),
        (day(7), "(direct)", 1, 1),
        (day(7), "ads.example", 1, 1),
    ]


def test_concurrent_sessions(result):
    offsets_by_session = {
        "a": (0, 5),
        "touches a": (5, 6),
        "b": (7, 2 * DAY_MS),
        "c": (8,),
        None: (5,),
    }
    events = (
        event(offset_ms, sid=sid, uid=str(sid))
        for sid, offsets in offsets_by_session.items()
        for offset_ms in offsets
    )
    assert result("concurrent_sessions", *events) == [
        (day(0), 2, T0 + 5),
        (day(1), 1, T0 + DAY_MS),
        (day(2), 1, T0 + 2 * DAY_MS),
    ]


def test_visitor_profiles(result):
    assert result(
        "visitor_profiles",
        event(-1, gid="2"),
        event(0, en="e_ad", gid="1", province="Z"),
        event(0, en="e_pay", gid="02", province="Q", sid=None),
        event(0, uid="v", gid="8", sid=None),
    ) == [
        ("u", T0 - 1, T0, 2, 1, 1, 1, 1, "Q", 1),
        ("v", T0, T0, 1, 0, 1, 0, 0, "P", None),
    ]


def test_rolling_active_users(result):
    rows = result("rolling_active_users", event(0), event(30 * DAY_MS, uid="v"))
    expected_counts = [(1, 1, 1), *[(0, 1, 1)] * 6, *[(0, 0, 1)] * 23, (1, 1, 1)]
    assert rows == [
        (day(offset_days), *counts)
        for offset_days, counts in enumerate(expected_counts)
    ]


def test_weekly_retention(result):
    assert result(
        "weekly_retention",
        event(-1),
        event(0),
        event(14 * DAY_MS),
        event(-7 * DAY_MS, uid="v"),
    ) == [
        (day(-7), 0, 2, 2, 1.0),
        (day(-7), 1, 1, 2, 0.5),
        (day(-7), 3, 1, 2, 0.5),
    ]


def test_new_and_returning_visitors(result):
    assert result(
        "new_and_returning_visitors",
        event(0),
        event(7 * DAY_MS, en="e_l"),
        event(15 * DAY_MS),
    ) == [
        (day(0), 1, 1, 0, 0),
        (day(7), 1, 0, 1, 0),
        (day(15), 1, 0, 0, 1),
    ]


def test_traffic_spikes(result):
    daily_uv_by_province = {
        "P": [5, 5, 5, 5, 0, 0, 0, 10],
        "Q": [0, 0, 0, 0, 9, 9, 9, 4],
        "R": [6] * 7 + [11],
    }
    events = [
        event(offset_days * DAY_MS, province=province, uid=f"{province}{visitor}")
        for province, counts in daily_uv_by_province.items()
        for offset_days, count in enumerate(counts)
        for visitor in range(count)
    ]
    assert result("traffic_spikes", *events) == [
        ("P", day(7), 10, 5, True),
        ("Q", day(7), 4, 0, False),
        ("R", day(7), 11, 6, False),
    ]


def test_period_location_flow(result):
    rows = result(
        "period_location_flow",
        event(31 * DAY_MS - 1, en="e_l"),
        event(31 * DAY_MS),
        event(31 * DAY_MS + 1, sid=None),
    )
    metrics_2024 = (1, 1, 0, 1, 1)
    metrics_2025 = (0, 1, 2, 1, 1)
    periods = [
        ("month", date(2024, 12, 1), metrics_2024),
        ("month", date(2025, 1, 1), metrics_2025),
        ("season", date(2024, 10, 1), metrics_2024),
        ("season", date(2025, 1, 1), metrics_2025),
        ("week", date(2024, 12, 29), (1, 1, 2, 1, 0)),
        ("year", date(2024, 1, 1), metrics_2024),
        ("year", date(2025, 1, 1), metrics_2025),
    ]
    locations = [("C", "P", "X"), ("C", "P", "all"), ("C", "all", "all")]
    assert rows == [
        (period_type, start, *location, *metrics)
        for period_type, start, metrics in periods
        for location in locations
    ]


def test_device_uv_cube(result):
    rows = result("device_uv_cube", event(0, b_n="fox"), event(1, en="e_s"))
    assert len(rows) == 12
    assert [row for row in rows if row[0] in ("", "b_n")] == [
        ("", None, None, None, 1, 1),
        ("b_n", None, None, None, 1, 0),
        ("b_n", "fox", None, None, 1, 1),
    ]


def test_top_category_sessions(result):
    assert result(
        "top_category_sessions",
        *(event(n, sid=f"s{n}", gid="7") for n in range(11)),
        event(20, gid="1", sid=None),
        *(event(20 + gid, gid=str(gid)) for gid in range(2, 7)),
        event(30, en="e_ad", gid="6"),
    ) == [
        *((category, 1, "s", 1) for category in (2, 3, 6)),
        *(
            (7, rank, f"s{n}", 1)
            for rank, n in enumerate([0, 1, 10, 2, 3, 4, 5, 6, 7, 8], start=1)
        ),
    ]


def test_top_search_keywords(result):
    searches = [
        event(offset_ms, en="e_s", kw=kw)
        for offset_ms, kw in enumerate([" É ", "é", "\t", None, *"abcdefghij"])
    ]
    assert result("top_search_keywords", *searches, event(0, kw="j")) == [
        ("P", 1, "é", 2, 1),
        *(
            ("P", rank, keyword, 1, 1)
            for rank, keyword in enumerate("abcdefghi", start=2)
        ),
    ]


def test_log_lateness(result):
    log_rows = log(
        *(make_beacon_line(offset_ms) for offset_ms in range(-98, 2)), "garbage"
    )
    assert result("log_lateness", access_log=log_rows) == [
        (day(0), 0, 100, 98, day(-1), 48, 97, 98)
    ]


def test_request_param_profile(result):
    log_rows = log(
        make_beacon_line(x="overridden") + "&x=%F0%9F%98%80&X=ab&=e",
        make_beacon_line(x="+"),
    )
    rows = result("request_param_profile", access_log=[*log_rows, log_rows[0]])
    assert [row[:4] for row in rows if row[0] not in ("en", "uid", "sid")] == [
        ("", 1, 1, 1),
        ("X", 1, 1, 2),
        ("x", 2, 2, 1),
    ]


def test_reconcile_live_and_batch(result):
    log_rows = log(
        make_beacon_line(),
        make_beacon_line(),
        make_beacon_line(DAY_MS, ip="9.9.9.9", en="e_l", sid=None),
    )
    assert result(
        "reconcile_live_and_batch",
        access_log=log_rows,
        ip_rule_lines=[(make_ip_rule_line(1, 10),)],
    ) == [
        (day(0), "C", 0, 0, 2, 1, 1, 1, False),
        (day(1), "unknown", 1, 1, 0, 0, 0, 0, True),
    ]


def test_time_to_first_order(result):
    assert result(
        "time_to_first_order",
        event(0, uid="quick"),
        event(DAY_MS - 1, uid="quick", en="e_ord", country="elsewhere"),
        event(0, uid="slow"),
        event(DAY_MS, uid="slow", en="e_ord"),
        event(0, uid="never"),
        event(2 * DAY_MS, uid="just arrived"),
    ) == [("C", 0, 4, 1, 1, 0.25), ("C", 1, 2, 1, 0, 0.625), ("C", 2, 1, 0, 1, 0.625)]


def test_trial_readout(result):
    log_rows = log(
        make_beacon_line(0, uid="ordered before", en="e_ord"),
        make_beacon_line(1, uid="ordered before", trial="b"),
        make_beacon_line(1, uid="ordered before", trial="a"),
        make_beacon_line(0, uid="orders at once", en="e_ord", trial="b"),
        make_beacon_line(1, uid="orders at once", trial="a"),
        make_beacon_line(0, uid="idle", trial="c"),
        make_beacon_line(0, uid="never exposed", en="e_ord"),
    )
    expected = [
        ("a", 1, 0, 0.0, None),
        ("b", 1, 1, 1.0, math.sqrt(2)),
        ("c", 1, 0, 0.0, None),
    ]
    assert_same_rows(result("trial_readout", access_log=log_rows), expected)
