"""Test that approximate queries stay within their documented error bounds."""

import bisect
import itertools

import pytest
from pyspark.sql.functions import expr

from footfall.jobs.visitor_sketches import VisitorSketches
from footfall.operators.estimates import find_heavy_hitters
from footfall.plans import estimates, live
from footfall.plans.definitions import load_sql_definition
from tests.support import event, create_events_df, collect_sorted_rows, sql


@pytest.fixture(params=["larger_shop_data", "odd_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_result(data_dir, definition_name, statement):
    """Run `statement` with the named SQL definition available as the CTE `t`, and return the sorted rows."""
    return sorted(
        sql(
            data_dir, f"WITH t AS ({load_sql_definition(definition_name)}) {statement}"
        ).fetchall()
    )


def assert_close_counts(actual, expected, num_estimates):
    """Assert that leading columns match exactly and estimates are within 5% in most rows and 15% in all rows."""
    assert [row[:-num_estimates] for row in actual] == [
        row[:-num_estimates] for row in expected
    ]
    for column in range(-num_estimates, 0):
        errors = [
            (abs(a[column] - e[column]), e[column]) for a, e in zip(actual, expected)
        ]
        assert all(error <= max(0.15 * exact, 3) for error, exact in errors)
        assert sum(
            error <= max(0.05 * exact, 2) for error, exact in errors
        ) >= 0.95 * len(errors)


def test_location_estimates(spark, data_dir):
    expected = query_exact_result(
        data_dir,
        "location_flow",
        "SELECT event_date, country, province, city, pv, uv, sn FROM t",
    )
    assert_close_counts(
        collect_sorted_rows(estimates.approx_location_uv(spark, data_dir)), expected, 2
    )


def test_period_estimates(spark, data_dir):
    expected = query_exact_result(
        data_dir,
        "history",
        """SELECT kind, start::DATE, province, count(DISTINCT event_date), count(DISTINCT uid) FROM (
               SELECT *, unnest(['week', 'month', 'year']) AS kind,
                      unnest([event_date - dayofweek(event_date)::INT, date_trunc('month', event_date),
                              date_trunc('year', event_date)]) AS start
               FROM t) GROUP BY ALL""",
    )
    assert_close_counts(
        collect_sorted_rows(estimates.approx_period_uv(spark, data_dir)), expected, 1
    )


def test_stored_sketches_merge_late_and_duplicate_events(spark, warehouse):
    sketches = VisitorSketches(warehouse)
    sketches.add(create_events_df(spark, [event(uid="a"), event(86_400_000, uid="b")]))
    sketches.add(create_events_df(spark, [event(uid="a"), event(uid="c")]))
    assert (
        collect_sorted_rows(sketches.period_visitors(), "active_days", "uv_estimate")
        == [(2, 3)] * 3
    )


def test_streaming_estimates(spark, data_dir):
    expected = query_exact_result(
        data_dir,
        "stream_enrich",
        "SELECT event_date, country, count(*) FILTER (en = 'e_pv'), count(DISTINCT uid) FROM t GROUP BY ALL",
    )
    assert_close_counts(
        collect_sorted_rows(live.stream_approx_uv(spark, data_dir)), expected, 1
    )


def test_session_quantiles(spark, data_dir):
    expected = query_exact_result(
        data_dir,
        "history",
        """SELECT day, list_sort(list(seconds)) FROM (
               SELECT min(event_date) AS day, (max(access_time) - min(access_time)) // 1000 AS seconds
               FROM t WHERE sid IS NOT NULL GROUP BY sid) GROUP BY day""",
    )
    actual = collect_sorted_rows(estimates.approx_session_quantiles(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (day, len(durations)) for day, durations in expected
    ]
    for (_, count, *quantiles), (_, durations) in zip(actual, expected):
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in durations
            assert bisect.bisect_left(durations, value) <= (probability + 0.01) * count
            assert bisect.bisect_right(durations, value) >= (probability - 0.01) * count


def test_heavy_hitters(spark, data_dir):
    actual = collect_sorted_rows(estimates.approx_heavy_hitters(spark, data_dir))
    for field in ("uid", "ip", "gid", "kw"):
        exact_counts = dict(
            query_exact_result(
                data_dir,
                "history",
                f"SELECT {field}, count(*) FROM t WHERE {field} IS NOT NULL GROUP BY 1",
            )
        )
        total = sum(exact_counts.values())
        heavy_hitters = {
            value: estimate
            for name, value, estimate, field_total in actual
            if (name, field_total) == (field, total)
        }
        assert {
            value for value, count in exact_counts.items() if 200 * count >= total
        } <= set(heavy_hitters)
        for value, estimate in heavy_hitters.items():
            assert exact_counts[value] >= 0.004 * total
            assert abs(estimate - exact_counts[value]) <= 0.001 * total


def test_finds_heavy_hitter_at_threshold_in_high_cardinality_column(spark):
    values_df = spark.range(600_000).select(
        expr("IF(id % 200 = 0, 'heavy', string(id))").alias("uid")
    )
    [(_, value, estimate, total)] = collect_sorted_rows(
        find_heavy_hitters(values_df, ["uid"])
    )
    assert (value, total) == ("heavy", 600_000)
    assert 3000 <= estimate <= 3300


def test_category_overlap(spark, data_dir):
    audiences = query_exact_result(
        data_dir,
        "attach_category",
        "SELECT category_id, list(DISTINCT uid) FROM t GROUP BY 1",
    )
    expected = list(
        itertools.combinations(
            ((category, set(uids)) for category, uids in audiences), 2
        )
    )
    actual = collect_sorted_rows(estimates.approx_category_overlap(spark, data_dir))
    assert [row[:2] for row in actual] == [(a, b) for (a, _), (b, _) in expected]
    for (*_, intersection_size, union_size), ((_, uids_a), (_, uids_b)) in zip(
        actual, expected
    ):
        assert 0 <= intersection_size <= union_size
        assert max(
            abs(intersection_size - len(uids_a & uids_b)),
            abs(union_size - len(uids_a | uids_b)),
        ) <= max(0.08 * len(uids_a | uids_b), 2)
