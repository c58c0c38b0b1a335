import ipaddress
import random

import pytest

from footfall.operators import geo
from tests.support import (
    create_df,
    get_query_plan,
    collect_sorted_rows,
    make_ip_rule_line,
    load_rules_from_lines,
)


def geolocate_addresses(spark, rules, ip_numbers, **options):
    addresses_df = create_df(
        spark,
        "ip string",
        [(str(ipaddress.IPv4Address(ip_number)),) for ip_number in ip_numbers],
    )
    return rules.locate(addresses_df, **options)


@pytest.mark.parametrize(
    "broadcast_limit, join",
    [(geo.BROADCAST_LIMIT_BYTES, "BroadcastHashJoin"), (0, "SortMergeJoin")],
)
def test_range_bounds_are_inclusive_with_and_without_broadcast(
    spark, broadcast_limit, join
):
    rules = load_rules_from_lines(
        spark,
        make_ip_rule_line(21, 30, "second"),
        make_ip_rule_line(1, 10, "first"),
        make_ip_rule_line(65_530, 65_540, "third"),
    )
    expected = {
        0: "unknown",
        1: "first",
        10: "first",
        11: "unknown",
        21: "second",
        30: "second",
        31: "unknown",
    }
    expected |= {65_535: "third", 65_536: "third", 3_232_295_369: "unknown"}

    result_df = geolocate_addresses(
        spark, rules, expected, broadcast_limit=broadcast_limit
    )

    assert join in get_query_plan(result_df)
    assert collect_sorted_rows(result_df, "ip_number", "country") == list(
        expected.items()
    )


def test_malformed_and_overlapping_rules_are_reported(spark, caplog):
    rules = load_rules_from_lines(
        spark,
        make_ip_rule_line(1, 10),
        make_ip_rule_line(10, 20),
        make_ip_rule_line(21, 30),
        make_ip_rule_line(21, 30),
        "# note",
    )
    assert collect_sorted_rows(rules.ranges, "start_ip") == [(21,)]
    assert collect_sorted_rows(rules.refused, "problem", "start_ip", "line") == [
        ("malformed", None, "# note"),
        ("overlapping", 1, None),
        ("overlapping", 10, None),
    ]
    assert "1 usable, 1 malformed, 2 overlapping" in caplog.text


def test_random_rules_match_brute_force_reference(spark):
    rng = random.Random(4)
    starts = [rng.randrange(2**32 - 2**28) for _ in range(200)]
    ranges = [
        (start, start + rng.randrange(2 ** rng.randrange(28))) for start in starts
    ]
    valid_ranges = [
        a
        for a in ranges
        if not any(a != b and a[0] <= b[1] and b[0] <= a[1] for b in ranges)
    ]
    boundary_ips = sorted(
        {
            bound + offset
            for bounds in ranges
            for bound in bounds
            for offset in (-1, 0, 1)
        }
    )

    rules = load_rules_from_lines(
        spark, *(make_ip_rule_line(start, end, country=start) for start, end in ranges)
    )

    assert collect_sorted_rows(rules.ranges, "start_ip", "end_ip") == sorted(
        valid_ranges
    )
    assert collect_sorted_rows(
        geolocate_addresses(spark, rules, boundary_ips), "ip_number", "country"
    ) == [
        (
            ip,
            next(
                (str(start) for start, end in valid_ranges if start <= ip <= end),
                "unknown",
            ),
        )
        for ip in boundary_ips
    ]
