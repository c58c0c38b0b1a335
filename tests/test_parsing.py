"""Test parsing raw log lines into events. The malformed lines are synthetic."""

import random
import re
from urllib.parse import unquote_plus

import pytest

from footfall.functions.query_string import with_parameter_map
from footfall.operators import parsing, quality
from tests.support import T0, make_beacon_line, create_df, collect_sorted_rows

REJECTION_REASONS = {
    None: "blank",
    "\t\u3000": "blank",
    "\u00a0": "field_count",
    "1.2.3.4|1|server": "field_count",
    "1.2.3.4|1|server|": "field_count",
    "1.2.3.4|1|server|/a?en=x&uid=u|more": "field_count",
    "1.2.x.4|abc|server|/a?en=x&uid=u": "bad_time",
    "1.2.3.999|1|server|/a?en=x&uid=u": "bad_ip",
    "1.2.3.4|1|server|/a?kw=%zz": "bad_escape",
    "1.2.3.4|1|server|/a?en=x&uid=u&url=x?y": "no_uid",
    "1.2.3.4|1|server|/a?uuid=u&en=": "no_en",
    "1.2.3.4|1|server|/a?en=x&uid=u||": None,
}


@pytest.fixture
def lines(spark):
    return lambda *raw_lines: create_df(
        spark, "line string", [(line,) for line in raw_lines]
    )


def test_invalid_lines_get_first_matching_reject_reason(lines):
    assert (
        dict(
            collect_sorted_rows(
                parsing.validate_lines(lines(*REJECTION_REASONS)),
                "line",
                "reject_reason",
            )
        )
        == REJECTION_REASONS
    )


def test_converts_seconds_to_exact_milliseconds(lines):
    millis_by_seconds = {
        "1539825800.145": 1539825800145,
        "1.005": 1005,
        "7": 7000,
        "7.5": 7500,
        "9999999999.99999": 9999999999999,
    }
    result = parsing.split_lines(
        lines(*(f"1.2.3.4|{seconds}|server|/" for seconds in millis_by_seconds))
    )
    assert collect_sorted_rows(result, "access_time") == [
        (millis,) for millis in sorted(millis_by_seconds.values())
    ]


def test_normalizes_legacy_page_tag_parameters(lines):
    events_df = parsing.decode_events(
        lines(make_beacon_line(en="e_s", uid=None, uuid="old", gid="phone"))
    )
    assert collect_sorted_rows(events_df, "uid", "kw", "gid") == [
        ("old", "phone", None)
    ]


def test_query_parameters_cannot_override_server_fields(lines):
    events_df = parsing.decode_events(
        lines(make_beacon_line(access_time="1") + "&ip=9.9.9.9")
    )
    assert collect_sorted_rows(events_df, "ip", "access_time") == [("0.0.0.5", T0)]


def parse_expected_parameters(request):
    url_parts = request.rstrip("?").split("?")
    items = (
        [item.rstrip("=").split("=") for item in url_parts[1].split("&")]
        if len(url_parts) == 2
        else []
    )
    key_value_pairs = [item for item in items if len(item) == 2]
    if any(
        re.search("%(?![0-9a-fA-F]{2})", text)
        for item in key_value_pairs
        for text in item
    ):
        return None
    return {unquote_plus(name): unquote_plus(value) for name, value in key_value_pairs}


def test_decoding_random_requests_matches_reference_parser(lines):
    rng = random.Random(0)
    tokens = ["&en=", "&en=", "&%65n=", "&a=", "&", "=", "?", "x", "x", "y", "é", "+"]
    tokens += ["%", "%26", "%3d", "%01", "%E4%B8", "%AD"]
    requests = [
        "/a?" + "".join(rng.choices(tokens, k=rng.randrange(9))).removeprefix("&")
        for _ in range(4000)
    ]
    parsed_df = parsing.parse_requests(
        lines(*(f"1.2.3.4|1|server|{request}" for request in requests))
    )
    events_df = parsing.with_event_columns(parsing.filter_accepted(parsed_df))
    decoded_df = with_parameter_map(events_df, "all").select("request", "en", "all")

    expected = {request: parse_expected_parameters(request) for request in requests}
    assert {request: (en, params) for request, en, params in decoded_df.collect()} == {
        request: (params.get("en"), params)
        for request, params in expected.items()
        if params is not None
    }


def test_long_line_is_not_truncated(lines):
    line = make_beacon_line(
        kw="%E4%B8%AD" * 50_000,
        **{f"p{number}": number for number in range(5000)},
        gid="last",
    )
    assert collect_sorted_rows(parsing.decode_events(lines(line)), "kw", "gid") == [
        ("中" * 50_000, "last")
    ]


def test_deduplication_keeps_all_fields_from_a_single_record(lines):
    beacon_lines = [
        make_beacon_line(sid="b", gid="1"),
        make_beacon_line(sid="a", gid="2"),
        make_beacon_line(sid="a", gid="2"),
        make_beacon_line(1, sid="b"),
    ]
    deduplicated_df = quality.deduplicate_events(
        parsing.decode_events(lines(*beacon_lines))
    )
    assert collect_sorted_rows(
        deduplicated_df, "access_time", "sid", "gid", "copies"
    ) == [(T0, "a", "2", 3), (T0 + 1, "b", None, 1)]
