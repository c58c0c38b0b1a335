"""Small input tables full of edge cases. All data, including the malformed lines, is synthetic.

Values are sampled from short lists so that ties, identical timestamps and exact boundary values are common.
"""

import json
import random
from datetime import date, timedelta
from urllib.parse import quote_plus

from tests.support import T0, make_beacon_line, event, make_ip_rule_line

DAY_MS = 86_400_000
HOT_KEY = "busy"

EVENT_NAMES = (
    ["e_pv"] * 6
    + ["e_ad"] * 4
    + ["e_s", "e_ord", "e_pay"] * 2
    + ["e_l", "E_PV", "pre_pv"]
)
VISITOR_IDS = [HOT_KEY] * 4 + ["a", "A", " a", "é", "\U0001f600", "\uff5e", "10", "2"]
SESSION_IDS = [HOT_KEY] * 7 + [None, None, "", "0.0.0.5"] + [f"s{i}" for i in range(10)]
GOODS_IDS = ["1", "2", "3", "7", "10", "11"] * 3
GOODS_IDS += [None, "", " ", "\u3000", "\u00a0", "007", "0", "2147483647", "x,y", "99"]
KEYWORDS = [
    None,
    "",
    "\t",
    "\u3000",
    "\u00a0",
    "Red  Shoe",
    " red\u3000shoe ",
    "a,b",
    "ÉTÉ",
    "été",
]
LOCATIONS = [
    ("C", "P", "X"),
    ("C", "P", "Y"),
    ("C", "P", ""),
    ("C", "", ""),
    ("D", "P", "X"),
    ("C", "all", "all"),
    ("C", "all", "X"),
    ("C", "P", "all"),
    ("unknown", "unknown", "unknown"),
]
IP_ADDRESSES = ["0.0.0.5"] * 4
IP_ADDRESSES += [
    "0.0.0.0",
    "000.0.0.010",
    "0.0.0.11",
    "0.0.0.25",
    "0.0.0.45",
    "0.1.0.0",
    "255.255.255.255",
]
PAGE_URLS = [None, "", "https://shop.example/", "https://shop.example/?a#b"] + [
    f"https://shop.example/goods/{goods_id}{suffix}"
    for goods_id in range(5)
    for suffix in ("", "#top?x")
]
REFERRERS = PAGE_URLS + ["HTTPS://Search.Example:80/x", "http://ads.example?u=http://b"]
REFERRERS += ["no-scheme", "x:///", "a://SHOP.example"]
START_OFFSETS_MS = [
    0,
    DAY_MS - 60_000,
    3 * DAY_MS,
    7 * DAY_MS,
    8 * DAY_MS,
    15 * DAY_MS,
    22 * DAY_MS,
    31 * DAY_MS - 120_000,
]
EVENT_OFFSETS_MS = [
    0,
    0,
    1,
    3_999,
    4_000,
    59_999,
    60_000,
    120_000,
    240_001,
    599_999,
    600_000,
    1_800_000,
    1_800_001,
]

MALFORMED_LINES = [
    None,
    "",
    "\t\u3000",
    "\u00a0",
    "|||",
    " |||",
    "0.0.0.5|1733011200|server",
    "0.0.0.5|1733011200|server|",
    "0.0.0.5|1733011200|server|/a?en=x&uid=u|extra",
    "0.0.0.5|1733011200.|server|/a?en=x&uid=u",
    "0.0.0.5| 1733011200|server|/a?en=x&uid=u",
    "0.0.0.5|17330112000|server|/a?en=x&uid=u",
    "0.0.0.5|１７|server|/a?en=x&uid=u",
    "0.0.0.256|1733011200|server|/a?en=x&uid=u",
    "0.0.0.5.|1733011200|server|/a?en=x&uid=u",
    "0.0.0.5|1733011200|server| ",
    "0.0.0.5|1733011200|server|/a?en=x&uid=u&url=x?y",
    "0.0.0.5|1733011200|server|/a?en=x&uid=u&kw=%zz",
    "0.0.0.5|1733011200|server|/a?en=x&uid=u&kw=%+1",
    "0.0.0.5|1733011200|server|/a?en=x&uid=u&%4=1",
    "0.0.0.5|1733011200|server|/a?en=x&uid=",
    "0.0.0.5|1733011200|server|/a?EN=x&uuid=u",
]
EDGE_CASE_LINES = [
    " \t0.0.0.5 |17.9999|| /a?en=x&uid=u \x01|||",
    "0.0.0.5|1733011200.5|server|?&&en=x&uid=u&a=1&a=2&b=&c=x=%zz&d=v==&=v&e=p+q%20%E4%B8%AD&&??",
    "0.0.0.5|1733011200.6|server|/a?en=x&%65n=e_pv&u%69d=v&uid=&kw=%FF%E4%B8x%26gid%3D1&ip=9.9.9.9&country=Z",
    "0.0.0.5|1733011200.7|server|/a?en=e_s&uuid=old&gid=phone",
    "0.0.0.5|1733011200.8|server|/a?en=e_s&uuid=old&uid=new&gid=7&kw=%2520",
    "0.0.0.5|4102444800|server|/a?en=e_pv&uid=from-the-future&sid=s1",
]


def build_edge_case_tables() -> dict[str, list]:
    choice = random.Random(7).choice
    events = _events(choice)
    return {
        "event_log": events,
        "access_log": _build_access_log(choice, events),
        "text_feed": [
            (feed, T0 + offset_ms, line)
            for feed in (0, 3, 3)
            for offset_ms in (0, 1_999, 2_000, 700_000)
            for line in (None, "", "   ", " a  b ", "a\tb A", "a \t")
        ],
        "goods_catalog": [
            (-1, 1),
            (0, 1),
            (1, 1),
            (2, 1),
            (3, 2),
            (7, 3),
            (10, None),
            (11, -4),
            (12, 5),
            (2147483647, 6),
        ],
        "ip_rule_lines": [(line,) for line in _build_ip_rule_lines()],
        "report_tasks": list(enumerate(_build_task_parameters(), start=-1)),
        "dimension_date": [
            (date_id, 2024, 4, 12, 49, day, date(2024, 12, day), "day")
            for date_id, day in [(9, 1), (4, 1), (2, 3)]
        ],
        "dimension_location": [
            (8, "C", "all", "all"),
            (3, "C", "all", "all"),
            (5, "gone", "all", "all"),
        ],
        "prior_location_flow": [
            (date_id, location_id, 9, 9, 9, 9, 9, date(2025, 5, 5))
            for date_id in (1, 2, 4, 9)
            for location_id in (3, 5, 8, 9)
        ],
        "prior_area_products": [
            (task_id, "P", "old", 9, "X,") for task_id in (0, 2, 2, 5, 5, 99)
        ],
    }


def _events(choice) -> list[dict]:
    random_events = [
        event(
            choice(START_OFFSETS_MS) + choice(EVENT_OFFSETS_MS),
            uid=choice(VISITOR_IDS + [""]),
            sid=choice(SESSION_IDS),
            en=choice(EVENT_NAMES),
            gid=choice(GOODS_IDS),
            kw=choice(KEYWORDS),
            ip=choice(IP_ADDRESSES + ["1.2.3", " 0.0.0.5"]),
            url=choice(PAGE_URLS),
            referrer=choice(REFERRERS),
            b_n=choice([None, "fox", "Fox"]),
            os_n=choice([None, "win"]),
            b_usa=choice(
                [
                    None,
                    "CriOS",
                    "Linux; Android",
                    "Android; Kiosk",
                    "WINDOWS NT",
                    "iPhone OS",
                ]
            ),
            **dict(zip(("country", "province", "city"), choice(LOCATIONS))),
        )
        for _ in range(400)
    ]
    short_visits = [
        event(
            choice(START_OFFSETS_MS) + step * 2_500,
            uid=f"v{n}",
            sid=f"v{n}",
            ip=f"9.9.9.{n // 2}",
        )
        | {
            "en": choice(EVENT_NAMES),
            "gid": choice(GOODS_IDS),
            "url": choice(PAGE_URLS),
        }
        for n in range(300)
        for step in range(n % 4 + 1)
    ]
    crawler_events = [
        event(570_000 + n * 2_500, uid="crawler", sid=None, ip="8.8.8.8")
        for n in range(40)
    ]
    return list(
        {
            (e["access_time"], e["uid"], e["en"]): e
            for e in random_events + short_visits + crawler_events
        }.values()
    )


def _build_access_log(choice, events: list[dict]) -> list[tuple]:
    def sample_url_encoded(values):
        value = choice(values)
        return value and quote_plus(value)

    arrivals = [
        (choice(START_OFFSETS_MS[:3]), line)
        for line in MALFORMED_LINES + EDGE_CASE_LINES
    ]
    for _ in range(400):
        offset_ms = choice(START_OFFSETS_MS[:3]) + choice(EVENT_OFFSETS_MS)
        params = {
            "uid": sample_url_encoded(VISITOR_IDS),
            "sid": sample_url_encoded(SESSION_IDS),
            "gid": sample_url_encoded(GOODS_IDS),
            "kw": sample_url_encoded(KEYWORDS),
        }
        delay_ms = choice(
            [-5, 0, 0, 900, 900, 70_000, 2 * 3_600_000 + 60_000, 4 * DAY_MS]
        )
        arrivals.append(
            (
                offset_ms + delay_ms,
                make_beacon_line(
                    offset_ms, choice(IP_ADDRESSES), en=choice(EVENT_NAMES), **params
                ),
            )
        )
    arrivals += [
        (
            DAY_MS,
            make_beacon_line(
                e["access_time"] - T0, uid=e["uid"], en=e["en"], sid="resent"
            ),
        )
        for e in events[-45:-35]
    ]
    rows = [
        (
            line_id,
            choice([0, 0, 1, 3]),
            T0 + offset_ms,
            date(2024, 12, 1) + timedelta(offset_ms // DAY_MS),
            line,
        )
        for line_id, (offset_ms, line) in enumerate(arrivals)
    ]
    return rows + rows[::9]


def _build_ip_rule_lines() -> list[str]:
    valid = [
        make_ip_rule_line(1, 10),
        make_ip_rule_line("0000000001", 10),
        make_ip_rule_line(21, 30, '"C', "", ""),
        make_ip_rule_line(11, 11, city="all"),
    ]
    wide = [
        make_ip_rule_line(65_530, 65_540, city="Y"),
        "a|b|4000000000|4294967295|continent|D|P|",
    ]
    overlapping = [
        make_ip_rule_line(40, 100),
        make_ip_rule_line(41, 42),
        make_ip_rule_line(100, 101),
        make_ip_rule_line(200, 201),
        make_ip_rule_line(200, 201, "D"),
    ]
    malformed = [
        "",
        "# comment",
        "a|b|0|0|continent|C|P",
        make_ip_rule_line(9, 8),
        make_ip_rule_line(" 0", 0),
        make_ip_rule_line(0, 4294967296),
    ]
    return valid + wide + overlapping + malformed


def _build_task_parameters() -> list[str | None]:
    def make_date_range_json(start, end) -> str:
        return json.dumps(
            {"startDate": start, "endDate": end, "other": {"startDate": 1}}
        )

    valid = make_date_range_json("2024-12-01 00:00:00", "2024-12-01 00:10:00")
    return [
        make_date_range_json("0001-01-01 00:00:00", "9999-12-31 23:59:59"),
        valid,
        f" {valid}\n",
        make_date_range_json("2024-12-09 00:00:00", "2024-12-02 00:00:00"),
        make_date_range_json("2024-12-01 00:00:04", "2024-12-16 00:01:00"),
        make_date_range_json("2024-06-01 00:00:00", "2024-06-02 00:00:00"),
        None,
        valid[:-1],
        valid + " trailing",
        valid + "}",
        f"{valid}],[{valid}",
        f"{valid},{valid}",
        valid.replace('"other"', "other"),
        f"[{valid}]",
        valid.replace('"', "'"),
        make_date_range_json("2024-12-01", "2024-12-02"),
        make_date_range_json("2024-11-31 00:00:00", "2024-12-02 00:00:00"),
        make_date_range_json("2024-12-01 00:00:00", "2024-12-02 24:00:00"),
        make_date_range_json("2024-12-01T00:00:00", "2024-12-02 00:00:00"),
        make_date_range_json("2024-12-01 00:00:00", None),
        make_date_range_json(1733011200, 1733111200),
    ]
