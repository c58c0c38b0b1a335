from datetime import date

from pyspark.sql.functions import col

from footfall.functions import numbers, text, time, web
from tests.support import create_df


def apply_column_function(spark, data_type, function, values):
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(df.select("value", function(col("value"))).collect())


def test_blank_includes_whitespace_but_not_non_breaking_spaces(spark):
    expected = {
        None: False,
        "": False,
        " \t\x1f\u3000\u2028": False,
        "\u00a0": True,
        "\u202f": True,
        " x": True,
    }
    assert apply_column_function(spark, "string", text.not_blank, expected) == expected


def test_weeks_start_on_sunday_and_week_one_contains_january_first(spark):
    expected = {date(2018, 10, 18): 42, date(2018, 12, 30): 1, date(2019, 1, 6): 2}
    expected |= {date(2021, 1, 1): 1, date(2022, 12, 31): 53}
    assert apply_column_function(spark, "date", time.week_number, expected) == expected


def test_day_of_uses_given_time_zone_instead_of_session_time_zone(spark):
    epoch_ms = 1_545_580_800_000
    assert apply_column_function(spark, "bigint", time.day_of, [epoch_ms, -1]) == {
        epoch_ms: date(2018, 12, 23),
        -1: date(1969, 12, 31),
    }
    shanghai_dates = apply_column_function(
        spark,
        "bigint",
        lambda ms: time.day_of(ms, "Asia/Shanghai"),
        [epoch_ms - 1, epoch_ms],
    )
    assert shanghai_dates == {
        epoch_ms - 1: date(2018, 12, 23),
        epoch_ms: date(2018, 12, 24),
    }


def test_parse_local_time_requires_valid_date_and_exact_format(spark):
    expected = {
        "2018-12-24 00:00:00": 1_545_580_800_000,
        "2018-11-31 00:00:00": None,
        "2018-12-24 0:00:00": None,
    }
    assert (
        apply_column_function(
            spark,
            "string",
            lambda value: time.parse_local_time(value, "Asia/Shanghai"),
            expected,
        )
        == expected
    )


def test_ratios_are_rounded_half_up_exactly(spark):
    df = create_df(spark, "a bigint, n bigint", [(3, 200), (29, 200), (1, 3), (0, 0)])
    assert [row[0] for row in df.select(numbers.rounded_ratio("a", "n")).collect()] == [
        0.02,
        0.15,
        0.33,
        None,
    ]


def test_converts_ipv4_addresses_to_integers(spark):
    expected = {"192.168.233.201": 3_232_295_369, "000.0.0.010": 10}
    expected |= {"1.2.3": None, "1.2.3.256": None, "1.2.3.4\n": None}
    assert apply_column_function(spark, "string", web.ipv4_number, expected) == expected


def test_first_matching_platform_rule_takes_precedence(spark):
    expected = {
        "CriOS": "ios",
        "Linux; Android": "android",
        "Windows NT": "pc",
        "iPhone OS": "other",
        None: "other",
    }
    assert apply_column_function(spark, "string", web.platform_of, expected) == expected
