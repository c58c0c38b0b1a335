"""Readers for a data directory with one Parquet file or directory per input table, named `<table>.parquet`.

event_log            event history: one row per `access_time` (epoch milliseconds), `uid` and `en`
access_log           raw beacon lines, with their position, collector server, arrival time and log date
text_feed            lines of space-separated words, with their feed and arrival time
goods_catalog        `goods_id` and `cat_id`, of any integer type
ip_rule_lines        raw lines of the IP range file
report_tasks         stored report requests
dimension_date, dimension_location, prior_location_flow
                     initial state of the traffic star schema, before upserts
prior_area_products  prior results of the product report
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.time import day_of
from footfall.operators.geo import AddressRules, load_rules
from footfall.sources.goods import read_goods

SCHEMAS = {
    "event_log": (
        "uid string, sid string, en string, access_time bigint, b_n string, os_n string, kw string, gid string, "
        "country string, province string, city string, ip string, url string, referrer string, tt string, "
        "b_usa string, b_rst string, lang string, ct string"
    ),
    "access_log": "line_id bigint, feed int, received_ms bigint, log_day date, line string",
    "text_feed": "feed int, received_ms bigint, line string",
    "ip_rule_lines": "line string",
    "report_tasks": "task_id bigint, task_param string",
    "dimension_date": (
        "date_id bigint, cal_year int, season int, cal_month int, cal_week int, cal_day int, calendar date, "
        "date_type string"
    ),
    "dimension_location": "location_id bigint, country string, province string, city string",
    "prior_location_flow": (
        "date_id bigint, location_id bigint, nu bigint, uv bigint, pv bigint, sn bigint, bounces bigint, created date"
    ),
    "prior_area_products": "task_id bigint, province string, product_id string, cart_count bigint, city_infos string",
}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(_path(data_dir, name))


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event history and add each event's UTC date as `event_date`."""
    return table(spark, data_dir, "event_log").withColumn(
        "event_date", day_of("access_time")
    )


def read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "access_log")


def read_ip_rules(spark: SparkSession, data_dir: str) -> AddressRules:
    return load_rules(table(spark, data_dir, "ip_rule_lines"))


def goods(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_goods(spark, _path(data_dir, "goods_catalog"))


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"
