"""Read and write raw logs partitioned by date (`<root>/yyyy/MM/dd`), and read the IP rule file."""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, translate

from footfall.files import Files
from footfall.operators.geo import AddressRules, load_rules

LOG_FORMATS = ("text", "parquet")

# Gzip files are not splittable, so cap the number of records per file.
_TEXT_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": 100_000}


def parse_days(days: Iterable[date | str]) -> list[date]:
    """Return the distinct dates in sorted order. Raise `ValueError` for anything but a valid `yyyy-MM-dd` date."""
    parsed_days = set()
    for day in map(str, days):
        try:
            if not re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", day):
                raise ValueError("expected yyyy-MM-dd")
            parsed_days.add(date.fromisoformat(day))
        except ValueError as error:
            raise ValueError(f"malformed date {day!r}: {error}") from None
    return sorted(parsed_days)


def read_day_logs(
    spark: SparkSession, root: str, days: Iterable[date | str], log_format: str = "text"
) -> DataFrame:
    """Read the (log_day, line) rows for `days`. A missing directory is an error rather than an empty day."""
    day_dirs = [_day_folder_path(root, day) for day in parse_days(days)]
    fs = Files(spark, root)
    missing_dirs = [day_dir for day_dir in day_dirs if not fs.exists(day_dir)]
    if missing_dirs:
        raise FileNotFoundError(f"no logs at {', '.join(missing_dirs)}")
    lines = spark.read.schema("line string").load(
        day_dirs, format=log_format, recursiveFileLookup=True
    )
    day_path = regexp_extract(
        "_metadata.file_path", ".*/([0-9]{4}/[0-9]{2}/[0-9]{2})/", 1
    )
    return lines.select(
        translate(day_path, "/", "-").cast("date").alias("log_day"), "line"
    )


def write_day_logs(
    df: DataFrame, root: str, delivery: str, log_format: str = "text"
) -> list[date]:
    """Write `df` to `<root>/yyyy/MM/dd/<delivery>`, partitioned by `log_day`, and return those dates.

    Text output keeps only `line`, gzipped, with nulls as empty lines; Parquet keeps every column. Each day is
    published with a single rename, and days that already contain this delivery are skipped, so reruns are idempotent.
    """
    if log_format == "text":
        writer = df.select(coalesce("line", lit("")), col("log_day").alias("day")).write
        writer.options(**_TEXT_OPTIONS)
    else:
        writer = df.withColumn("day", col("log_day")).write
    fs = Files(df.sparkSession, root)
    staging_dir = fs.new_folder(root, "_staging-")
    try:
        writer.save(staging_dir, format=log_format, partitionBy="day")
        days = [
            date.fromisoformat(name.removeprefix("day="))
            for name in fs.names(staging_dir)
        ]
        for day in days:
            target_dir = f"{_day_folder_path(root, day)}/{delivery}"
            if not fs.exists(target_dir):
                fs.move(f"{staging_dir}/day={day}", target_dir)
    finally:
        fs.discard(staging_dir)
    return days


def read_ip_rule_file(spark: SparkSession, path: str) -> AddressRules:
    """Load and validate an IP rule file: one range per line, 15 pipe-separated fields, no header."""
    return load_rules(spark.read.text(path).toDF("line"))


def _day_folder_path(root: str, day: date) -> str:
    return f"{root}/{day.isoformat().replace('-', '/')}"
