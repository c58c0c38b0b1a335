"""Helpers for building small test inputs and comparing results."""

import math
import os
import random
import uuid
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.files import Files
from footfall.functions.time import day_of
from footfall.operators.geo import AddressRules, load_rules
from footfall.plans.definitions import load_sql_definition
from footfall.sources.dataset import SCHEMAS
from footfall.storage.database import Database
from footfall.storage.schemas import TableSpec

TABLE_SCHEMAS = {**SCHEMAS, "goods_catalog": "goods_id bigint, cat_id bigint"}

# 2024-12-01 00:00:00 UTC, a Sunday.
T0 = 1_733_011_200_000

_EVENT_DEFAULTS = {
    "uid": "u",
    "sid": "s",
    "en": "e_pv",
    "country": "C",
    "province": "P",
    "city": "X",
    "ip": "1.1.1.1",
}
_SQL_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def get_data_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def create_arrow_table(ddl: str, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist(
        [r if isinstance(r, dict) else dict(zip(schema.names, r)) for r in rows], schema
    )


def create_df(spark: SparkSession, ddl: str, rows) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(ddl, rows), ddl)


def event(at: int = 0, **columns) -> dict:
    """Build a page view event `at` milliseconds after T0. Values in `columns` override the defaults."""
    return {**_EVENT_DEFAULTS, "access_time": T0 + at, **columns}


def create_events_df(spark: SparkSession, events) -> DataFrame:
    return create_df(spark, SCHEMAS["event_log"], events).withColumn(
        "event_date", day_of("access_time")
    )


def read_events(data_dir: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / "event_log.parquet").to_pylist()


def make_incompressible_text(seed: int, length: int) -> str:
    """Generate a random hex string that resists shuffle compression."""
    return random.Random(seed).randbytes(length // 2).hex()


def is_blank(text: str | None) -> bool:
    return all(
        char.isspace() and char not in "\x85\u00a0\u2007\u202f" for char in text or ""
    )


def make_beacon_line(at: int = 0, ip: str = "0.0.0.5", **overrides) -> str:
    """Build a raw log line `at` milliseconds after T0. Query parameters set to None are omitted."""
    params = {"en": "e_pv", "uid": "u", "sid": "s", **overrides}
    query = "&".join(
        f"{name}={value}" for name, value in params.items() if value is not None
    )
    seconds, millis = divmod(T0 + at, 1000)
    return f"{ip}|{seconds}.{millis:03d}|192.0.2.1:80|/hit.gif?{query}"


def make_ip_rule_line(start, end, country="C", province="P", city="X") -> str:
    return f"a|b|{start}|{end}|continent|{country}|{province}|{city}|district|carrier|1|Country|CC|0.0|0.0"


def load_rules_from_lines(spark: SparkSession, *lines: str) -> AddressRules:
    return load_rules(create_df(spark, "line string", [(line,) for line in lines]))


def create_derby_database(spark: SparkSession, *specs: TableSpec) -> Database:
    """Create an in-memory Derby database with empty tables. It is embedded in Spark's JVM and opens no port."""
    database = Database(
        spark,
        f"jdbc:derby:memory:{uuid.uuid4().hex};create=true",
        text_type="VARCHAR(1000)",
    )
    database.execute(
        *(
            f"CREATE TABLE {spec.name} ({spec.ddl.replace('string', 'VARCHAR(100)')})"
            for spec in specs
        )
    )
    return database


@contextmanager
def failing_commit(spec: TableSpec):
    """Simulate a commit failure after the table's data files are written, and assert that the block raises."""
    create_text = Files.create_text

    def create_or_fail(fs, path, text):
        if f"/{spec.name}/" in path:
            raise OSError("simulated outage")
        create_text(fs, path, text)

    with mock.patch.object(Files, "create_text", create_or_fail), pytest.raises(
        Exception, match="simulated outage"
    ):
        yield


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str):
    """Temporarily set a Spark config. The key is unset on exit, so any previous value is not restored."""
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


def get_query_plan(df: DataFrame) -> str:
    """Return the output of `explain("formatted")` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the cumulative shuffle write bytes of a local session."""
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    return sc.statusStore().executorList(True).head().totalShuffleWrite()


def get_rows_read_by_stage(spark: SparkSession) -> dict[int, int]:
    """Return the number of rows read from files by each recent stage of a local session, keyed by stage ID."""
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages = sc.statusStore().stageList(None, False, False, no_quantiles, None)
    return {
        stage.stageId(): stage.inputRecords()
        for stage in map(stages.apply, range(stages.size()))
    }


def write_input_tables(data_dir: Path, **tables) -> str:
    """Write every input table to `data_dir` as Parquet. Tables not provided are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(ddl, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order, with nulls first."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows) -> list[tuple]:
    def sort_key(row):
        return [
            (value is not None, f"{value:.6e}" if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(rows, key=sort_key)


def sql(data_dir: str, statement: str):
    """Run a SQL statement in DuckDB against the tables in `data_dir`."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection.execute(statement)


def assert_same_rows(actual, expected) -> None:
    actual, expected = sort_rows(actual), sort_rows(expected)

    def values_match(a, b) -> bool:
        return (
            math.isclose(a, b, rel_tol=1e-9)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )

    if len(actual) != len(expected) or not all(
        all(map(values_match, a, b)) for a, b in zip(actual, expected)
    ):
        extra = Counter(actual) - Counter(expected)
        missing = Counter(expected) - Counter(actual)
        raise AssertionError(
            f"{len(actual)} rows instead of {len(expected)}; unexpected {list(extra)[:3]}, missing {list(missing)[:3]}"
        )


def assert_matches_definition(df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that `df` has the same schema and rows as the result of the query's SQL definition."""
    expected = sql(data_dir, load_sql_definition(name))
    expected_dtypes = [
        (column, _SQL_TYPES.get(str(sql_type), str(sql_type).lower()))
        for column, sql_type, *_ in expected.description
    ]
    assert df.dtypes == expected_dtypes
    assert_same_rows(map(tuple, df.collect()), expected.fetchall())
