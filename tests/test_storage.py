"""Tests for table storage in Parquet and in an in-memory Derby database embedded in the test JVM."""

import json
from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import col, raise_error, spark_partition_id

from footfall.files import Files
from footfall.sources.goods import read_goods
from footfall.storage import dashboard
from footfall.storage.batch_log import BatchLog
from footfall.storage.database import Database
from footfall.storage.schemas import (
    DATE_DIMENSION,
    FLOW_FACTS,
    LOCATION_DIMENSION,
    TableSpec,
)
from footfall.storage.star_schema import StarSchema
from footfall.streaming.traffic import LOCATION_FLOW
from tests.support import create_derby_database, create_df, collect_sorted_rows

SCORES_SPEC = TableSpec(
    "scores", "task_id bigint, name string, score bigint", partition_by="task_id"
)


@pytest.fixture
def database(spark):
    return create_derby_database(
        spark, SCORES_SPEC, DATE_DIMENSION, LOCATION_DIMENSION, FLOW_FACTS
    )


@pytest.fixture(params=["warehouse", "database"])
def store(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def scores(spark):
    return lambda *rows: create_df(spark, SCORES_SPEC.ddl, rows)


def test_replace_overwrites_only_specified_partitions(store, scores):
    table = store.table(SCORES_SPEC)
    table.append(scores((1, "old", 1), (2, "old", 2), (3, "old", 3)))
    for _ in range(2):
        table.replace(scores((1, "new", 5)), [1, 2])
        assert collect_sorted_rows(table.read()) == [(1, "new", 5), (3, "old", 3)]
    assert collect_sorted_rows(table.read([3])) == [(3, "old", 3)]


def test_failed_write_leaves_table_unchanged(store, scores):
    table = store.table(SCORES_SPEC)
    table.append(scores((1, "old", 1)))
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            scores((1, "new", 2)).withColumn("name", raise_error("disk full")), [1]
        )
    assert collect_sorted_rows(table.read()) == [(1, "old", 1)]


def test_failed_insert_rolls_back_delete(database, scores):
    table = database.table(SCORES_SPEC)
    table.append(scores((1, "old", 1)))
    with pytest.raises(Exception, match="truncation"):
        table.replace(scores((1, "too long for the target column" * 5, 2)), [1])
    assert collect_sorted_rows(table.read()) == [(1, "old", 1)]
    assert database.read("sys.systables").filter("tablename LIKE 'STAGING%'").isEmpty()


def test_star_schema_preserves_surrogate_keys_and_created_dates(spark, store):
    existing_date = date(2024, 12, 1)
    new_date = date(2024, 12, 2)
    created_date = date(2020, 1, 1)
    star_schema = StarSchema(store)
    star_schema.load(
        create_df(
            spark, DATE_DIMENSION.ddl, [(7, 2024, 4, 12, 49, 1, existing_date, "day")]
        ),
        create_df(
            spark,
            LOCATION_DIMENSION.ddl,
            [(5, "C", "all", "all"), (2, "C", "all", "all")],
        ),
        create_df(
            spark,
            FLOW_FACTS.ddl,
            [(7, 2, 9, 9, 9, 9, 9, created_date), (7, 5, 9, 9, 9, 9, 9, created_date)],
        ),
    )
    flow_rows = [
        (day, country, "all", "all", 1, 2, 3, 4, 0, 0)
        for day, country in [(existing_date, "C"), (new_date, "B"), (new_date, "A")]
    ]
    for _ in range(2):
        star_schema.publish(create_df(spark, LOCATION_FLOW.ddl, flow_rows))
        assert collect_sorted_rows(
            star_schema.locations.read(), "location_id", "country"
        ) == [(2, "C"), (5, "C"), (6, "A"), (7, "B")]
        assert collect_sorted_rows(star_schema.facts.read()) == [
            (7, 2, 1, 2, 3, 4, 0, created_date),
            (7, 5, 9, 9, 9, 9, 9, created_date),
            (8, 6, 1, 2, 3, 4, 0, new_date),
            (8, 7, 1, 2, 3, 4, 0, new_date),
        ]


def test_partitioned_jdbc_read_returns_each_product_once(spark, database):
    values_sql = ", ".join(
        f"({goods_id}, {goods_id % 3 or 'NULL'})"
        for goods_id in [*range(-2, 40), 2147483647]
    )
    database.execute(
        "CREATE TABLE goods (goods_id BIGINT, cat_id INT)",
        f"INSERT INTO goods VALUES {values_sql}",
    )
    goods_df = read_goods(spark, database, "goods")
    assert (
        goods_df.select(spark_partition_id()).distinct().count() == database.connections
    )
    assert collect_sorted_rows(goods_df) == [
        (goods_id, str(goods_id), goods_id % 3 or None) for goods_id in range(1, 40)
    ]


def test_reader_snapshot_is_isolated_from_later_writes(warehouse, scores):
    table = warehouse.table(SCORES_SPEC)
    table.append(scores((1, "a", 1)))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("score", col("score") + 1))
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(table.read())) == (
        [(1, "a", 1)],
        [(1, "a", 2)],
    )


def test_merge_is_idempotent_for_replayed_batch(warehouse, scores):
    for batch_id in (0, 1, 1):
        warehouse.table(SCORES_SPEC).merge(
            scores((1, "a", batch_id)),
            lambda existing_df, new_df: existing_df.union(new_df),
            batch_id,
        )
    assert collect_sorted_rows(warehouse.table(SCORES_SPEC).read(), "score") == [
        (0,),
        (1,),
    ]
    with pytest.raises(RuntimeError, match="ahead of the stream's checkpoint"):
        warehouse.table(SCORES_SPEC).has_applied(0)


def test_concurrent_write_conflict_fails_slower_writer(warehouse, scores):
    original_arrange = TableSpec.arrange

    def arrange_with_concurrent_write(spec, df):
        with mock.patch.object(TableSpec, "arrange", original_arrange):
            warehouse.table(SCORES_SPEC).append(scores((1, "faster", 1)))
        return original_arrange(spec, df)

    with mock.patch.object(
        TableSpec, "arrange", arrange_with_concurrent_write
    ), pytest.raises(RuntimeError, match="another job"):
        warehouse.table(SCORES_SPEC).append(scores((1, "slower", 2)))
    assert collect_sorted_rows(warehouse.table(SCORES_SPEC).read()) == [
        (1, "faster", 1)
    ]


def test_writer_deletes_only_its_own_unreferenced_files(warehouse, scores):
    warehouse.table(SCORES_SPEC).append(scores((1, "from an earlier run", 0)))
    table = warehouse.table(SCORES_SPEC)
    table.reader_grace_s = 0
    for score in range(1, 5):
        table.append(scores((1, "own", score)))
    assert len(table.read().inputFiles()) == 5
    table.replace(table.read())

    assert collect_sorted_rows(table.read(), "score") == [
        (score,) for score in range(5)
    ]
    assert len(table.read().inputFiles()) == 1
    [unused_dir] = table.unused_folders()
    assert collect_sorted_rows(warehouse.spark.read.parquet(unused_dir), "name") == [
        ("from an earlier run",)
    ]


def test_batch_log_exposes_only_committed_batches(warehouse, scores):
    batch_log = BatchLog(warehouse, SCORES_SPEC)
    rows = [(1, "a", 1), (2, "b", 2)]
    with mock.patch.object(Files, "replace_text", side_effect=OSError), pytest.raises(
        OSError
    ):
        batch_log.append(scores(*rows), 0)
    assert collect_sorted_rows(batch_log.read()) == []
    for batch_id in (0, 0, 1):
        batch_log.append(scores(*rows), batch_id)
    assert collect_sorted_rows(batch_log.read([2, 3])) == [rows[1]] * 2
    with pytest.raises(RuntimeError, match="ahead of the stream's checkpoint"):
        batch_log.append(scores(), 0)


@pytest.mark.parametrize(
    "product, clause",
    [
        ("mysql", "FROM staged s ON DUPLICATE KEY UPDATE scores.score = VALUES(score)"),
        (
            "postgresql",
            'USING (SELECT DISTINCT * FROM staged) s ON (t.task_id = s."task_id") WHEN MATCHED',
        ),
    ],
)
def test_upsert_generates_single_dialect_specific_statement(spark, product, clause):
    """Check the generated SQL only; no database connection is opened."""
    table = Database(spark, f"jdbc:{product}://db.example/shop").table(SCORES_SPEC)
    [statement] = table.upsert_statements("staged", keys=["task_id"], keep=["name"])
    assert clause in statement


def test_discard_rejects_unmanaged_paths(spark, tmp_path):
    with pytest.raises(PermissionError):
        Files(spark, str(tmp_path)).discard(str(tmp_path))
    assert tmp_path.exists()


def test_dashboard_export_overwrites_file_with_single_json_array(spark, tmp_path):
    path = str(tmp_path / "uv.json")
    for rows in (
        [(date(2024, 12, 9), 1)],
        [(date(2024, 12, 2), 20), (date(2024, 12, 1), 3)],
    ):
        dashboard.export_daily_visitors(
            create_df(spark, "event_date date, uv_count bigint", rows), path
        )
    expected = [
        {"day": "2024-12-01", "uvCount": "3"},
        {"day": "2024-12-02", "uvCount": "20"},
    ]
    assert json.loads(Path(path).read_text()) == expected
