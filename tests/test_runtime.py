"""Tests for scratch storage, SparkSession isolation and concurrent actions."""

from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest

from footfall import runtime
from footfall.sources import feeds
from footfall.streaming.job import STATE_STORE_SETTINGS
from footfall.streaming.traffic import DailyVisitors
from tests.support import collect_sorted_rows, session_setting


def test_scratch_path_uses_session_checkpoint_dir(spark, tmp_path):
    mock_session = mock.Mock(
        wraps=spark,
        sparkContext=spark.sparkContext,
        _jsparkSession=spark._jsparkSession,
    )
    mock_session.conf = {runtime.CHECKPOINT_DIR_KEY: str(tmp_path)}
    assert runtime.new_scratch_path(mock_session, "label").startswith(f"{tmp_path}/")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = mock.Mock(
        conf={}, sparkContext=mock.Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(ValueError, match=runtime.CHECKPOINT_DIR_KEY):
        runtime.new_scratch_path(cluster_session, "label")


def test_materialize_and_clean_up_deletes_only_its_intermediate_files(spark):
    existing_df = runtime.materialize(spark.range(3), "earlier")
    intermediate_files = []

    def double_ids(df):
        intermediate_files.extend(Path(urlparse(file).path) for file in df.inputFiles())
        return df.selectExpr("2 * id AS id")

    def build_inner_df():
        return double_ids(runtime.materialize(existing_df, "step"))

    result_df = runtime.materialize_and_clean_up(
        lambda: double_ids(runtime.materialize_and_clean_up(build_inner_df, "inner")),
        "outer",
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        runtime.materialize_and_clean_up(
            lambda: build_inner_df().selectExpr("1 / id AS share"), "failing"
        )

    assert (
        collect_sorted_rows(result_df) == [(0,), (4,), (8,)]
        and existing_df.count() == 3
    )
    assert intermediate_files and not any(file.exists() for file in intermediate_files)


def test_cloned_session_inherits_config_without_modifying_original(spark):
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "12345678"):
        cloned_session = runtime.clone_session(
            spark, {"spark.sql.adaptive.enabled": "false"}
        )
    assert cloned_session.conf.get("spark.sql.files.maxPartitionBytes") == "12345678"
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"

    rebound_df = runtime.rebind_to_session(spark.range(2), cloned_session)
    assert rebound_df.sparkSession is cloned_session and collect_sorted_rows(
        rebound_df
    ) == [(0,), (1,)]


def test_streaming_job_uses_rocksdb_without_modifying_session_config(
    spark, warehouse, shop_data
):
    query = DailyVisitors(warehouse).catch_up(
        feeds.parquet_feed(spark, shop_data, pathGlobFilter="access_log*")
    )
    assert any(
        name.startswith("rocksdb")
        for name in query.lastProgress.stateOperators[0].customMetrics
    )
    assert [spark.conf.get(key, None) for key in STATE_STORE_SETTINGS] == [None] * len(
        STATE_STORE_SETTINGS
    )


def test_run_concurrently_raises_after_other_actions_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
