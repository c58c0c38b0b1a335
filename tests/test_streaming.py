"""Tests that streaming jobs produce the same final output regardless of batching, arrival order and crashes."""

import json
from datetime import date, datetime, timezone
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from footfall import cli
from footfall.jobs.ingest import ingest_days
from footfall.plans import live, workspace
from footfall.plans.definitions import load_sql_definition
from footfall.sources import dataset, feeds
from footfall.storage.schemas import FLOW_FACTS
from footfall.storage.star_schema import StarSchema
from footfall.storage.warehouse import Warehouse
from footfall.streaming import commerce, ingest, traffic
from footfall.streaming.sessions import VisitorSessions
from footfall.streaming.tokens import TokenCounts
from tests.odd_rows import build_edge_case_tables
from tests.support import (
    T0,
    create_arrow_table,
    assert_matches_definition,
    make_beacon_line,
    failing_commit,
    create_df,
    collect_sorted_rows,
    make_ip_rule_line,
    load_rules_from_lines,
    sql,
)

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS


class StreamInputDir:
    """A streaming source directory that tests write log rows to, one Parquet file at a time."""

    def __init__(self, spark, input_dir: Path):
        self.folder = input_dir
        self._files = count()
        self._line_ids = count()
        self.lines = feeds.parquet_feed(spark, str(input_dir))
        input_dir.mkdir()

    def put_rows(self, rows) -> Path:
        path = self.folder / f"{next(self._files)}.parquet"
        pq.write_table(create_arrow_table(dataset.SCHEMAS["access_log"], rows), path)
        return path

    def put(self, *lines: str, received: int = 0, feed: int = 0) -> Path:
        return self.put_rows(
            [
                (next(self._line_ids), feed, T0 + received, date(2024, 12, 1), line)
                for line in lines
            ]
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamInputDir(spark, tmp_path / "inbox")


def crash_before_commit(job, stream_df):
    """Simulate a crash after the job writes its next micro-batch but before Spark commits it to the checkpoint."""
    original_publish = job.publish

    def publish_and_crash(batch_df, batch_id):
        original_publish(batch_df, batch_id)
        raise RuntimeError("simulated crash")

    job.publish = publish_and_crash
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        job.catch_up(stream_df)


def run_out_of_order_batches(job_factory, inbox):
    """Run three micro-batches that each span all days. The second crashes before its commit and is replayed."""
    rows = build_edge_case_tables()["access_log"]
    for batch_index in range(3):
        inbox.put_rows(rows[batch_index::3])
        if batch_index == 1:
            crash_before_commit(job_factory(), inbox.lines)
        job_factory().catch_up(inbox.lines)
    return job_factory().result()


def assert_events_stored_exactly_once(stored_df, data_dir):
    columns = ("access_time", "uid", "en", "event_date", "ip", "sid", "kw", "gid")
    source_rows = set(
        sql(
            data_dir,
            f"SELECT {', '.join(columns)} FROM ({load_sql_definition('log_events')})",
        ).fetchall()
    )
    stored_rows = collect_sorted_rows(stored_df, *columns)
    assert set(stored_rows) <= source_rows
    assert [row[:3] for row in stored_rows] == sorted({row[:3] for row in source_rows})


def test_continuous_ingest_deduplicates_events(spark, shop_data):
    assert_events_stored_exactly_once(
        live.stream_dedupe_events(spark, shop_data), shop_data
    )


def test_continuous_ingest_is_idempotent_for_replayed_batch(odd_data, warehouse, inbox):
    assert_events_stored_exactly_once(
        run_out_of_order_batches(lambda: ingest.ContinuousIngest(warehouse), inbox),
        odd_data,
    )


def test_failed_publish_is_recovered_after_restart(spark, odd_data, warehouse, inbox):
    ip_rules = dataset.read_ip_rules(spark, odd_data)
    star_schema = workspace.create_star_schema(warehouse, odd_data)
    rows = build_edge_case_tables()["access_log"]
    inbox.put_rows(rows[::2])
    traffic.LocationFlow(warehouse, ip_rules, star_schema).catch_up(inbox.lines)
    inbox.put_rows(rows[1::2])
    with failing_commit(FLOW_FACTS):
        traffic.LocationFlow(warehouse, ip_rules, star_schema).catch_up(inbox.lines)

    traffic.LocationFlow(warehouse, ip_rules, star_schema).catch_up(inbox.lines)

    assert_matches_definition(star_schema.read(), "stream_publish_flow", odd_data)


def test_bounce_is_retracted_exactly_once(spark, warehouse, inbox):
    job = traffic.LocationFlow(warehouse, load_rules_from_lines(spark))
    metrics_per_batch = []
    query = job.start(inbox.lines, interval="0 seconds")
    try:
        for session_ids in (["a", "b", "b"], ["a", "a", "b"], ["a", "c"]):
            inbox.put(*(make_beacon_line(sid=sid) for sid in session_ids))
            query.processAllAvailable()
            metrics_per_batch += collect_sorted_rows(
                job.result().filter("province = 'all'"), "pv", "uv", "sn", "bounces"
            )
    finally:
        query.stop()
    assert metrics_per_batch == [(3, 1, 2, 1), (6, 1, 2, 0), (8, 1, 3, 1)]


@pytest.mark.parametrize(
    "job_class, levels", [(traffic.CountryFlow, 1), (traffic.LocationFlow, 3)]
)
def test_closed_days_evict_state_and_quarantine_late_events(
    spark, warehouse, inbox, job_class, levels
):
    ip_rules = load_rules_from_lines(spark)

    def make_job():
        return job_class(warehouse, ip_rules, closing=traffic.DayClosing(feeds=[0]))

    inbox.put(
        *(make_beacon_line(uid=f"u{n}", sid=f"s{n}") for n in range(20)),
        make_beacon_line(400 * DAY_MS),
    )
    make_job().catch_up(inbox.lines)
    inbox.put(make_beacon_line(uid="just-in-time", sid="s0"), received=26 * HOUR_MS - 1)
    inbox.put(make_beacon_line(uid="too-late"), received=26 * HOUR_MS)
    inbox.put(make_beacon_line(27 * HOUR_MS), received=27 * HOUR_MS)
    crash_before_commit(make_job(), inbox.lines)

    query = make_job().catch_up(inbox.lines)

    state_rows_per_open_day = levels * len(["group", "visitor", "session"])
    assert (
        query.lastProgress.stateOperators[0].numRowsTotal == 2 * state_rows_per_open_day
    )
    closed_day_df = make_job().result().filter("event_date = '2024-12-01'")
    assert (
        collect_sorted_rows(
            closed_day_df, "nu", "uv", "pv", "sn", "bounces", "late_events"
        )
        == [(0, 21, 21, 20, 19, 1)] * levels
    )
    assert collect_sorted_rows(make_job().late_events.read(), "uid") == [("too-late",)]

    inbox.put(make_beacon_line(uid="punctual but read too late"), received=HOUR_MS)
    make_job().catch_up(inbox.lines)
    assert (
        collect_sorted_rows(
            make_job().result().filter("event_date = '2024-12-01'"), "uv", "late_events"
        )
        == [(21, 2)] * levels
    )
    assert collect_sorted_rows(make_job().late_events.read(), "uid") == [
        ("punctual but read too late",),
        ("too-late",),
    ]


def test_lagging_feed_keeps_day_open(spark, warehouse, inbox):
    job = traffic.CountryFlow(
        warehouse,
        load_rules_from_lines(spark),
        closing=traffic.DayClosing(feeds=[0, 1]),
    )
    job.state_partitions = 2
    inbox.put(make_beacon_line(uid="first"))
    inbox.put(make_beacon_line(50 * HOUR_MS), received=50 * HOUR_MS)
    job.catch_up(inbox.lines)
    inbox.put(
        make_beacon_line(uid="punctual, on the slow feed"), received=HOUR_MS, feed=1
    )
    for feed in (0, 1):
        inbox.put(make_beacon_line(50 * HOUR_MS), received=50 * HOUR_MS, feed=feed)

    [state_operator] = job.catch_up(inbox.lines).lastProgress.stateOperators

    assert collect_sorted_rows(
        job.result().filter("event_date = '2024-12-01'"), "uv", "late_events"
    ) == [(2, 0)]
    assert (state_operator.numRowsTotal, state_operator.numShufflePartitions) == (
        len(["group", "visitor", "session"]),
        2,
    )


@pytest.mark.parametrize(
    "job_class",
    [VisitorSessions, commerce.OrderPayments, TokenCounts, ingest.ContinuousIngest],
)
def test_incremental_batch_writes_few_rows_and_skips_unrelated_hours(
    warehouse, inbox, job_class
):
    def list_parquet_files():
        return set(Path(warehouse.path).rglob("*.parquet"))

    job = job_class(warehouse)
    inbox.put(
        *(
            make_beacon_line(n % 2 * 12 * HOUR_MS + n, uid=f"u{n}", en="e_ord", gid="7")
            for n in range(20_000)
        )
    )
    job.catch_up(inbox.lines)
    existing_files = list_parquet_files()
    # Deliberately corrupt the files the next batch must skip, so that reading one fails the test.
    for path in existing_files:
        if "u1" in pq.ParquetFile(path).read().to_pydict().get("uid", ["u1"]):
            path.write_text("not Parquet")

    inbox.put(make_beacon_line(5, uid="u0", en="e_pay", gid="7"))
    job.catch_up(inbox.lines)

    assert (
        1
        <= sum(
            pq.read_metadata(path).num_rows
            for path in list_parquet_files() - existing_files
        )
        <= 2
    )


def test_late_event_merges_sessions_spanning_multiple_days(warehouse, inbox):
    job = VisitorSessions(warehouse)
    inbox.put(
        make_beacon_line(HOUR_MS - 240_000),
        *(
            make_beacon_line(offset_ms)
            for offset_ms in range(HOUR_MS, 3 * DAY_MS, 120_000)
        ),
    )
    job.catch_up(inbox.lines)
    assert job.result().count() == 2
    inbox.put(make_beacon_line(HOUR_MS - 120_000))
    job.catch_up(inbox.lines)
    assert collect_sorted_rows(job.result(), "start_ms", "end_ms") == [
        (T0 + HOUR_MS - 240_000, T0 + 3 * DAY_MS - 120_000)
    ]


def test_token_counts_do_not_carry_over_between_windows(warehouse, inbox):
    inbox.put("a b", received=0)
    TokenCounts(warehouse).catch_up(inbox.lines)
    inbox.put("a", received=1999)
    inbox.put(" a ", received=2000)
    crash_before_commit(TokenCounts(warehouse), inbox.lines)
    TokenCounts(warehouse).catch_up(inbox.lines)
    counts = collect_sorted_rows(TokenCounts(warehouse).result())
    assert counts == [
        (T0, "a", 2),
        (T0, "b", 1),
        (T0 + 2000, "", 1),
        (T0 + 2000, "a", 1),
    ]


def test_dashboard_series_is_exported_after_each_batch(warehouse, inbox):
    job = traffic.DailyVisitors(warehouse)
    for visitor_count in (1, 2):
        inbox.put(*(make_beacon_line(uid=f"u{n}") for n in range(visitor_count)))
        job.catch_up(inbox.lines)
        assert json.loads(Path(job.export_path).read_text()) == [
            {"day": "2024-12-01", "uvCount": str(visitor_count)}
        ]


def test_daily_ingest_reads_log_archive(spark, warehouse, inbox):
    archive = ingest.LogArchive(warehouse)
    inbox.put(make_beacon_line(), None)
    archive.catch_up(inbox.lines)
    assert Path(archive.root, "2024/12/01").is_dir()
    report = ingest_days(
        warehouse,
        archive.root,
        ["2024-12-01"],
        load_rules_from_lines(spark),
        log_format="parquet",
    )
    assert (report.input_count, report.output_count) == (2, 1)


def test_file_deleted_after_listing_is_skipped(spark, warehouse, inbox):
    expiring_file = inbox.put("expired")
    job = TokenCounts(warehouse)
    inbox.put("kept")
    original_publish = job.publish

    def delete_file_and_publish(batch_df, batch_id):
        expiring_file.unlink()
        original_publish(batch_df, batch_id)

    job.publish = delete_file_and_publish
    job.catch_up(
        feeds.parquet_feed(spark, str(inbox.folder), **feeds.build_spool_options())
    )
    assert collect_sorted_rows(job.result(), "token") == [("kept",)]


def test_backlog_is_processed_in_bounded_batches(spark, warehouse, inbox):
    inbox.put("a")
    inbox.put("b")
    query = ingest.LineSink(warehouse).catch_up(
        feeds.parquet_feed(spark, str(inbox.folder), **feeds.build_spool_options(1))
    )
    assert [progress.numInputRows for progress in query.recentProgress] == [1, 1]


def test_kafka_record_parsing_and_source_options(spark):
    record_timestamp = datetime.fromtimestamp(T0 / 1000, timezone.utc)
    records_df = create_df(
        spark,
        "value binary, partition int, offset bigint, timestamp timestamp",
        [(b"a\xff", 2, 9, record_timestamp)],
    )
    assert collect_sorted_rows(feeds.parse_kafka_records(records_df)) == [
        (9, 2, T0, date(2024, 12, 1), "a\ufffd")
    ]
    assert (
        feeds.build_kafka_options("broker:9092", ["a", "b"], "earliest", None)[
            "failOnDataLoss"
        ]
        == "false"
    )
    assert (
        feeds.build_kafka_options("broker:9092", ["a"], client={"group.id": "shop"})[
            "kafka.group.id"
        ]
        == "shop"
    )
    with pytest.raises(ValueError, match="start must be"):
        feeds.build_kafka_options("broker:9092", ["a"], "middle", None)


def test_union_of_socket_streams_has_log_schema(spark, inbox):
    """Build the query plan only; no connection is opened until a job starts."""
    union_df = feeds.union_feeds(
        [
            feeds.read_socket_stream(spark, "collector.example", port, port)
            for port in (1, 2)
        ]
    )
    assert union_df.isStreaming and union_df.dtypes == inbox.lines.dtypes


def test_live_command_resumes_from_home_dir(spark, tmp_path):
    (tmp_path / "rules.txt").write_text(make_ip_rule_line(1, 10))
    (tmp_path / "source").mkdir()
    dir_args = [
        f"--{name}={tmp_path / name}" for name in ("home", "source", "warehouse")
    ]
    for uid in ("a", "b"):
        (tmp_path / "source" / f"{uid}.log").write_text(make_beacon_line(uid=uid))
        assert (
            cli.main(
                [
                    "live",
                    "traffic",
                    "--catch-up",
                    f"--rules={tmp_path / 'rules.txt'}",
                    *dir_args,
                ],
                spark,
            )
            == 0
        )
    facts_df = StarSchema(Warehouse(spark, str(tmp_path / "warehouse"))).read()
    assert collect_sorted_rows(facts_df, "city", "uv", "sn", "bounces") == [
        ("X", 2, 1, 0),
        ("all", 2, 1, 0),
        ("all", 2, 1, 0),
    ]
