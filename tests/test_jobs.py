"""Test the batch jobs, running them through the CLI where a command exists."""

import json
from datetime import date
from pathlib import Path

import pytest

from footfall import cli
from footfall.jobs.cleaning import CLEANING_METRICS, QUARANTINE
from footfall.jobs.reports import (
    REPORTS,
    TaskReports,
    write_reports,
    compute_control_totals,
)
from footfall.jobs.session_table import COUNTED_EVENTS, SESSIONS, SessionTable
from footfall.jobs.tracking_audit import FINDINGS
from footfall.operators.selection import scan_events
from footfall.operators.tasks import load_tasks
from footfall.sources import dataset
from footfall.storage import schemas
from footfall.storage.event_store import EventStore
from footfall.storage.star_schema import StarSchema
from footfall.storage.warehouse import Warehouse
from tests.support import (
    T0,
    assert_matches_definition,
    make_beacon_line,
    create_derby_database,
    event,
    create_events_df,
    failing_commit,
    create_df,
    get_query_plan,
    collect_sorted_rows,
    make_ip_rule_line,
)

DAY_MS = 86_400_000


@pytest.fixture
def run(spark, warehouse):
    return lambda command, *args: cli.main(
        [command, "--warehouse", warehouse.path, *map(str, args)], spark
    )


@pytest.fixture
def ingest(run, tmp_path):
    """Write two days of logs and return an ingest runner. Day two has a late event and a correction for day one."""
    logs = {
        "01": [
            make_beacon_line(0, en="e_ad", gid="7", extra="x+y"),
            make_beacon_line(1, gid="old"),
            "garbage",
        ],
        "02": [
            make_beacon_line(DAY_MS, en="e_ad", gid="8"),
            make_beacon_line(2, en="e_ad", gid="7"),
            make_beacon_line(1, gid="new"),
            make_beacon_line(1, gid="new"),
        ],
    }
    for day, lines in logs.items():
        log_dir = tmp_path / "logs/2024/12" / day
        log_dir.mkdir(parents=True)
        (log_dir / "access.log").write_text("\n".join(lines))
    (tmp_path / "rules.txt").write_text(make_ip_rule_line(1, 10))
    return lambda *args: run(
        "ingest", "--logs", tmp_path / "logs", "--rules", tmp_path / "rules.txt", *args
    )


LOADED_EVENTS = [(T0, "7"), (T0 + 1, "new"), (T0 + 2, "7"), (T0 + DAY_MS, "8")]


def test_ingest_merges_late_events_and_is_idempotent(ingest, warehouse, capsys):
    assert ingest("2024-12-01") == 0
    counts = json.loads(capsys.readouterr().out)
    assert (
        counts["input_count"],
        counts["rejected_count"],
        counts["output_count"],
    ) == (3, 1, 2)

    for _ in range(2):
        ingest("2024-12-02")
        assert (
            collect_sorted_rows(EventStore(warehouse).read(), "access_time", "gid")
            == LOADED_EVENTS
        )
    assert (
        EventStore(warehouse)
        .read()
        .filter(f"access_time = {T0}")
        .first()
        .params["extra"]
        == "x y"
    )
    assert collect_sorted_rows(warehouse.table(schemas.REJECTED_LINES).read()) == [
        (date(2024, 12, 1), "field_count", "garbage")
    ]


def test_ingest_rerun_rewrites_only_changed_partitions(ingest, warehouse):
    def get_partition_files(day):
        return EventStore(warehouse).read([date(2024, 12, day)]).inputFiles()

    ingest("2024-12-02")
    initial_files = get_partition_files(1), get_partition_files(2)
    ingest("2024-12-02")
    assert (get_partition_files(1), get_partition_files(2)) == initial_files

    ingest("2024-12-01")
    ingest("2024-12-02")
    assert get_partition_files(2) == initial_files[1]
    assert (
        collect_sorted_rows(EventStore(warehouse).read(), "access_time", "gid")
        == LOADED_EVENTS
    )


def test_failed_ingest_causes_no_data_loss_or_duplicates(ingest, warehouse):
    ingest("2024-12-01")
    with failing_commit(schemas.EVENTS):
        ingest("2024-12-02")
    assert collect_sorted_rows(EventStore(warehouse).read(), "gid") == [
        ("7",),
        ("old",),
    ]
    ingest("2024-12-02")
    assert (
        collect_sorted_rows(EventStore(warehouse).read(), "access_time", "gid")
        == LOADED_EVENTS
    )


@pytest.mark.parametrize(
    "day, complaint",
    [("2024-11-31", "malformed"), ("20241201", "malformed"), ("2024-12-03", "no logs")],
)
def test_ingest_rejects_malformed_dates_and_missing_logs(
    ingest, warehouse, capsys, day, complaint
):
    assert ingest("2024-12-01", day) == 2
    assert complaint in capsys.readouterr().err
    assert EventStore(warehouse).read().isEmpty()


def test_date_partitions_use_configured_time_zone(ingest, warehouse):
    ingest("--zone", "America/New_York", "2024-12-01")
    assert EventStore(warehouse).table.partitions() == ["2024-11-30"]
    assert scan_events(EventStore(warehouse).read(), T0, T0 + 1).count() == 1
    assert ingest("2024-12-02") == 2


def test_report_includes_all_events_when_store_time_zone_differs(
    spark, ingest, run, warehouse, tmp_path
):
    lines = [
        make_beacon_line(hour * DAY_MS // 24, en=name, gid="7")
        for hour in range(-1, 25)
        for name in ("e_ad", "e_l")
    ]
    (tmp_path / "logs/2024/12/01/access.log").write_text("\n".join(lines))
    ingest("--zone", "Asia/Shanghai", "2024-12-01")
    run("compact-events")
    tasks = [
        (
            1,
            json.dumps(
                {"startDate": "2024-12-01 00:00:00", "endDate": "2024-12-02 00:00:00"}
            ),
        )
    ]
    create_df(spark, "task_id bigint, task_param string", tasks).write.parquet(
        str(tmp_path / "tasks")
    )

    run(
        "report",
        "--tasks",
        tmp_path / "tasks",
        "--only",
        "area_top3_products",
        "--only",
        "daily_new_users",
    )

    assert collect_sorted_rows(
        warehouse.table(schemas.AREA_TOP_PRODUCTS).read(), "cart_count"
    ) == [(24,)]
    assert collect_sorted_rows(warehouse.table(schemas.DAILY_NEW_USERS).read()) == [
        (1, date(2024, 12, 1), 24)
    ]


def test_time_range_uses_partition_pruning_and_predicate_pushdown(ingest, warehouse):
    ingest("2024-12-01", "2024-12-02")
    plan = get_query_plan(scan_events(EventStore(warehouse).read(), T0, T0 + DAY_MS))
    assert "<= 2024-12-01" in next(
        line for line in plan.splitlines() if line.startswith("PartitionFilters")
    )
    assert f"GreaterThanOrEqual(access_time,{T0})" in plan


def test_reports_overwrite_only_selected_tasks(spark, ingest, run, warehouse, tmp_path):
    ingest("2024-12-01", "2024-12-02")

    def run_report(dir_name, task_end_dates, *task_ids):
        rows = [
            (
                task_id,
                json.dumps(
                    {
                        "startDate": "2024-12-01 00:00:00",
                        "endDate": f"{end_date} 00:00:00",
                    }
                ),
            )
            for task_id, end_date in task_end_dates
        ]
        create_df(spark, "task_id bigint, task_param string", rows).write.parquet(
            str(tmp_path / dir_name)
        )
        return run(
            "report",
            "--tasks",
            tmp_path / dir_name,
            "--only",
            "area_top3_products",
            *task_ids,
        )

    result_table = warehouse.table(schemas.AREA_TOP_PRODUCTS)
    run_report("both", [(1, "2024-12-02"), (2, "2024-12-03")])
    assert collect_sorted_rows(result_table.read()) == [
        (1, "P", "7", 2, "X"),
        (2, "P", "7", 2, "X"),
        (2, "P", "8", 1, "X"),
    ]
    run_report("emptied", [(1, "2024-12-01"), (2, "2024-12-01")], 2)
    assert collect_sorted_rows(result_table.read()) == [(1, "P", "7", 2, "X")]
    assert run_report("unknown", [(1, "2024-12-01")], 1, 3) == 2
    assert collect_sorted_rows(result_table.read()) == [(1, "P", "7", 2, "X")]


def test_reports_read_inputs_from_and_write_results_to_database(spark, ingest, run):
    ingest("2024-12-01", "2024-12-02")
    database = create_derby_database(
        spark, *(report.table for report in REPORTS.values())
    )
    task_param = json.dumps(
        {"startDate": "2024-12-01 00:00:00", "endDate": "2024-12-02 00:00:00"}
    )
    database.execute(
        "CREATE TABLE tasks (task_id INT, task_param VARCHAR(100))",
        f"INSERT INTO tasks VALUES (1, '{task_param}'), (2, '{task_param}')",
        "CREATE TABLE goods (goods_id INT, cat_id SMALLINT)",
        "INSERT INTO goods VALUES (7, 3), (8, 4)",
    )
    connection_args = ("--db-url", database.url, "--db-text-type", database.text_type)

    for _ in range(2):
        assert (
            run(
                "report",
                *connection_args,
                "--tasks",
                "db:tasks",
                "--goods",
                "db:goods",
                1,
            )
            == 0
        )
        assert collect_sorted_rows(database.table(schemas.TOP_CATEGORIES).read()) == [
            (1, 3, 0, 2, 0, 0)
        ]
        assert collect_sorted_rows(database.table(schemas.SESSION_AVERAGES).read()) == [
            (1, 1, 0.0, 1.0)
        ]


def test_report_write_failure_fails_job_and_rerun_recovers(spark, odd_data, warehouse):
    tasks = load_tasks(dataset.table(spark, odd_data, "report_tasks"))
    reports = TaskReports(
        tasks, dataset.events(spark, odd_data), dataset.goods(spark, odd_data)
    )
    with failing_commit(schemas.TOP_CATEGORIES):
        write_reports(reports, warehouse)
    assert_matches_definition(
        compute_control_totals(tasks, write_reports(reports, warehouse)),
        "run_task_reports",
        odd_data,
    )


def test_maintenance_commands(ingest, run, warehouse, tmp_path, capsys):
    ingest("2024-12-01", "2024-12-02")
    (tmp_path / "new-rules.txt").write_text(make_ip_rule_line(1, 10, country="D"))
    for relocated_count in (4, 0):
        run("relocate-events", "--rules", tmp_path / "new-rules.txt")
        assert capsys.readouterr().out.endswith(f"{relocated_count} events relocated\n")
    assert (
        collect_sorted_rows(EventStore(warehouse).read(), "access_time", "gid")
        == LOADED_EVENTS
    )

    run("backfill-traffic", "2024-12-01")
    assert (
        collect_sorted_rows(StarSchema(warehouse).read(), "calendar", "country", "pv")
        == [(date(2024, 12, 1), "D", 1)] * 3
    )
    run("merge-sessions")
    assert collect_sorted_rows(
        SessionTable(warehouse).read(), "sid", "event_count"
    ) == [("s", 4)]
    run("export-visitors", tmp_path / "uv.json")
    assert [
        point["uvCount"] for point in json.loads((tmp_path / "uv.json").read_text())
    ] == ["1", "1"]


def test_cleaning_quarantines_invalid_events_and_rerun_overwrites_outputs(
    spark, run, warehouse, tmp_path
):
    crawler_events = [
        event(DAY_MS + n, uid="crawler", ip="9.9.9.9", b_usa="Bot") for n in range(20)
    ]
    store = EventStore(warehouse)
    target = Warehouse(spark, str(tmp_path / "clean"))
    store.replace_days(
        create_events_df(
            spark,
            [
                *map(event, (0, 1000, 2001)),
                event(5, uid="r", b_usa="SPIDER"),
                *crawler_events,
            ],
        )
    )
    assert run("clean", warehouse.path) == 2

    run("clean", target.path)

    assert collect_sorted_rows(EventStore(target).read(), "access_time") == [
        (T0,),
        (T0 + 2001,),
    ]
    reason_counts = collect_sorted_rows(
        target.table(QUARANTINE).read().groupBy("reject_reason").count()
    )
    assert reason_counts == [
        ("crawler_address", 20),
        ("fired_twice", 1),
        ("robot_agent", 1),
    ]
    assert collect_sorted_rows(
        target.table(CLEANING_METRICS).read().drop("event_date")
    ) == [(4, 2, 2, 1), (20, 0, 1, 0)]

    store.replace_days(EventStore(target).read(), store.table.partitions())
    run("clean", target.path)
    assert (
        target.table(QUARANTINE).read().isEmpty()
        and EventStore(target).read().count() == 2
    )


def test_audit_reports_each_failed_check(spark, run, warehouse, tmp_path):
    event_specs = [
        (0, "e_l", 300_000),
        (1, "e_pay", 0),
        (2, "e_ord", 0),
        (2, "e_ad", -300_001),
        (3, "e_l", 0),
    ]
    events = [
        event(offset_ms, en=name, gid="7", ct=str(T0 + offset_ms + clock_skew_ms))
        for offset_ms, name, clock_skew_ms in event_specs
    ]
    EventStore(warehouse).replace_days(
        create_events_df(spark, [*events, event(4, en="e_ord", sid=None, ct=f"+{T0}")])
    )
    create_df(spark, "goods_id bigint, cat_id bigint", [(7, 1)]).write.parquet(
        str(tmp_path / "goods")
    )

    run("audit", "--goods", tmp_path / "goods")

    assert collect_sorted_rows(
        warehouse.table(FINDINGS).read(), "access_time", "check_name"
    ) == [
        (T0 + 1, "payment_without_order"),
        (T0 + 2, "bad_clock"),
        (T0 + 3, "late_launch"),
        *(
            (T0 + 4, name)
            for name in (
                "bad_clock",
                "no_session",
                "order_without_cart",
                "unknown_goods",
            )
        ),
    ]


def test_session_merge_counts_each_event_exactly_once(spark, warehouse):
    table = SessionTable(warehouse)
    table.merge(create_events_df(spark, [event(0, sid="grows"), event(1, sid="stays")]))
    next_batch_df = create_events_df(
        spark, [event(0, sid="grows"), event(-1, sid="grows"), event(2, sid="new")]
    )
    with failing_commit(SESSIONS):
        table.merge(next_batch_df)

    merge_no = table.merge(next_batch_df)
    table.merge(next_batch_df)

    assert collect_sorted_rows(table.read(since_merge=merge_no)) == [
        ("grows", T0 - 1, T0, 2, 2, "updated"),
        ("new", T0 + 2, T0 + 2, 1, 1, "inserted"),
        ("stays", T0 + 1, T0 + 1, 1, 1, "kept"),
    ]


def test_session_merge_does_not_scan_other_partitions_or_existing_sessions(
    spark, warehouse
):
    table = SessionTable(warehouse)
    table.merge(create_events_df(spark, [event(0), event(DAY_MS)]))
    # Corrupt the files the next merge must skip, so that reading any of them fails the test.
    for path in Path(warehouse.path).rglob("*.parquet"):
        if "event_date=2024-12-02" not in str(path):
            path.write_text("not Parquet")

    merge_no = table.merge(create_events_df(spark, [event(DAY_MS), event(DAY_MS + 1)]))

    assert collect_sorted_rows(
        warehouse.table(SESSIONS).read([merge_no]), "start_ms", "event_count"
    ) == [(T0 + DAY_MS + 1, 1)]
    assert warehouse.table(COUNTED_EVENTS).read(["2024-12-02"]).count() == 2
