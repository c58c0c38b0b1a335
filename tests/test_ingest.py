"""Test the read, shuffle and write behavior of the daily ingest job. All log lines are synthetic."""

from datetime import date

import pytest

from footfall.functions.time import DAY_MS
from footfall.jobs.ingest import ingest_days
from footfall.sources.logs import read_day_logs, write_day_logs
from footfall.storage.event_store import EventStore
from footfall.storage.schemas import REJECTED_LINES
from tests.support import (
    T0,
    make_beacon_line,
    event,
    create_events_df,
    make_incompressible_text,
    create_df,
    collect_sorted_rows,
    get_rows_read_by_stage,
    make_ip_rule_line,
    load_rules_from_lines,
    get_shuffle_write_bytes,
)

LOG_DATE = date(2024, 12, 1)


def write_single_day_logs(spark, root, lines) -> list[date]:
    return write_day_logs(
        create_df(
            spark, "log_day date, line string", [(LOG_DATE, line) for line in lines]
        ),
        str(root),
        "all",
    )


def test_requests_are_shuffled_once(spark, warehouse, tmp_path):
    lines = [
        make_beacon_line(n * 60_000, url=make_incompressible_text(n, 2000))
        for n in range(1000)
    ]
    days = write_single_day_logs(spark, tmp_path / "logs", [*lines, lines[0]])
    rules = load_rules_from_lines(spark, make_ip_rule_line(1, 10))
    bytes_before = get_shuffle_write_bytes(spark)
    ingest_days(warehouse, str(tmp_path / "logs"), days, rules)
    assert get_shuffle_write_bytes(spark) - bytes_before < 1.5 * sum(map(len, lines))
    expected = [
        (T0 + n * 60_000, make_incompressible_text(n, 2000)) for n in range(1000)
    ]
    assert (
        collect_sorted_rows(EventStore(warehouse).read(), "access_time", "url")
        == expected
    )


def test_key_matching_reads_only_lines_for_existing_partitions(
    spark, warehouse, tmp_path
):
    store = EventStore(warehouse)
    root = str(tmp_path / "logs")
    rules = load_rules_from_lines(spark)
    store.replace_days(create_events_df(spark, [event(0), event(1)]))
    new_day_rows = [
        (date(2024, 12, 2), make_beacon_line(DAY_MS + n)) for n in range(1000)
    ]
    lines_df = create_df(
        spark,
        "log_day date, line string",
        [
            (LOG_DATE, make_beacon_line(1)),
            (LOG_DATE, make_beacon_line(2)),
            *new_day_rows,
        ],
    )
    days = write_day_logs(lines_df, root, "all")
    prior_stages = get_rows_read_by_stage(spark)

    ingest_days(warehouse, root, days, rules)

    # Expect three passes: validate the lines, compute the time ranges, and partition the requests by range.
    assert sum(
        rows
        for stage, rows in get_rows_read_by_stage(spark).items()
        if stage not in prior_stages
    ) < 3.5 * len(new_day_rows)
    assert store.read().count() == 3 + len(new_day_rows)


def test_upsert_replaces_duplicate_and_null_keys_only_on_match(
    spark, warehouse, tmp_path
):
    store = EventStore(warehouse)
    rules = load_rules_from_lines(spark)
    store.replace_days(
        create_events_df(
            spark, [event(0, gid="old"), event(0, uid=None), event(1, gid="stays")] * 2
        )
    )
    lines = [
        make_beacon_line(0, gid="new"),
        make_beacon_line(0, gid="new"),
        make_beacon_line(0, uid=None),
        None,
    ]
    expected = (
        [(T0, None, None)] * 2 + [(T0, "u", "new")] + [(T0 + 1, "u", "stays")] * 2
    )

    ingest_days(
        warehouse,
        str(tmp_path / "first"),
        write_single_day_logs(spark, tmp_path / "first", lines),
        rules,
    )
    assert collect_sorted_rows(store.read(), "access_time", "uid", "gid") == expected

    ingest_days(
        warehouse,
        str(tmp_path / "more"),
        write_single_day_logs(spark, tmp_path / "more", [*lines, make_beacon_line(2)]),
        rules,
    )
    assert collect_sorted_rows(store.read(), "access_time", "uid", "gid") == [
        *expected,
        (T0 + 2, "u", None),
    ]


def test_rejected_and_accepted_lines_are_scanned_separately(spark, warehouse, tmp_path):
    lines = [make_beacon_line(n) if n % 2 else f"garbage {n}" for n in range(1000)]
    days = write_single_day_logs(spark, tmp_path / "logs", lines)
    rules = load_rules_from_lines(spark)
    prior_stages = get_rows_read_by_stage(spark)

    ingest_days(warehouse, str(tmp_path / "logs"), days, rules)

    # Expect one scan of the full input, two of the accepted half, and one of the rejected half.
    assert (
        sum(
            rows
            for stage, rows in get_rows_read_by_stage(spark).items()
            if stage not in prior_stages
        )
        <= 1000 + 2 * 500 + 500
    )
    assert collect_sorted_rows(
        warehouse.table(REJECTED_LINES).read(), "line"
    ) == sorted((line,) for line in lines[::2])
    assert EventStore(warehouse).read().count() == 500


@pytest.mark.parametrize(
    "text, reasons", [("", []), ("\nx\nx\n", ["blank", "field_count", "field_count"])]
)
def test_day_without_events_reports_counts_and_rejections(
    spark, warehouse, tmp_path, text, reasons
):
    log_dir = tmp_path / "logs/2024/12/01"
    log_dir.mkdir(parents=True)
    (log_dir / "access.log").write_text(text)

    report = ingest_days(
        warehouse, str(tmp_path / "logs"), [LOG_DATE], load_rules_from_lines(spark)
    )

    assert (report.input_count, report.rejected_count, report.event_days) == (
        len(reasons),
        len(reasons),
        [],
    )
    assert collect_sorted_rows(
        warehouse.table(REJECTED_LINES).read(), "reject_reason"
    ) == [(reason,) for reason in reasons]
    assert EventStore(warehouse).read().isEmpty()


def test_daily_logs_are_compressed_and_round_trip(spark, tmp_path):
    lines = [make_beacon_line(n) for n in range(5000)]
    days = write_single_day_logs(spark, tmp_path, [*lines, None])
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("part-*"))
        < sum(map(len, lines)) / 4
    )
    assert collect_sorted_rows(read_day_logs(spark, str(tmp_path), days)) == [
        (LOG_DATE, line) for line in ["", *lines]
    ]
