"""The command line: one subcommand per job. Cluster settings come from `spark-submit`."""

from __future__ import annotations

import argparse
import json
import logging
import os
import sys
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import asdict
from typing import Any
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.time import HOUR_MS, UTC
from footfall.jobs import cleaning, reports
from footfall.jobs.ingest import ingest_days
from footfall.jobs.relocate import backfill_locations
from footfall.jobs.session_table import SessionTable
from footfall.jobs.tracking_audit import audit_tracking
from footfall.operators import audience, traffic
from footfall.operators.geo import AddressRules
from footfall.operators.tasks import load_tasks
from footfall.plans.catalog import QUERIES
from footfall.runtime import build_session, materialize
from footfall.sources import feeds, logs
from footfall.sources.goods import read_goods
from footfall.storage.dashboard import export_daily_visitors
from footfall.storage.database import Database
from footfall.storage.event_store import EventStore
from footfall.storage.star_schema import StarSchema
from footfall.storage.warehouse import Warehouse
from footfall.streaming import commerce as live_commerce
from footfall.streaming import ingest as live_ingest
from footfall.streaming import traffic as live_traffic
from footfall.streaming.job import LiveJob
from footfall.streaming.sessions import VisitorSessions
from footfall.streaming.tokens import TokenCounts

PASSWORD_ENV_VAR = "FOOTFALL_DB_PASSWORD"
DATABASE_PREFIX = "db:"


class Invocation:
    """The parsed arguments, and the sources and stores that they name."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark, self.args = spark, args

    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self._required("warehouse"))

    def database(self) -> Database:
        login = {
            "user": self.args.db_user,
            "password": os.environ.get(PASSWORD_ENV_VAR),
        }
        options = {name: value for name, value in login.items() if value}
        return Database(
            self.spark,
            self._required("db_url"),
            options,
            text_type=self.args.db_text_type,
        )

    def results(self) -> Warehouse | Database:
        return self.database() if self.args.db_url else self.warehouse()

    def rules(self) -> AddressRules:
        return logs.read_ip_rule_file(self.spark, self._required("rules"))

    def goods(self) -> DataFrame:
        source = self._required("goods")
        if source.startswith(DATABASE_PREFIX):
            return read_goods(
                self.spark, self.database(), source.removeprefix(DATABASE_PREFIX)
            )
        return read_goods(self.spark, source)

    def stored_tasks(self) -> DataFrame:
        if self.args.tasks.startswith(DATABASE_PREFIX):
            return self.database().read(self.args.tasks.removeprefix(DATABASE_PREFIX))
        return self.spark.read.parquet(self.args.tasks)

    def events_of_days(self) -> DataFrame:
        return EventStore(self.warehouse()).read(
            logs.parse_days(self.args.days) or None
        )

    def closing(self) -> live_traffic.DayClosing | None:
        hours = self.args.close_after_hours
        if hours is None:
            return None
        from_kafka = any(
            urlsplit(source).scheme == "kafka" for source in self.args.source
        )
        count = max(
            len(self.args.source),
            self._required("kafka_partitions") if from_kafka else 0,
        )
        return live_traffic.DayClosing(
            range(count), hours * HOUR_MS, self.args.disorder
        )

    def lines(self) -> DataFrame:
        return feeds.union_feeds(
            [
                self._feed(number, source)
                for number, source in enumerate(self.args.source)
            ]
        )

    def _feed(self, number: int, source: str) -> DataFrame:
        url = urlsplit(source)
        if url.scheme == "kafka":
            topics = url.path.strip("/").split(",")
            client = dict(item.split("=", 1) for item in self.args.kafka_option)
            options = feeds.build_kafka_options(
                url.netloc, topics, self.args.start, self.args.lines_per_batch, client
            )
            return feeds.read_kafka_stream(self.spark, options)
        if url.scheme == "socket":
            return feeds.read_socket_stream(self.spark, url.hostname, url.port, number)
        return feeds.text_feed(
            self.spark,
            source,
            number,
            **feeds.build_spool_options(self.args.bytes_per_batch),
        )

    def _required(self, name: str) -> Any:
        if not getattr(self.args, name):
            raise ValueError(f"this job needs --{name.replace('_', '-')}")
        return getattr(self.args, name)


LIVE_JOBS: dict[str, Callable[[Warehouse, Invocation], LiveJob]] = {
    "traffic": lambda home, run: live_traffic.LocationFlow(
        home, run.rules(), StarSchema(run.results()), run.closing(), run.args.zone
    ),
    "country-traffic": lambda home, run: live_traffic.CountryFlow(
        home, run.rules(), run.closing(), run.args.zone
    ),
    "daily-visitors": lambda home, run: live_traffic.DailyVisitors(
        home, zone=run.args.zone
    ),
    "visitor-estimates": lambda home, run: live_traffic.VisitorEstimates(
        home, run.rules(), run.args.zone
    ),
    "archive": lambda home, run: live_ingest.LogArchive(home),
    "enrich": lambda home, run: live_ingest.LocatedEvents(
        home, run.rules(), run.args.zone
    ),
    "ingest": lambda home, run: live_ingest.ContinuousIngest(
        home, run.rules(), run.args.zone
    ),
    "sessions": lambda home, run: VisitorSessions(home),
    "top-products": lambda home, run: live_commerce.TopProducts(home, run.rules()),
    "trending-categories": lambda home, run: live_commerce.TrendingCategories(
        home, run.goods()
    ),
    "order-payments": lambda home, run: live_commerce.OrderPayments(home),
    "tokens": lambda home, run: TokenCounts(home),
}


def ingest(run: Invocation) -> None:
    """Load days of raw logs into the event store."""
    args = run.args
    days = logs.parse_days(args.days)
    outcome = ingest_days(
        run.warehouse(), args.logs, days, run.rules(), args.zone, args.format
    )
    print(json.dumps(asdict(outcome), default=str))


def report(run: Invocation) -> None:
    """Deliver the reports of stored tasks, replacing their earlier results."""
    names = run.args.only or list(reports.REPORTS)
    tasks = load_tasks(run.stored_tasks(), run.args.task_ids or None, run.args.zone)
    reports.record_invalid_tasks(tasks, run.warehouse())
    goods = run.goods() if "top5_categories" in names else None
    task_reports = reports.TaskReports(tasks, EventStore(run.warehouse()).read(), goods)
    for name, rows in reports.write_reports(task_reports, run.results(), names).items():
        print(name)
        rows.show(truncate=False)


def backfill_traffic(run: Invocation) -> None:
    """Compute daily traffic counters from the event store and upsert them into the star schema."""
    StarSchema(run.results()).publish(
        materialize(traffic.compute_daily_flow(run.events_of_days()), "daily-flow")
    )


def merge_sessions(run: Invocation) -> None:
    """Merge the events of the event store that it does not count yet into the session table."""
    SessionTable(run.warehouse()).merge(run.events_of_days())


def relocate_events(run: Invocation) -> None:
    """Correct the places of stored events by a new rule file."""
    print(
        f"{backfill_locations(EventStore(run.warehouse()), run.rules()).count()} events relocated"
    )


def clean(run: Invocation) -> None:
    """Copy the event store to another warehouse without robots and twice-fired beacons."""
    if run.args.target.rstrip("/") == run.warehouse().path.rstrip("/"):
        raise ValueError("the cleaned store needs a warehouse of its own")
    cleaning.clean_events(
        EventStore(run.warehouse()).read(), Warehouse(run.spark, run.args.target)
    )


def audit(run: Invocation) -> None:
    """List the lost, misfired and incomplete beacons in the event store, and count them per day."""
    audit_tracking(
        EventStore(run.warehouse()).read(), run.goods(), run.warehouse()
    ).show(truncate=False)


def compact_events(run: Invocation) -> None:
    """Rewrite days of the event store that many appends have scattered over small files."""
    EventStore(run.warehouse()).replace_days(run.events_of_days())


def export_visitors(run: Invocation) -> None:
    """Write the dashboard's JSON series of daily visitors."""
    series = audience.count_visitors(
        EventStore(run.warehouse()).read(), ["event_date"], name="uv_count"
    )
    export_daily_visitors(series, run.args.path)


def live(run: Invocation) -> None:
    """Start a streaming job, or resume it from the progress saved in its home folder."""
    job = LIVE_JOBS[run.args.job](Warehouse(run.spark, run.args.home), run)
    job.state_partitions = run.args.state_partitions
    if run.args.catch_up:
        job.catch_up(run.lines())
        job.result().show(truncate=False)
    else:
        job.start(run.lines(), run.args.interval).awaitTermination()


def query(run: Invocation) -> None:
    """Run a ready-made query over a folder of Parquet tables."""
    result = QUERIES[run.args.name](run.spark, run.args.data_dir)
    if run.args.output:
        result.write.parquet(run.args.output)
    else:
        result.show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="footfall", description="Clickstream analytics on Apache Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        handler: Callable[[Invocation], None], *shared: str
    ) -> argparse.ArgumentParser:
        name = handler.__name__.replace("_", "-")
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(handler=handler)
        if "warehouse" in shared:
            command.add_argument("--warehouse", help="folder of the stored tables")
        if "rules" in shared:
            command.add_argument("--rules", help="text file of address ranges")
        if "goods" in shared:
            command.add_argument(
                "--goods", help=f"catalogue: a Parquet path or {DATABASE_PREFIX}TABLE"
            )
        if "zone" in shared:
            command.add_argument(
                "--zone",
                default=UTC,
                help="time zone of days and task times (default: UTC)",
            )
        if "days" in shared:
            command.add_argument(
                "days",
                nargs="*",
                metavar="yyyy-MM-dd",
                help="event days (default: all)",
            )
        if "database" in shared:
            command.add_argument(
                "--db-url", help="JDBC URL; if given, results go to this database"
            )
            command.add_argument(
                "--db-user", help=f"the password is read from {PASSWORD_ENV_VAR}"
            )
            command.add_argument(
                "--db-text-type",
                help="such as VARCHAR(4000), where long text cannot be compared",
            )
        return command

    command = add(ingest, "warehouse", "rules", "zone")
    command.add_argument("--logs", required=True, help="root of the yyyy/MM/dd folders")
    command.add_argument("--format", choices=logs.LOG_FORMATS, default="text")
    command.add_argument("days", nargs="+", metavar="yyyy-MM-dd")

    command = add(report, "warehouse", "goods", "zone", "database")
    command.add_argument(
        "--tasks",
        required=True,
        help=f"stored tasks: a Parquet path or {DATABASE_PREFIX}TABLE",
    )
    command.add_argument(
        "--only",
        action="append",
        choices=reports.REPORTS,
        help="deliver just this report",
    )
    command.add_argument("task_ids", nargs="*", metavar="TASK_ID", help="default: all")

    add(backfill_traffic, "warehouse", "days", "database")
    add(merge_sessions, "warehouse", "days")
    add(clean, "warehouse").add_argument(
        "target", help="folder of the cleaned store and the quarantine"
    )
    add(audit, "warehouse", "goods", "database")
    add(compact_events, "warehouse", "days")
    add(relocate_events, "warehouse", "rules")
    add(export_visitors, "warehouse").add_argument("path", help="file to write")

    command = add(live, "warehouse", "rules", "goods", "zone", "database")
    command.add_argument("job", choices=LIVE_JOBS)
    command.add_argument(
        "--home", required=True, help="folder of the job's checkpoint and tables"
    )
    command.add_argument(
        "--source",
        required=True,
        action="append",
        help="a folder, kafka://HOST:PORT/TOPIC or socket://HOST:PORT",
    )
    command.add_argument(
        "--start",
        choices=feeds.STARTING_OFFSETS,
        default="latest",
        help="where a new Kafka consumer begins",
    )
    command.add_argument(
        "--lines-per-batch", type=int, help="most lines to take from Kafka in one batch"
    )
    command.add_argument(
        "--kafka-option",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="consumer setting, such as group.id",
    )
    command.add_argument(
        "--kafka-partitions",
        type=int,
        help="the topic's partitions; days close by the slowest",
    )
    command.add_argument(
        "--bytes-per-batch",
        type=int,
        default=feeds.BYTES_PER_BATCH,
        help="most bytes to take from a folder at once",
    )
    command.add_argument(
        "--state-partitions",
        type=int,
        help="parts of the job's state, fixed by its first run",
    )
    command.add_argument("--interval", help="time between batches, such as '5 seconds'")
    command.add_argument(
        "--close-after-hours",
        type=int,
        help="traffic jobs: close each day this long after its end",
    )
    command.add_argument(
        "--disorder",
        default=live_traffic.DayClosing.disorder,
        help="how far one feed may be out of arrival order",
    )
    command.add_argument(
        "--catch-up", action="store_true", help="process what has arrived, then stop"
    )

    command = add(query)
    command.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of: %(choices)s"
    )
    command.add_argument("data_dir")
    command.add_argument(
        "--output",
        help="new folder for the result as Parquet (default: print the first rows)",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. Arguments that a job refuses give exit status 2; a failing job raises."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    with (
        nullcontext(spark)
        if spark
        else build_session(f"footfall {args.handler.__name__}")
    ) as session:
        try:
            args.handler(Invocation(session, args))
        except (ValueError, FileNotFoundError) as error:
            print(f"footfall: {error}", file=sys.stderr)
            return 2
    return 0
