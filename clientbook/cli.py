"""Load client reports into a store, maintain it and ask questions of it."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from clientbook.jobs import (
    alerts,
    history,
    indicators,
    ledger,
    load,
    merge,
    registry,
    retention,
    serving,
    snapshots,
    state,
    tables,
    workbooks,
)
from clientbook.jobs.steps import utc_now
from clientbook.operators.columns import with_standard_names
from clientbook.operators.history import RETENTION_DAYS
from clientbook.operators.paging import DEFAULT_LIST_SIZE, MAX_PAGE_SIZE
from clientbook.operators.quality import MAX_BAD_PCT
from clientbook.operators.registry import DIVERGENCES_PER_PAGE
from clientbook.operators.runs import DONE, jobs_with_status, step_durations
from clientbook.plans.directory import all_queries
from clientbook.session import build_session
from clientbook.sources import landing
from clientbook.sources.exports import read_report, write_report
from clientbook.sources.folders import Location
from clientbook.sources.store import Store
from clientbook.sources.tables import read_clients, read_reports, read_table, table_path
from clientbook.streaming import feeds

_TABLES = {table.name: table for table in (*tables.KEYED_TABLES, *tables.PLAIN_TABLES)}

# The feeds of Parquet files, each with the input table whose schema it has.
_TABLE_FEEDS = {
    "reports": (feeds.stream_reports, "report_rows"),
    "signals": (feeds.stream_signals, "alert_signals"),
    "replies": (feeds.stream_replies, "registry_replies"),
}

_PAGED_VIEWS = {
    "matches": serving.serve_matches,
    "timeline": serving.serve_timelines,
    "changes": serving.serve_change_logs,
}


def adopt(store: Store, args: Namespace) -> None:
    """Start a store from the clients, catalog, history and registry cache that a data folder has."""
    spark, folder = store.spark, args.data_dir
    if Location(spark, table_path(folder, "client_state")).exists():
        state.initialize_state(store, read_clients(spark, folder))
    for name, table in {
        "file_catalog": tables.CATALOG,
        "registry_cache": tables.REGISTRY_CACHE,
    }.items():
        if Location(spark, table_path(folder, name)).exists():
            merge.initialize_table(store, table, read_table(spark, folder, name))
    if Location(spark, table_path(folder, "change_history")).exists():
        store.initialize(tables.HISTORY, read_table(spark, folder, "change_history"))


def load_workbooks(store: Store, args: Namespace) -> DataFrame:
    """Register, validate and load a folder of workbooks."""
    landed = landing.read_folder(store.spark, args.folder)
    return workbooks.load_workbooks(
        store, landed, args.max_bad_pct, args.retention_days
    ).runs


def reprocess_files(store: Store, args: Namespace) -> DataFrame:
    """Load files again from their stored bytes or rows. An unknown file is an error."""
    return workbooks.reprocess_files(
        store, args.file_ids, args.at, args.max_bad_pct, args.retention_days
    ).runs


def load_reports(store: Store, args: Namespace) -> DataFrame:
    """Load decoded report rows that carry etl_job_id, row_no and loaded_at."""
    reports = with_standard_names(read_report(store.spark, args.path, args.format))
    options = {"max_bad_pct": args.max_bad_pct, "retention_days": args.retention_days}
    if args.reprocess_at:
        return load.reprocess_reports(store, reports, args.reprocess_at, **options).runs
    return load.load_reports(store, reports, **options).runs


def resume(store: Store, args: Namespace) -> DataFrame:
    """Finish the loads that a data folder's run ledger shows as interrupted."""
    records = (
        read_table(store.spark, args.data_dir, name)
        for name in ("load_runs", "load_steps")
    )
    reports = read_reports(store.spark, args.data_dir, reused=True)
    return load.resume_loads(store, reports, *records, args.retention_days)


def watch(store: Store, args: Namespace) -> None:
    """Work off the files that have landed in a folder since the last time, or keep doing so."""
    if args.feed == "workbooks":
        query = feeds.stream_workbook_folder(
            store, args.folder, args.interval, args.retention_days
        )
    else:
        start, schema_of = _TABLE_FEEDS[args.feed]
        options = (
            {"retention_days": args.retention_days} if args.feed == "reports" else {}
        )
        landed = landing.stream_table(store.spark, args.folder, schema_of)
        query = start(store, landed, interval=args.interval, **options)
    query.awaitTermination()


def backfill(store: Store, args: Namespace) -> DataFrame:
    """Rebuild the change log from the stored snapshots."""
    return history.rebuild_history(store, args.replace, args.dry_run)


def update_indicators(store: Store, args: Namespace) -> DataFrame:
    """Total the sales indicators on the summary sheets of the loaded workbooks."""
    return indicators.update_indicators_from_files(store, args.since)


def verify_registry(store: Store, args: Namespace) -> DataFrame:
    """Check the staged companies that are due against landed registry replies."""
    replies = store.spark.read.parquet(args.replies)
    return registry.verify_companies(
        store, snapshots.read_snapshots(store), replies, args.as_of
    )


def check_feed(store: Store, args: Namespace) -> DataFrame:
    """Raise alerts on days without a file, repeated and outdated reports and dead loads, and show the new ones."""
    return alerts.check_feed(store, args.first_day, args.last_day)


def retain(store: Store, args: Namespace) -> DataFrame:
    """Expire old events, optionally purge finished snapshots, and list the folders that no table uses any more."""
    retention.expire_history(store, args.as_of, args.days)
    if args.purge_snapshots:
        snapshots.purge_jobs(store, jobs_with_status(store.read(tables.RUNS), DONE))
    return store.spark.createDataFrame(
        [(folder,) for folder in retention.list_unused_folders(store)], "folder string"
    )


def fold(store: Store, args: Namespace) -> None:
    """Rewrite the bucketed tables with their recent changes, which makes them quicker to read."""
    merge.compact_tables(store)


def export(store: Store, args: Namespace) -> None:
    """Write the current client state under the report's display headers."""
    write_report(merge.read_current_rows(store, tables.STATE), args.target, args.format)


def client(store: Store, args: Namespace) -> DataFrame:
    """Show one client's current row or the registry's record, all matching rows, its timeline or its change log."""
    request = store.spark.createDataFrame(
        [(1, args.tax_id, args.limit, args.offset)],
        "request_id bigint, documento string, page_limit int, page_offset int",
    )
    if args.view in _PAGED_VIEWS:
        return (
            _PAGED_VIEWS[args.view](store, request)
            .drop("request_id")
            .orderBy("position")
        )
    return serving.serve_clients(
        store, request, args.as_of or utc_now(), not args.no_registry
    ).drop("request_id")


def uploads(store: Store, args: Namespace) -> DataFrame:
    """Show what became of every upload, newest first."""
    return ledger.upload_ledger(store).orderBy("position")


def files(store: Store, args: Namespace) -> DataFrame:
    """Show a page of the catalogued files, newest first, or one file."""
    if args.id is not None:
        return ledger.describe_file(store, args.id)
    return ledger.list_files(store, args.limit, args.offset).orderBy("position")


def runs(store: Store, args: Namespace) -> DataFrame:
    """Show a page of the runs, newest first, or one run with its counters and steps."""
    if args.id is not None:
        return ledger.describe_run(store, args.id)
    return ledger.list_runs(store, args.status, args.limit, args.offset).orderBy(
        "position"
    )


def steps(store: Store, args: Namespace) -> DataFrame:
    """Show how often each step of the load ran and failed, and how long it took."""
    return step_durations(ledger.get_run_steps(store))


def freshness(store: Store, args: Namespace) -> DataFrame:
    """Show how current each client is: frozen by a bad date, never or no longer reported, or ignored as late."""
    return serving.state_freshness(store, args.as_of or utc_now())


def divergences(store: Store, args: Namespace) -> DataFrame:
    """Show a page of the disagreements with the registry, newest first."""
    return ledger.list_divergences(
        store, args.cnpj, args.campo, args.limit, args.offset
    ).orderBy("position")


def table(store: Store, args: Namespace) -> DataFrame:
    """Show a stored table."""
    chosen = _TABLES[args.name]
    rows = (
        merge.read_current_rows(store, chosen)
        if chosen in tables.KEYED_TABLES
        else store.read(chosen)
    )
    return rows.filter(args.where)


def process_workbooks(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a report with the derived columns for each workbook of a folder, and show the refused files."""
    return workbooks.process_workbooks(
        landing.read_folder(spark, args.folder), args.target
    ).refused


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made query over a data folder."""
    function = all_queries()[args.name]
    options = {
        "store": args.keep_in and Store(spark, args.keep_in),
        "as_of": args.as_of,
        "packed": args.packed,
    }
    given = {name: value for name, value in options.items() if value is not None}
    if unknown := given.keys() - inspect.signature(function).parameters.keys():
        raise SystemExit(f"{args.name} doesn't take: {', '.join(sorted(unknown))}")
    return function(spark, args.data_dir, **given)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="clientbook", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable[..., DataFrame | None], *positionals: str
    ) -> ArgumentParser:
        sub = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        for name in positionals:
            sub.add_argument(name)
        sub.add_argument(
            "--output",
            help="write the whole result to this new Parquet folder instead of showing it",
        )
        sub.add_argument(
            "--rows", type=int, default=20, help="the number of rows to show"
        )
        if run in (files, runs, divergences):
            page_size = (
                DIVERGENCES_PER_PAGE if run is divergences else DEFAULT_LIST_SIZE
            )
            sub.add_argument("--limit", type=int, default=page_size)
            sub.add_argument("--offset", type=int, default=0)
            sub.set_defaults(rows=MAX_PAGE_SIZE)
        if run in (load_workbooks, reprocess_files, load_reports):
            sub.add_argument(
                "--max-bad-pct",
                type=float,
                default=MAX_BAD_PCT,
                help="the tolerated share of blank rows",
            )
        if run in (load_workbooks, reprocess_files, load_reports, resume, watch):
            sub.add_argument(
                "--retention-days",
                type=int,
                help="keep no snapshots, and no events older than this",
            )
        if run in (client, freshness):
            sub.add_argument(
                "--as-of",
                type=datetime.fromisoformat,
                help="the time to take as now, in UTC",
            )
        return sub

    command(adopt, "store", "data_dir")
    command(load_workbooks, "store", "folder")

    sub = command(reprocess_files, "store")
    sub.add_argument("file_ids", nargs="+")
    sub.add_argument(
        "--at",
        type=datetime.fromisoformat,
        required=True,
        help="the time to log the changes under",
    )

    sub = command(load_reports, "store", "path")
    sub.add_argument("--format", default="parquet")
    sub.add_argument(
        "--reprocess-at",
        type=datetime.fromisoformat,
        help="also apply seen loads, as of this time",
    )

    command(resume, "store", "data_dir")

    sub = command(watch, "store", "folder")
    sub.add_argument(
        "--feed", choices=["workbooks", *_TABLE_FEEDS], default="workbooks"
    )
    sub.add_argument(
        "--interval", help='keep running and look this often, such as "5 minutes"'
    )

    sub = command(backfill, "store")
    sub.add_argument(
        "--dry-run",
        action="store_true",
        help="only list the jobs that would be replayed",
    )
    sub.add_argument(
        "--replace",
        action="store_true",
        help="discard the events that are already stored",
    )

    sub = command(update_indicators, "store")
    sub.add_argument(
        "--since",
        type=date.fromisoformat,
        help="read only workbooks that arrived from this day on",
    )

    command(verify_registry, "store", "replies").add_argument(
        "--as-of", type=datetime.fromisoformat, required=True
    )

    sub = command(check_feed, "store")
    sub.add_argument("first_day", type=date.fromisoformat)
    sub.add_argument("last_day", type=date.fromisoformat)

    sub = command(retain, "store")
    sub.add_argument("--as-of", type=datetime.fromisoformat, required=True)
    sub.add_argument("--days", type=int, default=RETENTION_DAYS)
    sub.add_argument(
        "--purge-snapshots",
        action="store_true",
        help="timelines and backfills lose the purged loads",
    )

    command(fold, "store")
    command(export, "store", "target").add_argument("--format", default="csv")

    sub = command(client, "store", "tax_id")
    sub.add_argument("--view", choices=["current", *_PAGED_VIEWS], default="current")
    sub.add_argument(
        "--no-registry",
        action="store_true",
        help="don't answer for other companies from the registry",
    )
    sub.add_argument("--limit", type=int)
    sub.add_argument("--offset", type=int)

    command(uploads, "store")
    command(files, "store").add_argument("--id", help="show only this file")
    command(steps, "store")
    command(freshness, "store")

    sub = command(runs, "store")
    sub.add_argument("--status", help="list only the runs with this status")
    sub.add_argument("--id", help="show only this run")

    sub = command(divergences, "store")
    sub.add_argument("--cnpj", help="list only this company")
    sub.add_argument("--campo", help="list only this field of the bank's")

    sub = command(table, "store")
    sub.add_argument("name", choices=_TABLES)
    sub.add_argument("--where", default="true", help="a Spark SQL condition")

    command(process_workbooks, "folder", "target")

    sub = command(query, "data_dir")
    sub.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of %(choices)s"
    )
    sub.add_argument(
        "--keep-in",
        metavar="STORE",
        help="keep the tables that the query writes in this store",
    )
    sub.add_argument("--as-of", type=datetime.fromisoformat)
    sub.add_argument(
        "--wide",
        dest="packed",
        action="store_false",
        default=None,
        help="don't pack the source columns",
    )
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    args = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = spark or build_session()
    result = args.run(Store(spark, args.store) if "store" in args else spark, args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=100, vertical=len(result.columns) > 20)
