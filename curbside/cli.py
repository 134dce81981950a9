"""Command-line interface. Run with ``python -m curbside``, or ``spark-submit curbside/__main__.py`` on a cluster."""

import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame

from curbside.catalog import get_all_queries
from curbside.functions.times import as_utc
from curbside.plans.daily import Run, load_pages, run_daily, run_daily_from_remote
from curbside.plans.recovery import quarantine_landed, rebuild_table, replay_quarantine
from curbside.plans.staged import load_staged, build_run_log
from curbside.plans.warehouse import Warehouse
from curbside.reports.plain_sql import report_statements
from curbside.reports.publish import METRICS_CSV, publish_table
from curbside.session import session_builder
from curbside.sources.csv_export import export_csv
from curbside.sources.page_files import read_page_files, stream_page_files
from curbside.sources.pull import MAX_PAGES, PAGE_SIZE
from curbside.sources.remote import Endpoint
from curbside.sources.tables import (
    read_pages,
    read_raw,
    read_staged,
    stream_pages,
    stream_table,
)
from curbside.storage.outputs import VersionedOutput
from curbside.streaming.loads import load_arriving_pages, upsert_batches

TOKEN_ENV_VAR = "CURBSIDE_APP_TOKEN"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv``, which defaults to the command-line arguments, and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("curbside").setLevel(logging.INFO)
    if options.command == "list":
        for name, query in get_all_queries().items():
            print(f"{name:30} {query.__doc__}")
        return

    spark = session_builder(f"curbside {options.command}").getOrCreate()
    if options.command == "query":
        _write_or_show(get_all_queries()[options.name](spark, options.data), options)
    else:
        options.job(Warehouse(spark, options.warehouse, adopt=options.adopt), options)


def _run_daily(warehouse: Warehouse, options: Namespace) -> None:
    """Fetch records newer than the cursor, load them and publish the reports."""
    now = as_utc(options.now or datetime.now(UTC))
    run_id = (
        options.run_id if options.run_id is not None else int(f"{now:%Y%m%d%H%M%S}")
    )
    run = Run(run_id, now, timedelta(days=options.lookback_days), options.after)
    if options.url:
        endpoint = Endpoint(options.url, os.environ.get(TOKEN_ENV_VAR))
        audit = run_daily_from_remote(
            warehouse, endpoint, run, options.page_size, options.max_pages
        )
    else:
        audit = run_daily(
            warehouse, read_raw(warehouse.spark, options.data), run, options.row_limit
        )
    print(*(f"{name}={value}" for name, value in vars(audit).items()))
    _show_summary(warehouse, options)


def _load_pages(warehouse: Warehouse, options: Namespace) -> None:
    """Load saved API responses."""
    read_fn = read_page_files if options.files else read_pages
    load_pages(warehouse, read_fn(warehouse.spark, options.files or options.data))
    _show_summary(warehouse, options)


def _stream_pages(warehouse: Warehouse, options: Namespace) -> None:
    """Incrementally load the API responses that arrived since the last run."""
    stream_fn = stream_page_files if options.files else stream_pages
    load_arriving_pages(
        stream_fn(
            warehouse.spark, options.files or options.data, options.files_per_batch
        ),
        warehouse,
    )


def _load_staged(warehouse: Warehouse, options: Namespace) -> None:
    """Load the staged batches of runs that have not completed yet."""
    load_staged(warehouse, read_staged(warehouse.spark, options.data))
    build_run_log(warehouse).orderBy("run_id", ascending=False).show()


def _stream_staged(warehouse: Warehouse, options: Namespace) -> None:
    """Upsert the staged batches that arrived since the last run and refresh the reports."""
    staged = stream_table(
        warehouse.spark, options.data, "staged_requests", options.files_per_batch
    )
    upsert_batches(staged, warehouse, refresh_reports=True)


def _rebuild(warehouse: Warehouse, options: Namespace) -> None:
    """Rebuild the table from the landing folder."""
    rebuild_table(warehouse)


def _quarantine(warehouse: Warehouse, options: Namespace) -> None:
    """Quarantine landed records that were dropped or failed a check, and show counts by reason."""
    quarantined = quarantine_landed(warehouse, options.run_id)
    quarantined.selectExpr("explode(reasons) AS reason").groupBy(
        "reason"
    ).count().show()


def _replay(warehouse: Warehouse, options: Namespace) -> None:
    """Reprocess quarantined records with the current rules, load those that now parse, and show counts by outcome."""
    replay_quarantine(warehouse).groupBy("outcome").count().show()


def _name(warehouse: Warehouse, options: Namespace) -> None:
    """Register the table in the catalog and print the SQL for the daily reports against it."""
    warehouse.table.expose(options.table_name)
    print(
        *(
            f"-- {name}{statement};"
            for name, statement in report_statements(options.table_name).items()
        ),
        sep="\n",
    )


def _compact(warehouse: Warehouse, options: Namespace) -> None:
    """Compact all pending runs into the base table."""
    warehouse.table.compact()


def _publish(warehouse: Warehouse, options: Namespace) -> None:
    """Publish the reports from the current table snapshot and print the path of the metrics CSV."""
    publish_table(warehouse.table.snapshot(), warehouse.reports)
    print(f"{warehouse.reports.folder}/{METRICS_CSV}")


def _show_summary(warehouse: Warehouse, options: Namespace) -> None:
    """Show the status, failed checks and metrics of the latest batch or streaming load."""
    warehouse.summaries.latest().show(truncate=False)


def _run_sql(warehouse: Warehouse, options: Namespace) -> None:
    """Run Spark SQL on service_requests, landed_records, daily_summary, quality_checks, run_audit and reports."""
    warehouse.register_views()
    _write_or_show(warehouse.spark.sql(options.statement), options)


def _export(warehouse: Warehouse, options: Namespace) -> None:
    """Export the table as CSV and print the output folder."""
    output = VersionedOutput(warehouse.spark, options.output)
    export_csv(warehouse.table.read(), output)
    print(output.current().path)


def _list_obsolete(warehouse: Warehouse, options: Namespace) -> None:
    """List the folders that are no longer referenced."""
    for folder in warehouse.obsolete():
        print(folder)


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=40)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="curbside", description="Load, check and report on city service requests."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_job(
        name: str,
        handler: Callable[[Warehouse, Namespace], None],
        input_table: str | None = None,
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "warehouse",
            help="folder for the table, landing, checks, reports and cursor",
        )
        subparser.add_argument(
            "--adopt", help="existing Parquet data from which a new table starts"
        )
        if input_table:
            subparser.add_argument(
                "--data", required=True, help=f"folder that holds {input_table}.parquet"
            )
        subparser.set_defaults(job=handler)
        return subparser

    _add_pull_options(add_job("daily", _run_daily))
    _add_page_options(add_job("load-pages", _load_pages))
    _add_page_options(add_job("stream-pages", _stream_pages)).add_argument(
        "--files-per-batch", type=int
    )
    add_job("load-staged", _load_staged, input_table="staged_requests")
    add_job(
        "stream-staged", _stream_staged, input_table="staged_requests"
    ).add_argument("--files-per-batch", type=int)
    add_job("rebuild", _rebuild)
    add_job("quarantine", _quarantine).add_argument(
        "--run-id", type=int, nargs="+", help="default: all landed runs"
    )
    add_job("replay", _replay)
    add_job("name", _name).add_argument(
        "table_name", help="a name such as city.service_requests"
    )
    add_job("compact", _compact)
    add_job("publish", _publish)
    add_job("summary", _show_summary)
    add_job("export", _export).add_argument(
        "--output", required=True, help="folder for this and later exports"
    )
    add_job("obsolete", _list_obsolete)
    sql_parser = add_job("sql", _run_sql)
    sql_parser.add_argument("statement")

    subparsers.add_parser("list", help="List the named queries.")
    query_parser = subparsers.add_parser(
        "query", help="Run a named query on the tables of a data folder."
    )
    query_parser.add_argument("name", choices=get_all_queries(), metavar="name")
    query_parser.add_argument(
        "--data", required=True, help="folder that holds the tables"
    )
    for subparser in (sql_parser, query_parser):
        subparser.add_argument(
            "--output",
            help="new folder for the result as Parquet (default: show its first rows)",
        )
    return parser


def _add_page_options(parser: ArgumentParser) -> ArgumentParser:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data", help="folder that holds api_pages.parquet")
    source_group.add_argument(
        "--files",
        help="folder of saved responses, with names that end like 2024_05_15.json",
    )
    return parser


def _add_pull_options(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--url",
        help=f"the source's query endpoint; a token is taken from {TOKEN_ENV_VAR}",
    )
    source_group.add_argument("--data", help="folder that holds raw_requests.parquet")
    parser.add_argument(
        "--now", type=datetime.fromisoformat, help="the run's time (default: the clock)"
    )
    parser.add_argument(
        "--run-id",
        type=int,
        help="higher for later runs (default: from the run's time)",
    )
    parser.add_argument(
        "--after",
        type=datetime.fromisoformat,
        help="start here instead of at the saved cursor",
    )
    parser.add_argument(
        "--lookback-days", type=int, default=0, help="start this long before the cursor"
    )
    parser.add_argument(
        "--page-size",
        type=int,
        default=PAGE_SIZE,
        help="with --url: records per request",
    )
    parser.add_argument(
        "--max-pages", type=int, default=MAX_PAGES, help="with --url: requests per run"
    )
    parser.add_argument(
        "--row-limit", type=int, help="with --data: leave newer records to the next run"
    )
