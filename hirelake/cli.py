"""Command-line interface. See ``python -m hirelake --help``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hirelake.catalog import all_queries
from hirelake.functions.text import TERM_SEPARATOR
from hirelake.plans.loading import crawl, rebuild
from hirelake.plans.loading.ingest import BOARD_HOST
from hirelake.plans.loading.rules import RejectedRecordsError
from hirelake.plans.rates.refresh import refresh_incomes
from hirelake.plans.reports import rankings
from hirelake.session import build_session
from hirelake.sources.http import (
    MAX_ATTEMPTS,
    REQUESTS_PER_SECOND,
    http_source,
    make_url_reader,
)
from hirelake.sources.paging import EXHAUSTED, Fetcher
from hirelake.sources.scratch import scratch_scope
from hirelake.sources.tables import DataFolder, literal_table
from hirelake.sources.warehouse import MissingTableError, Warehouse

Options = argparse.Namespace

# About 15 minutes of crawling at the job board's rate limit.
CRAWL_PAGES_PER_VERSION = 25_000

# Parsers for query parameter values, keyed by type annotation. Other types are parsed as JSON.
_PARSERS = {
    str: str,
    str | None: str,
    Sequence[str]: lambda text: text.split(TERM_SEPARATOR),
    datetime: datetime.fromisoformat,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then print the first rows of its result or write it all as Parquet."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in sorted(all_queries().items()):
            print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger("hirelake").setLevel(logging.INFO)
    spark = build_session(options.master, dict(options.conf))
    with scratch_scope(spark):
        try:
            result = options.run(spark, options)
        except (MissingTableError, RejectedRecordsError) as error:
            raise SystemExit(str(error)) from error
        if options.output:
            result.write.parquet(options.output)
        else:
            _show_result(result, options.rows)


def _show_result(result: DataFrame, num_rows: int) -> None:
    display_df = result.orderBy("n") if result.columns[0] == "n" else result
    display_df.show(num_rows, truncate=60 if len(result.columns) > 1 else False)


def _run_query(spark: SparkSession, options: Options) -> DataFrame:
    query = all_queries()[options.name]
    params = inspect.signature(query).parameters
    kwargs = {}
    for name, text in options.set:
        if name not in params:
            raise SystemExit(f"{options.name} takes {list(params)[2:]}, not {name!r}")
        try:
            kwargs[name] = _PARSERS.get(params[name].annotation, json.loads)(text)
        except ValueError as error:
            raise SystemExit(f"{text!r} is not a value for {params[name]}") from error
    return query(spark, options.data, **kwargs)


def _run_crawl(spark: SparkSession, options: Options) -> DataFrame:
    return _fetch_responses(Warehouse(spark, options.landing), options).summary()


def _fetch_responses(landing: Warehouse, options: Options) -> Fetcher:
    read_url = make_url_reader(dict(options.header))
    source = http_source(
        read_url, requests_per_second=options.rate, max_attempts=options.attempts
    )
    fetcher = Fetcher(landing, source, CRAWL_PAGES_PER_VERSION)
    # Exchange rates are refetched on every run, so their earlier failures are always reset.
    for table in rebuild.Responses._fields if options.retry else ["rate_pages"]:
        fetcher.reopen_exhausted(table)
    if options.employers is None:
        crawl.crawl_rates(fetcher, options.api)
    else:
        employer_names = options.employers.split(TERM_SEPARATOR)
        crawl.crawl(
            fetcher, options.api, employer_names, options.host, options.max_per_employer
        )
    return fetcher


def _run_startup(spark: SparkSession, options: Options) -> DataFrame:
    result = rebuild.bootstrap_warehouse(
        Warehouse(spark, options.warehouse),
        rebuild.Responses.read(_get_response_reader(spark, options)),
        options.employers.split(TERM_SEPARATOR),
        options.keywords,
        options.host,
        strict=options.strict,
    )
    return literal_table(
        spark, list(result.report_rows.items()), "name string, row_count bigint"
    )


def _run_reload(spark: SparkSession, options: Options) -> DataFrame:
    tables = rebuild.reload(
        Warehouse(spark, options.warehouse),
        rebuild.Responses.read(_get_response_reader(spark, options)),
        options.employers,
        options.host,
        strict=options.strict,
    )
    return rankings.build_report(tables, "company_counts")


def _run_refresh(spark: SparkSession, options: Options) -> DataFrame:
    rate_pages = _get_response_reader(spark, options)("rate_pages")
    tables = refresh_incomes(Warehouse(spark, options.warehouse), rate_pages)
    return rankings.build_report(tables, "average_income")


def _run_report(spark: SparkSession, options: Options) -> DataFrame:
    tables = Warehouse(spark, options.warehouse).snapshot(options.version)
    return rankings.build_report(tables, options.name, options.keywords)


def _run_unused(spark: SparkSession, options: Options) -> DataFrame:
    folders = Warehouse(spark, options.warehouse).unused_folders(options.keep)
    return literal_table(spark, [(folder,) for folder in folders], "folder string")


def _get_response_reader(
    spark: SparkSession, options: Options
) -> Callable[[str], DataFrame]:
    """Return a function that reads response tables by name. Crawl first if ``--api`` is set."""
    if bool(options.data) == bool(options.api or options.landing):
        raise SystemExit("give either --data, or --api, --landing or both")
    if options.data:
        return DataFolder(spark, options.data).shared_out
    landing = Warehouse(spark, options.landing)
    if options.api:
        failed = (
            _fetch_responses(landing, options)
            .summary()
            .filter(col("status") == EXHAUSTED)
            .collect()
        )
        if failed:
            pages = ", ".join(f"{row.pages} of {row.table}" for row in failed)
            raise SystemExit(
                f"nothing was loaded, since pages could not be fetched: {pages}"
            )
    return landing.snapshot().read


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hirelake", description="Job-market warehouse on PySpark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the ready-made queries")
    key_value_kwargs = {
        "action": "append",
        "type": _parse_key_value,
        "default": [],
        "metavar": "NAME=VALUE",
    }

    def add_command(
        name: str, handler: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        cmd = subparsers.add_parser(name, help=help_text, description=help_text)
        cmd.set_defaults(run=handler)
        cmd.add_argument("--master", help="Spark master URL")
        cmd.add_argument("--conf", help="a Spark setting", **key_value_kwargs)
        cmd.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        cmd.add_argument(
            "--rows", type=int, default=20, help="rows to print without --output"
        )
        return cmd

    run_cmd = add_command("run", _run_query, "run a ready-made query on a data folder")
    run_cmd.add_argument("name", choices=sorted(all_queries()), metavar="NAME")
    run_cmd.add_argument("--data", required=True, help="folder with the input tables")
    run_cmd.add_argument(
        "--set", help="a parameter of the query; join lists by +", **key_value_kwargs
    )

    crawl_cmd = add_command(
        "crawl", _run_crawl, "fetch rates, employers and their vacancies from the board"
    )
    crawl_cmd.add_argument("--api", required=True, help="base URL of the board's API")
    crawl_cmd.add_argument(
        "--landing", required=True, help="folder for the responses; reuse it to resume"
    )
    crawl_cmd.add_argument(
        "--employers", help="names joined by +; without it, only rates are fetched"
    )

    startup_cmd = add_command(
        "startup", _run_startup, "rebuild the warehouse and write the five reports"
    )
    reload_cmd = add_command(
        "reload", _run_reload, "rebuild the warehouse for other employers"
    )
    refresh_cmd = add_command(
        "refresh", _run_refresh, "refresh the rates and reprice every vacancy"
    )
    report_cmd = add_command(
        "report", _run_report, "produce one of the five reports from the warehouse"
    )
    report_cmd.add_argument("name", choices=rankings.REPORTS)
    report_cmd.add_argument(
        "--version", type=int, help="read an earlier version of the warehouse"
    )
    unused_cmd = add_command(
        "unused", _run_unused, "list the warehouse's folders that are safe to remove"
    )
    unused_cmd.add_argument(
        "--keep", type=int, default=2, help="newest versions to keep readable"
    )

    for cmd in (startup_cmd, reload_cmd, refresh_cmd, report_cmd, unused_cmd):
        cmd.add_argument("--warehouse", required=True, help="the warehouse's folder")
    for cmd in (startup_cmd, reload_cmd, refresh_cmd):
        cmd.add_argument("--data", help="folder with the response tables")
        cmd.add_argument("--api", help="base URL of the board's API, to crawl it first")
        cmd.add_argument(
            "--landing", help="folder that a crawl has filled, or that --api fills"
        )
    refresh_cmd.set_defaults(employers=None)
    for cmd in (crawl_cmd, startup_cmd, reload_cmd, refresh_cmd):
        cmd.add_argument(
            "--rate", type=float, default=REQUESTS_PER_SECOND, help="requests/second"
        )
        cmd.add_argument(
            "--attempts", type=int, default=MAX_ATTEMPTS, help="tries for each page"
        )
        cmd.add_argument("--header", help="an HTTP header to send", **key_value_kwargs)
        cmd.add_argument(
            "--retry", action="store_true", help="ask again for pages that failed"
        )
    for cmd, default_employers in (
        (startup_cmd, TERM_SEPARATOR.join(rebuild.DEFAULT_EMPLOYERS)),
        (reload_cmd, rebuild.DEFAULT_RELOAD_EMPLOYERS),
    ):
        cmd.add_argument(
            "--employers", default=default_employers, help="names joined by +"
        )
        cmd.add_argument(
            "--strict", action="store_true", help="fail on a rejected record"
        )
    for cmd in (crawl_cmd, startup_cmd, reload_cmd):
        cmd.add_argument(
            "--host", default=BOARD_HOST, help="the board's host in employer URLs"
        )
        cmd.add_argument(
            "--max-per-employer", type=int, help="ask for so many vacancies at most"
        )
    for cmd in (startup_cmd, report_cmd):
        cmd.add_argument(
            "--keywords", default=rankings.DEFAULT_KEYWORDS, help="words joined by +"
        )
    return parser
