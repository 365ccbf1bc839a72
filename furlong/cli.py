"""Command-line interface: ``python -m furlong STORE COMMAND ...``."""

import argparse
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from furlong.catalog import all_queries
from furlong.ingest import error_log, feed, loads, manifests, pages
from furlong.models import value_bets
from furlong.period import FULL_HISTORY, ONGOING, Period
from furlong.plans import backfill, cards, monthly_refresh
from furlong.schemas import (
    LANDED_FEED,
    LANDED_PAGES,
    MAX_ATTEMPTS,
    RAW_TABLES,
    RUNNER_LOADS,
)
from furlong.session import build_session
from furlong.sources import (
    deliveries,
    feed_files,
    months,
    page_files,
    raw_tables,
    sqlite,
    views,
)
from furlong.sources.store import Store
from furlong.streaming import monitors, runners
from furlong.streaming.feed import stream_feed
from furlong.streaming.pages import stream_pages
from furlong.streaming.runner import LandingFolder

_STREAMS = {
    "feed": (LANDED_FEED, stream_feed),
    "pages": (LANDED_PAGES, stream_pages),
    "clean-runners": (RUNNER_LOADS, runners.stream_clean_runners),
    "trainer-totals": (RUNNER_LOADS, runners.stream_trainer_totals),
    "fetch-health": (LANDED_PAGES, monitors.stream_fetch_health),
    "fetch-outages": (LANDED_PAGES, monitors.stream_fetch_outages),
}


def _clean(store: Store, to: str | None, strict: bool) -> None:
    """Rebuild the three clean tables."""
    backfill.publish_clean_tables(
        store, Store(store.spark, to) if to else store, strict
    )


def _compact(store: Store) -> None:
    """Sort the raw tables anew, and print the files that can then be expired."""
    raw_tables.compact(store)
    for table in RAW_TABLES:
        print(*store.superseded(table), sep="\n")


def _stream(
    store: Store,
    job: str,
    folder: str,
    period: Period,
    attempts: int,
    every: str | None,
    files: int,
) -> None:
    """Run a streaming job on the Parquet files of a landing folder."""
    table, start_stream = _STREAMS[job]
    options = (
        {"period": period, "attempts": attempts} if job in ("feed", "pages") else {}
    )
    start_stream(
        store, LandingFolder(table, folder, files), every=every, **options
    ).awaitTermination()


def _show_or_save(result_df: DataFrame, output: str | None) -> None:
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show()


def _query(store: Store, name: str, output: str | None) -> None:
    """Run a query without changing the store, and show or save its result."""
    _show_or_save(all_queries()[name](store.spark, store.folder.location), output)


def _sql(store: Store, query: str, output: str | None) -> None:
    """Answer a SQL query over the stored tables, and show or save its result."""
    _show_or_save(views.run_sql(store, query), output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="furlong", description="Load, clean, audit and analyse racing results."
    )
    parser.add_argument("store", help="the folder or bucket path that holds the tables")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, period: Period | None = None, retries: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__.splitlines()[0].replace("`", "")
        )
        subparser.set_defaults(run=handler)
        if period:
            subparser.add_argument(
                "--start",
                type=date.fromisoformat,
                default=period.start,
                help="first day",
            )
            subparser.add_argument(
                "--end", type=date.fromisoformat, default=period.end, help="last day"
            )
        if retries:
            subparser.add_argument(
                "--attempts",
                type=int,
                default=MAX_ATTEMPTS,
                help="how many attempts of a run count",
            )
        return subparser

    add_command("create-tables", raw_tables.create_if_absent)
    add_command("import-databases", sqlite.import_databases).add_argument("folder")
    add_command("merge-deliveries", deliveries.merge_deliveries).add_argument("address")
    add_command("land-feed-files", feed_files.land_feed_files).add_argument("folder")
    add_command("land-page-files", page_files.land_page_files).add_argument("folder")
    add_command(
        "feed-requests", manifests.write_feed_requests, FULL_HISTORY
    ).add_argument("--query-hash", required=True)
    requests_parser = add_command(
        "page-requests", manifests.write_page_requests, FULL_HISTORY
    )
    requests_parser.add_argument("--host", required=True)
    requests_parser.add_argument(
        "--section", required=True, help="the second segment of every page's path"
    )
    add_command("load-feed", feed.load_feed, FULL_HISTORY, retries=True).add_argument(
        "--group", default=feed.DEFAULT_GROUP
    )
    add_command("load-pages", pages.load_pages, FULL_HISTORY, retries=True)
    add_command("load-error-log", error_log.load_error_log)
    add_command("apply-race-loads", loads.apply_race_loads)
    add_command("apply-runner-loads", loads.apply_runner_loads)
    add_command("backfill", backfill.backfill, FULL_HISTORY, retries=True)
    add_command("build-months", monthly_refresh.build_monthly_runners)
    add_command("refresh-months", monthly_refresh.refresh_monthly_runners)
    add_command("file-races", months.file_races)
    add_command("compact", _compact)
    add_command("build-cards", cards.publish_cards)
    bets_parser = add_command("backtest-bets", value_bets.backtest)
    bets_parser.add_argument(
        "--first-season", type=int, default=value_bets.FIRST_SEASON
    )

    clean_parser = add_command("clean", _clean)
    clean_parser.add_argument("--to", help="another store for the clean tables")
    clean_parser.add_argument(
        "--strict",
        action="store_true",
        help="publish nothing if a starting price is unreadable",
    )

    stream_parser = add_command("stream", _stream, ONGOING, retries=True)
    stream_parser.add_argument("job", choices=_STREAMS)
    stream_parser.add_argument("folder")
    stream_parser.add_argument(
        "--every", help='keep running with this interval, such as "1 minute"'
    )
    stream_parser.add_argument(
        "--files",
        type=int,
        default=LandingFolder.files_per_batch,
        help="the most in one batch",
    )

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of: %(choices)s"
    )
    sql_parser = add_command("sql", _sql)
    sql_parser.add_argument("query")
    for read_parser in (query_parser, sql_parser):
        read_parser.add_argument(
            "--output", help="a new folder to write the result to as Parquet"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    if "start" in options:
        options["period"] = Period(options.pop("start"), options.pop("end"))
    handler = options.pop("run")
    location = options.pop("store")
    handler(
        Store(SparkSession.getActiveSession() or build_session(), location), **options
    )
