"""The command line: ``python -m tillflow <command>``, or the same through ``spark-submit``."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillflow import catalog
from tillflow.functions.times import HOUR, to_micros
from tillflow.plans import (
    bronze,
    full_run,
    gold,
    lookback,
    maintenance,
    publish,
    recovery,
    retention,
    silver,
)
from tillflow.plans.warehouse import Warehouse
from tillflow.schemas import (
    FEED_PAGES_SCHEMA,
    FEEDS,
    PAYIN,
    PAYINS,
    PAYOUT,
    PAYOUTS,
    Feed,
)
from tillflow.session import build_session
from tillflow.sources.http_feeds import FeedClient, build_endpoints
from tillflow.sources.jdbc import Database
from tillflow.streaming import refresh, runner

PASSWORD_VARIABLE = "TILLFLOW_JDBC_PASSWORD"
_FEED_NAMES = [feed.name for feed in FEEDS]


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command and return its exit status."""
    options = _parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillflow").setLevel(logging.INFO)
    if options.command is _list:
        return _list()
    spark = spark or build_session(options.master)
    if "warehouse" in options:
        return (
            options.command(
                Warehouse(spark, options.warehouse, _configure_feeds(options)), options
            )
            or 0
        )
    return options.command(spark, options) or 0


def _run(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Load new records into bronze, silver and gold; exits with 1 if a run fails."""
    after_run = _prepare_after_run_hook(warehouse, options)
    if options.pages:
        reports = full_run.run_polls(
            warehouse, _read_pages(warehouse, options.pages), after_run
        )
    else:
        endpoints = _build_endpoints(warehouse, options)
        reports = [full_run.run_live(warehouse, endpoints, FeedClient(), after_run)]
    for report in reports:
        print(report)
    return int(any(report.failure for report in reports))


def _poll(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Fetch the feeds and load them every five minutes, until stopped."""
    endpoints = _build_endpoints(warehouse, options)
    after_run = _prepare_after_run_hook(warehouse, options)
    polling = refresh.start_polling(
        warehouse, endpoints, FeedClient(), after_run=after_run
    )
    polling.awaitTermination()


def _fetch(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Fetch the feeds once and keep their pages in the landing folder."""
    refresh.land_next_poll(
        warehouse, _build_endpoints(warehouse, options), FeedClient()
    )


def _stream(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Keep the tables current from the landing folder, looking every five minutes."""
    trigger = runner.AVAILABLE_NOW if options.once else runner.EVERY_FIVE_MINUTES
    refresh.start_refresh(
        warehouse, trigger, _prepare_after_run_hook(warehouse, options)
    ).awaitTermination()


def _stage(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Run one stage alone, gold as a full rebuild; exits with 1 if it fails or is refused."""
    if options.stage != "bronze":
        fault = recovery.run_stage(warehouse, options.stage)
    else:
        pages = _read_pages(warehouse, options.pages or warehouse.landing)
        with warehouse.exclusive_run():
            if options.lookback_hours is None:
                bronze.load_polls(warehouse, pages)
            else:
                lookback.load_with_lookback(
                    warehouse, pages, options.lookback_hours * HOUR
                )
        failed = (load for load in bronze.last_loads(warehouse) if load.fault)
        fault = next((f"{load.source_name}: {load.fault}" for load in failed), None)
    print(f"{options.stage}: {fault or 'ok'}")
    return int(bool(fault))


def _repair(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Repair the fact table, then refresh the summary."""
    with warehouse.exclusive_run():
        transactions = [
            retention.after_archive(warehouse, warehouse.records(feed), txn_type)
            for feed, txn_type in ((PAYINS, PAYIN), (PAYOUTS, PAYOUT))
        ]
        if options.action == "quarantine":
            silver.run_silver_with_quarantine(warehouse)
        elif options.action == "backfill":
            print(maintenance.backfill(warehouse.facts(), *transactions))
        elif options.action == "merge":
            maintenance.merge_by_id(warehouse.facts(), *transactions)
        else:
            maintenance.compact(warehouse.facts())
        gold.update_summary(warehouse)


def _rewind(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Take all tables back to a time, so that the next run loads everything after it again."""
    recovery.rewind(warehouse, to_micros(options.time))


def _archive(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Move old facts to the archive. The summary goes on counting them."""
    with warehouse.exclusive_run():
        retention.archive_old_facts(warehouse, options.keep_days)


def _mark(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Set a feed's mark, so that the next run loads the records after that time."""
    with warehouse.exclusive_run():
        bronze.set_marks(warehouse.marks(), {options.feed: to_micros(options.time)})


def _repack(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Rewrite a table into few files, and list the folders that it no longer needs."""
    with warehouse.exclusive_run():
        table = warehouse.named(options.table)
        table.repack()
        print("\n".join(table.unused_folders()))


def _publish(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Bring the bronze tables, marks, facts and summary in a JDBC database up to date."""
    publish.publish_warehouse(warehouse, _configure_database(options))


def _import(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Start a warehouse from the marks, bronze tables and facts in a JDBC database."""
    publish.import_database(warehouse, _configure_database(options))


def _sql(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run a Spark SQL query over the tables of a warehouse."""
    warehouse.create_views()
    _write_or_show(warehouse.spark.sql(options.query), options.output)


def _job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one of the ready-made jobs."""
    _write_or_show(
        catalog.discover_jobs()[options.name](spark, options.data), options.output
    )


def _list() -> int:
    """List the ready-made jobs."""
    for name, job in sorted(catalog.discover_jobs().items()):
        print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")
    return 0


def _configure_feeds(options: argparse.Namespace) -> list[Feed]:
    """The four feeds, with the addresses and time fields that the command line gives them."""
    time_fields = dict(getattr(options, "time_field", []))
    urls = getattr(options, "feed_url", [])
    return [
        replace(
            feed,
            time_field=time_fields.get(feed.name, feed.time_field),
            urls=tuple(url for name, url in urls if name == feed.name),
        )
        for feed in FEEDS
    ]


def _feed_setting(text: str) -> tuple[str, str]:
    name, _, value = text.partition("=")
    if name not in _FEED_NAMES or not value:
        raise argparse.ArgumentTypeError(f"expected {'|'.join(_FEED_NAMES)}=<value>")
    return name, value


def _build_endpoints(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    return build_endpoints(warehouse.spark, options.url, warehouse.feeds)


def _read_pages(warehouse: Warehouse, path: str) -> DataFrame:
    return warehouse.spark.read.schema(FEED_PAGES_SCHEMA).parquet(path)


def _prepare_after_run_hook(
    warehouse: Warehouse, options: argparse.Namespace
) -> full_run.AfterRun:
    """With a database, first send it whatever an earlier process stopped short of sending."""
    if not options.jdbc_url:
        return full_run.log_run
    if warehouse.marks().version:
        publish.publish_warehouse(warehouse, _configure_database(options))
    return publish.publishing_to(_configure_database(options), warehouse)


def _configure_database(options: argparse.Namespace) -> Database:
    url = options.jdbc_url
    password = os.environ.get(PASSWORD_VARIABLE)
    return Database(
        url, options.user, password, finite_only=url.startswith("jdbc:derby:")
    )


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(truncate=60)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillflow")
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        function: Callable, folder: str | None = "warehouse"
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(function.__name__.lstrip("_"), help=function.__doc__)
        sub.set_defaults(command=function)
        if folder:
            sub.add_argument(f"--{folder}", required=True, metavar="FOLDER")
        return sub

    url = {
        "nargs": "+",
        "default": [],
        "help": "base address of each service that has the feeds",
    }
    per_feed = {"type": _feed_setting, "action": "append", "default": []}
    time = {"type": datetime.fromisoformat, "help": "ISO-8601; UTC if it has no zone"}
    output = {
        "metavar": "FOLDER",
        "help": "write Parquet to this new folder instead of printing",
    }

    run, poll, fetch, stream, stage = map(
        command, [_run, _poll, _fetch, _stream, _stage]
    )
    source = run.add_mutually_exclusive_group()
    source.add_argument("--pages", help="Parquet table of landed pages")
    for fetching in (source, poll, fetch):
        fetching.add_argument("--url", **url)
    for fetching in (run, poll, fetch):
        own = "an address of one feed, in place of those under --url; may be repeated"
        fetching.add_argument("--feed-url", metavar="FEED=URL", help=own, **per_feed)
    stream.add_argument("--once", action="store_true", help="stop once caught up")
    stage.add_argument("stage", choices=["bronze", "silver", "gold"])
    stage.add_argument(
        "--pages", help="for bronze: landed pages, if not in the landing folder"
    )
    stage.add_argument(
        "--lookback-hours", type=int, help="for bronze: also load late records"
    )

    command(_repair).add_argument(
        "action", choices=["quarantine", "backfill", "merge", "compact"]
    )
    mark = command(_mark)
    mark.add_argument("feed", choices=_FEED_NAMES)
    mark.add_argument("time", **time)
    command(_rewind).add_argument("time", **time)
    command(_archive).add_argument("--keep-days", type=int, required=True)
    command(_repack).add_argument("table")

    copying = [command(_publish), command(_import)]
    for connecting in (run, poll, stream, *copying):
        connecting.add_argument("--jdbc-url", required=connecting in copying)
        connecting.add_argument(
            "--user", help=f"the password is read from {PASSWORD_VARIABLE}"
        )
    for loading in (run, poll, stream, stage, *copying):
        field = "the field that has a feed's times, if not created_on; may be repeated"
        loading.add_argument(
            "--time-field", metavar="FEED=FIELD", help=field, **per_feed
        )

    sql = command(_sql)
    sql.add_argument("query")
    sql.add_argument("--output", **output)
    job = command(_job, "data")
    job.add_argument("name", choices=sorted(catalog.discover_jobs()), metavar="name")
    job.add_argument("--output", **output)
    command(_list, None)
    return parser
