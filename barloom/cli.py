"""Command-line interface for the routine jobs, run with ``python -m barloom`` or spark-submit."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from barloom.jobs.daily import publish_core_stats
from barloom.jobs.derived import build_half_hours
from barloom.jobs.importing import Importer, import_file, import_report
from barloom.jobs.merging import merge_batch
from barloom.jobs.reconciling import reconcile_half_hours
from barloom.plans import (
    breaks,
    gaps,
    ingest,
    metrics,
    models,
    periods,
    quality,
    requests,
    staging,
)
from barloom.schemas import STAGED_BARS
from barloom.session import build_session
from barloom.sources.store import DEFAULT_SHARDS, Store
from barloom.sources.tables import Tables
from barloom.specs import FULL_SCOPE, EXCHANGE_ZONE, MergePolicy, Scope

REPORTS: dict[str, Callable[..., DataFrame]] = {
    name: plan
    for module in (
        metrics,
        breaks,
        gaps,
        periods,
        requests,
        models,
        quality,
        staging,
        ingest,
    )
    for name, plan in inspect.getmembers(module, inspect.isfunction)
    if plan.__module__ == module.__name__ and not name.startswith("_")
}


def init(spark: SparkSession, options: argparse.Namespace) -> int:
    """Create a store, and take over existing tables if a folder of them is given."""
    store = Store(spark, options.store, options.shards).create_tables()
    if options.load:
        build_half_hours(Tables(spark, options.load).working_copy(store.location))
    return 0


def import_one(spark: SparkSession, options: argparse.Namespace) -> int:
    """Import one CSV file of 1-minute bars."""
    result = import_file(
        _open_existing_store(spark, options.store),
        options.file,
        options.symbol,
        options.zone,
        options.policy,
    )
    print(json.dumps(result.asDict()))
    return 0 if result["status"] == "success" else 1


def import_many(spark: SparkSession, options: argparse.Namespace) -> int:
    """Import the unfinished files of a Parquet table of deliveries."""
    store = _open_existing_store(spark, options.store)
    deliveries = spark.read.parquet(options.deliveries)
    Importer(store, options.inbox).run(deliveries)
    import_report(store, deliveries).groupBy("status", "error_code").count().show(
        truncate=False
    )
    return 0


def merge(spark: SparkSession, options: argparse.Namespace) -> int:
    """Merge a Parquet table of staged bars."""
    staged = spark.read.schema(STAGED_BARS).parquet(options.staged)
    print(
        merge_batch(_open_existing_store(spark, options.store), staged, options.policy)
    )
    return 0


def daily(spark: SparkSession, options: argparse.Namespace) -> int:
    """Merge a Parquet table of staged bars and publish every symbol's core statistics."""
    staged = spark.read.schema(STAGED_BARS).parquet(options.staged)
    publish_core_stats(_open_existing_store(spark, options.store), staged).show(
        truncate=False
    )
    return 0


def reconcile(spark: SparkSession, options: argparse.Namespace) -> int:
    """Verify the 30-minute table against the 1-minute bars, and repair the days that disagree."""
    reconcile_half_hours(
        _open_existing_store(spark, options.store), not options.dry_run
    ).groupBy("finding").count().show()
    return 0


def maintain(spark: SparkSession, options: argparse.Namespace) -> int:
    """Pack small files together, and rebuild the 30-minute table if it is behind."""
    store = _open_existing_store(spark, options.store)
    store.bars_1m.compact()
    if not store.half_hours_are_current():
        build_half_hours(store)
    return 0


def report(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a report on a store or a folder of tables, and write it or show its first rows."""
    plan = REPORTS[options.name]
    scope = Scope(options.symbols, options.start, options.end)
    if scope != FULL_SCOPE and "scope" not in inspect.signature(plan).parameters:
        raise ValueError(f"{options.name} always covers all symbols and dates")
    result = plan(
        spark, options.store, **({} if scope == FULL_SCOPE else {"scope": scope})
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("barloom").setLevel(logging.INFO)
    try:
        return options.run(build_session(), options)
    except (ValueError, FileNotFoundError) as error:
        parser.error(str(error))


def _open_existing_store(spark: SparkSession, location: str) -> Store:
    if not Store.is_at(spark, location):
        raise FileNotFoundError(
            f"there is no store at {location}; create one with init"
        )
    return Store(spark, location)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="barloom", description="Import, store and analyse intraday market bars."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[..., int], *positional_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in ("store", *positional_args):
            subparser.add_argument(argument)
        return subparser

    policy_kwargs = {
        "type": MergePolicy,
        "choices": list(MergePolicy),
        "default": MergePolicy.SKIP,
    }
    init_parser = add_command("init", init)
    init_parser.add_argument(
        "--shards", type=int, default=DEFAULT_SHARDS, help="partitions per trading day"
    )
    init_parser.add_argument("--load", metavar="FOLDER")
    import_parser = add_command("import", import_one, "file", "symbol")
    import_parser.add_argument(
        "--zone", default=EXCHANGE_ZONE, help="IANA zone of the file's wall-clock times"
    )
    import_parser.add_argument("--policy", **policy_kwargs)
    add_command("import-inbox", import_many, "inbox", "deliveries")
    add_command("merge", merge, "staged").add_argument("--policy", **policy_kwargs)
    add_command("daily", daily, "staged")
    add_command("reconcile", reconcile).add_argument(
        "--dry-run", action="store_true", help="only report"
    )
    add_command("maintain", maintain)
    report_parser = add_command("report", report)
    report_parser.add_argument(
        "name", choices=sorted(REPORTS), metavar="name", help=", ".join(sorted(REPORTS))
    )
    report_parser.add_argument("--symbols", nargs="+")
    report_parser.add_argument("--start", type=int, metavar="YYYYMMDD")
    report_parser.add_argument("--end", type=int, metavar="YYYYMMDD")
    report_parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="a new folder to write the whole result to, as Parquet",
    )
    return parser
