"""The command line. Secrets come from the environment, so that they never show in a process list.

SLUICEWAY_SALT            the salt of masked ids
SLUICEWAY_API_KEY         the key of the API
SLUICEWAY_JDBC_URL        a database, with SLUICEWAY_JDBC_USER and SLUICEWAY_JDBC_PASSWORD
"""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sluiceway import schemas
from sluiceway.functions.times import utc_now
from sluiceway.jobs.execution import INGEST_FAILED, PASSED, Run, execute_run
from sluiceway.jobs.maintenance import compact_by_month
from sluiceway.jobs.monitor import watch_freshness
from sluiceway.jobs.publish import backfill
from sluiceway.jobs.warehouse import DatabaseWarehouse, Warehouse
from sluiceway.operators.freshness import Schedule
from sluiceway.operators.masking import Masker, parse_rules
from sluiceway.operators.publish import KEY
from sluiceway.plans import (
    audit,
    ingest,
    learning,
    lineage,
    masking,
    models,
    monitoring,
    operations,
    profiles,
    publish,
    streams,
)
from sluiceway.plans.common import read_audit_inputs, open_warehouse_with_production
from sluiceway.quality.suites import load_suites
from sluiceway.runtime import create_literal_df, scratch_scope
from sluiceway.session import build_session
from sluiceway.sources.api import FEEDS, FeedScanner
from sluiceway.sources.http import ApiClient
from sluiceway.sources.inputs import read_json_files
from sluiceway.sources.jdbc import Database, JdbcTable

_PLAN_MODULES = (
    ingest,
    audit,
    masking,
    publish,
    operations,
    models,
    profiles,
    monitoring,
    lineage,
    streams,
    learning,
)
PLANS: dict[str, Callable[..., DataFrame]] = {
    name: plan
    for module in _PLAN_MODULES
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}

EXIT_BLOCKED = 3
EXIT_INGEST_FAILED = 4


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        print(
            "\n".join(
                f"{name:32}{inspect.getdoc(plan).splitlines()[0]}"
                for name, plan in PLANS.items()
            )
        )
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("sluiceway").setLevel(logging.INFO)
    spark = build_session()
    with scratch_scope(spark):
        return args.command(spark, args) or 0


def _load(spark: SparkSession, args: argparse.Namespace) -> int:
    """Fetch today's pages and load them. Exits with 3 if the audit blocks, and with 4 if the ingest fails."""
    masker = _masker(spark, args)
    warehouse = _open_warehouse(spark, args)
    suites = load_suites(read_json_files(spark, args.suites).toDF("suite_name", "body"))
    feeds = create_literal_df(
        spark,
        [(args.run_id, number, url) for number, url in enumerate(args.feed, 1)],
        FEEDS,
    )
    scanner = FeedScanner(
        ApiClient(_get_secret("API_KEY")), warehouse.responses, args.connections
    )

    run = Run(args.run_id, args.critical_suite, args.warning_suite)
    report = execute_run(
        run,
        partial(scanner.scan, feeds, afresh=not args.resume),
        suites,
        warehouse,
        masker,
    )
    for name, value in report._asdict().items():
        print(f"{name}: {value}")
    return {PASSED: 0, INGEST_FAILED: EXIT_INGEST_FAILED}.get(
        report.outcome, EXIT_BLOCKED
    )


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rate and log how fresh the warehouse's staging is. Schedule it apart from the load."""
    warehouse = _open_warehouse(spark, args)
    now = args.now or utc_now()
    print(
        watch_freshness(warehouse.staged(), Schedule(now, now), warehouse)
        .first()
        .status
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Audit and publish the source's staged runs that the warehouse hasn't finished."""
    masker = _masker(spark, args)
    backfill(
        *read_audit_inputs(spark, args.source),
        open_warehouse_with_production(spark, args.source, args.target),
        masker,
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite production as one folder per month."""
    compact_by_month(Warehouse(spark, args.target).production)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a plan on a source folder."""
    plan = PLANS[args.plan]
    given = {
        name: value
        for name in ("target", "now", "since", "run_id")
        if (value := getattr(args, name))
    }
    taken = inspect.signature(plan).parameters
    if unknown := given.keys() - taken.keys():
        raise SystemExit(f"{args.plan} takes no --{unknown.pop().replace('_', '-')}")
    if "now" in taken:
        given.setdefault("now", utc_now())
    if "salt" in taken:
        given["salt"] = _get_secret("SALT")
    if "database" in taken and "SLUICEWAY_JDBC_URL" in os.environ:
        given["database"] = _database_from_env()

    result = plan(spark, args.source, **given)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "sluiceway", description=__doc__, formatter_class=argparse.RawTextHelpFormatter
    )
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="List the plans.").set_defaults(command=None)

    def command(function: Callable) -> argparse.ArgumentParser:
        added = commands.add_parser(
            function.__name__.lstrip("_"),
            help=function.__doc__,
            description=function.__doc__,
        )
        added.set_defaults(command=function)
        added.add_argument(
            "--target", required=function is not _run, help="the warehouse folder"
        )
        return added

    load, watch, fill, run, _ = map(command, (_load, _watch, _backfill, _run, _compact))
    for operates in (load, watch):
        operates.add_argument(
            "--production-table", help="the database table that is production"
        )
        operates.add_argument(
            "--in-database",
            action="store_true",
            help="staging and the logs are in the database too",
        )
    for has_clock in (watch, run):
        has_clock.add_argument(
            "--now",
            type=datetime.fromisoformat,
            help="the job's clock; by default the time in UTC",
        )
    for reads_tables in (fill, run):
        reads_tables.add_argument(
            "--source", required=True, help="the folder of input tables"
        )
    for publishes in (load, fill):
        publishes.add_argument(
            "--masking-rules",
            help="a rule file; by default hash ids and cut dates to the day",
        )

    load.add_argument(
        "--feed",
        action="append",
        required=True,
        help="the URL of a feed; may be repeated",
    )
    load.add_argument(
        "--suites", required=True, help="a folder of suite files, NAME.json"
    )
    load.add_argument("--critical-suite", default="transactions_critical_suite")
    load.add_argument("--warning-suite", default="transactions_warning_suite")
    load.add_argument(
        "--run-id",
        type=int,
        default=f"{utc_now():%Y%m%d}",
        help="by default today's date",
    )
    load.add_argument(
        "--connections", type=int, default=8, help="the most API calls at once"
    )
    load.add_argument(
        "--resume",
        action="store_true",
        help="keep the pages that this run has fetched before",
    )

    run.add_argument("plan", choices=PLANS, metavar="PLAN")
    run.add_argument("--run-id", type=int, help="the run to withdraw")
    run.add_argument(
        "--since",
        type=datetime.fromisoformat,
        help="where history ends and new rows begin",
    )
    run.add_argument("--output", help="a new folder for the whole result as Parquet")
    run.add_argument(
        "--rows",
        type=int,
        default=20,
        help="how many rows to show when there is no --output",
    )
    return parser


def _open_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    if args.in_database:
        return DatabaseWarehouse(
            spark,
            args.target,
            _database_from_env(),
            args.production_table or "prod_transactions",
        )
    table = args.production_table and JdbcTable(
        spark, _database_from_env(), args.production_table, schemas.PUBLISHED, KEY
    )
    return Warehouse(spark, args.target, table)


def _masker(spark: SparkSession, args: argparse.Namespace) -> Masker:
    if not args.masking_rules:
        return Masker(_get_secret("SALT"))
    return Masker(
        _get_secret("SALT"),
        parse_rules(spark.read.text(args.masking_rules, wholetext=True).first().value),
    )


def _database_from_env() -> Database:
    return Database(
        _get_secret("JDBC_URL"),
        {"user": _get_secret("JDBC_USER"), "password": _get_secret("JDBC_PASSWORD")},
    )


def _get_secret(name: str) -> str:
    if not (value := os.environ.get(f"SLUICEWAY_{name}")):
        raise SystemExit(f"set the environment variable SLUICEWAY_{name}")
    return value
