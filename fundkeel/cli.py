"""Closed-end fund analytics: load extracts, build the warehouse, and run reports and checks."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fundkeel.incremental.cashflow_fact import CashflowFact
from fundkeel.incremental.performance_table import PerformanceTable
from fundkeel.incremental.restatements import CurrentValuations
from fundkeel.jobs import AREAS, get_all_jobs, get_area_jobs
from fundkeel.landing.reload import reload_raw
from fundkeel.models.star import Star
from fundkeel.plans.queries import warehouse_build
from fundkeel.plans.warehouse import CORE_TABLES, Warehouse
from fundkeel.quality.queries import raw_row_counts
from fundkeel.quality.warehouse_checks import validate_warehouse
from fundkeel.session import build_session
from fundkeel.sources.raw import RawTables
from fundkeel.sources.stored import StoredTable


def _list_jobs() -> None:
    for area in AREAS:
        print(area)
        for name, job in get_area_jobs(area).items():
            print(f"  {name:36}{inspect.getdoc(job).splitlines()[0]}")


def _reload(spark: SparkSession, options: argparse.Namespace) -> None:
    reload_raw(spark, options.extracts, options.raw, dict(options.file))


def _validate(spark: SparkSession, options: argparse.Namespace) -> None:
    expected_counts = {table: int(row_count) for table, row_count in options.expect}
    counts = raw_row_counts(spark, options.raw, expected_counts)
    counts.show(truncate=False)
    failed_tables = [row.table_name for row in counts.filter("NOT passed").collect()]
    if failed_tables:
        raise SystemExit(f"Unexpected row counts in: {', '.join(failed_tables)}")


def _build(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse_build(
        spark, options.raw, options.warehouse, options.prefix, options.ledger
    ).show(truncate=False)


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    Warehouse.over(spark, options.raw, options.warehouse, options.ledger).write(
        options.tables
    )


def _check(spark: SparkSession, options: argparse.Namespace) -> None:
    checks = validate_warehouse(
        spark, _attach_warehouse(spark, options).raw, options.report, options.prefix
    )
    checks.show(truncate=False)
    failed_checks = sorted(
        row.check_name for row in checks.filter("NOT passed").collect()
    )
    if failed_checks:
        raise SystemExit(
            f"Failed: {', '.join(failed_checks)}. The failing rows are in {options.report}/failures."
        )


def _attach_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    """Open an existing warehouse. An in-memory catalog is lost between processes, so its models are re-registered."""
    warehouse = Warehouse.over(spark, options.raw, options.warehouse, options.ledger)
    if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        warehouse.publish(prefix=options.prefix)
    return warehouse


def _merge_flows(spark: SparkSession, options: argparse.Namespace) -> None:
    inserted = CashflowFact(spark, options.into).merge(
        RawTables(spark, options.raw)["cashflows"], options.load
    )
    print(f"Inserted {inserted.count()} cash flows")


def _merge_valuations(spark: SparkSession, options: argparse.Namespace) -> None:
    CurrentValuations(spark, options.into).apply(
        RawTables(spark, options.raw)["fund_navs"]
    )


def _update_performance(spark: SparkSession, options: argparse.Namespace) -> None:
    star = Star.at(spark, options.raw)
    table = PerformanceTable(spark, options.into)
    if options.refresh:
        print(f"Revised {table.refresh(star.fact_cashflows).count()} valuations")
    else:
        table.build(star.fact_nav, star.fact_cashflows)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    job = get_all_jobs()[options.job]
    parameters = {name: _parse_value(value) for name, value in options.set}
    allowed_parameters = list(inspect.signature(job).parameters)[2:]
    if not parameters.keys() <= set(allowed_parameters):
        raise SystemExit(
            f"{options.job} takes these parameters: {', '.join(allowed_parameters) or 'none'}"
        )
    _save_or_show(job(spark, options.raw, **parameters), options)


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> None:
    _attach_warehouse(spark, options)
    _save_or_show(spark.sql(options.statement), options)


def _save_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        StoredTable(result.sparkSession, options.save).replace(result)
    else:
        result.show(options.show, truncate=40)


def _parse_value(value: str):
    """Parse a value as JSON, such as a number or list, falling back to the raw string."""
    try:
        return json.loads(value)
    except json.JSONDecodeError:
        return value


def _parse_assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fundkeel", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs that `run` accepts")
    assignment_kwargs = {"type": _parse_assignment, "action": "append", "default": []}

    def add_command(name: str, handler, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument("--raw", required=True, help="folder of the raw tables")
        subparser.set_defaults(action=handler)
        return subparser

    reload_parser = add_command(
        "reload", _reload, "replace the raw tables by their CSV extracts"
    )
    reload_parser.add_argument(
        "--extracts", required=True, help="folder with one <table>.csv per raw table"
    )
    reload_parser.add_argument(
        "--file",
        metavar="TABLE=NAME",
        help="load only these tables, from these files",
        **assignment_kwargs,
    )

    validate_parser = add_command(
        "validate", _validate, "count the raw tables and show a few rows"
    )
    validate_parser.add_argument(
        "--expect",
        metavar="TABLE=ROWS",
        help="fail unless the table has so many rows",
        **assignment_kwargs,
    )

    build_parser = add_command("build", _build, "build the warehouse models")
    refresh_parser = add_command(
        "refresh", _refresh, "rewrite some of the warehouse's tables; the views follow"
    )
    refresh_parser.add_argument(
        "tables", nargs="+", choices=CORE_TABLES, metavar="TABLE"
    )
    check_parser = add_command(
        "check", _check, "validate a built warehouse against the raw tables"
    )
    check_parser.add_argument(
        "--report",
        required=True,
        help="folder for the summary, failing rows and previews",
    )

    flows_parser = add_command(
        "merge-flows",
        _merge_flows,
        "merge an increment of cash flows into a stored fact",
    )
    flows_parser.add_argument(
        "--load", required=True, type=int, help="the number of this load"
    )
    valuations_parser = add_command(
        "merge-valuations",
        _merge_valuations,
        "merge new and restated valuations into a table",
    )
    performance_parser = add_command(
        "performance",
        _update_performance,
        "write a stored performance table, or refresh it",
    )
    performance_parser.add_argument(
        "--refresh", action="store_true", help="only add the cash flows in --raw"
    )

    run_parser = add_command("run", _run_job, "run one job")
    run_parser.add_argument("job", choices=get_all_jobs(), metavar="JOB")
    run_parser.add_argument(
        "--set",
        metavar="NAME=VALUE",
        help="a parameter of the job",
        **assignment_kwargs,
    )

    sql_parser = add_command("sql", _run_sql, "query the models of a built warehouse")
    sql_parser.add_argument("statement")

    for incremental_parser in (flows_parser, valuations_parser, performance_parser):
        incremental_parser.add_argument(
            "--into", required=True, help="folder of the stored table"
        )
    for warehouse_parser in (build_parser, refresh_parser, check_parser, sql_parser):
        warehouse_parser.add_argument(
            "--warehouse", required=True, help="folder of the warehouse tables"
        )
        warehouse_parser.add_argument(
            "--prefix", default="", help="put before the layers' names in the catalog"
        )
        warehouse_parser.add_argument(
            "--ledger", help="a cleaned ledger to read in place of the raw cash flows"
        )
    for query_parser in (run_parser, sql_parser):
        query_parser.add_argument(
            "--save",
            metavar="PATH",
            help="store the result as a table instead of showing it",
        )
        query_parser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="how many rows to show"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Exit with a non-zero status if a load, check or job fails."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        _list_jobs()
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger("fundkeel").setLevel(logging.INFO)
    options.action(build_session(), options)
