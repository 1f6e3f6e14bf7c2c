"""Command-line interface with one subcommand per job, for use from a scheduler or spark-submit."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from laborcost import catalog
from laborcost.estimates import (
    forecast,
    habits,
    peers,
    seasons,
    sketches,
    typical_shift,
)
from laborcost.operators.cost import COST_KEY
from laborcost.operators.hours import HoursPolicy
from laborcost.plans.cost_history import append_daily_cost, append_daily_cost_from_csv
from laborcost.plans.cost_table import is_cost_current, refresh_cost
from laborcost.plans.daily import daily_increment
from laborcost.plans.full_snapshot import full_snapshot, full_snapshot_from_csv
from laborcost.plans.recovery import restore_from_raw_zone, withdraw_day
from laborcost.plans.results import UserMart, WriteMode
from laborcost.reports import cost_analysis, cost_variants, hours, payroll, quality
from laborcost.session import build_session
from laborcost.sources.inputs import read_drops
from laborcost.sources.warehouse import Warehouse
from laborcost.streaming.upserts import start_cost_updates

log = logging.getLogger(__name__)

# Reports whose only required inputs are the two clean tables.
REPORTS: dict[str, Callable[[DataFrame, DataFrame], DataFrame]] = {
    report.__name__: report
    for report in (
        hours.employee_month_hours,
        hours.branch_month_hours,
        hours.attendance_gaps,
        payroll.employee_active_months,
        payroll.branch_month_salary,
        payroll.payroll_movement,
        payroll.unreported_branch_payroll,
        payroll.employee_cost_per_hour,
        payroll.paid_without_sheets,
        cost_variants.cost_capped_hours,
        cost_variants.cost_merged_days,
        cost_variants.cost_with_overnight_shifts,
        cost_variants.cost_prorated,
        cost_variants.hourly_pay_comparison,
        cost_analysis.cost_trend,
        cost_analysis.cost_change_breakdown,
        cost_analysis.cost_rollup,
        cost_analysis.costliest_branches,
        cost_analysis.cost_outliers,
        quality.timesheet_quality,
        quality.employee_quality,
        quality.excluded_timesheets,
        sketches.approx_active_employees,
        sketches.approx_shift_quantiles,
        seasons.branch_season_effects,
        peers.branch_peer_groups,
        typical_shift.typical_shift_length,
        habits.score_unusual_sheets,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the subcommand. Exceptions propagate with their original traceback."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("laborcost").setLevel(logging.INFO)
    spark = build_session(args.master)
    args.run(_open_warehouse(spark, args) if "warehouse" in args else spark, args)


def _daily(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Land and load new CSV drops, upsert both tables, and refresh the results if anything changed."""
    daily_increment(
        warehouse,
        args.employees_csv,
        args.timesheets_csv,
        _build_hours_policy(args),
        args.partial,
        run_date=args.run_date,
        mode=args.mode,
        result_table=args.result_table,
        mart=(
            UserMart(args.mart or args.mart_query.stem, args.mart_query)
            if args.mart_query
            else None
        ),
    )


def _restore(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Restore all tables as of a given date from the warehouse's raw zone."""
    restore_from_raw_zone(warehouse, args.as_of, _build_hours_policy(args))


def _withdraw(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Roll back one day's drops, keeping later changes, and show or export the repaired rows."""
    _write_or_show(withdraw_day(warehouse, args.day, _build_hours_policy(args)), args)


def _snapshot(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load CSV files, then rebuild the clean tables and the cost table from all files loaded so far."""
    full_snapshot_from_csv(
        warehouse, args.employees_csv, args.timesheets_csv, _build_hours_policy(args)
    )


def _rebuild(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Rebuild the clean tables and the cost table from the raw archive."""
    full_snapshot(warehouse, args.data, args.as_of, _build_hours_policy(args))


def _adopt(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Bootstrap the warehouse from existing employees and timesheets tables and build the cost table."""
    warehouse.adopt(args.data, args.keep_copy)
    refresh_cost(warehouse, _build_hours_policy(args))


def _append(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Apply new drops day by day and append each day's changed costs to the cost history."""
    append_daily_cost(
        warehouse, *read_drops(warehouse.spark, args.data), _build_hours_policy(args)
    )


def _append_csv(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Like append, for a backlog of CSV files."""
    append_daily_cost_from_csv(
        warehouse, args.employees_csv, args.timesheets_csv, _build_hours_policy(args)
    )


def _stream(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Stream Parquet drops from two input directories to keep all three tables up to date."""
    stream = start_cost_updates(
        warehouse,
        args.employee_inbox,
        args.timesheet_inbox,
        _build_hours_policy(args),
        args.every,
    )
    stream.awaitTermination()


def _compact(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Compact each clean table by merging all deltas into its base."""
    for table in (warehouse.employees, warehouse.timesheets):
        table.compact(fold_share=0)


def _unused(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """List the directories referenced only by old versions of the three main tables. Nothing is deleted."""
    for table in (warehouse.employees, warehouse.timesheets, warehouse.cost):
        for folder in table.unused_folders(args.keep):
            print(folder)


def _cost(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Show or export the published cost table."""
    if not is_cost_current(warehouse):
        log.warning(
            "the clean tables have changed since the cost table was computed; the next daily run refreshes it"
        )
    _write_or_show(warehouse.cost.read().orderBy(*COST_KEY), args)


def _result(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Show or export any published result, such as the cost history or the output of a custom query."""
    _write_or_show(warehouse.table("mart", args.name).read(), args)


def _report(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Show or export a report on the clean tables."""
    _write_or_show(REPORTS[args.name](*warehouse.read_clean()), args)


def _sql(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Show or export the result of a SQL file that reads {employees}, {timesheets} or {cost}."""
    _write_or_show(warehouse.sql(args.file.read_text()), args)


def _forecast(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Show or export the forecast hours and cost for each branch."""
    _write_or_show(
        forecast.forecast_branch_hours(
            *warehouse.read_clean(), args.start, args.months
        ),
        args,
    )


def _try(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run any job or report on a data directory, in scratch space, and show or export its result."""
    _write_or_show(catalog.discover_jobs()[args.name](spark, args.data), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="laborcost", description="Cost per hour worked, by branch and month."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, *option_groups: Callable
    ) -> argparse.ArgumentParser:
        formatter = argparse.RawDescriptionHelpFormatter
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=formatter,
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--master", help="Spark master; leave out under spark-submit"
        )
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    add_command("snapshot", _snapshot, _table_options, _csv_options, _policy_options)
    add_command(
        "daily", _daily, _table_options, _csv_options, _policy_options, _result_options
    )

    restore_parser = add_command("restore", _restore, _table_options, _policy_options)
    restore_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.max,
        help="the last day of files to use",
    )

    withdraw_parser = add_command(
        "withdraw", _withdraw, _table_options, _policy_options, _output_options
    )
    withdraw_parser.add_argument(
        "day", type=date.fromisoformat, help="the drop date to take back"
    )

    rebuild_parser = add_command(
        "rebuild", _rebuild, _table_options, _data_option, _policy_options
    )
    rebuild_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="restore the tables as they stood on this day",
    )

    adopt_parser = add_command(
        "adopt", _adopt, _table_options, _data_option, _policy_options
    )
    adopt_parser.add_argument(
        "--keep-copy",
        action="store_true",
        help="copy them into the raw zone; else read them in place",
    )

    add_command("append", _append, _table_options, _data_option, _policy_options)
    add_command(
        "append-csv", _append_csv, _table_options, _csv_options, _policy_options
    )

    stream_parser = add_command("stream", _stream, _table_options, _policy_options)
    stream_parser.add_argument("--employee-inbox", required=True)
    stream_parser.add_argument("--timesheet-inbox", required=True)
    stream_parser.add_argument(
        "--every",
        help="keep running at this interval, such as '5 minutes'; else stop once caught up",
    )

    add_command("compact", _compact, _table_options)

    unused_parser = add_command("unused", _unused, _table_options)
    unused_parser.add_argument(
        "--keep", type=int, default=30, help="how many versions to keep readable"
    )

    add_command("cost", _cost, _table_options, _output_options)
    add_command("result", _result, _table_options, _output_options).add_argument("name")
    add_command("sql", _sql, _table_options, _output_options).add_argument(
        "file", type=Path
    )
    add_command("report", _report, _table_options, _output_options).add_argument(
        "name", choices=sorted(REPORTS)
    )

    forecast_parser = add_command(
        "forecast", _forecast, _table_options, _output_options
    )
    forecast_parser.add_argument(
        "--start",
        type=date.fromisoformat,
        required=True,
        help="a day of the first month to forecast",
    )
    forecast_parser.add_argument("--months", type=int, default=3)

    try_parser = add_command("try", _try, _data_option, _output_options)
    try_parser.add_argument(
        "name",
        choices=catalog.discover_jobs(),
        metavar="NAME",
        help="one of those below",
    )
    try_parser.epilog = catalog.describe_jobs()
    return parser


def _table_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--warehouse", required=True, help="root folder of the tables")
    parser.add_argument("--employees-table", default="employees")
    parser.add_argument("--timesheets-table", default="timesheets")
    parser.add_argument("--cost-table", default="branch_month_cost")
    parser.add_argument(
        "--employees-key",
        default="employee_id",
        help="key columns, separated by commas",
    )
    parser.add_argument(
        "--timesheets-key",
        default="timesheet_id",
        help="key columns, separated by commas",
    )


def _csv_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--employees-csv", required=True, help="a file, or a folder of files"
    )
    parser.add_argument(
        "--timesheets-csv", required=True, help="a file, or a folder of files"
    )


def _data_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--data",
        required=True,
        help="folder that holds each input table as <name>.parquet",
    )


def _policy_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--merge-days",
        action="store_true",
        help="credit a day from first check-in to last check-out",
    )
    parser.add_argument(
        "--credit-overnight",
        action="store_true",
        help="credit shifts that run past midnight",
    )
    parser.add_argument(
        "--daily-cap",
        type=int,
        metavar="MINUTES",
        help="the most that one day is credited",
    )


def _result_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--partial",
        action="store_true",
        help="recompute only the branch-months that changes reach",
    )
    parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        help="the day the files count as received; else today",
    )
    parser.add_argument(
        "--mode",
        type=WriteMode,
        choices=list(WriteMode),
        help="how to write a dated cost result",
    )
    parser.add_argument(
        "--result-table",
        help="the name of the dated result; else that of the cost table + _history",
    )
    parser.add_argument(
        "--mart-query",
        type=Path,
        help="a SQL file on {employees} and {timesheets} to publish too",
    )
    parser.add_argument(
        "--mart", help="the name of that query's result; else that of its file"
    )


def _output_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="a new folder for all rows; without it the first rows are shown",
    )
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")


def _open_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(
        spark,
        args.warehouse,
        employees_table=args.employees_table,
        timesheets_table=args.timesheets_table,
        cost_table=args.cost_table,
        employees_key=args.employees_key.split(","),
        timesheets_key=args.timesheets_key.split(","),
        sequenced=args.run is _stream,
    )


def _build_hours_policy(args: argparse.Namespace) -> HoursPolicy:
    return HoursPolicy(
        merge_days=args.merge_days,
        credit_overnight=args.credit_overnight,
        daily_cap=args.daily_cap,
    )


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.save(args.output, format=args.format, header=True)
    else:
        df.show(truncate=False)
