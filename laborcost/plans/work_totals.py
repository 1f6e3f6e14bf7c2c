"""Incrementally maintain eligible timesheet counts and minutes per employee and month from change sets.

The table stores signed deltas that sum to these totals, so updates are append-only. It excludes branches and
salaries, so raises and transfers do not affect it, and a new or corrected timesheet yields its own deltas. Stored
timesheets are read only when a join or resign date changes (and only between the old and new dates), or when a
per-day rule needs the other timesheets of a changed day.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import date
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborcost.functions.columns import any_of
from laborcost.functions.months import truncate_to_month
from laborcost.operators.changes import BEFORE, to_signed_deltas
from laborcost.operators.hours import HoursPolicy, compute_credited_work
from laborcost.sources.keyed import get_last_change_version
from laborcost.sources.tables import MAX_PARTS, TableVersion
from laborcost.sources.warehouse import Warehouse

# Maximum number of disjoint date ranges in a scan filter.
MAX_DATE_RANGES = 16


@dataclass(frozen=True)
class SourceSnapshot:
    """The inputs that determine a derived table: a version of each clean table and the hours policy."""

    warehouse: Warehouse
    employees: TableVersion
    timesheets: TableVersion
    policy: HoursPolicy

    @classmethod
    def current(cls, warehouse: Warehouse, policy: HoursPolicy) -> SourceSnapshot:
        """Return a snapshot of the latest clean table versions."""
        return cls(
            warehouse,
            warehouse.employees.latest(),
            warehouse.timesheets.latest(),
            policy,
        )

    @property
    def notes(self) -> dict[str, Any]:
        """Lineage metadata for a derived table: source table IDs, policy, and each source's last change version."""
        return {
            "setup": [
                self.employees.table_id,
                self.timesheets.table_id,
                asdict(self.policy),
            ],
            "last_changes": [
                get_last_change_version(self.employees),
                get_last_change_version(self.timesheets),
            ],
        }

    def are_in(self, notes: Mapping[str, Any]) -> bool:
        """Return whether a table with the metadata in `notes` is up to date with this snapshot."""
        return all(notes.get(name) == value for name, value in self.notes.items())

    def changes_since(
        self, notes: Mapping[str, Any]
    ) -> tuple[DataFrame, DataFrame] | None:
        """Return employee and timesheet changes since the versions in `notes`, or None if a full refresh is needed."""
        if notes.get("setup") != self.notes["setup"]:
            return None
        employee_changes_df = self.warehouse.employees.changes_since(
            notes["last_changes"][0], self.employees
        )
        timesheet_changes_df = self.warehouse.timesheets.changes_since(
            notes["last_changes"][1], self.timesheets
        )
        return (
            None
            if employee_changes_df is None or timesheet_changes_df is None
            else (employee_changes_df, timesheet_changes_df)
        )

    def work(self, employees: DataFrame) -> DataFrame:
        """Compute credited work for the given employees from all stored timesheets."""
        table = self.warehouse.timesheets
        version = self.timesheets
        return compute_credited_work(
            employees,
            table.read(version),
            self.policy,
            profile=table.read_uncorrected(version),
        )


def work_totals(snapshot: SourceSnapshot) -> DataFrame:
    """Refresh the table and return its signed deltas: `employee_id`, `month_start`, `entries` and `minutes`.

    An entry is an eligible timesheet, or a day if the policy has a per-day rule. Once the table reaches `MAX_PARTS`
    parts, the next update compacts it to one row per employee and month.
    """
    warehouse = snapshot.warehouse
    table = warehouse.work_totals
    current_version = warehouse.work_totals.latest()
    if snapshot.are_in(current_version.notes):
        return table.read()
    if changes := snapshot.changes_since(current_version.notes):
        deltas_df = _compute_work_deltas(
            snapshot, *changes, *current_version.notes["last_changes"]
        )
        if len(current_version.parts) < MAX_PARTS:
            table.append(_sum_amounts(deltas_df), **snapshot.notes)
        else:
            table.replace(_sum_amounts(table.read().union(deltas_df)), **snapshot.notes)
    else:
        work_df = snapshot.work(warehouse.employees.read(snapshot.employees))
        table.replace(
            _sum_amounts(_select_signed_amounts(work_df, F.lit(1))), **snapshot.notes
        )
    return table.read()


def compute_covering_ranges(
    periods: Sequence[tuple[int, int]], max_ranges: int = MAX_DATE_RANGES
) -> list[tuple[int, int]]:
    """Merge periods into at most `max_ranges` inclusive (start, end) ranges, covering as few extra days as possible."""
    starts = sorted(start for start, _ in periods)
    ends = sorted(end for _, end in periods)
    gaps = [(end, start) for end, start in zip(ends, starts[1:]) if start > end + 1]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: max_ranges - 1]
    bounds = sorted(
        [*starts[:1], *(day for gap in widest_gaps for day in gap), *ends[-1:]]
    )
    return list(zip(bounds[::2], bounds[1::2]))


def _compute_work_deltas(
    snapshot: SourceSnapshot,
    employee_changes_df: DataFrame,
    timesheet_changes_df: DataFrame,
    previous_employees_version: int,
    previous_timesheets_version: int,
) -> DataFrame:
    """Compute deltas for timesheet changes under the previous employment dates, then for employment date changes."""
    employees = snapshot.warehouse.employees
    timesheets = snapshot.warehouse.timesheets
    policy = snapshot.policy
    previous_employees_df = employees.read(
        employees.version(previous_employees_version)
    )
    timesheet_deltas_df = to_signed_deltas(timesheet_changes_df, timesheets.spec)
    if policy.is_by_day:
        changed_days_df = timesheet_deltas_df.select(
            "employee_id", "work_date"
        ).distinct()
        date_filter = _build_work_date_filter(changed_days_df, "work_date", "work_date")
        delta_dfs = []
        for version, sign in (
            (timesheets.version(previous_timesheets_version), -1),
            (snapshot.timesheets, 1),
        ):
            timesheets_df = (
                timesheets.read(version)
                .filter(date_filter)
                .join(changed_days_df, changed_days_df.columns, "left_semi")
            )
            delta_dfs.append(
                _select_signed_amounts(
                    compute_credited_work(previous_employees_df, timesheets_df, policy),
                    F.lit(sign),
                )
            )
    else:
        delta_dfs = [
            _select_signed_amounts(
                compute_credited_work(
                    previous_employees_df, timesheet_deltas_df, policy
                ),
                F.col("sign"),
            )
        ]

    if previous_employees_version != get_last_change_version(snapshot.employees):
        date_changes_df = _get_employment_date_changes(employee_changes_df)
        affected_ranges_df = date_changes_df.select(
            F.col("employee_id").alias("redated_id"), "first_day", "last_day"
        )
        is_in_affected_range = F.col("work_date").between(
            F.col("first_day"), F.col("last_day")
        )
        timesheets_df = timesheets.read(snapshot.timesheets).filter(
            _build_work_date_filter(affected_ranges_df, "first_day", "last_day")
        )
        timesheets_df = timesheets_df.join(
            affected_ranges_df,
            (F.col("employee_id") == F.col("redated_id")) & is_in_affected_range,
            "left_semi",
        )
        delta_dfs.append(
            _select_signed_amounts(
                compute_credited_work(
                    to_signed_deltas(date_changes_df, employees.spec),
                    timesheets_df,
                    policy,
                ),
                F.col("sign"),
            )
        )
    return reduce(DataFrame.union, delta_dfs)


def _get_employment_date_changes(employee_changes_df: DataFrame) -> DataFrame:
    """Return changes to a join or resign date, with `first_day` and `last_day` bounding the affected range."""
    max_date = F.lit(date.max)
    date_pairs = [
        (F.coalesce(F.col(BEFORE)[name], max_date), F.coalesce(name, max_date))
        for name in ("join_date", "resign_date")
    ]
    first_day = F.least(
        *[F.when(old != new, F.least(old, new)) for old, new in date_pairs]
    )
    last_day = F.greatest(
        *[F.when(old != new, F.greatest(old, new)) for old, new in date_pairs]
    )
    date_changes_df = employee_changes_df.filter(
        any_of(old != new for old, new in date_pairs)
    )
    return date_changes_df.withColumns({"first_day": first_day, "last_day": last_day})


def _build_work_date_filter(
    df: DataFrame, start_column: str, end_column: str
) -> Column:
    """Build a `work_date` filter with literal bounds for predicate pushdown. With no periods, nothing is read.

    One period is collected per month, so a correction to old data does not scan all the years since.
    """
    by_month = df.filter(F.col(start_column).isNotNull()).groupBy(
        truncate_to_month(start_column).alias("month")
    )
    periods = (
        by_month.agg(F.unix_date(F.min(start_column)), F.unix_date(F.max(end_column)))
        .drop("month")
        .collect()
    )
    return any_of(
        F.col("work_date").between(
            *(F.date_from_unix_date(F.lit(day)) for day in date_range)
        )
        for date_range in compute_covering_ranges(periods)
    )


def _select_signed_amounts(work_df: DataFrame, sign: Column) -> DataFrame:
    return work_df.select(
        "employee_id",
        "month_start",
        sign.alias("entries"),
        (sign * F.col("minutes")).alias("minutes"),
    )


def _sum_amounts(deltas_df: DataFrame) -> DataFrame:
    by_employee_month = deltas_df.groupBy("employee_id", "month_start")
    return by_employee_month.agg(
        F.sum("entries").alias("entries"), F.sum("minutes").alias("minutes")
    )
