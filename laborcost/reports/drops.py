"""Read-only reports that validate and preview pending file drops before they are applied."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laborcost.functions.columns import sum_where
from laborcost.functions.months import truncate_to_month, year_and_month
from laborcost.operators import changes
from laborcost.operators.changes import BEFORE, NEW, STATUS, UNCHANGED, UPDATED
from laborcost.operators.csv_lines import (
    validate_headers,
    is_record,
    validate_lines,
    with_layout,
)
from laborcost.operators.hours import filter_branch_employees, get_eligible_timesheets
from laborcost.schemas import EMPLOYEES, TARGET_TABLES, TIMESHEETS, TableSpec
from laborcost.sources.folders import materialize
from laborcost.sources.inputs import read_csv_drops, read_drops, read_input, read_stored


def validate_drop_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each CSV file's header status, missing columns, and accepted, rejected and blank line counts."""
    validated_files = validate_headers(files)
    count_exprs = {
        "accepted_lines": F.count_if(is_record() & F.col("reason").isNull()),
        "rejected_lines": F.count("reason"),
        "blank_lines": F.count_if(~is_record()),
    }
    validated_lines = validate_lines(with_layout(lines, validated_files))
    line_counts = validated_lines.groupBy("file_id").agg(
        *[expr.alias(name) for name, expr in count_exprs.items()]
    )
    return (
        validated_files.select("file_id", "status", "absent_columns")
        .join(line_counts, "file_id", "left")
        .fillna(0, [*count_exprs])
    )


def classify_changes(stored: DataFrame, drops: DataFrame, spec: TableSpec) -> DataFrame:
    """Classify every key in the stored table or the drops as new, updated, unchanged or retained."""
    merged = changes.merge(stored, changes.get_latest_valid_rows(drops, spec), spec)
    return merged.select(*spec.key, F.col(STATUS).alias("status"))


def change_summary(stored: DataFrame, drops: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row of new, updated, unchanged and retained key counts, treating all drops as a single batch."""
    compared = changes.compare(stored, changes.get_latest_valid_rows(drops, spec), spec)
    retained = (
        stored.agg(F.count("*")).scalar()
        - F.col("updated_rows")
        - F.col("unchanged_rows")
    )
    counts = compared.agg(*_status_counts())
    return counts.select(
        F.lit(spec.name).alias("target"), "*", retained.alias("retained_rows")
    )


def get_changed_rows(stored: DataFrame, drops: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the new and updated rows in the drops, which are the only rows an upsert needs to write."""
    return changes.get_pending_changes(stored, drops, spec).select(
        *spec.columns, F.col(STATUS).alias("status")
    )


def changed_fields(stored: DataFrame, drops: DataFrame, spec: TableSpec) -> DataFrame:
    """Build an audit trail of the pending updates, with each changed column's old and new value as strings."""
    (key,) = spec.key
    fields = [
        F.struct(
            F.lit(name).alias("column_name"),
            changes.normalise_for_comparison(spec, name, F.col(BEFORE)[name])
            .cast("string")
            .alias("old_value"),
            changes.normalise_for_comparison(spec, name, F.col(name))
            .cast("string")
            .alias("new_value"),
        )
        for name in spec.values
    ]
    return (
        changes.get_pending_changes(stored, drops, spec)
        .filter(F.col(BEFORE).isNotNull())
        .select(
            F.lit(spec.name).alias("target"),
            F.col(key).alias("id"),
            F.inline(F.array(*fields)),
        )
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


def build_change_detection_log(
    employees: DataFrame,
    timesheets: DataFrame,
    employee_drops: DataFrame,
    timesheet_drops: DataFrame,
) -> DataFrame:
    """Return change counts per pending drop date and table, flagging the dates that need a cost table rebuild."""
    source_counts = _count_daily_changes(employees, employee_drops, EMPLOYEES).union(
        _count_daily_changes(timesheets, timesheet_drops, TIMESHEETS)
    )
    count_cols = source_counts.drop("drop_date", "source").columns
    # Explode each day's counts across both tables so that a table with no drop still gets a row of zeros.
    daily_counts = (
        source_counts.withColumn(
            "target", F.explode(F.lit([EMPLOYEES.name, TIMESHEETS.name]))
        )
        .groupBy("drop_date", "target")
        .agg(
            *[
                sum_where(F.col("source") == F.col("target"), name).alias(name)
                for name in count_cols
            ]
        )
    )
    changed_count = F.col("new_rows") + F.col("updated_rows")
    return daily_counts.select(
        "drop_date",
        "target",
        "received",
        "rejected",
        (
            F.col("received")
            - F.col("rejected")
            - changed_count
            - F.col("unchanged_rows")
        ).alias("superseded"),
        "new_rows",
        "updated_rows",
        "unchanged_rows",
        (F.sum(changed_count).over(Window.partitionBy("drop_date")) > 0).alias(
            "rebuild"
        ),
    )


def find_affected_branch_months(
    employees: DataFrame,
    timesheets: DataFrame,
    employee_drops: DataFrame,
    timesheet_drops: DataFrame,
) -> DataFrame:
    """Return the branch-months that the drops may change, so downstream consumers can be notified.

    A changed timesheet affects the month of each of its versions, in the employee's old and new branch. A changed
    employee affects every month with an eligible timesheet in their old or new branch. The first rule covers
    timesheets changed by the drops, so the second only needs to read the stored ones.
    """
    employee_changes = changes.get_pending_changes(employees, employee_drops, EMPLOYEES)
    timesheet_changes = changes.get_pending_changes(
        timesheets, timesheet_drops, TIMESHEETS
    )
    employee_deltas = materialize(
        filter_branch_employees(changes.to_signed_deltas(employee_changes, EMPLOYEES))
    )
    employee_versions = filter_branch_employees(employees).unionByName(
        employee_deltas.filter(F.col("sign") > 0).drop("sign")
    )

    key_cols = ["branch_id", "month_start"]
    timesheet_deltas = changes.to_signed_deltas(timesheet_changes, TIMESHEETS)
    changed_months = (
        timesheet_deltas.select(
            "employee_id", truncate_to_month("work_date").alias("month_start")
        )
        .dropna()
        .distinct()
    )
    affected_by_timesheets = changed_months.join(
        employee_versions, "employee_id"
    ).select(*key_cols)
    active_branch_months = (
        get_eligible_timesheets(employee_versions, timesheets)
        .select(*key_cols)
        .distinct()
    )
    affected_by_employees = active_branch_months.join(
        employee_deltas.select("branch_id").distinct(), "branch_id"
    )
    return (
        affected_by_timesheets.unionByName(affected_by_employees)
        .distinct()
        .select("branch_id", *year_and_month())
    )


def run_validate_drop_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report validation results for every pending CSV file."""
    return validate_drop_files(*read_csv_drops(spark, data_dir))


def run_classify_employee_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each employee's change status given the pending employee drops."""
    employees = read_input(spark, data_dir, "employees")
    drops = read_input(spark, data_dir, "employee_drops")
    return classify_changes(employees, drops, EMPLOYEES)


def run_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pending change counts for each table."""
    employees, timesheets = map(
        change_summary,
        read_stored(spark, data_dir),
        read_drops(spark, data_dir),
        TARGET_TABLES,
    )
    return employees.union(timesheets)


def run_changed_timesheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the timesheets that the pending drops would insert or update."""
    timesheets = read_input(spark, data_dir, "timesheets")
    drops = read_input(spark, data_dir, "timesheet_drops")
    return get_changed_rows(timesheets, drops, TIMESHEETS)


def run_changed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pending column-level changes for both tables."""
    employees, timesheets = map(
        changed_fields,
        read_stored(spark, data_dir),
        read_drops(spark, data_dir),
        TARGET_TABLES,
    )
    return employees.union(timesheets)


def run_change_gate_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily change detection log for the pending drops."""
    return build_change_detection_log(
        *read_stored(spark, data_dir), *read_drops(spark, data_dir)
    )


def run_affected_branch_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the branch-months that the pending drops may affect."""
    return find_affected_branch_months(
        *read_stored(spark, data_dir), *read_drops(spark, data_dir)
    )


def _count_daily_changes(
    stored: DataFrame, drops: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return, per drop date, a row of received and rejected counts and a row of status counts after deduplication."""
    ingest_counts = drops.groupBy("drop_date").agg(
        F.count("*").alias("received"),
        F.count_if(changes.is_rejected(drops, spec)).alias("rejected"),
    )
    change_counts = (
        changes.compare_by_day(stored, drops, spec)
        .groupBy("drop_date")
        .agg(*_status_counts())
    )
    return ingest_counts.unionByName(
        change_counts, allowMissingColumns=True
    ).withColumn("source", F.lit(spec.name))


def _status_counts() -> list[Column]:
    return [
        F.count_if(F.col(STATUS) == status).alias(f"{status}_rows")
        for status in (NEW, UPDATED, UNCHANGED)
    ]
