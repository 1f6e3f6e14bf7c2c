"""Check every job, report and stream that has an exact result against its reference SQL query."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from laborcost.estimates import sql as estimate_sql
from laborcost.estimates import typical_shift
from laborcost.plans import (
    cost_history,
    cost_table,
    csv_ingest,
    daily,
    full_snapshot,
    ingest,
    quarantine,
    raw_archive,
    recovery,
)
from laborcost.plans import sql as plan_sql
from laborcost.reports import (
    archive,
    cost_analysis,
    cost_variants,
    drops,
    history,
    hours,
    payroll,
    quality,
)
from laborcost.reports import sql as report_sql
from laborcost.streaming import change_feed, monitors, upserts
from laborcost.streaming import sql as stream_sql
from tests.support import assert_matches_sql, settings, shared_data_dir

REFERENCE_SQL = {
    daily.run_write_modes: plan_sql.OVERWRITTEN_THEN_APPENDED_SQL,
    daily.run_user_mart: plan_sql.STAFFING_BY_HOUR_SQL,
    daily.run_late_files: plan_sql.ROWS_AFTER_DELIVERIES_SQL,
    recovery.run_restore_from_landed_files: plan_sql.COST_FROM_LANDED_FILES_SQL,
    recovery.run_withdraw_day: plan_sql.REPAIRED_ROWS_SQL,
    cost_table.run_branch_month_cost: plan_sql.BRANCH_MONTH_COST_SQL,
    full_snapshot.run_full_snapshot: plan_sql.ARCHIVE_COST_SQL,
    full_snapshot.run_full_snapshot_from_csv: plan_sql.COST_FROM_CSV_ONLY_SQL,
    full_snapshot.run_restore_from_raw: plan_sql.RESTORED_COST_SQL,
    daily.run_daily_increment: plan_sql.COST_AFTER_CSV_SQL,
    daily.run_restart_drill: plan_sql.COST_AFTER_DROPS_SQL,
    cost_table.run_incremental_cost_refresh: plan_sql.COST_AFTER_DROPS_SQL,
    cost_history.run_append_daily_cost: plan_sql.COST_HISTORY_SQL,
    cost_history.run_append_daily_cost_from_csv: plan_sql.CSV_COST_HISTORY_SQL,
    full_snapshot.run_dedup_employees: plan_sql.CLEAN_EMPLOYEES_SQL,
    full_snapshot.run_dedup_timesheets: plan_sql.CLEAN_TIMESHEETS_SQL,
    ingest.run_ingest_employees: plan_sql.EMPLOYEES_AFTER_DROPS_SQL,
    ingest.run_ingest_timesheets: plan_sql.TIMESHEETS_AFTER_DROPS_SQL,
    ingest.run_merge_full_export: plan_sql.MERGED_EXPORT_SQL,
    raw_archive.run_land_raw_drops: plan_sql.ARCHIVE_INVENTORY_SQL,
    drops.run_validate_drop_files: report_sql.VALIDATED_FILES_SQL,
    csv_ingest.run_load_employees_csv: plan_sql.STAGED_EMPLOYEES_SQL,
    csv_ingest.run_load_timesheets_csv: plan_sql.STAGED_TIMESHEETS_SQL,
    quarantine.run_quarantine_csv_lines: plan_sql.QUARANTINED_LINES_SQL,
    csv_ingest.run_ingest_employees_csv: plan_sql.EMPLOYEES_AFTER_CSV_SQL,
    drops.run_classify_employee_changes: report_sql.EMPLOYEE_STATUSES_SQL,
    drops.run_change_summary: report_sql.CHANGE_SUMMARY_SQL,
    drops.run_changed_timesheets: report_sql.CHANGED_TIMESHEETS_SQL,
    drops.run_changed_fields: report_sql.CHANGED_FIELDS_SQL,
    drops.run_change_gate_log: report_sql.CHANGE_DETECTION_LOG_SQL,
    drops.run_affected_branch_months: report_sql.AFFECTED_BRANCH_MONTHS_SQL,
    hours.run_worked_minutes: report_sql.WORKED_MINUTES_SQL,
    hours.run_employee_month_hours: report_sql.EMPLOYEE_MONTH_HOURS_SQL,
    hours.run_branch_month_hours: report_sql.BRANCH_MONTH_HOURS_SQL,
    hours.run_merged_work_days: report_sql.MERGED_WORK_DAYS_SQL,
    hours.run_overlapping_sheets: report_sql.OVERLAPPING_TIMESHEETS_SQL,
    hours.run_attendance_gaps: report_sql.ATTENDANCE_GAPS_SQL,
    payroll.run_month_calendar: report_sql.MONTH_CALENDAR_SQL,
    payroll.run_employee_active_months: report_sql.EMPLOYEE_ACTIVE_MONTHS_SQL,
    payroll.run_branch_month_salary: report_sql.BRANCH_MONTH_SALARY_SQL,
    payroll.run_payroll_movement: report_sql.PAYROLL_MOVEMENT_SQL,
    payroll.run_unreported_branch_payroll: report_sql.UNREPORTED_BRANCH_PAYROLL_SQL,
    payroll.run_employee_cost_per_hour: report_sql.EMPLOYEE_COST_PER_HOUR_SQL,
    payroll.run_paid_without_sheets: report_sql.PAID_WITHOUT_TIMESHEETS_SQL,
    cost_variants.run_cost_capped_hours: report_sql.COST_CAPPED_HOURS_SQL,
    cost_variants.run_cost_merged_days: report_sql.COST_MERGED_DAYS_SQL,
    cost_variants.run_cost_with_overnight_shifts: report_sql.COST_WITH_OVERNIGHT_SHIFTS_SQL,
    cost_variants.run_cost_prorated: report_sql.COST_PRORATED_SQL,
    cost_variants.run_hourly_pay_comparison: report_sql.HOURLY_PAY_COMPARISON_SQL,
    cost_analysis.run_cost_trend: report_sql.COST_TREND_SQL,
    cost_analysis.run_cost_change_breakdown: report_sql.COST_CHANGE_BREAKDOWN_SQL,
    cost_analysis.run_cost_rollup: report_sql.COST_ROLLUP_SQL,
    cost_analysis.run_costliest_branches: report_sql.COSTLIEST_BRANCHES_SQL,
    cost_analysis.run_cost_outliers: report_sql.COST_OUTLIERS_SQL,
    quality.run_timesheet_quality: report_sql.TIMESHEET_QUALITY_SQL,
    quality.run_employee_quality: report_sql.EMPLOYEE_QUALITY_SQL,
    quality.run_excluded_timesheets: report_sql.EXCLUDED_TIMESHEETS_SQL,
    archive.run_duplicate_key_report: report_sql.DUPLICATE_KEYS_SQL,
    archive.run_staging_reconciliation: report_sql.STAGING_RECONCILIATION_SQL,
    archive.run_late_arrival_profile: report_sql.LATE_ARRIVAL_PROFILE_SQL,
    history.run_employee_history: report_sql.EMPLOYEE_HISTORY_SQL,
    history.run_cost_with_history: report_sql.POINT_IN_TIME_COST_SQL,
    history.run_cost_restatement: report_sql.COST_RESTATEMENT_SQL,
    upserts.run_stream_upsert_timesheets: plan_sql.TIMESHEETS_AFTER_DROPS_SQL,
    upserts.run_stream_csv_timesheets: stream_sql.TIMESHEETS_AFTER_CSV_SQL,
    upserts.run_stream_branch_month_cost: plan_sql.COST_AFTER_DROPS_SQL,
    change_feed.run_stream_employee_changes: stream_sql.EMPLOYEE_FEED_SQL,
    monitors.run_stream_daily_hours: stream_sql.DAILY_HOURS_SQL,
    monitors.run_stream_missing_time_alerts: stream_sql.MISSING_TIME_ALERTS_SQL,
    typical_shift.run_typical_shift_length: estimate_sql.TYPICAL_SHIFT_LENGTH_SQL,
}

# The edge-case dataset runs in a time zone far from UTC, with auto-broadcast joins disabled to mimic cluster-scale tables.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Pacific/Kiritimati",
}


@pytest.fixture(scope="module", params=["shared", "awkward", "empty"])
def outcomes(request, spark):
    """Return the data directory and a future per selected query. Small jobs are mostly idle, so they run concurrently."""
    data_dir = (
        shared_data_dir("sf0.01")
        if request.param == "shared"
        else request.getfixturevalue(f"{request.param}_data")
    )
    items = [item for item in request.session.items if "outcomes" in item.fixturenames]
    selected_queries = dict.fromkeys(item.callspec.params["query"] for item in items)
    with settings(
        spark, CLUSTER_LIKE_CONF if request.param == "awkward" else {}
    ), ThreadPoolExecutor(6) as pool:
        return data_dir, {
            query: pool.submit(
                lambda run_query: run_query(spark, data_dir).toArrow(), query
            )
            for query in selected_queries
        }


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_result_matches_reference_sql(outcomes, query):
    data_dir, futures = outcomes
    assert_matches_sql(futures[query].result(), REFERENCE_SQL[query], data_dir)


def test_latest_order_lines_match_reference_sql(spark):
    data_dir = shared_data_dir("sf0.01")
    assert_matches_sql(
        archive.run_latest_order_lines(spark, data_dir),
        report_sql.LATEST_ORDER_LINES_SQL,
        data_dir,
    )
