"""End-to-end tests for the CLI, from input files to output files."""

from __future__ import annotations

from laborcost.cli import main
from laborcost.plans.cost_history import read_daily_history
from laborcost.plans.sql import (
    COST_AFTER_DROPS_SQL,
    COST_HISTORY_SQL,
    RESTORED_COST_SQL,
)
from laborcost.reports.sql import COST_TREND_SQL
from laborcost.sources.inputs import read_drops
from tests.support import assert_matches_sql, assert_rows, write_csv


def run(warehouse, command, *options):
    main([command, "--warehouse", warehouse.folder.location, *map(str, options)])


def test_daily_run_with_cap_exports_to_csv(warehouse, tmp_path, capsys):
    employees_csv = write_csv(
        tmp_path / "employees.csv",
        "employee_id,branch_id,salary,join_date",
        "1,3,800,2024-01-01",
    )
    timesheets_csv = write_csv(
        tmp_path / "timesheets.csv", "timesheet_id,employee_id,date", "10,1,2024-12-30"
    )
    run(
        warehouse,
        "daily",
        "--employees-csv",
        employees_csv,
        "--timesheets-csv",
        timesheets_csv,
        "--daily-cap",
        240,
    )
    run(warehouse, "cost", "--output", tmp_path / "out", "--format", "csv")
    (output_file,) = (tmp_path / "out").glob("part-*")
    assert output_file.read_text().splitlines() == [
        "branch_id,year,month,total_salary_per_month,total_hours_per_branch,cost_per_hour",
        "3,2024,12,800,4.0,200.0",
    ]
    run(warehouse, "forecast", "--start", "2025-01-01")
    assert "forecast_cost" in capsys.readouterr().out


def test_initial_load_then_daily_appends_and_sql_query(spark, warehouse, tmp_path):
    write_csv(
        tmp_path / "staff/2025-01-01.csv",
        "employee_id,branch_id,salary,join_date",
        "1,3,800,2024-01-01",
    )
    write_csv(
        tmp_path / "sheets/2025-01-01.csv",
        "timesheet_id,employee_id,date",
        "10,1,2024-12-30",
    )
    csv_args = [
        "--employees-csv",
        tmp_path / "staff",
        "--timesheets-csv",
        tmp_path / "sheets",
    ]
    write_csv(tmp_path / "staff/2025-01-02.csv", "employee_id,salary", "1,1200")
    run(warehouse, "snapshot", *csv_args)
    for day, salary in ((3, 1600), (4, 1600), (5, 2400)):
        write_csv(
            tmp_path / f"staff/2025-01-0{day}.csv", "employee_id,salary", f"1,{salary}"
        )
        run(warehouse, "append-csv", *csv_args)
    assert_rows(
        read_daily_history(warehouse)["drop_date", "cost_per_hour"],
        [("2025-01-03", 200), ("2025-01-05", 300)],
    )

    query_file = write_csv(
        tmp_path / "own.sql",
        "SELECT salary FROM {employees} JOIN {timesheets} USING (employee_id)",
    )
    run(warehouse, "sql", query_file, "--output", tmp_path / "out")
    assert_rows(spark.read.parquet(str(tmp_path / "out")), [(2400,)])


def test_daily_run_then_withdraw_and_restore(
    spark, warehouse, tmp_path, capsys, caplog
):
    write_csv(
        tmp_path / "staff/2025-01-01.csv",
        "employee_id,branch_id,salary,join_date",
        "1,3,800,2024-01-01",
    )
    write_csv(tmp_path / "staff/2025-01-02.csv", "employee_id,salary", "1,8000")
    write_csv(
        tmp_path / "sheets/2025-01-01.csv",
        "timesheet_id,employee_id,date",
        "10,1,2024-12-30",
    )
    query_file = write_csv(
        tmp_path / "payroll.sql", "SELECT sum(salary) AS payroll FROM {employees}"
    )
    csv_args = [
        "--employees-csv",
        tmp_path / "staff",
        "--timesheets-csv",
        tmp_path / "sheets",
    ]
    run(
        warehouse,
        "daily",
        *csv_args,
        "--run-date",
        "2025-01-02",
        "--mode",
        "overwrite",
        "--mart-query",
        query_file,
    )
    assert_rows(
        read_daily_history(warehouse), [("2025-01-02", 3, 2024, 12, 8000, 8.0, 1000.0)]
    )
    run(warehouse, "result", "payroll")
    assert "8000" in capsys.readouterr().out

    run(warehouse, "withdraw", "2025-01-02")
    assert "reverted" in capsys.readouterr().out
    warehouse.employees.upsert(spark.sql("SELECT 1L AS employee_id, 5L AS salary"))
    run(warehouse, "cost")
    assert "have changed since" in caplog.text
    run(warehouse, "restore")
    assert_rows(warehouse.cost.read(), [(3, 2024, 12, 800, 8.0, 100.0)])


def test_try_command_runs_report_on_data_directory(spark, tmp_path, awkward_data):
    main(
        ["try", "cost_trend", "--data", awkward_data, "--output", str(tmp_path / "out")]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")), COST_TREND_SQL, awkward_data
    )


def test_rebuild_restores_state_as_of_date(warehouse, awkward_data):
    run(warehouse, "rebuild", "--data", awkward_data, "--as-of", "2024-06-30")
    assert_matches_sql(warehouse.cost.read(), RESTORED_COST_SQL, awkward_data)


def test_report_and_append_work_after_adopt(spark, warehouse, tmp_path, awkward_data):
    run(warehouse, "adopt", "--data", awkward_data)
    run(warehouse, "report", "cost_trend", "--output", tmp_path / "trend")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "trend")), COST_TREND_SQL, awkward_data
    )
    run(warehouse, "append", "--data", awkward_data)
    assert_matches_sql(read_daily_history(warehouse), COST_HISTORY_SQL, awkward_data)


def test_compaction_between_stream_runs_preserves_ordering_metadata(
    spark, warehouse, tmp_path, awkward_data
):
    run(warehouse, "adopt", "--data", awkward_data)
    input_dirs = [tmp_path / "employees", tmp_path / "timesheets"]
    for date_filter in ("drop_date > '2025-01-02'", "drop_date <= '2025-01-02'"):
        run(warehouse, "compact")
        for source_df, input_dir in zip(read_drops(spark, awkward_data), input_dirs):
            source_df.filter(date_filter).write.mode("append").parquet(str(input_dir))
        run(
            warehouse,
            "stream",
            "--employee-inbox",
            input_dirs[0],
            "--timesheet-inbox",
            input_dirs[1],
        )
    assert_matches_sql(warehouse.cost.read(), COST_AFTER_DROPS_SQL, awkward_data)
