"""Read input tables from a *data folder*, which stores each table as Parquet under `<name>.parquet`.

The `run_*` functions throughout the library take such a folder. Schemas are declared explicitly to avoid running a
schema inference job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laborcost.schemas import (
    DROP_FILES,
    DROP_LINES,
    EMPLOYEES,
    FILE_DELIVERIES,
    TIMESHEETS,
    archive_schema,
    drop_schema,
)

INPUT_SCHEMAS = {
    "employees": EMPLOYEES.schema,
    "timesheets": TIMESHEETS.schema,
    "employees_staging": archive_schema(EMPLOYEES),
    "timesheets_staging": archive_schema(TIMESHEETS),
    "employee_drops": drop_schema(EMPLOYEES),
    "timesheet_drops": drop_schema(TIMESHEETS),
    "drop_files": DROP_FILES,
    "drop_lines": DROP_LINES,
    "file_deliveries": FILE_DELIVERIES,
}


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in a data folder."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from a data folder. The schema is inferred for tables not in `INPUT_SCHEMAS`."""
    reader = (
        spark.read.schema(INPUT_SCHEMAS[table_name])
        if table_name in INPUT_SCHEMAS
        else spark.read
    )
    return reader.parquet(input_path(data_dir, table_name))


def read_stored(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the cleaned employees and timesheets tables."""
    return read_input(spark, data_dir, "employees"), read_input(
        spark, data_dir, "timesheets"
    )


def read_archive(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the full history of received employee and timesheet rows."""
    return read_input(spark, data_dir, "employees_staging"), read_input(
        spark, data_dir, "timesheets_staging"
    )


def read_drops(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the employee and timesheet drops that have not been applied yet."""
    return read_input(spark, data_dir, "employee_drops"), read_input(
        spark, data_dir, "timesheet_drops"
    )


def read_csv_drops(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the files and lines of the CSV drops that have not been applied yet."""
    return read_input(spark, data_dir, "drop_files"), read_input(
        spark, data_dir, "drop_lines"
    )


def read_deliveries(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the files and lines of the CSV drops, along with the file delivery dates."""
    return *read_csv_drops(spark, data_dir), read_input(
        spark, data_dir, "file_deliveries"
    )
