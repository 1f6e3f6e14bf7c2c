"""The tables that the jobs maintain, under one root folder.

raw/         initial snapshots, unmodified source files, and typed staging tables
clean/       employees and timesheets, one row per key
mart/        the cost table and other published results
quarantine/  rejected rows and lines, with the rejection reason
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from laborcost.schemas import (
    DROP_POSITION,
    EMPLOYEES,
    TIMESHEETS,
    TableSpec,
    staging_schema,
)
from laborcost.sources.folders import Folder, create_scratch_folder
from laborcost.sources.inputs import input_path
from laborcost.sources.keyed import KeyedTable
from laborcost.sources.landing import LandedFiles
from laborcost.sources.tables import BASE, Table


class Warehouse:
    """The locations, names and primary keys of the tables that the jobs maintain.

    Args:
        sequenced: Store on every clean row the `drop_date` and `arrival_no` of the drop row that last wrote it,
            so that drops can be applied in any order. Required for streaming. Once written as sequenced, a table
            stays sequenced.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        employees_table: str = "employees",
        timesheets_table: str = "timesheets",
        cost_table: str = "branch_month_cost",
        employees_key: Sequence[str] = EMPLOYEES.key,
        timesheets_key: Sequence[str] = TIMESHEETS.key,
        sequenced: bool = False,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, root)
        employees_spec = replace(
            EMPLOYEES, name=employees_table, key=tuple(employees_key)
        )
        timesheets_spec = replace(
            TIMESHEETS, name=timesheets_table, key=tuple(timesheets_key)
        )
        self.employees = self._clean_table(employees_spec, sequenced)
        self.timesheets = self._clean_table(timesheets_spec, sequenced)
        self.cost = self.table("mart", cost_table)
        self.cost_history = self.table("mart", f"{cost_table}_history")
        self.work_totals = self.table("mart", f"{cost_table}_work")

    @classmethod
    def scratch(
        cls,
        spark: SparkSession,
        data_dir: str | None = None,
        *,
        sequenced: bool = False,
    ) -> Warehouse:
        """Create a warehouse in shared scratch space, optionally initialized from the clean tables in `data_dir`."""
        warehouse = cls(
            spark, create_scratch_folder(spark).location, sequenced=sequenced
        )
        if data_dir is not None:
            warehouse.adopt(data_dir)
        return warehouse

    def adopt(self, data_dir: str, keep_copy: bool = False) -> None:
        """Register the employees and timesheets in `data_dir` as the clean tables and their raw initial snapshots.

        The source files are never modified. They are read in place unless `keep_copy` copies them to the raw zone.
        """
        for table, name in (
            (self.employees, EMPLOYEES.name),
            (self.timesheets, TIMESHEETS.name),
        ):
            snapshot_table = self.opening_state(table)
            schema = table.spec.schema
            data_path = Folder(self.spark, input_path(data_dir, name)).location
            if keep_copy:
                data_path = snapshot_table.write(
                    snapshot_table.read_folders([data_path], schema)
                )
            snapshot_table.publish(snapshot_table.latest(), schema, {BASE: data_path})
            table.adopt(snapshot_table.folder.path(data_path), follows_raw_zone=True)

    def read_clean(self) -> tuple[DataFrame, DataFrame]:
        """Read the current employees and timesheets, which are the inputs to the reports."""
        return self.employees.read(), self.timesheets.read()

    def sql(self, query: str) -> DataFrame:
        """Run Spark SQL on the current tables, referenced as `{employees}`, `{timesheets}` and, once built, `{cost}`.

        All other braces are treated as literals.
        """
        tables = {
            "employees": self.employees,
            "timesheets": self.timesheets,
            "cost": self.cost,
        }
        referenced_dfs = {
            name: table.read()
            for name, table in tables.items()
            if f"{{{name}}}" in query
        }
        placeholder_or_brace = r"(\{(?:employees|timesheets|cost)\})|[{}]"
        escaped_query = re.sub(
            placeholder_or_brace,
            lambda match: match.group(1) or 2 * match.group(),
            query,
        )
        return (
            self.spark.sql(escaped_query, **referenced_dfs)
            if referenced_dfs
            else self.spark.sql(query)
        )

    def table(self, zone: str, name: str, schema: StructType | None = None) -> Table:
        """Return the named table in the given zone."""
        return Table(self.spark, self.folder.path(f"{zone}/{name}"), schema)

    def keyed(self, zone: str, spec: TableSpec) -> KeyedTable:
        """Return the keyed table (one row per key) for `spec` in the given zone."""
        return KeyedTable(self.spark, self.folder.path(f"{zone}/{spec.name}"), spec)

    def opening_state(self, table: KeyedTable) -> Table:
        """Return the snapshot of a clean table before its first drop. It is empty unless initialized by `adopt`."""
        return self.table("raw", f"{table.spec.name}_opening", table.spec.schema)

    def landed_files(self, table: KeyedTable) -> LandedFiles:
        """Return the unmodified copies of the CSV files received for a clean table."""
        return LandedFiles(self.spark, self.folder.path(f"raw/{table.spec.name}_files"))

    def staging(self, table: KeyedTable) -> Table:
        """Return the staging table of valid, typed rows from the files and drops loaded for a clean table."""
        return self.table(
            "raw", f"{table.spec.name}_staging", staging_schema(table.spec)
        )

    def withdrawn_days(self) -> list[date]:
        """Return the drop dates whose rows are retained in the raw zone but must no longer be applied."""
        return [
            date.fromisoformat(day)
            for day in self._withdrawals().latest().notes.get("days", [])
        ]

    def mark_withdrawn(self, drop_date: date) -> None:
        """Add a drop date to `withdrawn_days`."""
        if drop_date not in (days := self.withdrawn_days()):
            self._withdrawals().annotate(
                days=[day.isoformat() for day in [*days, drop_date]]
            )

    def quarantine(self, table: KeyedTable, feed: str) -> Table:
        """Return the table of records rejected from one feed of a clean table, such as 'csv' or 'drops'."""
        return self.table("quarantine", f"{table.spec.name}_{feed}")

    def _withdrawals(self) -> Table:
        return self.table("raw", "withdrawals", StructType())

    def _clean_table(self, spec: TableSpec, sequenced: bool) -> KeyedTable:
        published_schema = self.table("clean", spec.name, spec.schema).latest().schema
        if sequenced or set(DROP_POSITION.names) <= set(published_schema.names):
            spec = replace(spec, position=DROP_POSITION)
        return self.keyed("clean", spec)
