"""Optional daily outputs alongside the cost table: a dated cost history and user-defined SQL marts."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date
from enum import StrEnum
from importlib.resources.abc import Traversable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborcost.operators.cost import COST_KEY
from laborcost.operators.dedup import deduplicate_latest
from laborcost.operators.hours import DEFAULT_HOURS_POLICY, HoursPolicy
from laborcost.plans.cost_table import RefreshResult, refresh_cost
from laborcost.plans.work_totals import SourceSnapshot
from laborcost.sources.tables import Table, TableVersion
from laborcost.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class WriteMode(StrEnum):
    """Write mode for a dated result table."""

    APPEND = "append"
    OVERWRITE = "overwrite"


class CostHistory:
    """Cost table rows tagged with the `run_date` and `run_no` of the run that wrote them.

    A run either appends the inserted, updated and deleted branch-months (deletes as null tombstones), or overwrites
    the table with a full snapshot. In both modes, the latest row per branch-month is its current cost. The table
    records its source cost version, so runs can switch modes or fail midway without losing or duplicating a change.
    """

    def __init__(self, warehouse: Warehouse, name: str | None = None) -> None:
        self.warehouse = warehouse
        self.table = (
            _get_result_table(warehouse, name) if name else warehouse.cost_history
        )

    def open(self, policy: HoursPolicy, partial: bool) -> None:
        """Create the table if missing and record the baseline cost version. Call before applying any changes."""
        if not self.table.exists():
            refresh_cost(self.warehouse, policy, partial)
            cost_version = self.warehouse.cost.latest()
            schema = self._dated(
                self.warehouse.cost.read(cost_version), date.today()
            ).schema
            self.table.publish(
                self.table.latest(), schema, {}, shows=_version_identifier(cost_version)
            )

    def write(self, mode: WriteMode, run_date: date, **notes: Any) -> None:
        """Sync the history with the current cost table. `run_date` is clamped so that it never decreases."""
        cost_version = self.warehouse.cost.latest()
        previous_notes = self.table.latest().notes
        if previous_notes.get("shows") == _version_identifier(
            cost_version
        ) and mode in (WriteMode.APPEND, previous_notes.get("mode")):
            return
        run_date = max(
            run_date,
            date.fromisoformat(previous_notes.get("run_date", date.min.isoformat())),
        )
        notes |= {
            "shows": _version_identifier(cost_version),
            "mode": mode,
            "run_date": run_date.isoformat(),
        }
        cost_df = self.warehouse.cost.read(cost_version)
        if mode == WriteMode.OVERWRITE:
            self.table.replace(self._dated(cost_df, run_date), **notes)
        else:
            self.table.append(
                self._dated(
                    _diff_cost_rows(self._shown(cost_version), cost_df), run_date
                ),
                **notes,
            )

    def current(self) -> DataFrame:
        """Reconstruct the cost table from the latest history row per branch-month, excluding tombstones."""
        latest_df = deduplicate_latest(self.table.read(), COST_KEY, ["run_no"])
        return latest_df.filter(F.col("cost_per_hour").isNotNull()).drop(
            "run_date", "run_no"
        )

    def _shown(self, cost_version: TableVersion) -> DataFrame:
        """Read the last synced cost version, or rebuild the same rows with `current` if the cost table was lost."""
        table_id, version_number = self.table.latest().notes["shows"]
        if table_id != cost_version.table_id:
            return self.current()
        return self.warehouse.cost.read(self.warehouse.cost.version(version_number))

    def _dated(self, df: DataFrame, run_date: date) -> DataFrame:
        return df.select(
            F.lit(run_date).alias("run_date"),
            F.lit(self.table.latest().number).alias("run_no"),
            "*",
        )


@dataclass(frozen=True)
class UserMart:
    """A result table defined by a Spark SQL file; see `Warehouse.sql` for the supported placeholders."""

    name: str
    query_file: Traversable

    def refresh(self, warehouse: Warehouse) -> RefreshResult:
        """Atomically rebuild the table if it is missing or its source data or query has changed.

        If the query fails, the previous result is preserved and the next run retries.
        """
        table = _get_result_table(warehouse, self.name)
        query = self.query_file.read_text(encoding="utf-8")
        cost_version_id = (
            _version_identifier(warehouse.cost.latest()) if "{cost}" in query else None
        )
        notes = {
            **SourceSnapshot.current(warehouse, DEFAULT_HOURS_POLICY).notes,
            "query": query,
            "cost": cost_version_id,
        }
        if table.latest().notes == notes:
            return RefreshResult.NOT_NEEDED
        table.replace(warehouse.sql(query), **notes)
        log.info("%s: rebuilt", self.name)
        return RefreshResult.FULL


def _get_result_table(warehouse: Warehouse, name: str) -> Table:
    table = warehouse.table("mart", name)
    if table.folder.location in (
        warehouse.cost.folder.location,
        warehouse.work_totals.folder.location,
    ):
        raise ValueError(f"the warehouse needs the table name {name!r} for itself")
    return table


def _version_identifier(version: TableVersion) -> list:
    return [version.table_id, version.number]


def _diff_cost_rows(previous_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return the inserted and updated cost rows, plus a null tombstone for each deleted row."""
    metrics = F.struct(*current_df.drop(*COST_KEY).columns)
    joined_df = current_df.join(
        previous_df.select(*COST_KEY, metrics.alias("earlier")), list(COST_KEY), "full"
    )
    return joined_df.filter(~metrics.eqNullSafe(F.col("earlier"))).drop("earlier")
