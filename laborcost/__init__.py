"""Compute labor cost per hour by branch and month from daily payroll and attendance drops."""

from laborcost.operators.cost import branch_month_cost
from laborcost.operators.hours import HoursPolicy
from laborcost.schemas import EMPLOYEES, TIMESHEETS, TableSpec
from laborcost.session import build_session
from laborcost.sources.warehouse import Warehouse

__all__ = [
    "EMPLOYEES",
    "TIMESHEETS",
    "HoursPolicy",
    "TableSpec",
    "Warehouse",
    "branch_month_cost",
    "build_session",
]
