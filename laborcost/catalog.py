"""Catalog of the jobs, reports and estimates that run on a data directory, discovered by their `run_` prefix."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from laborcost import estimates, plans, reports, streaming


def discover_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the `run_*` functions in module order, keyed by name without the prefix."""
    modules = [
        importlib.import_module(f"{package.__name__}.{module_info.name}")
        for package in (plans, streaming, reports, estimates)
        for module_info in pkgutil.iter_modules(package.__path__)
    ]
    return {
        name.removeprefix("run_"): function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if name.startswith("run_") and function.__module__ == module.__name__
    }


def describe_jobs() -> str:
    """Return one line per job with its name and docstring summary."""
    return "\n".join(
        f"  {name:28}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in discover_jobs().items()
    )
