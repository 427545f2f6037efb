"""Job registry used by the CLI and by tools that run or validate all jobs."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from importlib import import_module, resources
from pkgutil import walk_packages
from typing import TypeVar

from pyspark.sql import DataFrame

from tillhouse.functions.dates import start_of_day

# Batch jobs take their reference time as a ``today`` or ``as_of`` parameter, so runs are reproducible. These
# defaults apply to Python callers; the CLI passes the current time instead.
TODAY = date(2025, 12, 1)
NOW = start_of_day(TODAY)

Job = Callable[..., DataFrame]
_SomeJob = TypeVar("_SomeJob", bound=Job)

_JOB_PACKAGES = ("tillhouse.plans", "tillhouse.streaming")
_job_registry: dict[str, Job] = {}


def job(function: _SomeJob) -> _SomeJob:
    """Register a function taking ``(spark, data_dir)`` as a job under its own name and return it unchanged."""
    _job_registry[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    """Discover all jobs and return them keyed by name, sorted by module."""
    for package in map(import_module, _JOB_PACKAGES):
        for module in walk_packages(package.__path__, f"{package.__name__}."):
            import_module(module.name)
    return dict(sorted(_job_registry.items(), key=lambda entry: entry[1].__module__))


def get_equivalent_sql(function: Job, without_keys: bool = False) -> str | None:
    """Return the DuckDB query that reproduces the job's default output from the source tables, if one exists.

    Jobs that generate surrogate keys can only have a ``without_keys`` variant, which excludes those columns.
    """
    package = function.__module__.rpartition(".")[0]
    if not package:
        return None
    name = f"{function.__name__}_without_keys" if without_keys else function.__name__
    sql_file = resources.files(package) / "sql" / f"{name}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
