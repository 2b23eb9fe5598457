"""Registry of built-in jobs by name, for the CLI and schedulers."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

JOB_MODULES = (
    "runsheet.plans.star.jobs",
    "runsheet.plans.history.jobs",
    "runsheet.plans.audits.jobs",
    "runsheet.plans.reports.jobs",
    "runsheet.plans.models.jobs",
    "runsheet.streaming.jobs",
)


def discover_jobs() -> dict[str, Job]:
    """Return the public functions defined in the job modules, by name and in definition order."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(import_module(module)).items()
        if inspect.isfunction(member)
        and member.__module__ == module
        and not name.startswith("_")
    }


def get_job_summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
