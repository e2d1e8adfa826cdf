"""Job registry: discovers the public functions in each package's ``queries`` module and in the streams module."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from lendmart.streaming.job import StreamJob

PACKAGES = (
    "plans",
    "cleaning",
    "inbound",
    "labels",
    "features",
    "audits",
    "portfolio",
    "monitoring",
    "models",
    "incremental",
)


def _get_public_functions(module_name: str) -> dict[str, Callable]:
    return {
        name: function
        for name, function in vars(importlib.import_module(module_name)).items()
        if inspect.isfunction(function)
        and function.__module__ == module_name
        and not name.startswith("_")
    }


def get_package_jobs(package: str) -> dict[str, Callable[..., DataFrame]]:
    """Return a package's batch jobs by name. Each takes a SparkSession and a data folder and returns a DataFrame."""
    return _get_public_functions(f"lendmart.{package}.queries")


def batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the batch jobs of all packages by name."""
    return {
        name: job
        for package in PACKAGES
        for name, job in get_package_jobs(package).items()
    }


def stream_jobs() -> dict[str, Callable[..., StreamJob]]:
    """Return the streaming jobs by name. Each takes landing and output folders and returns an unstarted job."""
    return _get_public_functions("lendmart.streaming.streams")
