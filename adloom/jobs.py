"""Job discovery by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from adloom import plans, streaming

Job = Callable[..., DataFrame]


def find_jobs() -> dict[str, Job]:
    """Return the public functions in `plans` and `streaming` that take `(spark, data_dir, ...)`."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            for name, function in functions:
                is_public_definition = (
                    function.__module__ == module.name and not name.startswith("_")
                )
                if is_public_definition and _parameter_names(function)[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    jobs[name] = function
    return jobs


def writes_tables(job: Job) -> bool:
    return "warehouse_dir" in _parameter_names(job)


def _parameter_names(function: Job) -> list[str]:
    return list(inspect.signature(function).parameters)
