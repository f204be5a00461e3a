"""Registry of the jobs that run on a folder of raw tables, keyed by name."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

AREAS = (
    "landing",
    "plans",
    "models",
    "quality",
    "performance",
    "returns",
    "investors",
    "assets",
    "treasury",
    "forecasting",
    "streaming",
)


def get_area_jobs(area: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of an area's ``queries`` module. Each takes a SparkSession and the folder path."""
    module = importlib.import_module(f"fundkeel.{area}.queries")
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs from all areas, keyed by name."""
    return {name: job for area in AREAS for name, job in get_area_jobs(area).items()}
