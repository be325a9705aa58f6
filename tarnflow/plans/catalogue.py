"""Discovery of the predefined pipelines by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tarnflow import plans


@cache
def all_runs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions under ``tarnflow.plans`` whose first parameters are ``(spark, data_dir)``."""
    return {
        name: function
        for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}.")
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        )
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
