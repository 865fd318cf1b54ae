"""Predefined plans. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

A plan only wires sources, jobs, reports and sinks together. Plans that write tables take a `work_dir` to
store them in and resume from. Streaming plans process all available input and return, unless given a
trigger interval such as `every="10 seconds"`, in which case they run until they fail or are stopped.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def available_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in this package's modules, keyed by name."""
    modules = [
        importlib.import_module(module.name)
        for module in pkgutil.iter_modules(__path__, f"{__name__}.")
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
