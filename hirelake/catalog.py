"""Registry of built-in queries. Each query is a function taking a session and a data folder."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from hirelake import plans

Query = Callable[..., DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions of the batch and streaming ``queries`` modules, keyed by name."""
    plan_modules = pkgutil.walk_packages(plans.__path__, f"{plans.__name__}.")
    module_names = [
        *(module.name for module in plan_modules),
        "hirelake.streaming.queries",
    ]
    return {
        name: member
        for module in module_names
        if module.endswith(".queries")
        for name, member in vars(importlib.import_module(module)).items()
        if inspect.isfunction(member)
        and member.__module__ == module
        and not name.startswith("_")
    }
