"""Ready-made jobs and reports, each a function of a session and a folder of `<table>.parquet` data.

None of them changes the folder. Those that write do so in a temporary lakehouse seeded from it.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

GROUPS = (
    "feed",
    "bronze",
    "connectors",
    "star",
    "quality",
    "reports",
    "models",
    "streams",
)


def all_queries(*groups: str) -> dict[str, Query]:
    """The queries of the given groups, or of all, by name."""
    modules = [import_module(f"{__name__}.{group}") for group in groups or GROUPS]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
