"""Job entry points: functions of ``(spark, data_dir)`` that run on a folder of Parquet datasets.

Jobs that persist data use a fresh workspace, and incremental jobs receive their input in
successive deliveries with a restart in between. Each module has a companion module with
independent DuckDB SQL reference implementations; the tests compare their results.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    "layers",
    "upkeep",
    "ingestion",
    "streams",
    "table_writes",
    "versions",
    "files",
    "audits",
    "analytics",
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of this package's query modules, keyed by name."""
    modules = (importlib.import_module(f"{__name__}.{name}") for name in MODULES)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
