"""Built-in queries over a dataset directory, each a function of ``(spark, data_dir)``.

Queries never modify the dataset. Those that write tables use a new workspace in the cluster's shared
checkpoint directory; call the job in ``plugtide.plans`` or ``plugtide.streaming`` to choose the
locations yourself. A ``*_SQL`` constant next to a query is a simple reference implementation in
DuckDB SQL, which the tests compare the query's output against.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all built-in queries, keyed by name."""
    modules = (
        importlib.import_module(f"{__name__}.{m.name}")
        for m in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }
