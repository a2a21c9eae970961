"""Predefined queries. Each is a function that takes (spark, data_dir) and returns a DataFrame.

`data_dir` is an input folder. Queries that write tables do so in a new folder under the session's
`spark.checkpoint.dir`; the jobs in `plans` and `streaming` take permanent folders instead. A `.sql`
file next to a query contains the equivalent DuckDB SQL, and the tests compare their results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Return the public query functions defined in the subpackages, keyed by name."""
    packages = (
        importlib.import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
        if module.ispkg
    )
    return {
        name: function
        for package in packages
        for name, function in inspect.getmembers(package, inspect.isfunction)
        if function.__module__ == package.__name__ and not name.startswith("_")
    }
