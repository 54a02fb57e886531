"""End-to-end jobs, one module per domain.

Each module's reusable functions take DataFrames, topics and output paths. Its query functions
take ``(spark, data_dir)``, run the job on the tables in that directory, write any outputs to
scratch space, and return the result. The companion ``<module>_sql.py`` defines the expected
results in DuckDB SQL, which the tests compare against.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Discover the query functions in all job modules and return them keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__, f"{__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = inspect.signature(function).parameters.values()
            required = [
                param.name for param in parameters if param.default is param.empty
            ]
            is_helper = (
                name.startswith("_") or function.__module__ == f"{__name__}.inputs"
            )
            if required == ["spark", "data_dir"] and not is_helper:
                queries[name] = function
    return queries
