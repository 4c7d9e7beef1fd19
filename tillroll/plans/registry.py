"""Discovery of the built-in queries by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from tillroll import plans


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Find every function under ``tillroll.plans`` that takes (spark, sf_dir) and returns a DataFrame."""
    queries = {}
    for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        ):
            signature = inspect.signature(function)
            if (
                list(signature.parameters)[:2] == ["spark", "sf_dir"]
                and signature.return_annotation is DataFrame
            ):
                queries[name] = function
    return queries
