"""Query catalog for tools that look up queries by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from oncoloom import plans


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the ``oncoloom.plans`` modules, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            import_module(module_info.name), inspect.isfunction
        ):
            if function.__module__ == module_info.name and not name.startswith("_"):
                queries[name] = function
    return queries
