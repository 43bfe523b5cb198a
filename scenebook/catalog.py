"""Registry of runnable jobs and reports."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from scenebook import plans


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the `scenebook.plans` modules, keyed by name."""
    module_names = (
        module.name
        for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
        if not module.ispkg
    )
    return {
        name: function
        for module in map(importlib.import_module, module_names)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
