"""Predefined queries. Each takes ``spark`` and a ``folder`` of input tables and returns a DataFrame.

Queries that demonstrate a job run it on copy-on-write clones in a new temporary folder and return
its output, so the inputs are never modified. Arrays and structs are flattened. Dates and other
parameters are keyword arguments whose defaults target the sale on 1 June 2022.

Where a result can be expressed in SQL, an adjacent ``.sql`` file named after the query provides a
simpler reference implementation in DuckDB's dialect. The tests compare the two results.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query subpackages, keyed by name."""
    packages = (
        m.name for m in pkgutil.iter_modules(__path__, f"{__name__}.") if m.ispkg
    )
    return {
        name: function
        for package in packages
        for module in pkgutil.iter_modules(
            import_module(package).__path__, f"{package}."
        )
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        )
        if function.__module__ == module.name and not name.startswith("_")
    }
