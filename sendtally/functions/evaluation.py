"""Helpers for controlling where expensive expressions are evaluated."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a single-row generator. The result must be added as a top-level column.

    Catalyst inlines a regular column's expression into every filter that references it, which
    would parse a response body once per predicate. These filters are not pushed below a generator.
    """
    return explode(array(expr))
