"""String predicates and normalisation helpers."""

import operator
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import col, translate, trim


def all_non_empty(*columns: str) -> Column:
    """Return whether all the given columns are non-null and non-empty. The result is never null."""
    return reduce(operator.and_, (col(c).isNotNull() & (col(c) != "") for c in columns))


def fold(text: Column) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters, leaving other characters unchanged."""
    return translate(trim(text), ascii_uppercase, ascii_lowercase)
