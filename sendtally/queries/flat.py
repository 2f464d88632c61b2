"""Format collection columns as strings for spreadsheet or terminal output."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, map_keys, sort_array

# Tags may contain commas.
_SEPARATORS = {"tags": "|", "channels": ","}


def flatten_collections(rows: DataFrame) -> DataFrame:
    """Convert ``tags`` and ``channels`` to delimited strings, preserving element order.

    The ``extra`` map is replaced by ``extra_keys``, a comma-separated string of its sorted keys.
    """
    string_exprs = {
        name: array_join(name, separator) for name, separator in _SEPARATORS.items()
    }
    string_exprs["extra"] = array_join(sort_array(map_keys("extra")), ",")
    flattened_df = rows.withColumns(
        {name: expr for name, expr in string_exprs.items() if name in rows.columns}
    )
    return flattened_df.withColumnRenamed("extra", "extra_keys")
