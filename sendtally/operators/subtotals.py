"""Two-dimensional aggregations with labelled subtotals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import grouping_id, lit


def aggregate_with_subtotals(
    rows: DataFrame, first_dim: str, second_dim: str, aggregates: Sequence[Column]
) -> DataFrame:
    """Compute ``aggregates`` by both dimensions, with subtotals for each and a grand total.

    ``level`` identifies the grouping set, even when a grouping value is itself null. The cube
    expands each row into four, so ``rows`` should be pre-aggregated.
    """
    level_labels = lit([f"{first_dim}_{second_dim}", first_dim, second_dim, "all"])
    level = level_labels[grouping_id().cast("int")].alias("level")
    cube = rows.cube(first_dim, second_dim).agg(level, *aggregates)
    return cube.select("level", *cube.drop("level").columns)
