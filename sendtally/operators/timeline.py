"""Skew-tolerant running totals and previous values over each key's history.

A window partitioned by visitor would put all of a crawler's sessions into one task. Instead, rows
are range-partitioned, sorted and split into slices of a fixed row count, regardless of how their
timestamps are distributed. Windows run within each slice, and one summary row per slice propagates
totals and last values across slice boundaries. The result matches that of a plain window.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    expr,
    last,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from sendtally.session import reliable_checkpoint

SLICE_COLUMN = "_slice"
ROWS_PER_SLICE = 2_000


@dataclass(frozen=True)
class Timeline:
    """A window partitioned by ``key`` and sorted by ``order``. These columns must not be null."""

    key: str
    order: Sequence[str]
    slice_rows: int = ROWS_PER_SLICE

    def cut(self, rows: DataFrame) -> DataFrame:
        """Assign slice ids that increase along each key's history.

        The result is checkpointed so that downstream steps and retries see the same boundaries.
        """
        sort_columns = [self.key, *self.order]
        ordered = rows.repartitionByRange(*sort_columns).sortWithinPartitions(
            *sort_columns
        )
        slice_id = expr(f"monotonically_increasing_id() DIV {self.slice_rows:d}")
        return reliable_checkpoint(ordered.withColumn(SLICE_COLUMN, slice_id))

    def scan(
        self,
        sliced: DataFrame,
        totals: Mapping[str, Column] | None = None,
        previous: Mapping[str, Column] | None = None,
        within: Sequence[str] = (),
        backward: bool = False,
    ) -> DataFrame:
        """Add running columns to the output of ``cut``, in reverse order if ``backward`` is set.

        Each ``totals`` expression must be non-null and is summed up to and including the current
        row. Each ``previous`` expression yields its last non-null value strictly before the current
        row. ``within`` lists additional partition columns. The result can be scanned again.
        """
        totals, previous = totals or {}, previous or {}
        direction = desc if backward else asc
        partition_keys = [self.key, *within]
        slice_keys = [*partition_keys, SLICE_COLUMN]

        slice_window = Window.partitionBy(*slice_keys).orderBy(
            *map(direction, self.order)
        )
        running_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        preceding_rows = slice_window.rowsBetween(Window.unboundedPreceding, -1)
        scanned = sliced.withColumns(
            {name: F.sum(value).over(running_window) for name, value in totals.items()}
            | {
                name: last(value, True).over(preceding_rows)
                for name, value in previous.items()
            }
        )

        preceding_slices = (
            Window.partitionBy(*partition_keys)
            .orderBy(direction(SLICE_COLUMN))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        last_by = min_by if backward else max_by
        carry_exprs, merged_columns = [], {}
        for name, value in totals.items():
            carry_exprs.append(F.sum(F.sum(value)).over(preceding_slices).alias(name))
            merged_columns[name] = col(name) + coalesce(col("_carried")[name], lit(0))
        for name, value in previous.items():
            last_in_slice = last_by(value, when(value.isNotNull(), struct(*self.order)))
            carry_exprs.append(
                last(last_in_slice, True).over(preceding_slices).alias(name)
            )
            merged_columns[name] = coalesce(col(name), col("_carried")[name])
        has_prior_slice = (count("*").over(preceding_slices) > 0).alias("_continues")
        summaries = (
            sliced.groupBy(*slice_keys)
            .agg(has_prior_slice, *carry_exprs)
            .filter("_continues")
        )
        carry_over = summaries.select(
            *slice_keys, struct(*merged_columns).alias("_carried")
        )
        return (
            scanned.join(carry_over, slice_keys, "left")
            .withColumns(merged_columns)
            .drop("_carried")
        )
