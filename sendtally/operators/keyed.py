"""Keyed joins and aggregations that tolerate data skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

_SLICE_BITS = 6
_NUM_SALTS = 64


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the greatest ``order_by`` value for each key.

    This is an aggregation, so each task shuffles at most one row per key.
    """
    values = struct(*(name for name in rows.columns if name not in keys))
    return (
        rows.groupBy(*keys)
        .agg(max_by(values, order_by).alias("_row"))
        .select(*keys, "_row.*")
    )


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may be skewed, to a ``table`` with one row per key. Nulls never match.

    Adaptive query execution (AQE) splits a skewed partition only if both sides read directly from a
    shuffle, which a side just aggregated by the join keys does not. Adding the key hash to the join
    keys forces a separate shuffle. Spark still broadcasts a side that turns out to be small.
    """
    if mismatched_keys := [
        key for key in keys if dict(rows.dtypes)[key] != dict(table.dtypes)[key]
    ]:
        raise TypeError(
            f"The sides differ in the type of {mismatched_keys}, so their hashes would too"
        )
    key_hash = xxhash64(*keys)
    left, right = (df.withColumn("_key_hash", key_hash) for df in (rows, table))
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def repartitioned_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    sort_columns: Sequence[str] = (),
) -> DataFrame:
    """Run a salted left lookup against a ``table`` whose rows may be far wider than ``rows``.

    AQE only sees a join's input size, so it would leave all of a key's large output in one task.
    Instead, rows are salted by a hash of their content, and the table row is replicated once per
    salted key. Each task's output is ordered by the ``sort_columns`` of ``rows``; the sort happens
    before the join, while the rows are still small.
    """
    salted_keys = [*sort_columns, *keys, "_salt"]
    salted = rows.withColumn("_salt", pmod(xxhash64("*"), lit(_NUM_SALTS)))
    replicated = (
        salted.select(*salted_keys).distinct().join(table.hint("merge"), list(keys))
    )
    return salted.join(replicated.hint("merge"), salted_keys, "left").drop("_salt")


def sum_preceding(
    value: Column, group_keys: Sequence[Column | str], order_by: Sequence
) -> Column:
    """Sum ``value`` over the preceding rows of each group. Only suitable for small groups."""
    window = (
        Window.partitionBy(*group_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value).over(window), lit(0))


def with_offsets(
    rows: DataFrame, group_keys: Sequence[str], order_by: Sequence[str], size: Column
) -> DataFrame:
    """Add ``offset``, the total ``size`` of the group's preceding rows, for groups of any size.

    The first ``order_by`` column must be a 64-bit hash. Its leading bits split each group into 64
    blocks of 64 even slices. Slices are summed in parallel, then offset by the preceding totals.
    """
    block_keys = [*group_keys, "_block"]
    slice_keys = [*group_keys, "_block", "_slice"]
    hash_prefixes = (
        shiftright(order_by[0], 64 - level * _SLICE_BITS) for level in (1, 2)
    )
    sliced = rows.withColumns(dict(zip(("_block", "_slice"), hash_prefixes)))
    slice_totals = sliced.groupBy(*slice_keys).agg(F.sum(size).alias("_total"))
    total = col("_total")
    block_offsets = slice_totals.groupBy(*block_keys).agg(
        sum_preceding(F.sum(total), group_keys, ["_block"]).alias("_base")
    )
    slice_offsets = slice_totals.select(
        *slice_keys, sum_preceding(total, block_keys, ["_slice"]).alias("_within")
    )
    return (
        sliced.withColumn("offset", sum_preceding(size, slice_keys, order_by))
        .join(slice_offsets.join(block_offsets, block_keys), slice_keys)
        .withColumn("offset", col("_base") + col("_within") + col("offset"))
        .select(*rows.columns, "offset")
    )


def filter_matching_keys(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys occur in ``others``, using a null-safe semi join."""
    return _filter_by_keys(rows, others, keys, "left_semi")


def without_keys(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys do not occur in ``others``, using a null-safe anti join."""
    return _filter_by_keys(rows, others, keys, "left_anti")


def _filter_by_keys(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    join_key = struct(*keys).alias("_key")
    distinct_keys = others.select(*keys).distinct().select(join_key)
    return rows.select("*", join_key).join(distinct_keys, "_key", how).drop("_key")
