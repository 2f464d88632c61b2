"""Sharding by weighted rendezvous hashing (Thaler and Ravishankar, 1998).

Each (key, shard) pair is hashed to a score, and the key is assigned to the highest-scoring shard.
A score does not depend on the other shards, so adding a shard or raising its weight only moves rows
into that shard, and removing a shard only moves its own rows. Scores are ln(uniform) / weight,
which makes a shard's expected share proportional to its weight (Schindelhauer and Schomaker, 2005).
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    lit,
    log,
    shiftrightunsigned,
    struct,
    xxhash64,
    zip_with,
)

from sendtally.llm.frames import bind
from sendtally.operators.keyed import with_offsets


def uniform_shard_weights(num_shards: int) -> dict[int, float]:
    """Return equal weights for shards 0 to ``num_shards`` - 1."""
    return dict.fromkeys(range(num_shards), 1.0)


def shard_for_key(key: Column, weights: Mapping[int, float]) -> Column:
    """Return a key's shard. Keys are hashed as strings, so type widening does not reassign them."""
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError("Give at least one shard, and a positive weight for each")
    shard_ids = lit(list(weights)).cast("array<int>")
    shard_weights = lit([float(weight) for weight in weights.values()])

    def select_shard(key_hash: Column) -> Column:
        def score_shard(shard: Column, weight: Column) -> Column:
            uniform = (
                shiftrightunsigned(xxhash64(key_hash, shard), 12) + 0.5
            ) / 2.0**52
            return struct((log(uniform) / weight).alias("bid"), shard.alias("shard"))

        return array_max(zip_with(shard_ids, shard_weights, score_shard))["shard"]

    return bind(xxhash64(key.cast("string")), select_shard)


def assign_shards(
    rows: DataFrame, weights: Mapping[int, float], key: str = "doc_id"
) -> DataFrame:
    """Assign each row a ``shard`` by ``key`` and a contiguous, zero-based ``slot`` within it.

    Slots are ordered by a hash of ``doc_id``. This randomizes row order within a shard, preserves
    the relative order of remaining rows when shards are added, and spreads the numbering of a
    skewed key over many tasks. Null is treated as a regular key, and rows with duplicate ids get
    adjacent slots. Existing ``shard`` and ``slot`` columns are overwritten and all other columns
    are preserved. Text content is not inspected.
    """
    sharded = rows.select(
        struct("*").alias("row"),
        xxhash64(lit("slot"), col("doc_id").cast("string")).alias("draw"),
        "doc_id",
        coalesce(shard_for_key(col(key), weights), lit(0)).alias("shard"),
    )
    numbered = with_offsets(sharded, ["shard"], ["draw", "doc_id"], lit(1))
    row = col("row").withField("shard", col("shard")).withField("slot", col("offset"))
    return numbered.select(row.alias("row")).select("row.*")


def find_reassigned_rows(
    rows: DataFrame,
    old_weights: Mapping[int, float],
    new_weights: Mapping[int, float],
    key: str = "doc_id",
) -> DataFrame:
    """Return the key, ``from_shard`` and ``to_shard`` of each row that resharding would move."""
    return rows.select(
        key,
        shard_for_key(col(key), old_weights).alias("from_shard"),
        shard_for_key(col(key), new_weights).alias("to_shard"),
    ).filter(col("from_shard") != col("to_shard"))


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write Parquet partitioned by shard and sorted by slot, spreading large shards across tasks."""
    partitioned = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    partitioned.write.partitionBy("shard").parquet(output_dir)
