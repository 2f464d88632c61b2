"""Mix overlapping sources according to target weights.

The same text often appears in several sources, so sampling each source independently would
oversample it. A text's membership pattern is the set of sources that contain it. Spark aggregates
word counts by pattern and source, a minimum-cost flow allocates each source's quota across
patterns, and Spark then samples whole documents in a seeded order.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    desc,
    lit,
    regexp_count,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from sendtally.llm.frames import (
    WORD_PATTERN,
    doc_id,
    materialize,
    replicate_documents,
    text_hash,
    text_or_empty,
)
from sendtally.llm.quota_flow import Pool, allocate_capped_shares, route_quotas
from sendtally.operators.keyed import lookup, sum_preceding, with_offsets

Source = str | None
Weights = Mapping[Source, float]

_PLAN_SCHEMA = pa.schema(
    {
        "pattern": pa.int64(),
        "source": pa.string(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "passes": pa.int64(),
        "extra": pa.int64(),
    }
)


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``volume`` times the corpus word count, up to ``max_copies`` per row.

    ``weights`` maps sources to weights, or is a callable that builds the mapping from the sources
    sorted by code point, nulls last. Sources without a weight contribute nothing. The flow is
    solved in one process, so a corpus with over ``max_arcs`` (pattern, source) pairs is rejected.
    """

    weights: Weights | Callable[[Sequence[Source]], Weights]
    volume: float = 1.0
    max_copies: int = 2
    seed: int = 0
    max_arcs: int = 2_000_000


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per input row, with the number of ``copies`` to include in the mix.

    The other columns are ``doc_id``, ``text_hash``, ``source``, ``size`` (word count), ``taken``
    (words sampled), and the source's ``source_size`` and ``target``. Each source deviates from its
    target by at most half its longest document, and the sample is independent of partitioning.

    Null is treated as a regular source. Null and empty texts have size 0 and are never sampled.
    Duplicate rows each count towards their source's size and capacity. Other columns are ignored.
    """
    source = col("source").cast("string").alias("source")
    word_count = (
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size")
    )
    rows = materialize(
        _with_membership_patterns(
            materialize(docs.select(doc_id(), text_hash(), source, word_count))
        )
    )
    stratum_key = struct("pattern", "source").alias("cell")
    plan = (
        _allocate_quotas(rows, config)
        .withColumn("cell", stratum_key)
        .drop("pattern", "source")
    )

    sample_key = xxhash64(lit(config.seed), "doc_id", "text_hash").alias("draw")
    rows_with_offsets = with_offsets(
        rows.select("*", stratum_key, sample_key),
        ["cell"],
        ["draw", "doc_id"],
        col("size"),
    )
    # Safe to broadcast: the plan has one row per arc, already checked against max_arcs.
    planned = rows_with_offsets.join(broadcast(plan), "cell")
    planned = materialize(planned.withColumn("room", col("extra") - col("offset")))
    is_boundary = (col("room") > 0) & (col("room") < col("size"))
    non_boundary_rows = planned.filter(~is_boundary).withColumn(
        "once_more", col("room") > 0
    )
    rounded_rows = materialize(_round_remainders(planned.filter(is_boundary)))
    copies = col("passes") + col("once_more").cast("long")
    return (
        _correct_rounding_error(
            non_boundary_rows.unionByName(rounded_rows), rounded_rows
        )
        .withColumn("copies", when(col("size") > 0, copies).otherwise(0))
        .withColumn("taken", col("copies") * col("size"))
        .select(
            "doc_id",
            "text_hash",
            "source",
            "size",
            "source_size",
            "target",
            "copies",
            "taken",
        )
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Build the mix by replicating documents according to ``plan_mix``, keeping all columns."""
    return replicate_documents(docs, plan_mix(docs, config), also_by=["source"])


def _with_membership_patterns(doc_sizes: DataFrame) -> DataFrame:
    """Add the membership ``pattern`` and ``distinct``, the row's share of deduplicated words."""
    sources = to_json(sort_array(collect_set(struct("source"))))
    text_stats = doc_sizes.groupBy("text_hash").agg(
        xxhash64(sources).alias("pattern"), count("*").alias("n_rows")
    )
    deduplicated_size = col("size") / col("n_rows")
    return (
        lookup(doc_sizes, text_stats, ["text_hash"])
        .withColumn("distinct", deduplicated_size)
        .drop("n_rows")
    )


def _allocate_quotas(rows: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each (pattern, source) quota as full ``passes`` over its rows and ``extra`` words."""
    deduplicated_size = F.sum(col("distinct").cast("decimal(28,12)"))
    strata = (
        rows.groupBy("pattern", "source")
        .agg(F.sum("size").alias("size"), deduplicated_size.alias("distinct"))
        .take(config.max_arcs + 1)
    )
    if len(strata) > config.max_arcs:
        raise ValueError(
            f"More than {config.max_arcs} arcs: group the sources, or raise max_arcs"
        )

    source_sizes = Counter()
    pool_sizes = Counter()
    sizes_by_pattern = defaultdict(dict)
    for stratum in sorted(
        strata, key=lambda stratum: (stratum.pattern, *_source_sort_key(stratum.source))
    ):
        source_sizes[stratum.source] += stratum.size
        pool_sizes[stratum.pattern] += stratum.distinct
        sizes_by_pattern[stratum.pattern][stratum.source] = stratum.size

    def get_capacities(sizes: Mapping[Source, int]) -> dict[Source, int]:
        return {source: size * config.max_copies for source, size in sizes.items()}

    sources = sorted(source_sizes, key=_source_sort_key)
    weights = config.weights(sources) if callable(config.weights) else config.weights
    total_words = Fraction(str(config.volume)) * source_sizes.total()
    targets = allocate_capped_shares(total_words, weights, get_capacities(source_sizes))
    pools = [
        Pool(round(pool_sizes[pattern]), get_capacities(sizes))
        for pattern, sizes in sizes_by_pattern.items()
    ]
    flows = route_quotas(pools, {source: round(targets[source]) for source in sources})
    plan = [
        (
            pattern,
            source,
            source_sizes[source],
            float(targets[source]),
            *divmod(quota, size or 1),
        )
        for (pattern, sizes), flow in zip(sizes_by_pattern.items(), flows)
        for (source, size), quota in zip(sizes.items(), flow.values())
    ]
    table = pa.Table.from_pylist(
        [dict(zip(_PLAN_SCHEMA.names, entry)) for entry in plan], _PLAN_SCHEMA
    )
    return rows.sparkSession.createDataFrame(table)


def _source_sort_key(source: Source) -> tuple[bool, str]:
    return source is None, source or ""


def _round_remainders(boundary_rows: DataFrame) -> DataFrame:
    """Round documents that cross a quota boundary (at most one per pattern and source) up or down.

    Remaining quota is pooled per source and the documents closest to fitting are selected first,
    so rounding errors do not accumulate.
    """
    order_by = [desc(col("room") / col("size")), "draw", "pattern"]
    midpoint = sum_preceding(col("size"), ["source"], order_by) + col("size") / 2
    remaining_quota = F.sum("room").over(Window.partitionBy("source"))
    return boundary_rows.withColumn("once_more", midpoint <= remaining_quota)


def _correct_rounding_error(all_rows: DataFrame, rounded_rows: DataFrame) -> DataFrame:
    """For each source, add or remove the one document copy that most reduces the rounding error."""
    size = col("size")
    has_extra_copy = col("once_more")
    source_key = struct("source").alias("owner")
    row_key = struct("pattern", "offset").alias("place")
    rounding_error = F.sum(col("room") - when(has_extra_copy, size).otherwise(0)).alias(
        "gap"
    )
    residual_error = F.abs(col("gap") - when(has_extra_copy, -size).otherwise(size))
    keyed_rows = all_rows.select("*", source_key)
    corrections = (
        keyed_rows.join(
            broadcast(rounded_rows.groupBy(source_key).agg(rounding_error)), "owner"
        )
        .filter((col("extra") > 0) & (residual_error < F.abs("gap")))
        .groupBy("owner")
        .agg(F.min(struct(residual_error, row_key))["place"].alias("changed"))
    )
    joined = keyed_rows.join(broadcast(corrections), "owner", "left")
    return joined.withColumn(
        "once_more", has_extra_copy != row_key.eqNullSafe(col("changed"))
    )
