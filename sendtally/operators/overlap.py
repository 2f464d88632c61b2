"""An exact Jaccard self-join by prefix filtering (Xiao, Wang, Lin and Yu, 2008).

Members are ranked by ascending frequency. Two sets can only reach the threshold if their prefixes
(their rarest members) overlap, so only prefixes are joined. A member that is in nearly every set,
such as a crawler, ranks last and generates no candidates. No set is ever collected into a single
row or task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from sendtally.operators.keyed import lookup
from sendtally.session import reliable_checkpoint

# Fraction of the required overlap that must occur in the prefixes before a pair is fully verified.
# This prunes pairs of large sets that share a few members by chance.
_PREFIX_OVERLAP_FRACTION = 1 / 8
_TIE_BREAK_BUCKETS = 16
_SETS_PER_SALT = 64
_FLOAT_TOLERANCE = 1e-6


def find_similar_sets(
    memberships: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Return all pairs of sets with a Jaccard index of at least ``threshold``.

    ``memberships`` has the columns ``set`` and ``member``. The result has ``set_a`` < ``set_b``,
    ``size_a``, ``size_b``, ``shared`` and ``jaccard``.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    ranked = _rank_members(memberships, min_size)
    candidates = _generate_candidate_pairs(ranked, threshold)

    def select_members(side: str) -> DataFrame:
        return ranked.select(col("set").alias(side), "member")

    overlaps = (
        candidates.join(select_members("small"), "small")
        .join(select_members("large"), ["large", "member"], "left_semi")
        .groupBy(*candidates.columns)
        .agg(count("*").alias("shared"))
    )
    set_structs = [
        struct(col(side).alias("set"), col(f"{side}_size").alias("size"))
        for side in ("small", "large")
    ]
    a = least(*set_structs)
    b = greatest(*set_structs)
    union_size = col("small_size") + col("large_size") - col("shared")
    return overlaps.select(
        a["set"].alias("set_a"),
        b["set"].alias("set_b"),
        a["size"].alias("size_a"),
        b["size"].alias("size_b"),
        "shared",
        (col("shared") / union_size).alias("jaccard"),
    ).filter(col("jaccard") >= threshold)


def _rank_members(memberships: DataFrame, min_size: int) -> DataFrame:
    """Return members found in multiple sets, with the set's ``size`` and the member's ``tier``.

    Tiers grow logarithmically with member frequency, so there are only a few thousand.
    """
    is_valid = col("set").isNotNull() & col("member").isNotNull()
    deduplicated = memberships.select("set", "member").filter(is_valid).distinct()
    sizes = (
        deduplicated.groupBy("set")
        .agg(count("*").alias("size"))
        .filter(col("size") >= min_size)
    )
    frequency_tier = floor(4 * log2("count")) * _TIE_BREAK_BUCKETS
    tier = frequency_tier + pmod(xxhash64("member"), lit(_TIE_BREAK_BUCKETS))
    shared_members = deduplicated.groupBy("member").count().filter("count > 1")
    num_salts = ceil(col("count") / _SETS_PER_SALT)
    tiers = shared_members.select(
        "member", tier.alias("tier"), num_salts.alias("salts")
    )
    with_sizes = lookup(deduplicated, sizes, ["set"], "inner")
    return reliable_checkpoint(lookup(with_sizes, tiers, ["member"], "inner"))


def _generate_candidate_pairs(ranked: DataFrame, threshold: float) -> DataFrame:
    """Return the (``small``, ``large``) pairs with enough prefix overlap to need verification.

    A member's ``tail`` is the number of members in its set that are at least as frequent. If two
    sets share n members, the j-th rarest of them has a tail of at least n - j + 1 in both.
    """
    tail_window = Window.partitionBy("set").orderBy(desc("tier"))
    tails = ranked.groupBy("set", "tier").agg(
        F.sum(count("*")).over(tail_window).alias("tail")
    )
    with_tails = lookup(ranked, tails, ["set", "tier"], "inner")
    overlap_ratio = threshold / (1 + threshold)

    def select_prefix(side: str, min_overlap_ratio: float, salt: Column) -> DataFrame:
        in_prefix = (
            col("tail")
            > (1 - _PREFIX_OVERLAP_FRACTION) * min_overlap_ratio * col("size")
            - _FLOAT_TOLERANCE
        )
        prefix_members = with_tails.filter(in_prefix).select(
            "member", salt, "set", "size", "tail"
        )
        return prefix_members.toDF(
            "member", "salt", side, f"{side}_size", f"{side}_tail"
        )

    def size_sort_key(side: str) -> Column:
        return struct(col(f"{side}_size").alias("size"), col(side).alias("set"))

    min_overlap = (
        overlap_ratio * (col("small_size") + col("large_size")) - _FLOAT_TOLERANCE
    )
    # Salt the join so that a member in many sets' prefixes is spread across several tasks.
    hashed_salt = pmod(xxhash64("set"), col("salts"))
    all_salts = explode(sequence(lit(0), col("salts") - 1))
    return (
        select_prefix("small", 2 * overlap_ratio, hashed_salt)
        .join(select_prefix("large", threshold, all_salts), ["member", "salt"])
        .filter(size_sort_key("small") < size_sort_key("large"))
        .filter(
            least("small_tail", "large_tail")
            > (1 - _PREFIX_OVERLAP_FRACTION) * ceil(min_overlap)
        )
        .groupBy("small", "small_size", "large", "large_size")
        .count()
        .filter(col("count") >= _PREFIX_OVERLAP_FRACTION * min_overlap)
        .drop("count")
    )
