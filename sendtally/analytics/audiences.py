"""Unique visitor reach and audience overlap between campaign links.

Reach is estimated with mergeable HyperLogLog sketches, so visitor ids are never shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    size,
)

from sendtally.functions.dates import week_start
from sendtally.functions.text import all_non_empty
from sendtally.operators.facts import with_tracking_key
from sendtally.operators.keyed import lookup
from sendtally.operators.overlap import find_similar_sets
from sendtally.operators.subtotals import aggregate_with_subtotals
from sendtally.sources.sessions import (
    TRACKING_KEY,
    has_tracking_key,
    visits,
    with_readable_date,
)

# 2^13 registers: at most 8 KB per sketch, and a standard error of about 1.2%.
_SKETCH_BITS = 13


def _visitor_sketch() -> Column:
    return hll_sketch_agg("visitor_id", _SKETCH_BITS).alias("sketch")


def _estimate_unique_visitors() -> Column:
    return hll_sketch_estimate(hll_union_agg("sketch")).alias("visitors")


def campaign_reach(facts: DataFrame, sessions: DataFrame) -> DataFrame:
    """Estimate unique visitors per campaign across all of its tracking keys and dates."""
    key_sketches = (
        visits(sessions)
        .filter(has_tracking_key())
        .groupBy(*TRACKING_KEY)
        .agg(_visitor_sketch())
    )
    campaign_keys = (
        with_tracking_key(facts).select("id", *TRACKING_KEY).dropna().distinct()
    )
    return (
        lookup(campaign_keys, key_sketches, TRACKING_KEY, "inner")
        .groupBy("id")
        .agg(count("*").alias("keys_visited"), _estimate_unique_visitors())
    )


def build_daily_sketches(sessions: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of visitor ids for each date and source."""
    visits_with_source = visits(sessions).filter(all_non_empty("source"))
    return with_readable_date(
        visits_with_source.groupBy("date", "source").agg(_visitor_sketch())
    )


def reach_rollup(sketches: DataFrame) -> DataFrame:
    """Estimate unique visitors per source and week, with subtotals.

    Requires only the output of ``build_daily_sketches``.
    """
    aggregates = [
        size(collect_set("date")).cast("long").alias("days"),
        _estimate_unique_visitors(),
    ]
    weekly = sketches.withColumn("week", week_start(col("date")))
    return aggregate_with_subtotals(weekly, "source", "week", aggregates)


def find_similar_audiences(
    sessions: DataFrame, min_jaccard: float = 0.4, min_visitors: int = 10
) -> DataFrame:
    """Find all pairs of campaign links whose visitor sets meet the Jaccard similarity threshold."""
    memberships = (
        visits(sessions)
        .filter(all_non_empty("campaign"))
        .select("campaign", "visitor_id")
    )
    return find_similar_sets(
        memberships.toDF("set", "member"), min_jaccard, min_visitors
    ).toDF("campaign_a", "campaign_b", "visitors_a", "visitors_b", "shared", "jaccard")
