"""Tracking key diagnostics: typos, heavy hitters and keys shared between campaigns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, lit, struct

from sendtally.functions.names import split_ab_names, utm_triple
from sendtally.functions.text import all_non_empty, fold
from sendtally.operators.components import connected_components
from sendtally.operators.facts import with_tracking_key
from sendtally.operators.fuzzy import find_fuzzy_matches
from sendtally.operators.keyed import lookup, union_by_name
from sendtally.session import reliable_checkpoint
from sendtally.sources.sessions import (
    TRACKING_KEY,
    has_tracking_key,
    deduplicate_sessions,
    visits,
)


def find_fuzzy_key_matches(facts: DataFrame, sessions: DataFrame) -> DataFrame:
    """Match each session key missing from the facts to the closest fact key, if within two edits.

    Case and surrounding spaces are ignored in all three key columns. Edits are allowed only in
    the campaign column.
    """
    fact_keys = with_tracking_key(facts).select(
        *TRACKING_KEY, lit(True).alias("is_fact")
    )
    keys = reliable_checkpoint(
        union_by_name(
            [fact_keys, deduplicate_sessions(visits(sessions), *TRACKING_KEY)]
        )
        .filter(has_tracking_key())
        .groupBy(*TRACKING_KEY)
        .agg(
            (count("is_fact") > 0).alias("known"), count("session_id").alias("sessions")
        )
        .withColumn("block", array(fold(col("source")), fold(col("medium"))))
        .withColumn("text", fold(col("campaign")))
    )
    known = keys.filter("known")
    unknown = keys.filter("NOT known")
    canonical_keys = known.groupBy("block", col("text").alias("match")).agg(
        F.min(struct(*TRACKING_KEY)).alias("matched")
    )
    best_matches = (
        lookup(
            find_fuzzy_matches(unknown, known, ["block"]),
            canonical_keys,
            ["block", "match"],
            "inner",
        )
        .groupBy("block", "text")
        .agg(F.min(struct("distance", "matched")).alias("best"))
    )
    return lookup(unknown, best_matches, ["block", "text"], "inner").select(
        *TRACKING_KEY,
        *(col("best.matched")[name].alias(f"matched_{name}") for name in TRACKING_KEY),
        "best.distance",
        "sessions",
    )


def find_heavy_hitters(sessions: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return exact counts for keys that account for at least ``min_share`` of all exported rows."""
    counts = (
        visits(sessions).groupBy(*TRACKING_KEY).agg(count("*").alias("session_rows"))
    )
    total_rows = sessions.agg(count("*")).scalar()
    return counts.filter(col("session_rows") >= total_rows * min_share)


def cluster_campaigns_by_key(catalogue: DataFrame) -> DataFrame:
    """Cluster campaigns that are connected, directly or transitively, by shared tracking keys.

    Each campaign is linked to the minimum campaign id for each of its keys, which avoids
    generating an edge for every pair.
    """
    campaigns = catalogue.filter(all_non_empty("id"))
    source, medium, utm_name = utm_triple(col("name"))
    campaign_keys = campaigns.select(
        "id",
        source.alias("source"),
        medium.alias("medium"),
        explode(split_ab_names(utm_name)).alias("campaign"),
    ).filter(has_tracking_key())
    id_bounds = campaign_keys.groupBy(*TRACKING_KEY).agg(
        F.min("id").alias("a"), F.max("id").alias("last")
    )
    edges = lookup(campaign_keys, id_bounds.filter("a < last"), TRACKING_KEY, "inner")
    labels = connected_components(edges.select("a", col("id").alias("b")))
    clusters = labels.groupBy("component").agg(
        F.min("node").alias("cluster_id"), count("*").alias("cluster_size")
    )
    assignments = lookup(labels, clusters, ["component"]).withColumnRenamed(
        "node", "id"
    )
    return (
        campaigns.select("id")
        .distinct()
        .join(assignments, "id", "left")
        .select(
            "id",
            coalesce("cluster_id", "id").alias("cluster_id"),
            coalesce("cluster_size", lit(1)).alias("cluster_size"),
        )
    )
