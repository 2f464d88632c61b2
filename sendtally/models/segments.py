"""Segment campaigns by audience size, duration and performance."""

from pyspark.ml.clustering import KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    count,
    lit,
    log,
    stddev_pop,
    struct,
)

from sendtally.models.clustering import iter_k_means_fits
from sendtally.operators.facts import outcome_aggregates
from sendtally.session import reliable_checkpoint

_MAX_RESTARTS = 8
_MIN_EXPLAINED_VARIANCE = 0.45


def segment_campaigns(facts: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return the totals and k-means ``segment`` for each campaign with at least one recipient."""
    campaigns = reliable_checkpoint(
        facts.dropna(subset=["id", "date"])
        .distinct()
        .groupBy("id")
        .agg(
            F.size(collect_set("date")).cast("long").alias("days"),
            *outcome_aggregates()
        )
        .filter("recipients > 0")
    )
    features = [
        log("recipients"),
        log("days"),
        col("conversions") / col("recipients"),
        col("revenue") / col("recipients"),
    ]
    stat_exprs = (struct(avg(f), stddev_pop(f), F.min(f) < F.max(f)) for f in features)
    row_count, *stats = campaigns.agg(count("*"), *stat_exprs).first()
    scaled = [
        (f - mean) / sd
        for f, (mean, sd, varies) in zip(features, stats)
        if varies and sd
    ]
    if not scaled:
        return campaigns.withColumn("segment", lit(0))
    points = campaigns.withColumn("features", array_to_vector(array(*scaled)))
    return (
        _fit_best_model(points, num_segments, row_count * len(scaled))
        .transform(points)
        .drop("features")
    )


def _fit_best_model(
    points: DataFrame, num_segments: int, total_sum_squares: float
) -> KMeansModel:
    """Return the best k-means model across random restarts.

    Stop early on a perfect fit, or once no cluster is empty and most of the variance is explained.
    """
    candidates = []
    options = {"maxIter": 100, "tol": 0.005, "predictionCol": "segment"}
    for restart, model in enumerate(
        iter_k_means_fits(points, num_segments, _MAX_RESTARTS, **options)
    ):
        num_empty = num_segments - sum(size > 0 for size in model.summary.clusterSizes)
        cost = model.summary.trainingCost
        candidates.append((num_empty, cost, restart, model))
        if cost < 1e-9 or (
            not num_empty and cost <= _MIN_EXPLAINED_VARIANCE * total_sum_squares
        ):
            break
    return min(candidates)[-1]
