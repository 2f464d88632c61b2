"""k-means with random restarts, shared by the clustering models."""

from collections.abc import Iterator

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame


def iter_k_means_fits(
    points: DataFrame, k: int, num_restarts: int, **options
) -> Iterator[KMeansModel]:
    """Lazily fit one model per restart. Later restarts use more initialisation steps."""
    for seed in range(num_restarts):
        # Spark's block solver fails when there are fewer distinct points than clusters.
        yield KMeans(k=k, seed=seed, initSteps=2 + seed, solver="row", **options).fit(
            points
        )
