"""Logistic regression on hashed features, shared by the models that predict a rate."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, lit

from sendtally.session import reliable_checkpoint

NUM_HASH_FEATURES = 2**18


def tokens(**categories: Column) -> Column:
    """Build an array of ``name=value`` tokens for feature hashing.

    Hashing needs no vocabulary and handles unseen values.
    """
    return array(
        *(concat_ws("=", lit(name), value) for name, value in categories.items())
    )


def fit(
    examples: DataFrame, penalty: float, features: int = NUM_HASH_FEATURES
) -> PipelineModel:
    """Fit a model on ``label`` (0 or 1), ``weight`` and ``tokens``, encoded as term frequencies.

    Identical examples are first aggregated into one weighted row, so iteration cost stops growing
    once the data covers every feature combination. One featureless example per label is added as
    a prior, which keeps the model finite even on empty or single-class data.

    Tokens are hashed into ``features`` buckets. Increase it if there are more than a few tens of
    thousands of distinct tokens.
    """
    aggregated = examples.groupBy("label", "tokens").agg(
        F.sum("weight").alias("weight")
    )
    # A fitted model references its session, and in Spark 4.1 a session that has observed metrics
    # cannot be serialised. Starting the union from a new session keeps the model serialisable.
    spark = examples.sparkSession.newSession()
    prior = spark.range(2, numPartitions=1).select(
        col("id").cast("double").alias("label"),
        lit(0.5).alias("weight"),
        array().cast("array<string>").alias("tokens"),
    )
    stages = [
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=features),
        LogisticRegression(weightCol="weight", regParam=penalty, maxIter=30, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(
        prior.unionByName(reliable_checkpoint(aggregated))
    )


def predict(model: PipelineModel, rows: DataFrame, name: str) -> DataFrame:
    """Add the predicted positive-class probability as column ``name``."""
    return model.transform(rows).withColumn(
        name, vector_to_array(col("probability"))[1]
    )
