"""Predict push open rates from features available before sending."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    weekday,
    when,
)

from sendtally.functions.channels import PUSH_PLATFORMS
from sendtally.functions.names import label_words
from sendtally.functions.numbers import total
from sendtally.models import logistic

_CAMPAIGN_COLUMNS = ("original_name", "utm_campaign_source", "utm_campaign_medium")


def push_sends(facts: DataFrame) -> DataFrame:
    """Return the ``open_rate`` for each date, campaign and platform with at least one push sent."""
    platforms = array(
        *(
            struct(lit(platform).alias("platform"), col(push_col).alias("push"))
            for push_col, platform in PUSH_PLATFORMS.items()
        )
    )
    return (
        facts.dropna(subset=["date", "id"])
        .filter("ios_push.sent > 0 OR android_push.sent > 0")
        .distinct()
        .select("date", "id", *_CAMPAIGN_COLUMNS, inline(platforms))
        .filter("push.sent > 0")
        .groupBy("date", "id", "platform")
        .agg(
            (total("push.total_opens") / F.sum("push.sent")).alias("open_rate"),
            *(F.max(name).alias(name) for name in _CAMPAIGN_COLUMNS),
        )
    )


def _with_tokens(sends: DataFrame) -> DataFrame:
    category_tokens = logistic.tokens(
        platform=col("platform"),
        source=col("utm_campaign_source"),
        medium=col("utm_campaign_medium"),
        weekday=weekday("date"),
    )
    return sends.withColumn(
        "tokens", concat(category_tokens, label_words(col("original_name")))
    )


def train(
    sends: DataFrame, num_features: int = logistic.NUM_HASH_FEATURES
) -> PipelineModel:
    """Train on historical ``push_sends``.

    Each send yields a positive and a negative example, weighted by its opened and unopened shares.
    """
    open_rate = least(greatest("open_rate", lit(0.0)), lit(1.0))
    examples = (
        _with_tokens(sends)
        .withColumn("label", explode(lit([0.0, 1.0])))
        .withColumn(
            "weight", when(col("label") == 1, open_rate).otherwise(1 - open_rate)
        )
    )
    return logistic.fit(examples, penalty=0.005, features=num_features)


def predict(model: PipelineModel, sends: DataFrame) -> DataFrame:
    """Add ``predicted_rate``. A planned send needs only its date, platform, name and UTM keys."""
    predictions = logistic.predict(model, _with_tokens(sends), "predicted_rate")
    return predictions.select(*sends.columns, "predicted_rate")
