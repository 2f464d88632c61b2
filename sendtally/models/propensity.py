"""Purchase propensity model for measuring traffic quality before sales are booked."""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    coalesce,
    col,
    concat,
    greatest,
    lit,
    log1p,
    regexp_count,
    regexp_extract_all,
    rint,
)

from sendtally.models import logistic
from sendtally.sources.sessions import deduplicate_sessions, visits

_REG_PARAM = 0.002
_ENGAGEMENT_COLUMNS = ("pageviews", "time_on_site")

# Matches a URL path segment or query parameter, including its leading delimiter.
_PATH_SEGMENT_PATTERN = r"[/?&]?[^/?&]+"


def _log_bucket_token(name: str) -> Column:
    """Encode a column as ``round(3 * log1p(value))`` repeats of a token.

    Bucketing lets similar sessions aggregate into one training example.
    """
    return array_repeat(lit(name), rint(3 * log1p(greatest(name, lit(0)))).cast("int"))


def _build_features(sessions: DataFrame) -> DataFrame:
    """Build traffic source, device, landing path and engagement features without target leakage."""
    page = col("landing_page")
    deduplicated = deduplicate_sessions(
        visits(sessions),
        "purchased",
        "source",
        "medium",
        "device",
        "bounces",
        *_ENGAGEMENT_COLUMNS,
        array_distinct(regexp_extract_all(page, lit(_PATH_SEGMENT_PATTERN), 0)).alias(
            "segments"
        ),
        regexp_count(page, lit("/")).alias("depth"),
    )
    categorical_cols = ("source", "medium", "device", "bounces", "depth")
    tokens = logistic.tokens(**{name: col(name) for name in categorical_cols})
    token_arrays = [
        tokens,
        coalesce("segments", array()),
        *map(_log_bucket_token, _ENGAGEMENT_COLUMNS),
    ]
    return deduplicated.select(
        "session_id", "purchased", concat(*token_arrays).alias("tokens")
    )


def train(
    sessions: DataFrame, num_features: int = logistic.NUM_HASH_FEATURES
) -> PipelineModel:
    """Train on historical sessions using ``num_features`` hashed features."""
    training_cols = {"label": col("purchased").cast("double"), "weight": lit(1.0)}
    return logistic.fit(
        _build_features(sessions).withColumns(training_cols), _REG_PARAM, num_features
    )


def score(model: PipelineModel, sessions: DataFrame) -> DataFrame:
    """Return each session's purchase probability (``score``) and actual ``purchased`` label."""
    scored = logistic.predict(model, _build_features(sessions), "score")
    return scored.select("session_id", "purchased", "score")
