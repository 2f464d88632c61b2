"""Intermediate steps that build fact rows from responses, by channel type or transformation rule."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sendtally.functions.channels import (
    COUNTERS_BY_CHANNEL,
    EMAIL,
    IN_APP,
    PUSH_PLATFORMS,
    WEBHOOK,
)
from sendtally.operators.facts import flatten_push, has_push
from sendtally.operators.normalize import fact_rows, extract_metrics
from sendtally.plans.warehouse import FACTS
from sendtally.queries.facts.jobs import flatten_single_channel
from sendtally.queries.trial import SALE_DAY, trial
from sendtally.schemas import OUTCOME_COUNTERS
from sendtally.sources.inputs import Inputs
from sendtally.sources.series import daily_points

_FACT_KEY = ("date", "id", "channel", "variation_name")


def _read_metrics(spark: SparkSession, folder: str) -> DataFrame:
    points = daily_points(Inputs(spark, folder)["series_responses"])
    return extract_metrics(points).dropna(subset="channel")


def _select_channel_metrics(metrics: DataFrame, channel: str) -> DataFrame:
    return metrics.filter(col("channel") == channel).select(
        *_FACT_KEY, *COUNTERS_BY_CHANNEL[channel]
    )


def metrics_push(spark: SparkSession, folder: str) -> DataFrame:
    """Return iOS and Android counters for all campaigns, including uncatalogued ones."""
    return flatten_push(
        _read_metrics(spark, folder)
        .filter(has_push())
        .select(*_FACT_KEY, *PUSH_PLATFORMS)
    )


def metrics_webhook(spark: SparkSession, folder: str) -> DataFrame:
    """Return the send count for each webhook variation."""
    return _select_channel_metrics(_read_metrics(spark, folder), WEBHOOK)


def metrics_email(spark: SparkSession, folder: str) -> DataFrame:
    """Return sends, deliveries, opens and clicks for each email variation."""
    return _select_channel_metrics(_read_metrics(spark, folder), EMAIL)


def metrics_in_app(spark: SparkSession, folder: str) -> DataFrame:
    """Return impressions and clicks for each in-app variation."""
    return _select_channel_metrics(_read_metrics(spark, folder), IN_APP)


def metrics_conversions(spark: SparkSession, folder: str) -> DataFrame:
    """Return conversions, recipients and revenue per variation, or daily totals if multi-channel."""
    return _read_metrics(spark, folder).select(*_FACT_KEY, *OUTCOME_COUNTERS, "revenue")


def resolve_variation(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the UTM campaign name for each variation."""
    return flatten_single_channel(spark, folder).select(
        "date", "id", "original_name", "variation_name", "utm_campaign_name"
    )


def union_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return single- and multi-channel facts in one DataFrame, with null in inapplicable columns."""
    inputs = Inputs(spark, folder)
    metrics = extract_metrics(daily_points(inputs["series_responses"]))
    return flatten_push(fact_rows(inputs["campaigns"], metrics))


def filter_date(spark: SparkSession, folder: str, day: date = SALE_DAY) -> DataFrame:
    """Read the stored facts used by the report for ``day``."""
    _, run = trial(spark, folder, FACTS)
    return flatten_push(run.warehouse[FACTS].read([day]))
