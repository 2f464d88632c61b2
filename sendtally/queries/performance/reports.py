"""Dashboard reports and experiment results."""

from pyspark.sql import DataFrame, SparkSession

from sendtally.analytics import experiments, performance
from sendtally.sources.inputs import Inputs


def channel_funnel_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the message-to-revenue funnel by channel and week, with subtotals."""
    return performance.channel_funnel(Inputs(spark, folder)["campaign_analytics"])


def push_platform_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare iOS and Android open and bounce rates for campaigns sent to both at once."""
    return performance.platform_comparison(Inputs(spark, folder)["campaign_analytics"])


def top_campaigns_weekly(
    spark: SparkSession, folder: str, places: int = 10
) -> DataFrame:
    """Return the top campaigns by conversions for each week and medium."""
    return performance.weekly_top_campaigns(
        Inputs(spark, folder)["campaign_analytics"], places
    )


def rolling_campaign_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rolling seven-day conversion rate, cumulative revenue and activity gaps per campaign."""
    return performance.rolling_metrics(Inputs(spark, folder)["campaign_analytics"])


def tag_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate recipients, conversions and revenue by catalogue tag."""
    inputs = Inputs(spark, folder)
    return performance.tag_performance(
        inputs["campaigns"], inputs["campaign_analytics"]
    )


def day_adjusted_conversion_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each campaign's conversion rate, adjusted for day effects."""
    return performance.day_adjusted_rates(Inputs(spark, folder)["campaign_analytics"])


def ab_test_significance(spark: SparkSession, folder: str) -> DataFrame:
    """Test whether each variation's conversion rate differs from its campaign's baseline variation."""
    return experiments.ab_significance(Inputs(spark, folder)["campaign_analytics"])


def ab_sample_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Check each A/B test for sample ratio mismatch against an even split."""
    return experiments.sample_ratio_check(Inputs(spark, folder)["campaign_analytics"])


def control_group_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each campaign's conversion lift over its holdout group."""
    return experiments.holdout_lift(Inputs(spark, folder)["series_responses"])
