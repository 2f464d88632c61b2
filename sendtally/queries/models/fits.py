"""Fit models on the input tables. Predictions cover only rows held out from training."""

from collections.abc import Callable
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sendtally.functions.dates import business_day_end
from sendtally.models import open_rate, propensity, segments, themes
from sendtally.models.forecast import forecast_visits
from sendtally.models.incrementality import campaigns_with_holdout, incremental_revenue
from sendtally.models.media_mix import fit_media_mix
from sendtally.queries.trial import SALE_DAY
from sendtally.session import new_scratch_path
from sendtally.sources.files import Folder
from sendtally.sources.inputs import Inputs


def _load_or_fit_model(
    spark: SparkSession, path: str, fit: Callable[[], PipelineModel]
) -> PipelineModel:
    path = path or new_scratch_path(spark, "model")
    if Folder(spark, path).names():
        return PipelineModel.load(path)
    model = fit()
    model.save(path)
    return model


def purchase_propensity(
    spark: SparkSession,
    folder: str,
    first_scored: date = SALE_DAY,
    model_path: str = "",
) -> DataFrame:
    """Predict each session's purchase probability with a model trained on earlier days.

    Loads the model from ``model_path`` if present; otherwise trains one and saves it there.
    """
    sessions = Inputs(spark, folder)["web_sessions"]
    is_training = col("visit_start") < business_day_end(first_scored, days_back=1)
    model = _load_or_fit_model(
        spark, model_path, lambda: propensity.train(sessions.filter(is_training))
    )
    return propensity.score(model, sessions.filter(~is_training))


def push_open_rate_model(
    spark: SparkSession,
    folder: str,
    first_scored: date = SALE_DAY,
    model_path: str = "",
) -> DataFrame:
    """Return predicted and actual open rates per push send, using a model trained on earlier days.

    Loads the model from ``model_path`` if present; otherwise trains one and saves it there.
    """
    facts = Inputs(spark, folder)["campaign_analytics"]
    is_training = col("date") < first_scored
    train_df, test_df = (
        open_rate.push_sends(facts.filter(condition))
        for condition in (is_training, ~is_training)
    )
    model = _load_or_fit_model(spark, model_path, lambda: open_rate.train(train_df))
    predictions = open_rate.predict(model, test_df)
    return predictions.select("date", "id", "platform", "open_rate", "predicted_rate")


def campaign_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster campaigns into five segments by size, duration and performance."""
    return segments.segment_campaigns(Inputs(spark, folder)["campaign_analytics"])


def media_mix_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the booked revenue associated with 1,000 additional recipients per channel type."""
    inputs = Inputs(spark, folder)
    return fit_media_mix(inputs["campaign_analytics"], inputs["bi_conversions"])


def traffic_forecast(
    spark: SparkSession, folder: str, last_training_day: date = date(2022, 6, 12)
) -> DataFrame:
    """Forecast daily visits per source for the next two weeks."""
    return forecast_visits(Inputs(spark, folder)["web_sessions"], last_training_day)


def incremental_revenue_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """For campaigns without a control group, booked revenue less what would have sold anyway."""
    inputs = Inputs(spark, folder)
    holdout_campaigns = campaigns_with_holdout(
        inputs["series_responses"], inputs["detail_responses"]
    )
    return incremental_revenue(
        inputs["campaign_analytics"],
        inputs["web_sessions"],
        inputs["bi_conversions"],
        holdout_campaigns,
    )


def campaign_name_topics(
    spark: SparkSession, folder: str, count: int = 12
) -> DataFrame:
    """Extract themes from campaign names and aggregate campaign results by theme."""
    inputs = Inputs(spark, folder)
    campaign_themes = themes.assign_themes(inputs["campaigns"], count)
    return themes.results_by_theme(campaign_themes, inputs["campaign_analytics"])
