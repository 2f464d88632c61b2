"""Campaign detail jobs and reports."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from sendtally.operators.details import (
    count_by_channel_family,
    project_details,
    with_family_size,
)
from sendtally.plans import details as jobs
from sendtally.plans.warehouse import (
    CATALOGUE,
    DETAIL_SUMMARIES,
    DETAILS,
    MESSAGES,
    RECENT_SENDS,
)
from sendtally.queries.flat import flatten_collections
from sendtally.queries.trial import SALE_DAY, trial
from sendtally.sources.details import get_latest_details
from sendtally.sources.inputs import Inputs

_DAY_AFTER_SALE = SALE_DAY + timedelta(days=1)


def load_campaign_details(spark: SparkSession, folder: str) -> DataFrame:
    """Load one summary per catalogued campaign, listing any keys not mapped to a column."""
    inputs, run = trial(spark, folder, CATALOGUE)
    jobs.load_campaign_details(run, inputs["detail_responses"])
    return flatten_collections(
        run.warehouse[DETAIL_SUMMARIES].read().drop("conversion_behaviors")
    )


def load_campaign_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Load the channel, name and text of every message in each campaign's details."""
    inputs, run = trial(spark, folder)
    jobs.load_campaign_messages(run, inputs["detail_responses"])
    return run.warehouse[MESSAGES].read().drop("extra")


def details_for_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the detail summary for each incoming edit by campaign id."""
    inputs, run = trial(spark, folder)
    details_df = jobs.look_up_details(
        run, inputs["campaign_edits"], inputs["detail_responses"]
    )
    return flatten_collections(details_df).select(
        "id",
        "name",
        "last_sent",
        "updated_at",
        "channels",
        "messages",
        "archived",
        "draft",
    )


def recently_sent(
    spark: SparkSession, folder: str, run_date: date = _DAY_AFTER_SALE
) -> DataFrame:
    """Return campaigns last sent the day before the run, with their channel family and its size."""
    inputs, run = trial(spark, folder)
    jobs.deliver_recent_sends(run, inputs["detail_responses"], run_date)
    return flatten_collections(
        with_family_size(run.warehouse[RECENT_SENDS].read())
    ).select(
        "id",
        "channel_family",
        "name",
        "channels",
        "last_sent",
        "messages",
        "family_size",
    )


def group_by_family(spark: SparkSession, folder: str) -> DataFrame:
    """Count campaigns and messages by channel family and business day of the last send."""
    return count_by_channel_family(
        project_details(get_latest_details(Inputs(spark, folder)["detail_responses"]))
    )


def advance_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored details after applying newer timestamps from the responses."""
    inputs, run = trial(spark, folder, DETAILS)
    jobs.advance_timestamps(run, inputs["detail_responses"])
    return run.warehouse[DETAILS].read()
