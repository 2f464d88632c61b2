"""Intermediate steps of the detail jobs, for debugging response parsing."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sendtally.functions.dates import parse_instant, parse_send_time
from sendtally.functions.text import all_non_empty
from sendtally.operators import details
from sendtally.operators.keyed import lookup
from sendtally.queries.flat import flatten_collections
from sendtally.queries.trial import SALE_DAY
from sendtally.sources.details import TIME_COLUMNS, get_latest_details, detail_summaries
from sendtally.sources.inputs import Inputs

_DAY_AFTER_SALE = SALE_DAY + timedelta(days=1)
_SUMMARY_COLUMNS = (
    "last_sent",
    "updated_at",
    "channels",
    "messages",
    "archived",
    "draft",
    "extra",
)


def _read_current_details(spark: SparkSession, folder: str) -> DataFrame:
    return get_latest_details(Inputs(spark, folder)["detail_responses"]).filter(
        details.is_usable()
    )


def _read_all_details(spark: SparkSession, folder: str) -> DataFrame:
    return detail_summaries(Inputs(spark, folder)["detail_responses"]).filter(
        details.is_usable()
    )


def details_for_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Join each catalogue row to its latest summary, leaving timestamps unparsed."""
    ids = Inputs(spark, folder)["campaigns"].filter(all_non_empty("id")).select("id")
    return flatten_collections(
        lookup(ids, _read_current_details(spark, folder), ["id"], "inner").select(
            "id", *_SUMMARY_COLUMNS
        )
    )


def detail_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the summary of every usable response, including superseded ones."""
    return flatten_collections(
        _read_all_details(spark, folder).select("request_id", "id", *_SUMMARY_COLUMNS)
    )


def message_count(spark: SparkSession, folder: str) -> DataFrame:
    """Return the message count for each usable response."""
    return _read_all_details(spark, folder).select("request_id", "id", "messages")


def parse_last_sent(spark: SparkSession, folder: str) -> DataFrame:
    """Parse ``last_sent`` as both the wall-clock time used in send reports and an absolute instant."""
    raw_last_sent = col("last_sent")
    return _read_all_details(spark, folder).select(
        "request_id",
        raw_last_sent,
        parse_send_time(raw_last_sent).alias("as_written"),
        parse_instant(raw_last_sent).alias("instant"),
    )


def detail_slim(spark: SparkSession, folder: str) -> DataFrame:
    """Project campaign details to the send report columns, without filtering by send date."""
    return flatten_collections(
        details.project_details(_read_current_details(spark, folder))
    )


def channel_family(spark: SparkSession, folder: str) -> DataFrame:
    """Return each campaign's channels and derived channel family."""
    return detail_slim(spark, folder).select("id", "channels", "channel_family")


def filter_sent_yesterday(
    spark: SparkSession, folder: str, run_date: date = _DAY_AFTER_SALE
) -> DataFrame:
    """Return campaigns last sent during the business day before ``run_date``."""
    return details.sent_yesterday(
        _read_current_details(spark, folder), run_date
    ).select("id", "last_sent")


def match_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Left join each stored detail row to the latest timestamps from its responses."""
    inputs = Inputs(spark, folder)
    joined_df = details.join_reported_times(
        inputs["campaign_details"], inputs["detail_responses"]
    )
    return joined_df.select(
        "id",
        *TIME_COLUMNS,
        col("reported").isNotNull().alias("matched"),
        *(col("reported")[name].alias(f"reported_{name}") for name in TIME_COLUMNS),
    )


def forward_max(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the updated timestamps without writing them."""
    inputs = Inputs(spark, folder)
    updated_df = details.advance_times(
        inputs["campaign_details"], inputs["detail_responses"]
    )
    return updated_df.select("id", *TIME_COLUMNS)
