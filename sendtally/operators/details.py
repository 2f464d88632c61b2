"""Campaign details: send days, channel families and forward-only timestamps."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, struct

from sendtally.functions.channels import channel_family
from sendtally.functions.dates import parse_send_time, send_day
from sendtally.operators.keyed import lookup
from sendtally.sources.details import TIME_COLUMNS, extract_reported_times


def is_usable() -> Column:
    """Return whether a detail summary comes from a response with data, not an error or empty one."""
    return col("messages").isNotNull()


def project_details(summaries: DataFrame) -> DataFrame:
    """Select the send report columns from the summaries that specify a channel."""
    last_sent = parse_send_time(col("last_sent"))
    return summaries.filter(col("reason").isNull()).select(
        send_day(last_sent).alias("send_day"),
        channel_family(col("channels")).alias("channel_family"),
        "id",
        "name",
        "channels",
        last_sent.alias("last_sent"),
        "updated_at",
        "messages",
        "extra",
    )


def sent_yesterday(summaries: DataFrame, run_date: date) -> DataFrame:
    """Return projected details of campaigns last sent on the business day before ``run_date``."""
    return project_details(summaries).filter(
        col("send_day") == run_date - timedelta(days=1)
    )


def count_by_channel_family(sends: DataFrame) -> DataFrame:
    """Count campaigns and messages per send day and channel family."""
    return (
        sends.dropna(subset="send_day")
        .groupBy("send_day", "channel_family")
        .agg(count("*").alias("campaigns"), F.sum("messages").alias("messages"))
    )


def with_family_size(sends: DataFrame) -> DataFrame:
    """Add the campaign count for each row's day and family, without moving a family to one task."""
    group_key = struct("send_day", "channel_family").alias("_group")
    sizes = count_by_channel_family(sends).select(
        group_key, col("campaigns").alias("family_size")
    )
    return lookup(sends.select("*", group_key), sizes, ["_group"]).drop("_group")


def latest_times(detail_responses: DataFrame) -> DataFrame:
    """Return the latest reported send and update times per campaign. Supports streaming input."""
    return (
        extract_reported_times(detail_responses)
        .groupBy("id")
        .agg(
            *(F.max(name).alias(name) for name in TIME_COLUMNS),
            count("*").alias("responses"),
        )
    )


def join_reported_times(details: DataFrame, detail_responses: DataFrame) -> DataFrame:
    """Add each campaign's latest timestamps as ``reported``, or null if it has no response."""
    updates = latest_times(detail_responses).select(
        "id", struct(*TIME_COLUMNS).alias("reported")
    )
    return lookup(details, updates, ["id"])


def advance_times(details: DataFrame, detail_responses: DataFrame) -> DataFrame:
    """Update stored timestamps only where the reported value is later. No rows are inserted."""
    updated_times = {name: greatest(name, f"reported.{name}") for name in TIME_COLUMNS}
    return (
        join_reported_times(details, detail_responses)
        .withColumns(updated_times)
        .drop("reported")
    )
