"""Intermediate steps of metric response parsing, for debugging campaign days with no facts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, size

from sendtally.functions import channels, numbers
from sendtally.operators.catalogue import select_one_offs
from sendtally.operators.lookups import join_responses
from sendtally.operators.normalize import validate_points, is_active, row_count
from sendtally.operators.variations import explode_variations
from sendtally.sources.inputs import Inputs
from sendtally.sources.series import daily_points, extract_first_points, string_struct

_MINIMAL_VARIATION_SCHEMA = string_struct("variation_name", "sent", "impressions")
_VARIATION_COLUMNS = ("date", "id", "channel", "position", "variation.variation_name")


def _read_daily_points(spark: SparkSession, folder: str) -> DataFrame:
    return daily_points(
        Inputs(spark, folder)["series_responses"], variation=_MINIMAL_VARIATION_SCHEMA
    )


def _read_single_channel_variations(spark: SparkSession, folder: str) -> DataFrame:
    single_channel_df = _read_daily_points(spark, folder).filter(
        ~channels.is_multi_channel(col("messages"))
    )
    return explode_variations(single_channel_df)


def decode_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Decode each raw metric response, reporting whether it has data and any rejection reason."""
    decoded_df = extract_first_points(
        Inputs(spark, folder)["series_responses"], _MINIMAL_VARIATION_SCHEMA
    )
    return decoded_df.select("request_id", "id", "date", "has_data", "reason")


def lookup_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the current response for each one-off campaign's date, or the reason there is none."""
    one_offs = select_one_offs(Inputs(spark, folder)["campaigns"])
    joined_df = join_responses(
        one_offs, _read_daily_points(spark, folder), ["date", "id"]
    )
    return joined_df.select("date", "id", "name", "request_id", "reason")


def filter_has_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return the campaign days whose current response has a data point."""
    return (
        _read_daily_points(spark, folder)
        .filter("has_data")
        .select("date", "id", "request_id")
    )


def series_for_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return the totals from the first data point of each catalogued campaign and day."""
    campaigns = Inputs(spark, folder)["campaigns"]
    return campaigns.join(
        _read_daily_points(spark, folder).filter("has_data"), "id"
    ).select(
        "date",
        "id",
        col("name").alias("original_name"),
        numbers.parse_counter(col("unique_recipients")).alias("unique_recipients"),
        numbers.parse_counter(col("conversions")).alias("conversions"),
        numbers.parse_amount(col("revenue")).alias("revenue"),
    )


def zero_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``series_for_day`` totals with zeros replaced by null, as in the fact table."""
    metrics = ("unique_recipients", "conversions", "revenue")
    nullified_metrics = {name: numbers.zero_to_null(col(name)) for name in metrics}
    return series_for_day(spark, folder).withColumns(nullified_metrics)


def route_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each campaign day with at least one channel as single- or multi-channel."""
    is_multi_channel = channels.is_multi_channel(col("messages")).alias("multi_channel")
    return (
        _read_daily_points(spark, folder)
        .filter(size("messages") > 0)
        .select("date", "id", is_multi_channel)
    )


def channel_label(spark: SparkSession, folder: str) -> DataFrame:
    """Label each campaign day with its channels, in response order."""
    label = channels.channel_label(col("messages")).alias("channel")
    return (
        _read_daily_points(spark, folder)
        .filter(size("messages") > 0)
        .select("date", "id", label)
    )


def nested_access(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first variations used for each multi-channel day, with their raw ``sent`` values."""
    first_variations = validate_points(_read_daily_points(spark, folder)).select(
        "date", "id", inline("leading")
    )
    return first_variations.select(
        "date", "id", "channel", "first.variation_name", "first.sent"
    )


def require_push(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each multi-channel day produces a fact row, with any quarantine reason."""
    multi_channel_df = validate_points(_read_daily_points(spark, folder)).filter(
        col("leading").isNotNull()
    )
    return multi_channel_df.select(
        "date", "id", (row_count() > 0).alias("kept"), "reason"
    )


def drop_control_group(spark: SparkSession, folder: str) -> DataFrame:
    """The variations of single-channel days other than the control group."""
    variations = _read_single_channel_variations(spark, folder).select(
        *_VARIATION_COLUMNS
    )
    return variations.filter(~channels.is_control(col("variation_name")))


def filter_active(spark: SparkSession, folder: str) -> DataFrame:
    """Return the single-channel variations that have sends or impressions."""
    active = is_active(col("channel"), col("variation"))
    return (
        _read_single_channel_variations(spark, folder)
        .filter(active)
        .select(*_VARIATION_COLUMNS)
    )
