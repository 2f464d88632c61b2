"""Parse raw daily metrics, which map each channel to its variations per campaign and day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, coalesce, col, get, lit, map_keys, size
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from sendtally.functions.channels import KNOWN_CHANNELS
from sendtally.functions.dates import DateRange, parse_day
from sendtally.operators.keyed import get_latest_per_key
from sendtally.schemas import (
    CHANNEL_COUNTERS,
    OUTCOME_COUNTERS,
    PUSH_COUNTERS,
    STRING,
    record,
)
from sendtally.sources.responses import body_error_reason, decode_body

REQUEST_KEY = ("campaign_id", "ending_at")
_OUTCOME_COLUMNS = (*OUTCOME_COUNTERS, "revenue")


def string_struct(*names: str) -> StructType:
    """Build a struct of strings. Metrics may be quoted or unquoted numbers, so they are cast later."""
    return record(**dict.fromkeys(names, STRING))


VARIATION_SCHEMA = string_struct(
    "variation_name", *PUSH_COUNTERS, *CHANNEL_COUNTERS, *_OUTCOME_COLUMNS
)


def build_series_schema(variation: DataType) -> StructType:
    """Build the response body schema, using ``variation`` as the type of each variation.

    Channels are read as a map to preserve document order; a variant would sort them.
    """
    messages_type = MapType(STRING, ArrayType(variation))
    return record(
        data=ArrayType(string_struct(*_OUTCOME_COLUMNS).add("messages", messages_type))
    )


def series_error_reason(data_points: Column, channels: Column) -> Column:
    """Return a response's error reason, given its data points and the first point's channel keys."""
    channel_count = coalesce(array_size(channels), lit(0))
    return (
        body_error_reason(data_points)
        .when((size(data_points) > 0) & (channel_count == 0), "no_channel")
        .when(
            (channel_count == 1) & ~get(channels, 0).isin(*KNOWN_CHANNELS),
            "unknown_channel",
        )
    )


def get_latest_series_responses(series_responses: DataFrame) -> DataFrame:
    """Return the latest response per campaign and ``ending_at``, even if invalid."""
    return get_latest_per_key(series_responses, REQUEST_KEY, "request_id")


def filter_whole_day_responses(
    series_responses: DataFrame, days: DateRange | None = None
) -> DataFrame:
    """Keep responses with a date-only ``ending_at``, optionally restricted to ``days``."""
    ending_at = col("ending_at")
    if days:
        # Compare the raw string so the date filter is pushed down to the Parquet reader.
        in_range = ending_at.between(days.first.isoformat(), days.last.isoformat())
        series_responses = series_responses.filter(in_range)
    return series_responses.filter(parse_day(ending_at).isNotNull())


def extract_first_points(
    responses: DataFrame, variation: DataType = VARIATION_SCHEMA
) -> DataFrame:
    """Return one row per response with the ``messages`` and outcomes of its first data point.

    ``date`` is the requested date, never the timestamp in the body.
    """
    data_points = col("document.data")
    decoded_df = decode_body(responses, build_series_schema(variation)).withColumn(
        "point", get(data_points, 0)
    )
    return decoded_df.select(
        parse_day(col("ending_at")).alias("date"),
        col("campaign_id").alias("id"),
        "request_id",
        "body",
        series_error_reason(data_points, map_keys("point.messages")).alias("reason"),
        (data_points.isNotNull() & (size(data_points) > 0)).alias("has_data"),
        "point.*",
    )


def daily_points(
    series_responses: DataFrame,
    days: DateRange | None = None,
    variation: DataType = VARIATION_SCHEMA,
) -> DataFrame:
    """Return the latest data point per campaign and day, without parsing superseded responses."""
    return extract_first_points(
        get_latest_series_responses(filter_whole_day_responses(series_responses, days)),
        variation,
    )
