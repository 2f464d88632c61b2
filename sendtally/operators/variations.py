"""Variation-level views of the metric responses, including data omitted from the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, posexplode

from sendtally.functions.channels import PUSH_PLATFORMS, is_control
from sendtally.functions.numbers import parse_amount, parse_counter, total
from sendtally.schemas import PUSH_COUNTERS
from sendtally.sources.responses import decode_body
from sendtally.sources.series import (
    get_latest_series_responses,
    daily_points,
    build_series_schema,
    string_struct,
)


def explode_variations(points: DataFrame) -> DataFrame:
    """Explode ``messages`` to one row per ``variation``, with its ``channel`` and ``position``."""
    return (
        points.select("*", explode("messages").alias("channel", "variations"))
        .select("*", posexplode("variations").alias("position", "variation"))
        .filter(col("variation").isNotNull())
        .drop("messages", "variations")
    )


def extract_all_variations(series_responses: DataFrame) -> DataFrame:
    """Every variation of every campaign day: control groups, idle ones and any channel."""
    counters = ("sent", "impressions", "unique_recipients", "conversions")
    schema = string_struct("variation_name", *counters, "revenue")
    variation = col("variation")
    return explode_variations(daily_points(series_responses, variation=schema)).select(
        "date",
        "id",
        "channel",
        "position",
        "variation.variation_name",
        is_control(variation["variation_name"]).alias("is_control"),
        *(parse_counter(variation[name]).alias(name) for name in counters),
        parse_amount(variation["revenue"]).alias("revenue"),
    )


def aggregate_push_periods(series_responses: DataFrame) -> DataFrame:
    """Sum each push variation's metrics over all intraday data points of the latest response."""
    counters = (*PUSH_COUNTERS, "conversions", "unique_recipients")
    schema = build_series_schema(
        string_struct("variation_api_id", *counters, "revenue")
    )
    points = decode_body(get_latest_series_responses(series_responses), schema).select(
        col("campaign_id").alias("id"),
        "ending_at",
        explode("document.data.messages").alias("messages"),
    )
    variation = col("variation")
    return (
        explode_variations(points)
        .withColumn("variation_api_id", variation["variation_api_id"])
        .filter(
            col("channel").isin(*PUSH_PLATFORMS) & col("variation_api_id").isNotNull()
        )
        .groupBy("id", "ending_at", "channel", "variation_api_id")
        .agg(
            count("*").alias("entries"),
            *(total(parse_counter(variation[name])).alias(name) for name in counters),
            total(parse_amount(variation["revenue"])).alias("revenue"),
        )
    )
