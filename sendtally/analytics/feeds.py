"""Metric feed diagnostics: restated metrics, schema drift and records dropped during a load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    max_by,
    min_by,
    size,
    struct,
    to_json,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType, MapType, VariantType

from sendtally.functions.channels import KNOWN_CHANNELS, is_control, is_multi_channel
from sendtally.functions.numbers import null_to_zero, parse_amount, parse_counter, total
from sendtally.operators.keyed import lookup
from sendtally.operators.normalize import validate_points, is_active, row_count
from sendtally.operators.timeline import ROWS_PER_SLICE, Timeline
from sendtally.operators.variations import explode_variations
from sendtally.schemas import STRING, record
from sendtally.sources.responses import decode_body
from sendtally.sources.series import daily_points, build_series_schema, string_struct

# Maps the first character of a serialized JSON value to its type. Anything else is a number.
_JSON_TYPE_BY_FIRST_CHAR = {
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
    "{": "object",
    "[": "array",
}


def restatements(
    series_responses: DataFrame, slice_rows: int = ROWS_PER_SLICE
) -> DataFrame:
    """Summarize changes in conversions and revenue for each campaign day fetched more than once."""
    timeline = Timeline("campaign_id", ["request_id"], slice_rows)
    point = get("document.data", 0)
    metrics = struct(
        null_to_zero(parse_counter(point["conversions"])).alias("conversions"),
        null_to_zero(parse_amount(point["revenue"])).alias("revenue"),
    )
    fetches = timeline.cut(
        decode_body(
            series_responses,
            record(data=ArrayType(string_struct("conversions", "revenue"))),
        )
        .filter(size("document.data") > 0)
        .select(
            "campaign_id",
            "ending_at",
            "request_id",
            "fetched_at",
            metrics.alias("figures"),
        )
        .distinct()
    )
    with_previous = timeline.scan(
        fetches, previous={"before": col("figures")}, within=["ending_at"]
    )
    has_changed = col("figures") != col("before")
    return (
        with_previous.groupBy("campaign_id", "ending_at")
        .agg(
            count("*").alias("fetches"),
            count_if(has_changed).alias("changes"),
            min_by("figures.conversions", "request_id").alias("first_conversions"),
            max_by("figures.conversions", "request_id").alias("last_conversions"),
            min_by("figures.revenue", "request_id").alias("first_revenue"),
            max_by("figures.revenue", "request_id").alias("last_revenue"),
            max_by("fetched_at", when(has_changed, col("request_id"))).alias(
                "last_change_at"
            ),
        )
        .filter(col("fetches") > 1)
    )


def profile_variation_fields(series_responses: DataFrame) -> DataFrame:
    """Profile variation fields by channel and JSON type, with counts and first/last seen times."""
    responses = series_responses.select("request_id", "fetched_at", "body").distinct()
    points = decode_body(
        responses, build_series_schema(MapType(STRING, VariantType()))
    ).select("fetched_at", explode("document.data.messages").alias("messages"))
    type_map = map_from_arrays(
        lit(list(_JSON_TYPE_BY_FIRST_CHAR)),
        lit(list(_JSON_TYPE_BY_FIRST_CHAR.values())),
    )
    first_char = coalesce(to_json("value"), lit("null")).substr(1, 1)
    json_type = coalesce(try_element_at(type_map, first_char), lit("number"))
    return (
        explode_variations(points)
        .select("fetched_at", "channel", explode("variation").alias("field", "value"))
        .groupBy("channel", "field", json_type.alias("json_type"))
        .agg(
            count("*").alias("occurrences"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def audit_dropped_outcomes(
    series_responses: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Aggregate reported outcome metrics by date and load status.

    The ``fate`` column is either ``loaded`` or the reason an item is excluded from the fact table.
    An item is one variation of a single-channel day, or an entire multi-channel day.
    """
    outcome_cols = ("unique_recipients", "conversions", "revenue")
    variation_schema = string_struct(
        "variation_name", "sent", "impressions", *outcome_cols
    )
    is_multi = is_multi_channel(col("messages"))
    variation = col("variation")
    channel = get(map_keys("messages"), 0)
    channel_variations = array_compact(get(map_values("messages"), 0))
    variations = when(is_multi, array(lit(None))).otherwise(channel_variations)
    load_status = (
        when(is_multi, when(row_count() > 0, "loaded").otherwise("multi_channel"))
        .when(is_control(variation["variation_name"]), "control_group")
        .when(~channel.isin(*KNOWN_CHANNELS), "unknown_channel")
        .when(is_active(channel, variation), "loaded")
        .otherwise("inactive")
    )
    item_metrics = (
        when(is_multi, col(name)).otherwise(variation[name]).alias(name)
        for name in outcome_cols
    )
    items = (
        validate_points(daily_points(series_responses, variation=variation_schema))
        .withColumn("variation", explode(variations))
        .select("date", "id", load_status.alias("fate"), *item_metrics)
    )
    catalogue_ids = catalogue.select("id", lit(True).alias("known")).distinct()
    return (
        lookup(items, catalogue_ids, ["id"])
        .withColumn("fate", when(col("known"), col("fate")).otherwise("not_catalogued"))
        .groupBy("date", "fate")
        .agg(
            count("*").alias("items"),
            total(parse_counter(col("unique_recipients"))).alias("recipients"),
            total(parse_counter(col("conversions"))).alias("conversions"),
            total(parse_amount(col("revenue"))).alias("revenue"),
        )
    )
