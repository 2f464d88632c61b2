"""Convert decoded data points to fact rows.

A single-channel point produces one row per active variation outside the control group. A
multi-channel point produces at most one row, combining the first iOS and Android variations.
Both are handled in a single pass of narrow transformations.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    array_size,
    coalesce,
    col,
    exists,
    get,
    lit,
    map_entries,
    map_keys,
    map_values,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)

from sendtally.functions.channels import (
    COUNTERS_BY_CHANNEL,
    IN_APP,
    PUSH_PLATFORMS,
    channel_label,
    is_control,
    is_multi_channel,
)
from sendtally.functions.names import utm_triple, variation_utm_name
from sendtally.functions.numbers import (
    null_to_zero,
    parse_amount,
    parse_counter,
    zero_to_null,
)
from sendtally.schemas import CHANNEL_COUNTERS, FACTS, OUTCOME_COUNTERS, PUSH_COUNTERS
from sendtally.sources.responses import with_error_reason

CAMPAIGN_DAY_KEY = ("date", "id")


def is_active(channel: Column, variation: Column) -> Column:
    """Return whether a variation has non-zero impressions (in-app) or sends (other channels)."""
    volume = when(channel == IN_APP, variation["impressions"]).otherwise(
        variation["sent"]
    )
    return parse_counter(volume) != 0


def _leading_variations(messages: Column) -> Column:
    """Return each channel's first variation in document order, up to the first empty channel."""
    channels = map_entries(messages)
    sizes = transform(channels, lambda entry: array_size(entry.value))
    prefix_length = array_position(array_append(sizes, 0), 0).cast("int") - 1
    return transform(
        F.slice(channels, 1, prefix_length),
        lambda entry: struct(
            entry.key.alias("channel"), get(entry.value, 0).alias("first")
        ),
    )


def validate_points(points: DataFrame) -> DataFrame:
    """Add and validate ``leading``, the variations that represent a multi-channel point.

    If any of them lacks a valid ``sent`` count, ``reason`` marks the whole point as invalid.
    """
    messages = col("messages")
    leading = when(is_multi_channel(messages), _leading_variations(messages))
    missing_sent = exists(
        "leading", lambda entry: parse_counter(entry["first"]["sent"]).isNull()
    )
    error_reason = coalesce("reason", when(missing_sent, "missing_sent"))
    return with_error_reason(points.withColumn("leading", leading), error_reason)


def _sent_platform_entries(*platforms: str) -> Column:
    """Return the ``leading`` entries for the given platforms with a non-zero ``sent`` count."""
    return F.filter(
        "leading",
        lambda entry: entry.channel.isin(*platforms)
        & (parse_counter(entry["first"]["sent"]) != 0),
    )


def _row_variations() -> Column:
    """Return one element per fact row of a validated point: its variation, null if multi-channel."""
    channel = get(map_keys("messages"), 0)
    active_variations = F.filter(
        get(map_values("messages"), 0),
        lambda variation: ~is_control(variation["variation_name"])
        & is_active(channel, variation),
    )
    return when(
        col("reason").isNull(),
        when(col("leading").isNull(), active_variations).when(
            size(_sent_platform_entries(*PUSH_PLATFORMS)) > 0, array(lit(None))
        ),
    )


def row_count() -> Column:
    """Return the number of fact rows that a validated point produces."""
    return null_to_zero(array_size(_row_variations()))


def _push_variation(platform: str) -> Column:
    """Return the variation that populates a platform's struct, or null."""
    single_channel_variation = when(col("channel") == platform, col("variation"))
    return single_channel_variation.otherwise(
        get(_sent_platform_entries(platform), 0)["first"]
    )


def _outcome_text(name: str) -> Column:
    """Return a raw outcome value from the point if multi-channel, otherwise from the variation."""
    return when(col("leading").isNotNull(), col(name)).otherwise(col("variation")[name])


def _counter_texts() -> dict[str, Column]:
    """Return the raw text of each counter, keyed by its field path in the fact table."""
    push_paths = [
        f"{platform}.{name}" for platform in PUSH_PLATFORMS for name in PUSH_COUNTERS
    ]
    raw_counters = {path: col(path) for path in push_paths}
    for name in CHANNEL_COUNTERS:
        channels = [
            channel for channel, names in COUNTERS_BY_CHANNEL.items() if name in names
        ]
        raw_counters[name] = when(col("channel").isin(channels), col("variation")[name])
    return raw_counters | {name: _outcome_text(name) for name in OUTCOME_COUNTERS}


def extract_metrics(points: DataFrame) -> DataFrame:
    """Extract the typed metrics for each fact row, without the campaign name and UTM triple.

    A response that produces no facts keeps one row with a null ``channel``, plus a ``reason`` if it
    is invalid. This lets one flat DataFrame feed both the fact table and the quarantine.
    """
    raw_counters = _counter_texts()
    # Parse in a separate projection, or the final one generates code too large for the JVM to compile.
    parsed_counters = array(
        *(zero_to_null(parse_counter(text)) for text in raw_counters.values())
    )
    counters_by_path = {
        path: col("counts")[index] for index, path in enumerate(raw_counters)
    }

    def build_push_struct(platform: str) -> Column:
        counters = (
            counters_by_path[f"{platform}.{name}"].alias(name) for name in PUSH_COUNTERS
        )
        return when(col(platform).isNotNull(), struct(*counters)).alias(platform)

    channel = when(col("position").isNotNull(), channel_label(col("messages")))
    variation_name = coalesce("variation.variation_name", lit(""))
    return (
        validate_points(points)
        .select("*", posexplode_outer(_row_variations()).alias("position", "variation"))
        .withColumn("channel", channel)
        .withColumns(
            {platform: _push_variation(platform) for platform in PUSH_PLATFORMS}
        )
        .withColumn("counts", parsed_counters)
        .select(
            *CAMPAIGN_DAY_KEY,
            "request_id",
            "reason",
            "body",
            "channel",
            when(col("leading").isNull(), variation_name).alias("variation_name"),
            *map(build_push_struct, PUSH_PLATFORMS),
            *(
                counters_by_path[name].alias(name)
                for name in CHANNEL_COUNTERS + OUTCOME_COUNTERS
            ),
            zero_to_null(parse_amount(_outcome_text("revenue"))).alias("revenue"),
        )
    )


def fact_rows(
    campaigns: DataFrame, metrics: DataFrame, on: Sequence[str] = ("id",)
) -> DataFrame:
    """Join campaigns, duplicates included, to ``extract_metrics`` output, in the fact schema."""
    source, medium, utm_name = utm_triple(col("name"))
    campaigns_with_utm = campaigns.select(
        *on,
        col("name").alias("original_name"),
        source.alias("utm_campaign_source"),
        medium.alias("utm_campaign_medium"),
        utm_name.alias("utm_campaign_name"),
    )
    resolved_utm_name = variation_utm_name(
        col("utm_campaign_name"), col("variation_name")
    )
    facts = metrics.dropna(subset="channel").join(campaigns_with_utm, list(on))
    return facts.withColumn("utm_campaign_name", resolved_utm_name).select(*FACTS.names)
