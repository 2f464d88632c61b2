"""Dashboard metrics computed from the fact table."""

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    col,
    collect_list,
    collect_set,
    count,
    datediff,
    desc,
    explode,
    from_json,
    inline,
    lag,
    lit,
    row_number,
    sort_array,
    struct,
    transform,
    try_divide,
    unix_date,
)

from sendtally.functions.channels import PUSH_PLATFORMS
from sendtally.functions.dates import week_start
from sendtally.functions.numbers import null_to_zero, rate, total
from sendtally.functions.text import all_non_empty, fold
from sendtally.operators.facts import outcome_aggregates
from sendtally.operators.keyed import lookup
from sendtally.operators.subtotals import aggregate_with_subtotals
from sendtally.session import reliable_checkpoint

# Fact columns summed for each funnel stage, across all channels.
_FUNNEL_STAGE_COLUMNS = {
    "messages": ("sent", "impressions", "ios_push.sent", "android_push.sent"),
    "opens": ("unique_opens", "ios_push.total_opens", "android_push.total_opens"),
    "clicks": ("clicks", "ios_push.body_clicks", "android_push.body_clicks"),
    "conversions": ("conversions",),
    "revenue": ("revenue",),
}
_FUNNEL_RATES = {
    "open_rate": "opens",
    "click_rate": "clicks",
    "conversion_rate": "conversions",
}


def daily_outcomes(facts: DataFrame) -> DataFrame:
    """Aggregate recipients, conversions and revenue by campaign and date."""
    valid_facts = facts.dropna(subset=["id", "date"]).distinct()
    return valid_facts.groupBy("id", "date").agg(*outcome_aggregates())


def channel_funnel(facts: DataFrame) -> DataFrame:
    """Compute funnel metrics, from messages to revenue, by channel and week with subtotals."""
    weekly = (
        facts.dropna(subset="date")
        .distinct()
        .groupBy("channel", week_start(col("date")).alias("week"))
        .agg(
            *(
                sum(map(total, cols)).alias(stage)
                for stage, cols in _FUNNEL_STAGE_COLUMNS.items()
            )
        )
    )
    funnel = aggregate_with_subtotals(
        weekly, "channel", "week", [F.sum(s).alias(s) for s in _FUNNEL_STAGE_COLUMNS]
    )
    return funnel.withColumns(
        {
            name: rate(col(stage), col("messages"))
            for name, stage in _FUNNEL_RATES.items()
        }
    )


def platform_comparison(facts: DataFrame) -> DataFrame:
    """Compare iOS and Android rates per campaign, using only rows with sends on both platforms."""

    def platform_rates(name: str, counter: str) -> list[Column]:
        return [
            (total(f"{channel}.{counter}") / F.sum(f"{channel}.sent")).alias(
                f"{prefix}_{name}_rate"
            )
            for channel, prefix in PUSH_PLATFORMS.items()
        ]

    return (
        facts.filter("id IS NOT NULL AND ios_push.sent > 0 AND android_push.sent > 0")
        .distinct()
        .groupBy("id")
        .agg(
            F.sum("ios_push.sent").alias("ios_sent"),
            F.sum("android_push.sent").alias("android_sent"),
            *platform_rates("open", "total_opens"),
            *platform_rates("bounce", "bounces"),
        )
        .withColumn("open_ratio", try_divide("ios_open_rate", "android_open_rate"))
    )


def weekly_top_campaigns(facts: DataFrame, places: int = 10) -> DataFrame:
    """Return the top campaigns by conversions per week and medium, with their share of the total.

    Spark applies the limit in every task before the ranking shuffle, so no group is fully sorted.
    """
    week = week_start(col("date")).alias("week")
    group_key = struct(week, col("utm_campaign_medium").alias("medium"))
    weekly = reliable_checkpoint(
        facts.dropna(subset=["date", "id"])
        .distinct()
        .groupBy(group_key.alias("board"), "id")
        .agg(
            total("conversions").alias("conversions"), total("revenue").alias("revenue")
        )
    )
    totals = weekly.groupBy("board").agg(F.sum("conversions").alias("all_conversions"))
    rank_window = Window.partitionBy("board").orderBy(desc("conversions"), "id")
    return (
        weekly.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
        .join(totals, "board")
        .withColumn("conversion_share", try_divide("conversions", "all_conversions"))
        .select("board.*", "place", "id", "conversions", "revenue", "conversion_share")
    )


def rolling_metrics(facts: DataFrame) -> DataFrame:
    """Compute 7-day metrics, cumulative revenue and days since the last send per campaign day."""
    campaign_window = Window.partitionBy("id").orderBy("day_number")
    window_7d = campaign_window.rangeBetween(-6, 0)
    recipients, conversions = (
        F.sum(name).over(window_7d) for name in ("recipients", "conversions")
    )
    return (
        daily_outcomes(facts)
        .withColumn("day_number", unix_date("date"))
        .select(
            "id",
            "date",
            "recipients",
            "conversions",
            recipients.alias("recipients_7d"),
            conversions.alias("conversions_7d"),
            rate(conversions, recipients).alias("rate_7d"),
            F.sum("revenue").over(campaign_window).alias("revenue_to_date"),
            datediff("date", lag("date").over(campaign_window)).alias(
                "days_since_previous"
            ),
        )
    )


def tag_performance(catalogue: DataFrame, facts: DataFrame) -> DataFrame:
    """Aggregate outcomes by trimmed, lowercased tag. A campaign counts fully under each tag."""
    campaign_tags = (
        catalogue.select("id", explode("tags").alias("tag"))
        .withColumn("tag", fold(col("tag")))
        .filter(all_non_empty("id", "tag"))
        .distinct()
    )
    outcomes = facts.distinct().groupBy("id").agg(*outcome_aggregates())
    return (
        lookup(campaign_tags, outcomes, ["id"])
        .groupBy("tag")
        .agg(
            count("*").alias("campaigns"),
            count("recipients").alias("active_campaigns"),
            *(
                total(name).alias(name)
                for name in ("recipients", "conversions", "revenue")
            ),
        )
    )


def day_adjusted_rates(facts: DataFrame, iterations: int = 10) -> DataFrame:
    """Adjust campaign conversion rates for day effects using iterative proportional fitting.

    Each campaign's daily outcomes are collected into one row, bounded by the number of dates.
    An iteration is then a scan that shuffles only per-date aggregates.
    """
    daily = daily_outcomes(facts).filter("recipients > 0 AND conversions >= 0")
    dates = facts.agg(sort_array(collect_set(unix_date("date")))).first()[0]
    day_index = array_position(
        from_json(lit(json.dumps(dates)), "array<int>"), unix_date("date")
    )
    cell = struct(day_index.cast("int").alias("day"), "recipients", "conversions")
    campaigns = reliable_checkpoint(
        daily.groupBy("id").agg(
            count("*").alias("days"),
            F.sum("recipients").alias("recipients"),
            F.sum("conversions").alias("conversions"),
            collect_list(cell).alias("cells"),
        )
    )
    raw_rate = campaign_rate = col("conversions") / col("recipients")
    for _ in range(iterations - 1):
        cells = campaigns.withColumn("rate", campaign_rate).select(
            "rate", inline("cells")
        )
        expected = F.sum(col("recipients") * col("rate"))
        factors = cells.groupBy("day").agg(
            null_to_zero(try_divide(F.sum("conversions"), expected))
        )
        campaign_rate = _adjusted_conversion_rate(dict(factors.collect()))
    rates = {"raw_rate": raw_rate, "adjusted_rate": campaign_rate}
    return campaigns.withColumns(rates).drop("cells")


def _adjusted_conversion_rate(day_factors: dict[int, float]) -> Column:
    factors_json = json.dumps(
        [day_factors.get(day, 0) for day in range(max(day_factors, default=0) + 1)]
    )
    factors = from_json(lit(factors_json), "array<double>")
    weighted_recipients = transform(
        "cells", lambda cell: cell.recipients * factors[cell.day]
    )
    exposure = aggregate(weighted_recipients, lit(0.0), lambda acc, x: acc + x)
    return null_to_zero(try_divide("conversions", exposure))
