"""The sales that campaigns caused, estimated without a control group.

A link (source and UTM name) also sells on quiet days, when nothing was sent for it. Those days
teach how much it sells per unit of the shop's demand, which is measured by untagged web visits and
so follows weekdays, growth and sale days. That rate gives the baseline for the days after a send.
Quiet days count from a link's first sale or send: before that it did not fail to sell, it did not
exist. A link with few quiet days borrows the rate of the other links of its source.

It is an observational estimate: sales that a send merely moves from another link count as caused.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    date_add,
    date_sub,
    desc,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    size,
    try_divide,
    when,
)

from sendtally.functions.channels import is_control
from sendtally.functions.numbers import null_to_zero, rate, total
from sendtally.functions.text import all_non_empty
from sendtally.operators.facts import with_tracking_key
from sendtally.operators.keyed import lookup, union_by_name, without_keys
from sendtally.operators.variations import explode_variations
from sendtally.session import reliable_checkpoint
from sendtally.sources.details import explode_messages
from sendtally.sources.responses import decode_body
from sendtally.sources.series import build_series_schema, string_struct
from sendtally.sources.sessions import deduplicate_sessions, visits, with_readable_date

_LINK_KEY = ["source", "campaign"]
_SEND_KEY = [*_LINK_KEY, "send_date"]

# Weight of the source's pooled rate when smoothing a link's rate, in days of average demand.
_PRIOR_DAYS = 1


def campaigns_with_holdout(
    series_responses: DataFrame, detail_responses: DataFrame
) -> DataFrame:
    """The ``id`` of each campaign that has a control group in any response, superseded or not."""
    points = decode_body(
        series_responses, build_series_schema(string_struct("variation_name"))
    ).select(
        col("campaign_id").alias("id"),
        explode("document.data.messages").alias("messages"),
    )
    series_controls = explode_variations(points).filter(
        is_control(col("variation.variation_name"))
    )
    detail_controls = explode_messages(detail_responses).filter(is_control(col("name")))
    return series_controls.select("id").union(detail_controls.select("id")).distinct()


def incremental_revenue(
    facts: DataFrame,
    sessions: DataFrame,
    sales: DataFrame,
    excluded_ids: DataFrame | None = None,
    effect_days: int = 7,
) -> DataFrame:
    """Return each campaign's revenue booked within ``effect_days`` of a send, minus the baseline.

    When campaigns send the same link on the same day, its revenue is allocated by recipient count.
    Campaigns whose ``id`` is in ``excluded_ids`` are omitted from the output, but still take their
    share, and their effect windows do not count as quiet days. ``quiet_days`` is the minimum across
    a campaign's links. If it is zero, the baseline relies on the pooled rate, ``borrowed`` is true
    and the estimate is less reliable.
    """
    campaign_sends = reliable_checkpoint(
        with_tracking_key(facts)
        .filter(col("date").isNotNull() & all_non_empty("id", *_LINK_KEY))
        .distinct()
        .groupBy("id", *_LINK_KEY, col("date").alias("send_date"))
        .agg(total(greatest("unique_recipients", lit(0))).alias("recipients"))
    )
    sends = campaign_sends.groupBy(*_SEND_KEY).agg(
        count("*").alias("claimants"), F.sum("recipients").alias("reach")
    )
    effects = sends.join(
        _estimate_send_effects(
            _expand_effect_windows(sends, effect_days), sessions, sales
        ),
        _SEND_KEY,
    )
    share = coalesce(rate(col("recipients"), col("reach")), 1 / col("claimants"))
    included_sends = (
        campaign_sends
        if excluded_ids is None
        else without_keys(campaign_sends, excluded_ids, ["id"])
    )
    return (
        lookup(included_sends, effects, _SEND_KEY)
        .groupBy("id")
        .agg(
            size(collect_set("send_date")).cast("long").alias("send_days"),
            F.sum("recipients").alias("recipients"),
            F.sum(share * col("booked")).alias("booked_revenue"),
            F.sum(share * col("baseline")).alias("baseline_revenue"),
            F.min("quiet_days").alias("quiet_days"),
        )
        .withColumn(
            "incremental_revenue", col("booked_revenue") - col("baseline_revenue")
        )
        .withColumn("borrowed", col("quiet_days") == 0)
    )


def _expand_effect_windows(sends: DataFrame, effect_days: int) -> DataFrame:
    """Explode each send into the dates of its effect window, truncated at the link's next send."""
    next_send = lead("send_date").over(
        Window.partitionBy(*_LINK_KEY).orderBy("send_date")
    )
    end_date = least(date_add("send_date", effect_days - 1), date_sub(next_send, 1))
    intervals = sends.withColumn("until", end_date)
    return intervals.select(
        *_SEND_KEY, explode(sequence("send_date", "until")).alias("date")
    )


def _estimate_send_effects(
    effect_dates: DataFrame, sessions: DataFrame, sales: DataFrame
) -> DataFrame:
    """Return each send's ``booked`` and ``baseline`` revenue and its link's ``quiet_days``."""
    untagged = deduplicate_sessions(
        visits(sessions).filter(~all_non_empty("campaign")), "date"
    )
    demand = reliable_checkpoint(with_readable_date(untagged.groupBy("date").count()))
    daily_revenue = (
        sales.dropna(subset="date")
        .distinct()
        .withColumnsRenamed({"chnl_no": "source", "chnl_detail_no_num": "campaign"})
        .groupBy(*_LINK_KEY, "date")
        .agg(F.sum("conversion_revenue").alias("booked"))
    )
    # A link's quiet days are grouped into a single period with a null send date.
    periods = reliable_checkpoint(
        effect_dates.join(demand, "date", "left")
        .join(daily_revenue, [*_LINK_KEY, "date"], "full")
        .groupBy(*_SEND_KEY)
        .agg(
            total("booked").alias("booked"),
            total("count").alias("demand"),
            count("count").alias("days"),
            F.min("date").alias("date"),
        )
    )
    baseline = (col("rate") * col("demand")).alias("baseline")
    sends = periods.dropna(subset="send_date").join(
        _estimate_baseline_rates(periods, demand), _LINK_KEY
    )
    return sends.select(*_SEND_KEY, "booked", baseline, "quiet_days")


def _estimate_baseline_rates(periods: DataFrame, demand: DataFrame) -> DataFrame:
    """Return each sent link's ``quiet_days`` and baseline ``rate`` (revenue per unit of demand)."""
    sent_links = (
        periods.groupBy(*_LINK_KEY)
        .agg(
            total(when(col("send_date").isNull(), col("booked"))).alias("quiet_booked"),
            *(F.sum(name).alias(name) for name in ("demand", "days")),
            F.min("date").alias("date"),
            count("send_date").alias("sends"),
        )
        .filter("sends > 0")
    )
    # The unpartitioned window is safe because there is only one row per date.
    reverse_date_window = Window.orderBy(desc("date"))
    lifetime_totals = (
        union_by_name([demand, sent_links.select("date")])
        .groupBy("date")
        .agg(
            F.sum(total("count")).over(reverse_date_window).alias("all_demand"),
            F.sum(count("count")).over(reverse_date_window).alias("all_days"),
        )
    )
    links = reliable_checkpoint(
        lookup(sent_links, lifetime_totals, ["date"])
        .withColumn("quiet_demand", col("all_demand") - col("demand"))
        .withColumn("quiet_days", col("all_days") - col("days"))
    )
    pooled_rate = null_to_zero(try_divide(F.sum("quiet_booked"), F.sum("quiet_demand")))
    prior_weight = _PRIOR_DAYS * demand.agg(null_to_zero(avg("count"))).first()[0]
    smoothed_rate = try_divide(
        col("quiet_booked") + prior_weight * col("pooled"),
        col("quiet_demand") + prior_weight,
    )
    return lookup(
        links, links.groupBy("source").agg(pooled_rate.alias("pooled")), ["source"]
    ).select(*_LINK_KEY, "quiet_days", greatest(smoothed_rate, lit(0.0)).alias("rate"))
