"""Alternatives to the same-day report for attributing web traffic and revenue to campaigns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    when,
)

from sendtally.functions.numbers import null_to_zero, rate, total
from sendtally.functions.text import all_non_empty
from sendtally.operators.facts import with_tracking_key
from sendtally.operators.keyed import lookup, union_by_name
from sendtally.operators.report import (
    WEB_KEY,
    collapse_to_campaign_days,
    session_fanout,
    join_sales_metrics,
    join_web_metrics,
)
from sendtally.session import reliable_checkpoint
from sendtally.sources.sessions import (
    MICROS_PER_UNIT,
    TRACKING_KEY,
    has_tracking_key,
    deduplicate_sessions,
    visits,
    with_readable_date,
)

_DAILY_KEY_COLUMNS = ("date", *TRACKING_KEY)


def aggregate_tagged_traffic(sessions: DataFrame) -> DataFrame:
    """Aggregate sessions, purchases and revenue by parseable date and complete tracking key."""
    tagged_visits = visits(sessions).filter(has_tracking_key())
    return (
        deduplicate_sessions(
            tagged_visits, *_DAILY_KEY_COLUMNS, "purchased", "web_revenue"
        )
        .groupBy(*_DAILY_KEY_COLUMNS)
        .agg(
            count("*").alias("sessions"),
            count_if("purchased").alias("purchases"),
            total("web_revenue").alias("web_revenue"),
        )
        .transform(with_readable_date)
    )


def attribute_traffic_by_recipients(facts: DataFrame, sessions: DataFrame) -> DataFrame:
    """Allocate a tracking key's daily traffic across its campaigns, weighted by recipient count."""
    recipients = col("unique_recipients")
    campaign_weights = reliable_checkpoint(
        with_tracking_key(facts)
        .filter(col("date").isNotNull() & all_non_empty("id") & has_tracking_key())
        .distinct()
        .groupBy("id", *_DAILY_KEY_COLUMNS)
        .agg(total(when(recipients > 0, recipients)).alias("weight"))
    )
    key_totals = (
        campaign_weights.groupBy(*_DAILY_KEY_COLUMNS)
        .agg(count("*").alias("claimants"), F.sum("weight").alias("pooled_weight"))
        .join(aggregate_tagged_traffic(sessions), list(_DAILY_KEY_COLUMNS), "left")
    )
    share = coalesce(rate(col("weight"), col("pooled_weight")), 1 / col("claimants"))
    return lookup(campaign_weights, key_totals, _DAILY_KEY_COLUMNS).select(
        "date",
        "id",
        *TRACKING_KEY,
        "claimants",
        share.alias("share"),
        *(
            (share * null_to_zero(name)).alias(name)
            for name in ("sessions", "web_revenue")
        ),
    )


def attribute_traffic_to_latest_send(
    facts: DataFrame, sessions: DataFrame, max_lag_days: int = 6
) -> DataFrame:
    """Attribute daily traffic to its tracking key's latest send, at most ``max_lag_days`` earlier.

    Both inputs are reduced to daily grain first, so the size of each window partition is bounded
    by the date range.
    """
    sends = (
        with_tracking_key(facts)
        .filter(has_tracking_key())
        .select(*_DAILY_KEY_COLUMNS)
        .dropna()
        .distinct()
    )
    combined = union_by_name(
        [sends.withColumn("send_date", col("date")), aggregate_tagged_traffic(sessions)]
    )
    as_of_window = Window.partitionBy(*TRACKING_KEY).orderBy("date")
    return (
        combined.withColumn("send_date", F.max("send_date").over(as_of_window))
        .withColumn("lag_days", datediff("date", "send_date"))
        .filter(col("sessions").isNotNull() & (col("lag_days") <= max_lag_days))
        .select(
            "send_date",
            *TRACKING_KEY,
            "lag_days",
            "sessions",
            "purchases",
            "web_revenue",
        )
    )


def find_unmatched_traffic(facts: DataFrame, sessions: DataFrame) -> DataFrame:
    """Aggregate traffic per tracking key over the dates with no matching fact row."""
    sends = with_tracking_key(facts).select(
        *_DAILY_KEY_COLUMNS, lit(True).alias("is_send")
    )
    daily_traffic = (
        union_by_name([sends, aggregate_tagged_traffic(sessions)])
        .groupBy(*_DAILY_KEY_COLUMNS)
        .agg(
            (count("is_send") == 0).alias("orphaned"),
            F.sum("sessions").alias("sessions"),
            F.sum("web_revenue").alias("web_revenue"),
        )
    )

    def when_unmatched(name: str) -> Column:
        return when(col("orphaned"), col(name))

    return (
        daily_traffic.groupBy(*TRACKING_KEY)
        .agg(
            when(bool_and("orphaned"), "unknown_key")
            .otherwise("other_day")
            .alias("reason"),
            F.sum(when_unmatched("sessions")).alias("sessions"),
            F.sum(when_unmatched("web_revenue")).alias("web_revenue"),
            F.min(when_unmatched("date")).alias("first_date"),
            F.max(when_unmatched("date")).alias("last_date"),
        )
        .dropna(subset="sessions")
    )


def reconcile_revenue(
    facts: DataFrame, sessions: DataFrame, sales: DataFrame
) -> DataFrame:
    """Compare revenue per date and link across the campaign service, web analytics and BI sales."""
    key_cols = ("date", "source", "campaign")
    bi_sales = sales.withColumnsRenamed(
        {"chnl_no": "source", "chnl_detail_no_num": "campaign"}
    )
    unique_sessions = deduplicate_sessions(visits(sessions), *key_cols, "web_revenue")
    web_totals = unique_sessions.groupBy(*key_cols).agg(
        F.sum("web_revenue").alias("web_revenue")
    )
    revenue_sources = {
        "service_revenue": (with_tracking_key(facts).distinct(), "revenue"),
        "web_revenue": (with_readable_date(web_totals), "web_revenue"),
        "bi_revenue": (bi_sales.distinct(), "conversion_revenue"),
    }
    amounts = union_by_name(
        df.select(*key_cols, null_to_zero(amount_col).alias(name))
        for name, (df, amount_col) in revenue_sources.items()
    )
    return (
        amounts.filter(col("date").isNotNull() & all_non_empty("source", "campaign"))
        .groupBy(*key_cols)
        .agg(*(F.sum(name).alias(name) for name in revenue_sources))
        .withColumn("web_revenue", col("web_revenue") / MICROS_PER_UNIT)
        .withColumn(
            "found_in",
            sum(col(name).isNotNull().cast("int") for name in revenue_sources),
        )
    )


def explain_report_overcount(
    facts: DataFrame, sessions: DataFrame, sales: DataFrame
) -> DataFrame:
    """Break down the published report's visit overcount by cause, per date.

    ``reported_visits`` is the published total. ``credited_visits`` removes the join fan-out from
    multiple fact and sales rows. ``matched_visits`` also removes the double counting across
    campaigns that share a tracking key.
    """
    joined = join_sales_metrics(
        join_web_metrics(collapse_to_campaign_days(facts), sessions), sales
    )
    visits_by_key = joined.groupBy(*WEB_KEY).agg(
        F.sum(col("ga_visit") * session_fanout()).alias("reported_visits"),
        F.sum("ga_visit").alias("credited_visits"),
        F.max("ga_visit").alias("matched_visits"),
    )
    metric_cols = ("reported_visits", "credited_visits", "matched_visits")
    return (
        visits_by_key.groupBy("date")
        .agg(*(total(name).alias(name) for name in metric_cols))
        .withColumn("inflation", rate(col("reported_visits"), col("matched_visits")))
    )
