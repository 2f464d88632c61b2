"""The attribution report: campaign days joined to their matching web visits and sales.

Facts, sessions and sales are each pre-aggregated to one row per key, so a hot tracking key
contributes one row to the join regardless of its session count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from sendtally.functions.numbers import null_to_zero, total
from sendtally.functions.text import all_non_empty
from sendtally.operators.keyed import lookup
from sendtally.schemas import FACTS, REPORT, UTM_COLUMNS
from sendtally.sources.sessions import TRACKING_KEY, with_readable_date

REPORT_KEY = ("date", "id", "original_name", *UTM_COLUMNS)
WEB_KEY = ("date", *UTM_COLUMNS)
SALES_KEY = ("date", "utm_campaign_source", "utm_campaign_name")
WEB_METRICS = ("ga_visit", "ga_bounces", "ga_transaction", "ga_revenue")
SALES_METRICS = ("bi_conversion", "bi_revenue")
REPORTED_FACT_COLUMNS = tuple(
    n for n in REPORT.names if n in FACTS.names and n not in REPORT_KEY
)


def prepare_sessions(sessions: DataFrame) -> DataFrame:
    """Select report fields from sessions with a complete UTM triple, using fact column names."""
    traffic_source = col("traffic_source")
    return sessions.select(
        "session_id",
        "date",
        *(
            traffic_source[field].alias(name)
            for field, name in zip(TRACKING_KEY, UTM_COLUMNS)
        ),
        "totals.visits",
        "totals.bounces",
        "totals.transactions",
        "totals.total_transaction_revenue",
    ).filter(" AND ".join(f"{name} IS NOT NULL" for name in UTM_COLUMNS))


def aggregate_web_metrics(prepared_sessions: DataFrame) -> DataFrame:
    """Aggregate ``prepare_sessions`` output by date and UTM triple. Supports streaming input.

    Visits, bounces and transactions are counts of sessions with a non-null value, not sums.
    """
    metrics = prepared_sessions.groupBy(*WEB_KEY).agg(
        count("visits").alias("ga_visit"),
        count("bounces").alias("ga_bounces"),
        count("transactions").alias("ga_transaction"),
        F.sum("total_transaction_revenue").alias("ga_revenue"),
    )
    return with_readable_date(metrics)


def prepare_sales(sales: DataFrame) -> DataFrame:
    """Map the shop's sales columns to the report's column names. Sales have no UTM medium."""
    return sales.select(
        "date",
        col("chnl_no").alias("utm_campaign_source"),
        col("chnl_detail_no_num").alias("utm_campaign_name"),
        col("conversion").alias("bi_conversion"),
        col("conversion_revenue").alias("bi_revenue"),
    )


def collapse_to_campaign_days(facts: DataFrame) -> DataFrame:
    """Return one row per report key, with the ``fact_rows`` count and one fact row's metrics.

    The first row ordered by variation name and then by metrics is used, so reruns are deterministic.
    """
    min_row = F.min(struct("variation_name", *REPORTED_FACT_COLUMNS))
    return (
        facts.filter(col("date").isNotNull())
        .groupBy(*REPORT_KEY)
        .agg(min_row.alias("picked"), count("*").alias("fact_rows"))
        .select(
            *REPORT_KEY,
            *(f"picked.{name}" for name in REPORTED_FACT_COLUMNS),
            "fact_rows",
        )
    )


def join_web_metrics(rows: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add the session metrics for each row's date and UTM triple, or nulls if none match."""
    return lookup(rows, aggregate_web_metrics(prepare_sessions(sessions)), WEB_KEY)


def join_sales_metrics(rows: DataFrame, sales: DataFrame) -> DataFrame:
    """Add the number of matching ``sales_rows`` and the metrics of the one that sorts first."""
    sales_by_key = (
        prepare_sales(sales)
        .groupBy(*SALES_KEY)
        .agg(
            F.min(struct(*SALES_METRICS)).alias("picked"),
            count("*").alias("sales_rows"),
        )
    )
    return lookup(
        rows, sales_by_key.select(*SALES_KEY, "picked.*", "sales_rows"), SALES_KEY
    )


def session_fanout() -> Column:
    """Return how many times a row-level join of facts, sessions and sales repeats each session."""
    return col("fact_rows") * coalesce("sales_rows", lit(1))


def attribution_report(
    facts: DataFrame,
    sessions: DataFrame,
    sales: DataFrame,
    count_sessions_once: bool = False,
) -> DataFrame:
    """Build the attribution report in the report table's schema.

    The published report is defined as a row-level join of the three tables followed by grouping, so
    a session counts once per fact row and matching sales row. That fan-out factor is applied here
    unless ``count_sessions_once`` is set. Null keys never match; empty keys match each other.
    """
    joined = join_sales_metrics(
        join_web_metrics(collapse_to_campaign_days(facts), sessions), sales
    )
    fanout = 1 if count_sessions_once else session_fanout()
    counts = {name: null_to_zero(name) * fanout for name in WEB_METRICS}
    metrics = counts | {"ga_revenue": col("ga_revenue") * fanout}
    return joined.withColumns(metrics).select(*REPORT.names)


def build_deduplicated_report(
    facts: DataFrame, sessions: DataFrame, sales: DataFrame
) -> DataFrame:
    """Build the report without join fan-out: deduplicate inputs, then sum variations and sales.

    Empty keys never match here, and missing metrics are 0 rather than null.
    """
    outcome_columns = ("unique_recipients", "conversions", "revenue")
    daily_facts = (
        facts.filter(col("date").isNotNull())
        .distinct()
        .groupBy("date", "id", *UTM_COLUMNS)
        .agg(*(total(name).alias(name) for name in outcome_columns))
    )
    web_metrics = aggregate_web_metrics(
        prepare_sessions(sessions).filter(all_non_empty(*UTM_COLUMNS)).distinct()
    )
    sales_metrics = (
        prepare_sales(sales)
        .filter(all_non_empty("utm_campaign_source", "utm_campaign_name"))
        .distinct()
        .groupBy(*SALES_KEY)
        .agg(*(F.sum(name).alias(name) for name in SALES_METRICS))
    )
    return lookup(
        lookup(daily_facts, web_metrics, WEB_KEY), sales_metrics, SALES_KEY
    ).select(
        *daily_facts.columns,
        *(null_to_zero(name).alias(name) for name in WEB_METRICS + SALES_METRICS),
    )
