"""Intermediate report steps, for tracing a metric back to its sessions, sales and facts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, date_sub, lit, make_dt_interval

from sendtally.analytics.audits import AUDIT_ORDER
from sendtally.functions import dates
from sendtally.operators import report
from sendtally.operators.facts import flatten_push
from sendtally.plans.report import write_report
from sendtally.plans.warehouse import FACTS, REPORT
from sendtally.queries.trial import SALE_DAY, trial
from sendtally.sources.inputs import Inputs
from sendtally.sources.sessions import (
    TRACKING_KEY,
    filter_sessions_by_days,
    visits,
    with_readable_date,
)


def _read_web_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return report.aggregate_web_metrics(
        report.prepare_sessions(Inputs(spark, folder)["web_sessions"])
    )


def scan_sessions_day(
    spark: SparkSession, folder: str, day: date = SALE_DAY
) -> DataFrame:
    """Read the session rows used by the report for ``day``."""
    sessions = filter_sessions_by_days(
        Inputs(spark, folder)["web_sessions"], dates.DateRange.of(day)
    )
    return with_readable_date(visits(sessions)).select(
        "session_id",
        "date",
        *TRACKING_KEY,
        "visits",
        "bounces",
        "transactions",
        "web_revenue"
    )


def scan_bi(spark: SparkSession, folder: str) -> DataFrame:
    """Read the BI sales rows with columns renamed to match the report."""
    return report.prepare_sales(Inputs(spark, folder)["bi_conversions"])


def parse_session_date(spark: SparkSession, folder: str) -> DataFrame:
    """Count session rows per raw date string and parse it into ``day``, or null if invalid."""
    sessions = Inputs(spark, folder)["web_sessions"]
    date_counts = sessions.groupBy("date").agg(count("*").alias("session_rows"))
    return date_counts.withColumn("day", dates.parse_compact_day(col("date")))


def date_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return each fact date in the formats used by the feeds, with its business day boundaries."""
    day = col("date")
    day_end_offset = make_dt_interval(hours=lit(dates.DAY_END.hour))
    days = Inputs(spark, folder)["campaign_analytics"].select(day).dropna().distinct()
    return days.select(
        day,
        day.cast("string").alias("ending_at"),
        dates.format_compact_date(day).alias("session_date"),
        dates.format_compact_date(day).substr(3, 6).alias("name_prefix"),
        (dates.utc_midnight(date_sub(day, 1)) + day_end_offset).alias("starts_at"),
        (dates.utc_midnight(day) + day_end_offset).alias("ends_at"),
    )


def session_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count visits, bounces and purchasing sessions by date and UTM triple."""
    return _read_web_metrics(spark, folder).drop("ga_revenue")


def session_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Sum web revenue by date and UTM triple, returning null if no session has revenue."""
    return _read_web_metrics(spark, folder).select(*report.WEB_KEY, "ga_revenue")


def join_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Left join stored fact rows to their session metrics, which are null for unmatched rows."""
    inputs = Inputs(spark, folder)
    facts = inputs["campaign_analytics"].select(*report.WEB_KEY, "id", "variation_name")
    return report.join_web_metrics(facts, inputs["web_sessions"])


def join_bi(spark: SparkSession, folder: str) -> DataFrame:
    """Join each stored fact row to the sales row used in the report, with the number of matches."""
    inputs = Inputs(spark, folder)
    facts = inputs["campaign_analytics"].select(
        *report.SALES_KEY, "id", "variation_name"
    )
    return report.join_sales_metrics(facts, inputs["bi_conversions"])


def collapse_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fact row used in the report for each campaign day, with the group's row count."""
    return flatten_push(
        report.collapse_to_campaign_days(Inputs(spark, folder)["campaign_analytics"])
    )


def sort_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sort the stored report for display, oldest date first."""
    return flatten_push(Inputs(spark, folder)["stored_report"]).orderBy(
        *report.REPORT_KEY
    )


def sort_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Sort stored fact rows in audit order so that duplicate loads are adjacent."""
    facts = flatten_push(Inputs(spark, folder)["campaign_analytics"])
    volumes = facts.select(
        *AUDIT_ORDER, "variation_name", "sent", "android_sent", "ios_sent"
    )
    return volumes.orderBy(*AUDIT_ORDER)


def append_report(spark: SparkSession, folder: str) -> DataFrame:
    """Append all dates without overwriting and return the stored report's keys and web metrics."""
    inputs, run = trial(spark, folder, FACTS, REPORT)
    write_report(run, inputs["web_sessions"], inputs["bi_conversions"])
    return run.warehouse[REPORT].read().select(*report.REPORT_KEY, *report.WEB_METRICS)
