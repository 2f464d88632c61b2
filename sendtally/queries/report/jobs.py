"""Report jobs, audits and alternative attribution models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sendtally.analytics import audits, credit
from sendtally.functions.dates import DateRange
from sendtally.operators import report
from sendtally.operators.facts import flatten_push
from sendtally.plans.backfill import backfill
from sendtally.plans.report import write_report
from sendtally.plans.runs import Run
from sendtally.plans.warehouse import CATALOGUE, FACTS, REPORT
from sendtally.queries.trial import SALE_DAY, trial
from sendtally.sources.inputs import Inputs


def attribution_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each campaign day with web visits, purchases and sales joined on its UTM keys."""
    inputs, run = trial(spark, folder, FACTS)
    write_report(run, inputs["web_sessions"], inputs["bi_conversions"])
    return flatten_push(run.warehouse[REPORT].read()).orderBy(*report.REPORT_KEY)


def daily_backfill(spark: SparkSession, folder: str, day: date = SALE_DAY) -> DataFrame:
    """Run the catalogue sync, one-off fact load and attribution for ``day`` and return its report."""
    inputs, run = trial(spark, folder, CATALOGUE, FACTS, REPORT)
    backfill(run, inputs, DateRange.of(day))
    return flatten_push(run.warehouse[REPORT].read([day]))


def backfill_range_restart(
    spark: SparkSession,
    folder: str,
    first: date = date(2022, 3, 7),
    last: date = date(2022, 6, 26),
) -> DataFrame:
    """Stop a date range backfill before its last stage, resume it and return the range's report."""
    inputs, run = trial(spark, folder, CATALOGUE, FACTS, REPORT)
    date_range = DateRange(first, last)
    backfill(run, inputs, date_range, stop_after="load_one_offs")
    resumed_run = Run(run.warehouse.reopened(), run.id)
    backfill(resumed_run, inputs, date_range)
    return flatten_push(resumed_run.warehouse[REPORT].read(date_range))


def replace_report_day(
    spark: SparkSession, folder: str, day: date = date(2022, 3, 12)
) -> DataFrame:
    """Overwrite a date that was loaded twice and return the stored report's keys and web metrics."""
    inputs, run = trial(spark, folder, FACTS, REPORT)
    write_report(
        run,
        inputs["web_sessions"],
        inputs["bi_conversions"],
        DateRange.of(day),
        replace=True,
    )
    return run.warehouse[REPORT].read().select(*report.REPORT_KEY, *report.WEB_METRICS)


def audit_report(
    spark: SparkSession, folder: str, after: date = date(2022, 6, 5)
) -> DataFrame:
    """Count report rows by campaign day and metric values; more than one suggests a duplicate run."""
    stored_report = Inputs(spark, folder)["stored_report"]
    return audits.find_duplicate_loads(
        stored_report, after, figures=["ga_visit", "bi_conversion"]
    )


def report_load_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Check the stored report for missing, partial or duplicate loads by date."""
    inputs = Inputs(spark, folder)
    return audits.find_report_discrepancies(
        inputs["campaign_analytics"], inputs["stored_report"]
    )


def attribution_counted_once(spark: SparkSession, folder: str) -> DataFrame:
    """Build the report with variations summed and each session and sales row counted once."""
    inputs = Inputs(spark, folder)
    return report.build_deduplicated_report(
        inputs["campaign_analytics"], inputs["web_sessions"], inputs["bi_conversions"]
    )


def attribution_split_credit(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate each tracking key's daily visits and revenue across the campaigns that share it."""
    inputs = Inputs(spark, folder)
    return credit.attribute_traffic_by_recipients(
        inputs["campaign_analytics"], inputs["web_sessions"]
    )


def attribution_after_send(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute visits on the send day and the next six days to each send to show response decay."""
    inputs = Inputs(spark, folder)
    return credit.attribute_traffic_to_latest_send(
        inputs["campaign_analytics"], inputs["web_sessions"]
    )


def orphan_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Find UTM-tagged visits and revenue that the report does not attribute to any campaign."""
    inputs = Inputs(spark, folder)
    return credit.find_unmatched_traffic(
        inputs["campaign_analytics"], inputs["web_sessions"]
    )


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile revenue by day and link across campaign analytics, web sessions and BI sales."""
    inputs = Inputs(spark, folder)
    return credit.reconcile_revenue(
        inputs["campaign_analytics"], inputs["web_sessions"], inputs["bi_conversions"]
    )


def report_inflation(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the daily overcount of reported visits against visits that matched a campaign."""
    inputs = Inputs(spark, folder)
    return credit.explain_report_overcount(
        inputs["campaign_analytics"], inputs["web_sessions"], inputs["bi_conversions"]
    )
