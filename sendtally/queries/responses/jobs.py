"""Inspection, validation and profiling of the raw API responses."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sendtally.analytics import feeds
from sendtally.analytics.worklist import pending_requests
from sendtally.operators.lookups import SETTLING_TIME
from sendtally.operators.validation import CHECKS_BY_TABLE
from sendtally.operators.variations import (
    extract_all_variations,
    aggregate_push_periods,
)
from sendtally.plans import responses as jobs
from sendtally.plans.warehouse import CATALOGUE, SNAPSHOTS
from sendtally.queries.trial import SALE_DAY, trial
from sendtally.sources.inputs import Inputs

_SALE_SETTLED_DAY = SALE_DAY + SETTLING_TIME


def validate_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each invalid list, detail and metric response with its quarantine reason."""
    inputs, run = trial(spark, folder)
    jobs.validate_responses(run, {table: inputs[table] for table in CHECKS_BY_TABLE})
    return run.warehouse.quarantined().select("source_table", "request_id", "reason")


def series_snapshot(
    spark: SparkSession, folder: str, run_date: date = _SALE_SETTLED_DAY
) -> DataFrame:
    """Snapshot each campaign's raw variations for the day ending two days before ``run_date``."""
    inputs, run = trial(spark, folder, CATALOGUE)
    jobs.snapshot_variations(run, inputs["series_responses"], run_date)
    return run.warehouse[SNAPSHOTS].read().drop("date")


def series_raw(
    spark: SparkSession, folder: str, run_date: date = _SALE_SETTLED_DAY
) -> DataFrame:
    """Return catalogued campaigns' raw metric responses for the date two days before ``run_date``."""
    inputs, run = trial(spark, folder)
    return jobs.look_up_series(
        run, inputs["campaigns"], inputs["series_responses"], run_date
    )


def flatten_all_variations(spark: SparkSession, folder: str) -> DataFrame:
    """Return all variations for each campaign day, including those excluded from the fact table."""
    return extract_all_variations(Inputs(spark, folder)["series_responses"])


def merge_push_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each push variation's intraday entries into one row per requested day."""
    return aggregate_push_periods(Inputs(spark, folder)["series_responses"])


def metric_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Compare daily metrics across fetches to help size the backfill lookback window."""
    return feeds.restatements(Inputs(spark, folder)["series_responses"])


def response_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Profile response fields and value types by channel, including when each was first seen."""
    return feeds.profile_variation_fields(Inputs(spark, folder)["series_responses"])


def refetch_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Return the list pages, details and one-off metrics that need to be fetched or refetched."""
    inputs = Inputs(spark, folder)
    return pending_requests(
        inputs["campaigns"],
        inputs["list_pages"],
        inputs["detail_responses"],
        inputs["series_responses"],
    )
