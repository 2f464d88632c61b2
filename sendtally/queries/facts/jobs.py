"""Fact table jobs and audits."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from sendtally.analytics import audits, feeds
from sendtally.functions.channels import is_multi_channel
from sendtally.operators.facts import flatten_push
from sendtally.operators.keyed import lookup, union_by_name
from sendtally.operators.normalize import CAMPAIGN_DAY_KEY, fact_rows, extract_metrics
from sendtally.plans import facts as jobs
from sendtally.plans.warehouse import CATALOGUE, FACTS, PUSH_FACTS, REGISTERED_TABLES
from sendtally.queries.trial import trial
from sendtally.schemas import CHANNEL_COUNTERS
from sendtally.sources.inputs import Inputs
from sendtally.sources.series import daily_points
from sendtally.sources.tables import LOAD_ID_COLUMN


def _build_flat_facts(inputs: Inputs, multi_channel: bool) -> DataFrame:
    points = daily_points(inputs["series_responses"])
    filtered_points = points.filter(is_multi_channel(col("messages")) == multi_channel)
    return flatten_push(
        fact_rows(inputs["campaigns"], extract_metrics(filtered_points))
    )


def flatten_single_channel(spark: SparkSession, folder: str) -> DataFrame:
    """One fact row per active variation, outside the control group, of a single-channel day."""
    return _build_flat_facts(Inputs(spark, folder), multi_channel=False)


def pivot_multi_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot the first iOS and Android variations into one fact row per multi-channel campaign day."""
    facts = _build_flat_facts(Inputs(spark, folder), multi_channel=True)
    return facts.drop("variation_name", *CHANNEL_COUNTERS)


def normalize_analytics(spark: SparkSession, folder: str) -> DataFrame:
    """Build a new fact table from the metric responses of all catalogued campaigns."""
    inputs, run = trial(spark, folder, CATALOGUE)
    jobs.load_facts(run, inputs["series_responses"])
    return flatten_push(run.warehouse[FACTS].read())


def backfill_one_off(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill each one-off campaign for the date in its name and return the appended facts."""
    inputs, run = trial(spark, folder, CATALOGUE, FACTS)
    load = jobs.load_one_offs(run, inputs["series_responses"])
    return flatten_push(run.warehouse[FACTS].read_load(load))


def upsert_restated_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert late and restated metrics and return the fact table with each row's ``origin``."""
    inputs, run = trial(spark, folder, CATALOGUE, FACTS)
    fact_table = run.warehouse[FACTS]
    existing_keys = (
        fact_table.read()
        .select(*CAMPAIGN_DAY_KEY, lit(True).alias("was_stored"))
        .distinct()
    )
    load = jobs.load_facts(run, inputs["series_responses"])
    origin = (
        when(~col(LOAD_ID_COLUMN).eqNullSafe(load.id), "kept")
        .when(col("was_stored"), "replaced")
        .otherwise("inserted")
    )
    upserted_df = lookup(
        fact_table.read(with_load_id=True), existing_keys, CAMPAIGN_DAY_KEY
    )
    return flatten_push(upserted_df.select(*FACTS.schema.names, origin.alias("origin")))


def dedupe_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Remove exact duplicates from the fact table, with each row's original count in ``copies``."""
    _, run = trial(spark, folder, FACTS)
    return flatten_push(jobs.dedupe_facts(run))


def load_push_table(spark: SparkSession, folder: str) -> DataFrame:
    """Load the push-only table from the stored facts."""
    _, run = trial(spark, folder, FACTS)
    jobs.load_push_table(run)
    return flatten_push(run.warehouse[PUSH_FACTS].read())


def ensure_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Run idempotent table creation twice and return each registered table's fields and row count."""
    _, run = trial(spark, folder, FACTS)
    run.warehouse.ensure_tables()
    reopened_warehouse = run.warehouse.reopened()
    reopened_warehouse.ensure_tables()
    return union_by_name(
        audits.describe_table_schema(spec.name, reopened_warehouse[spec].read())
        for spec in REGISTERED_TABLES
    )


def audit_analytics(
    spark: SparkSession, folder: str, after: date = date(2022, 5, 30)
) -> DataFrame:
    """Count fact rows per campaign day and send volume; more than one suggests a duplicate load."""
    return audits.find_duplicate_loads(
        Inputs(spark, folder)["campaign_analytics"], after
    )


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count selected one-offs, those with a response, those with data, and their fact rows by date."""
    inputs = Inputs(spark, folder)
    return audits.backfill_stage_counts(inputs["campaigns"], inputs["series_responses"])


def fact_load_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Audit by date which reported outcomes reach the fact table and why the rest are dropped."""
    inputs = Inputs(spark, folder)
    return feeds.audit_dropped_outcomes(inputs["series_responses"], inputs["campaigns"])


def missing_one_off_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Find one-off campaigns that have no stored facts for their date and need a backfill."""
    inputs = Inputs(spark, folder)
    return audits.find_missing_one_offs(
        inputs["campaigns"], inputs["campaign_analytics"], inputs["series_responses"]
    )


def facts_name_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Join stored facts to point-in-time campaign names, since a rename changes the UTM keys."""
    inputs = Inputs(spark, folder)
    return audits.join_point_in_time_names(
        inputs["campaign_analytics"], inputs["campaign_edits"]
    )
