"""Queries that run the catalogue jobs and audits."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sendtally.analytics import audits
from sendtally.operators.catalogue import search_by_name
from sendtally.plans import catalogue as jobs
from sendtally.plans.warehouse import CATALOGUE, NAME_HISTORY
from sendtally.queries.flat import flatten_collections
from sendtally.queries.trial import SALE_DAY, trial
from sendtally.sources.inputs import Inputs
from sendtally.sources.listing import get_latest_pages, extract_listed_campaigns
from sendtally.sources.tables import LOAD_ID_COLUMN


def load_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the catalogue after an initial full load from the landed list pages."""
    inputs, run = trial(spark, folder)
    jobs.load_catalogue(run, inputs["list_pages"])
    return flatten_collections(run.warehouse[CATALOGUE].read())


def sync_catalogue(spark: SparkSession, folder: str, day: date = SALE_DAY) -> DataFrame:
    """Return the catalogue with missing, recently edited campaigns appended and flagged ``added``."""
    inputs, run = trial(spark, folder, CATALOGUE)
    load = jobs.sync_catalogue(run, inputs["list_pages"], day)
    catalogue = run.warehouse[CATALOGUE].read(with_load_id=True)
    return flatten_collections(
        catalogue.withColumn("added", col(LOAD_ID_COLUMN).eqNullSafe(load.id)).drop(
            LOAD_ID_COLUMN
        )
    )


def rename_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the catalogue after applying the edits in order, with former names kept as tags."""
    inputs, run = trial(spark, folder, CATALOGUE)
    jobs.rename_campaigns(run, inputs["campaign_edits"])
    return flatten_collections(run.warehouse[CATALOGUE].read())


def upsert_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the edits and return each campaign's name and action (inserted, updated or kept)."""
    inputs, run = trial(spark, folder, CATALOGUE)
    merged = jobs.upsert_catalogue(run, inputs["campaign_edits"])
    return merged.select("id", "name", "last_edited", "action")


def campaign_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each campaign's name history with validity periods."""
    inputs, run = trial(spark, folder)
    jobs.build_name_history(run, inputs["campaign_edits"])
    return run.warehouse[NAME_HISTORY].read()


def search_campaigns(
    spark: SparkSession, folder: str, fragment: str = "2206"
) -> DataFrame:
    """Return the catalogue rows whose name contains ``fragment``, such as a year and month."""
    return flatten_collections(
        search_by_name(Inputs(spark, folder)["campaigns"], fragment)
    )


def audit_campaign_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find naming convention violations that would silently drop facts or attribution."""
    return audits.find_naming_violations(Inputs(spark, folder)["campaigns"])


def catalogue_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find campaigns that are missing from the catalogue, delisted, renamed or duplicated."""
    inputs = Inputs(spark, folder)
    listed_campaigns = extract_listed_campaigns(get_latest_pages(inputs["list_pages"]))
    return audits.find_catalogue_mismatches(listed_campaigns, inputs["campaigns"])
