"""Individual steps of the catalogue jobs, for debugging where a campaign was dropped."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from sendtally.functions import names
from sendtally.functions.text import all_non_empty
from sendtally.operators.catalogue import (
    select_one_offs,
    filter_recently_edited,
    find_new_campaigns,
)
from sendtally.operators.keyed import get_latest_per_key, lookup
from sendtally.plans.warehouse import CATALOGUE
from sendtally.queries.flat import flatten_collections
from sendtally.queries.trial import SALE_DAY, trial
from sendtally.schemas import UTM_COLUMNS
from sendtally.sources.inputs import Inputs
from sendtally.sources.listing import get_latest_pages, extract_listed_campaigns


def _read_listed_campaigns(inputs: Inputs) -> DataFrame:
    return extract_listed_campaigns(get_latest_pages(inputs["list_pages"]))


def scan_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Return all records from each landed listing, up to its first missing or empty page."""
    return flatten_collections(_read_listed_campaigns(Inputs(spark, folder)))


def scan_campaigns_edited(
    spark: SparkSession, folder: str, day: date = SALE_DAY
) -> DataFrame:
    """Return the recently edited campaigns that a sync for ``day`` processes."""
    return flatten_collections(
        filter_recently_edited(_read_listed_campaigns(Inputs(spark, folder)), day)
    )


def new_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the listed campaigns missing from the catalogue, regardless of edit time."""
    inputs = Inputs(spark, folder)
    return flatten_collections(
        find_new_campaigns(_read_listed_campaigns(inputs), inputs["campaigns"])
    )


def append_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the catalogue after appending all listed campaigns missing from it."""
    inputs, run = trial(spark, folder, CATALOGUE)
    catalogue = run.warehouse[CATALOGUE]
    catalogue.append(
        find_new_campaigns(_read_listed_campaigns(inputs), catalogue.read())
    )
    return flatten_collections(catalogue.read())


def scan_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored ids that a sync checks new records against."""
    return scan_ids_names(spark, folder).select("id")


def scan_ids_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored ids and names that a backfill selects from."""
    _, run = trial(spark, folder, CATALOGUE)
    return run.warehouse[CATALOGUE].read().select("id", "name")


def filter_has_id(spark: SparkSession, folder: str) -> DataFrame:
    """Return the catalogue rows whose id is a valid lookup key (neither null nor empty)."""
    return flatten_collections(
        Inputs(spark, folder)["campaigns"].filter(all_non_empty("id"))
    )


def filter_one_off(spark: SparkSession, folder: str) -> DataFrame:
    """Return campaigns whose name matches the one-off pattern, even if its date is invalid."""
    campaigns = Inputs(spark, folder)["campaigns"]
    return campaigns.filter(names.is_one_off_name(col("name"))).select("id", "name")


def filter_name_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return each one-off campaign with the backfill date parsed from its name."""
    return select_one_offs(Inputs(spark, folder)["campaigns"])


def parse_utm(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the three UTM parameters from each stored campaign name."""
    utm_exprs = dict(zip(UTM_COLUMNS, names.utm_triple(col("name"))))
    return (
        Inputs(spark, folder)["campaigns"].select("id", "name").withColumns(utm_exprs)
    )


def ab_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the A/B variation names that each campaign would track separately."""
    exploded_names = posexplode(names.split_ab_names(col("utm_campaign_name")))
    campaigns = parse_utm(spark, folder)
    return campaigns.select(
        "id", "utm_campaign_name", exploded_names.alias("position", "ab_name")
    )


def rename_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Return the catalogue rows renamed by their campaign's latest edit, with the rename tag."""
    inputs = Inputs(spark, folder)
    edits = inputs["campaign_edits"].select(
        "id", "edit_id", col("name").alias("new_name")
    )
    tag = names.rename_tag(col("name"), col("new_name"))
    matched = lookup(
        inputs["campaigns"],
        get_latest_per_key(edits, ["id"], "edit_id"),
        ["id"],
        "inner",
    )
    return matched.select("id", "name", "new_name", tag.alias("tag")).dropna(
        subset="tag"
    )
