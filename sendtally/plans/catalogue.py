"""Jobs that maintain the campaign catalogue."""

from datetime import date

from pyspark.sql import DataFrame

from sendtally.functions.text import all_non_empty
from sendtally.operators import catalogue as operators
from sendtally.plans.quarantine import rejected, reject_all_rows
from sendtally.plans.runs import Run
from sendtally.plans.warehouse import CATALOGUE, NAME_HISTORY
from sendtally.session import cached, reliable_checkpoint
from sendtally.sources.listing import get_latest_pages, extract_listed_campaigns
from sendtally.sources.tables import Load


def load_catalogue(run: Run, list_pages: DataFrame) -> Load:
    """Run the initial full load, overwriting the catalogue with all records in the list pages."""
    with cached(get_latest_pages(list_pages)) as pages:
        quarantined = run.quarantine("load_catalogue", rejected(pages, "list_pages"))
        load = run.warehouse[CATALOGUE].overwrite(extract_listed_campaigns(pages))
    run.record("load_catalogue", campaigns=load.rows, quarantined=quarantined)
    return load


def sync_catalogue(run: Run, list_pages: DataFrame, day: date) -> Load:
    """Append recently edited campaigns missing from the catalogue. Existing rows are unchanged."""
    catalogue = run.warehouse[CATALOGUE]
    with (
        cached(get_latest_pages(list_pages)) as pages,
        cached(
            operators.filter_recently_edited(extract_listed_campaigns(pages), day)
        ) as recent,
    ):
        fetched = recent.count()
        quarantined = run.quarantine(
            "sync_catalogue",
            rejected(pages, "list_pages"),
            reject_all_rows(recent.filter(~all_non_empty("id")), "list_pages", "no_id"),
        )
        load = catalogue.append(operators.find_new_campaigns(recent, catalogue.read()))
    run.record(
        "sync_catalogue", fetched=fetched, added=load.rows, quarantined=quarantined
    )
    return load


def rename_campaigns(run: Run, edits: DataFrame) -> Load:
    """Apply edits to the stored campaigns, keeping each former name as a tag.

    Only the buckets containing the edited ids are read and rewritten.
    """
    catalogue = run.warehouse.existing(CATALOGUE)
    load = catalogue.update(
        edits,
        lambda existing: operators.apply_renames(
            existing, edits, sorted_by=catalogue.partitioning
        ),
        rebalance=False,
    )
    run.record("rename_campaigns", campaigns=load.rows)
    return load


def upsert_catalogue(run: Run, edits: DataFrame) -> DataFrame:
    """Upsert edits, leaving one current row per id. Return those rows with their merge action."""
    catalogue = run.warehouse[CATALOGUE]
    existing = catalogue.read()
    quarantined = run.quarantine(
        "upsert_catalogue",
        reject_all_rows(existing.filter(~all_non_empty("id")), "campaigns", "no_id"),
        reject_all_rows(edits.filter(~all_non_empty("id")), "campaign_edits", "no_id"),
    )
    merged = reliable_checkpoint(operators.merge_edits(existing, edits))
    load = catalogue.overwrite(merged)
    run.record("upsert_catalogue", campaigns=load.rows, quarantined=quarantined)
    return merged


def build_name_history(run: Run, edits: DataFrame) -> Load:
    """Rebuild the campaign name history (SCD Type 2) from the full edit feed."""
    load = run.warehouse[NAME_HISTORY].overwrite(operators.name_history(edits))
    run.record("build_name_history", periods=load.rows)
    return load
