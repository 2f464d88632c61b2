"""Jobs that propagate changes to individual campaigns across multiple tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sendtally.operators.catalogue import merge_edits
from sendtally.operators.facts import apply_current_names
from sendtally.operators.keyed import filter_matching_keys
from sendtally.operators.normalize import CAMPAIGN_DAY_KEY
from sendtally.operators.report import attribution_report
from sendtally.plans.catalogue import rename_campaigns
from sendtally.plans.details import advance_timestamps
from sendtally.plans.runs import Run
from sendtally.plans.warehouse import CATALOGUE, FACTS, REPORT
from sendtally.session import materialize_to_parquet
from sendtally.sources.tables import collect_distinct_days


def update_campaign(
    run: Run, edits: DataFrame, detail_responses: DataFrame, campaign_id: str
) -> None:
    """Apply one campaign's edits and latest timestamps, rewriting one bucket per table."""
    # Update timestamps first: that step is idempotent, whereas repeating a rename adds tags.
    advance_timestamps(run, detail_responses.filter(col("campaign_id") == campaign_id))
    rename_campaigns(run, edits.filter(col("id") == campaign_id))
    run.record("update_campaign", id=campaign_id)


def rekey_renamed_facts(
    run: Run, edits: DataFrame, sessions: DataFrame, sales: DataFrame
) -> DataFrame:
    """Propagate renames to the fact table and recompute the report for affected campaign days.

    Return the facts for those campaign days, with changed rows flagged as ``stale``. The report is
    written first, so a retry after a failure between the two writes finds the same stale facts.
    """
    facts = run.warehouse.existing(FACTS)
    names = merge_edits(run.warehouse[CATALOGUE].read(), edits).select("id", "name")
    renamed = apply_current_names(
        facts.read().dropna(subset="date"), materialize_to_parquet(names)
    )
    repaired = materialize_to_parquet(
        filter_matching_keys(renamed, renamed.filter("stale"), CAMPAIGN_DAY_KEY)
    )
    if days := collect_distinct_days(repaired, "date"):
        compact_days = [day.isoformat().replace("-", "") for day in days]
        sessions = sessions.filter(col("date").isin(compact_days))
        report_rows = attribution_report(
            repaired, sessions, sales.filter(facts.dated(days))
        )
        run.warehouse[REPORT].upsert(report_rows, CAMPAIGN_DAY_KEY)
        facts.upsert(repaired, CAMPAIGN_DAY_KEY)
    run.record(
        "rekey_renamed_facts", dates=len(days), facts=repaired.filter("stale").count()
    )
    return repaired
