"""Jobs that inspect and validate the raw landed responses."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from sendtally.functions.text import all_non_empty
from sendtally.operators.keyed import union_by_name
from sendtally.operators.lookups import (
    NO_RESPONSE,
    SETTLING_TIME,
    lookup_raw_series,
    build_variation_snapshot,
)
from sendtally.operators.validation import CHECKS_BY_TABLE
from sendtally.plans.quarantine import rejected
from sendtally.plans.runs import Run
from sendtally.plans.warehouse import CATALOGUE, SNAPSHOTS
from sendtally.session import cached
from sendtally.sources.tables import Load


def validate_responses(run: Run, responses: Mapping[str, DataFrame]) -> None:
    """Quarantine invalid responses and log the accepted and rejected counts per table."""
    results_per_table = (
        CHECKS_BY_TABLE[table](df).withColumn("source_table", lit(table))
        for table, df in responses.items()
    )
    with cached(union_by_name(results_per_table)) as results:
        counts = {table: {"accepted": 0, "rejected": 0} for table in responses}
        counts_df = results.groupBy("source_table").agg(count("*"), count("reason"))
        for table, total_count, rejected_count in counts_df.collect():
            counts[table] = {
                "accepted": total_count - rejected_count,
                "rejected": rejected_count,
            }
        run.quarantine("validate_responses", results.filter(col("reason").isNotNull()))
    run.record("validate_responses", **counts)


def snapshot_variations(run: Run, series_responses: DataFrame, run_date: date) -> Load:
    """Snapshot every catalogued campaign's raw variations for the latest settled day."""
    campaigns = run.warehouse.existing(CATALOGUE).read().filter(all_non_empty("id"))
    snapshot = build_variation_snapshot(campaigns, series_responses, run_date)
    load = run.warehouse[SNAPSHOTS].overwrite(snapshot, [run_date - SETTLING_TIME])
    run.record("snapshot_variations", campaigns=campaigns.count(), rows=load.rows)
    return load


def look_up_series(
    run: Run, ids: DataFrame, series_responses: DataFrame, run_date: date
) -> DataFrame:
    """Return the raw responses for ``ids`` on the latest settled day. Quarantine unmatched ids."""
    joined = lookup_raw_series(ids, series_responses, run_date)
    has_response = col("request_id").isNotNull()
    unmatched = joined.filter(~has_response).select(
        "id",
        lit(run_date - SETTLING_TIME).alias("date"),
        lit(NO_RESPONSE).alias("reason"),
    )
    quarantined = run.quarantine(
        "look_up_series", rejected(unmatched, "series_responses")
    )
    run.record("look_up_series", quarantined=quarantined)
    return joined.filter(has_response)
