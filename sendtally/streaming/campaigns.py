"""Streaming jobs that add new campaigns from the edit feed and track their latest timestamps."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not, col, lit
from pyspark.sql.streaming import StreamingQuery

from sendtally import schemas
from sendtally.functions.text import all_non_empty
from sendtally.operators.catalogue import find_new_campaigns
from sendtally.operators.details import latest_times
from sendtally.operators.keyed import get_latest_per_key, lookup, union_by_name
from sendtally.plans.quarantine import quarantine_batch, reject_all_rows
from sendtally.plans.warehouse import (
    ADDED_CAMPAIGNS,
    CATALOGUE,
    LATEST_TIMES,
    Warehouse,
)
from sendtally.sources.tables import IdempotencyKey
from sendtally.streaming.feed import StreamFeed


def add_new_campaigns(warehouse: Warehouse, feed: StreamFeed) -> list[StreamingQuery]:
    """Add a campaign to the catalogue as soon as an edit with an unknown id arrives.

    The row comes from the id's earliest edit. ``added_campaigns`` records which edit was used, so
    the row can be corrected if an earlier edit arrives late. Each batch reads and writes only the
    buckets that contain its ids.
    """
    edits = feed.read(warehouse.spark, schemas.CAMPAIGN_EDITS)
    return [feed.maintain("new_campaigns", edits, warehouse, _add_campaigns)]


def _add_campaigns(
    edits: DataFrame, warehouse: Warehouse, mark: IdempotencyKey
) -> None:
    added_table = warehouse[ADDED_CAMPAIGNS]
    catalogue_table = warehouse[CATALOGUE]
    batch_key = str(mark)
    missing_id_df = reject_all_rows(
        edits.filter(~all_non_empty("id")), "campaign_edits", "no_id"
    )
    quarantine_batch(warehouse, missing_id_df, "add_new_campaigns", mark)

    reverse_edit_order = bitwise_not("edit_id")
    first_edits_df = get_latest_per_key(
        edits.filter(all_non_empty("id")), ["id"], reverse_edit_order
    )
    applied_df = added_table.read_near(first_edits_df).select(
        "id", col("edit_id").alias("used_edit_id")
    )
    corrections_df = lookup(first_edits_df, applied_df, ["id"], "inner").filter(
        "edit_id < used_edit_id"
    )
    new_df = find_new_campaigns(
        first_edits_df,
        union_by_name([catalogue_table.read_near(first_edits_df), applied_df]),
    )
    added_table.upsert(
        union_by_name([new_df, corrections_df]).withColumn("batch", lit(batch_key)),
        ["id"],
        mark=mark,
    )
    catalogue_table.upsert(
        added_table.read_near(first_edits_df).filter(col("batch") == batch_key),
        ["id"],
        mark=mark,
    )


def track_latest_times(warehouse: Warehouse, feed: StreamFeed) -> list[StreamingQuery]:
    """Maintain one row per campaign with the latest send and update times from its responses."""
    latest_times_df = latest_times(feed.read(warehouse.spark, schemas.DETAIL_RESPONSES))
    return [feed.upsert(latest_times_df, warehouse, LATEST_TIMES, ["id"])]
