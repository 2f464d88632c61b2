"""Nightly incremental loads, targeted repairs and publishing of named tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, count_if, desc, lit, struct

from sendtally.functions.dates import business_day_end
from sendtally.functions.text import all_non_empty
from sendtally.operators.keyed import lookup, union_by_name
from sendtally.operators.report import REPORT_KEY, WEB_METRICS
from sendtally.plans import repairs
from sendtally.plans.catalogue import sync_catalogue
from sendtally.plans.facts import dedupe_facts
from sendtally.plans.report import refresh_report
from sendtally.plans.sessions import shard_sessions
from sendtally.plans.warehouse import CATALOGUE, DETAILS, FACTS, REPORT, Warehouse
from sendtally.queries.flat import flatten_collections
from sendtally.queries.trial import SALE_DAY, trial
from sendtally.session import create_empty_df
from sendtally.sources.inputs import Inputs
from sendtally.sources.tables import LOAD_ID_COLUMN

# References the tables by name only, as a downstream SQL consumer would.
_TABLE_COUNTS_SQL = """
    SELECT
        table_name,
        date,
        count(*) AS row_count,
        count(DISTINCT id) AS ids,
        sum(coalesce(ios_sent, 0) + coalesce(android_sent, 0)) AS push_sent
    FROM (
        SELECT 'campaign_analytics', date, id, ios_push.sent, android_push.sent
        FROM campaign_analytics
        UNION ALL SELECT 'stored_report', date, id, ios_push.sent, android_push.sent
        FROM stored_report
        UNION ALL SELECT 'campaigns', NULL, id, NULL, NULL FROM campaigns
    ) AS stored(table_name, date, id, ios_sent, android_sent)
    GROUP BY table_name, date
"""


def refresh_report_from_shards(
    spark: SparkSession, folder: str, last_sharded_day: date = date(2022, 6, 25)
) -> DataFrame:
    """Refresh the report incrementally and flag the dates with new sessions as ``refreshed``."""
    inputs, run = trial(spark, folder, FACTS, REPORT)
    sessions_df = inputs["web_sessions"]
    is_new = col("exported_at") >= business_day_end(last_sharded_day)
    shard_sessions(run, sessions_df.filter(~is_new))
    load = refresh_report(run, sessions_df.filter(is_new), inputs["bi_conversions"])
    is_refreshed = col(LOAD_ID_COLUMN).eqNullSafe(load.id).alias("refreshed")
    report_df = run.warehouse[REPORT].read(with_load_id=True)
    return report_df.select(*REPORT_KEY, *WEB_METRICS, is_refreshed)


def publish_named_tables(
    spark: SparkSession,
    folder: str,
    day: date = SALE_DAY,
    deleted_day: date = date(2022, 3, 12),
) -> DataFrame:
    """Query table counts from another session before and after a sync, deduplication and delete."""
    inputs, run = trial(spark, folder, CATALOGUE, FACTS, REPORT)
    run.warehouse.ensure_tables([CATALOGUE, FACTS, REPORT])
    reader = Warehouse(spark.newSession(), run.warehouse.root)
    before_df = reader.sql(_TABLE_COUNTS_SQL).select(lit("before").alias("phase"), "*")
    sync_catalogue(run, inputs["list_pages"], day)
    dedupe_facts(run)
    run.warehouse[REPORT].overwrite(
        create_empty_df(spark, REPORT.schema), [deleted_day]
    )
    after_df = reader.sql(_TABLE_COUNTS_SQL).select(lit("after").alias("phase"), "*")
    return union_by_name(
        [create_empty_df(spark, after_df.schema.toNullable()), before_df, after_df]
    )


def update_one_campaign(
    spark: SparkSession, folder: str, campaign_id: str = ""
) -> DataFrame:
    """Update one campaign (the most edited by default) and return the catalogue and details."""
    inputs, run = trial(spark, folder)
    tables = {spec.name: run.warehouse[spec] for spec in (CATALOGUE, DETAILS)}
    for name, table in tables.items():
        table.overwrite(inputs[name])
    if target_id := campaign_id or _find_most_edited_campaign(inputs):
        repairs.update_campaign(
            run, inputs["campaign_edits"], inputs["detail_responses"], target_id
        )
    combined_df = union_by_name(
        table.read().select(lit(name).alias("table_name"), "*")
        for name, table in tables.items()
    )
    return flatten_collections(combined_df).withColumn(
        "targeted", (col("id") == lit(target_id)).eqNullSafe(True)
    )


def rekey_renamed_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Apply campaign renames to the facts and return rebuilt report rows with rekeyed row counts."""
    inputs, run = trial(spark, folder, CATALOGUE, FACTS, REPORT)
    repaired_df = repairs.rekey_renamed_facts(
        run, inputs["campaign_edits"], inputs["web_sessions"], inputs["bi_conversions"]
    )
    join_key = struct(*REPORT_KEY).alias("key")
    rekeyed_counts_df = repaired_df.groupBy(join_key).agg(
        count_if("stale").alias("rekeyed_rows")
    )
    report_df = run.warehouse[REPORT].read().select(*REPORT_KEY, *WEB_METRICS, join_key)
    return lookup(report_df, rekeyed_counts_df, ["key"], "inner").drop("key")


def _find_most_edited_campaign(inputs: Inputs) -> str | None:
    """Return the most edited campaign ID in both tables that has a response, breaking ties by ID."""
    edits_df = inputs["campaign_edits"].filter(all_non_empty("id"))
    edit_counts_df = edits_df.groupBy("id").agg(
        count_distinct("edit_id").alias("edits")
    )
    responses_df = inputs["detail_responses"].withColumnRenamed("campaign_id", "id")
    for df in (inputs["campaigns"], inputs["campaign_details"], responses_df):
        edit_counts_df = edit_counts_df.join(df, "id", "left_semi")
    most_edited = edit_counts_df.orderBy(desc("edits"), "id").first()
    return most_edited and most_edited.id
