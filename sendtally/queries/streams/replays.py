"""Replay a full input table through each streaming job in micro-batches and read the output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sendtally.operators.facts import flatten_push
from sendtally.plans import warehouse as tables
from sendtally.plans.warehouse import Warehouse
from sendtally.queries.trial import trial
from sendtally.sources.tables import TableSpec
from sendtally.streaming import campaigns, metrics, traffic
from sendtally.streaming.feed import StreamFeed, create_replay_feed, await_queries


def _run_replay(
    spark: SparkSession,
    folder: str,
    job: Callable[[Warehouse, StreamFeed], list[StreamingQuery]],
    source_table: str,
    *seed_tables: TableSpec,
) -> Warehouse:
    inputs, run = trial(spark, folder, *seed_tables)
    await_queries(
        job(run.warehouse, create_replay_feed(inputs, source_table, run.warehouse.root))
    )
    return run.warehouse.reopened()


def stream_new_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Stream campaign edits and return the campaigns added to the catalogue for unknown ids."""
    job = campaigns.add_new_campaigns
    warehouse = _run_replay(spark, folder, job, "campaign_edits", tables.CATALOGUE)
    return (
        warehouse[tables.ADDED_CAMPAIGNS]
        .read()
        .select("id", "edit_id", "name", "last_edited")
    )


def stream_advance_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Track each campaign's latest send and update timestamps from the detail response stream."""
    warehouse = _run_replay(
        spark, folder, campaigns.track_latest_times, "detail_responses"
    )
    return warehouse[tables.LATEST_TIMES].read()


def stream_fact_upserts(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert facts from the metric response stream, with later fetches replacing earlier ones."""
    job = metrics.upsert_facts
    warehouse = _run_replay(spark, folder, job, "series_responses", tables.CATALOGUE)
    return flatten_push(warehouse[tables.FACTS].read())


def stream_response_health(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the hourly failure rate of the metric response stream."""
    warehouse = _run_replay(
        spark, folder, metrics.watch_response_health, "series_responses"
    )
    return warehouse[tables.RESPONSE_HEALTH].read()


def stream_daily_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate streaming visits, purchases and revenue by business day, source and medium."""
    warehouse = _run_replay(spark, folder, traffic.track_daily_traffic, "web_sessions")
    return warehouse[tables.DAILY_TRAFFIC].read()


def stream_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Update each campaign day's web metrics from the session stream."""
    warehouse = _run_replay(
        spark, folder, traffic.track_attribution, "web_sessions", tables.FACTS
    )
    return warehouse[tables.LIVE_ATTRIBUTION].read()


def stream_visit_to_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Emit one event per pair of campaign visit and purchase by the same visitor within a day."""
    warehouse = _run_replay(spark, folder, traffic.emit_conversions, "web_sessions")
    events = spark.read.schema(traffic.CONVERSIONS_SCHEMA).parquet(
        traffic.conversions_folder(warehouse)
    )
    return events.select(*traffic.CONVERSIONS_SCHEMA.names)
