"""Streaming jobs that process incoming metric responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from sendtally import schemas
from sendtally.functions.dates import parse_day, utc_hour
from sendtally.operators.keyed import lookup
from sendtally.operators.normalize import CAMPAIGN_DAY_KEY, fact_rows, extract_metrics
from sendtally.plans.quarantine import quarantine_batch, rejected
from sendtally.plans.warehouse import (
    APPLIED_RESPONSES,
    CATALOGUE,
    FACTS,
    RESPONSE_HEALTH,
    Warehouse,
)
from sendtally.session import cached
from sendtally.sources.responses import decode_body
from sendtally.sources.series import daily_points, filter_whole_day_responses
from sendtally.sources.tables import IdempotencyKey
from sendtally.streaming.feed import StreamFeed


def upsert_facts(warehouse: Warehouse, feed: StreamFeed) -> list[StreamingQuery]:
    """Upsert each response's facts by campaign day, unless a later response was already applied.

    A response that yields no rows clears its campaign day. The only state is ``applied_responses``,
    a table of request ids that is read for just the batch's dates, before any body is parsed.
    """
    responses = feed.read(warehouse.spark, schemas.SERIES_RESPONSES)
    return [feed.maintain("fact_upserts", responses, warehouse, _apply_responses)]


def _apply_responses(
    responses: DataFrame, warehouse: Warehouse, mark: IdempotencyKey
) -> None:
    applied_table = warehouse[APPLIED_RESPONSES]
    daily_df = filter_whole_day_responses(responses).withColumns(
        {"date": parse_day(col("ending_at")), "id": col("campaign_id")}
    )
    applied_df = applied_table.read_near(daily_df).withColumnRenamed(
        "request_id", "applied"
    )
    pending_df = lookup(daily_df, applied_df, CAMPAIGN_DAY_KEY).filter(
        "applied IS NULL OR request_id > applied"
    )
    with cached(
        extract_metrics(daily_points(pending_df.select(*responses.columns)))
    ) as metrics_df:
        quarantine_batch(
            warehouse, rejected(metrics_df, "series_responses"), "upsert_facts", mark
        )
        facts_df = fact_rows(warehouse.existing(CATALOGUE).read(), metrics_df)
        warehouse[FACTS].upsert(
            facts_df, CAMPAIGN_DAY_KEY, replacing=metrics_df, mark=mark
        )
        # Record the request ids last, so a batch retried before this point sees the same responses as new.
        applied_table.upsert(
            metrics_df.select(*CAMPAIGN_DAY_KEY, "request_id").distinct(),
            CAMPAIGN_DAY_KEY,
            mark=mark,
        )


def watch_response_health(
    warehouse: Warehouse, feed: StreamFeed
) -> list[StreamingQuery]:
    """Track the hourly response failure rate so that outages are visible as they happen."""
    responses = feed.read(warehouse.spark, schemas.SERIES_RESPONSES)
    point_counts_df = decode_body(
        responses, schemas.record(data=schemas.STRING_ARRAY)
    ).select("request_id", "fetched_at", array_size("document.data").alias("points"))
    hourly_health_df = (
        feed.once(point_counts_df, "request_id")
        .groupBy(utc_hour(col("fetched_at")).alias("hour_start"))
        .agg(
            count("*").alias("responses"),
            count_if(col("points").isNull()).alias("failed"),
            count_if(col("points") == 0).alias("without_data"),
        )
        .withColumn("failure_rate", col("failed") / col("responses"))
    )
    return [feed.upsert(hourly_health_df, warehouse, RESPONSE_HEALTH, ["hour_start"])]
