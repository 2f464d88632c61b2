"""Streaming jobs that process incoming web sessions."""

import math
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from sendtally.functions.dates import MICROS_PER_DAY, business_day, micros_between
from sendtally.functions.numbers import total
from sendtally.functions.text import all_non_empty
from sendtally.operators.keyed import lookup, union_by_name, without_keys
from sendtally.operators.report import WEB_KEY, prepare_sessions, aggregate_web_metrics
from sendtally.plans.quarantine import quarantine_batch, reject_all_rows
from sendtally.plans.warehouse import (
    CONVERSION_SESSIONS,
    DAILY_TRAFFIC,
    FACTS,
    LIVE_ATTRIBUTION,
    Warehouse,
)
from sendtally.schemas import LONG, SESSIONS, STRING, TIMESTAMP, UTM_COLUMNS, record
from sendtally.session import cached
from sendtally.sources.files import Folder
from sendtally.sources.sessions import (
    TRACKING_KEY,
    has_tracking_key,
    filter_undated_sessions,
    visits,
)
from sendtally.sources.tables import IdempotencyKey, collect_distinct_days
from sendtally.streaming.feed import StreamFeed

CONVERSIONS_SCHEMA = record(
    touch_session_id=LONG,
    purchase_session_id=LONG,
    visitor_id=LONG,
    **dict.fromkeys(TRACKING_KEY, STRING),
    purchase_start=TIMESTAMP,
    web_revenue=LONG,
)


def track_daily_traffic(warehouse: Warehouse, feed: StreamFeed) -> list[StreamingQuery]:
    """Maintain totals by business day, source and medium; late sessions update their visit day."""
    is_late = micros_between("visit_start", "exported_at") > MICROS_PER_DAY
    sessions_df = (
        visits(feed.read(warehouse.spark, SESSIONS))
        .withColumn("late", is_late)
        .select(
            "session_id",
            "visit_start",
            "source",
            "medium",
            "purchased",
            "web_revenue",
            "late",
        )
    )
    totals_df = (
        feed.once(sessions_df, "session_id")
        .groupBy(business_day(col("visit_start")).alias("day"), "source", "medium")
        .agg(
            count("*").alias("sessions"),
            count_if("purchased").alias("purchases"),
            total("web_revenue").alias("web_revenue"),
            count_if("late").alias("late_sessions"),
        )
    )
    return [
        feed.upsert(totals_df, warehouse, DAILY_TRAFFIC, ["day", "source", "medium"])
    ]


def track_attribution(warehouse: Warehouse, feed: StreamFeed) -> list[StreamingQuery]:
    """Maintain web metrics for each stored campaign day from deduplicated sessions.

    State holds one aggregate per date and tracking key. Only the aggregates updated by a batch are
    joined, and only to the facts for their dates, so a campaign day that is stored later gets its
    metrics when its next session arrives. A second query quarantines sessions without a valid date.
    """
    sessions_df = feed.read(warehouse.spark, SESSIONS)
    utm_tagged_df = prepare_sessions(sessions_df).filter(all_non_empty(*UTM_COLUMNS))
    web_metrics_df = aggregate_web_metrics(feed.once(utm_tagged_df, "session_id"))
    undated_df = filter_undated_sessions(sessions_df).select(
        "session_id", "date", "visit_start"
    )
    undated_df = feed.once(undated_df, "session_id")
    return [
        feed.maintain("attribution", web_metrics_df, warehouse, _upsert_attribution),
        feed.maintain(
            "attribution_rejects", undated_df, warehouse, _quarantine_sessions
        ),
    ]


def _upsert_attribution(
    figures: DataFrame, warehouse: Warehouse, mark: IdempotencyKey
) -> None:
    upsert_keys = ["id", *WEB_KEY]
    facts_df = warehouse.existing(FACTS).read(collect_distinct_days(figures, "date"))
    campaign_days_df = facts_df.select(*upsert_keys).dropna().distinct()
    attributed_df = lookup(campaign_days_df, figures, WEB_KEY, "inner").fillna(
        {"ga_revenue": 0}
    )
    warehouse[LIVE_ATTRIBUTION].upsert(attributed_df, upsert_keys, mark=mark)


def _quarantine_sessions(
    undated: DataFrame, warehouse: Warehouse, mark: IdempotencyKey
) -> None:
    rejected_df = reject_all_rows(undated, "web_sessions", "bad_day")
    quarantine_batch(warehouse, rejected_df, "track_attribution", mark)


def conversions_folder(warehouse: Warehouse) -> str:
    """Return the Parquet output path of ``emit_conversions``, partitioned by ``batch``."""
    return f"{warehouse.root}/conversions"


def emit_conversions(
    warehouse: Warehouse, feed: StreamFeed, periods: int = 4, salts: int = 2
) -> list[StreamingQuery]:
    """Append an event for each pair of campaign visit and same-visitor purchase in the next 24 hours.

    Sessions may arrive arbitrarily late, so none can be evicted. They are stored in a table
    partitioned by day rather than in streaming state, and a batch reads only its own and adjacent days.

    The join key is the visitor, a time bucket (``periods`` per day) and one of ``salts`` salt values.
    This spreads a skewed visitor's day across ``periods * salts`` tasks, at the cost of shuffling
    each purchase ``(periods + 1) * salts`` times.
    """
    output_folder = Folder(warehouse.spark, conversions_folder(warehouse))
    if output_folder.holds("_spark_metadata"):
        raise ValueError(
            f"{output_folder.path} has a file sink's log, which would hide new conversions"
        )
    output_folder.create()
    sessions_df = (
        visits(feed.read(warehouse.spark, SESSIONS))
        .dropna(subset=["visitor_id", "visit_start"])
        .withColumn("is_purchase", explode(lit([False, True])))
        .filter(
            when(col("is_purchase"), col("purchased")).otherwise(has_tracking_key())
        )
        .withColumn("day", business_day(col("visit_start")))
        .select(*CONVERSION_SESSIONS.schema.names)
    )
    write_fn = partial(_append_conversions, periods=periods, salts=salts)
    return [feed.maintain("conversions", sessions_df, warehouse, write_fn)]


def _append_conversions(
    batch: DataFrame,
    warehouse: Warehouse,
    mark: IdempotencyKey,
    periods: int,
    salts: int,
) -> None:
    """Publish a batch's new touch-purchase pairs, and only then record its sessions as processed.

    A retry after a crash between the two writes sees the same sessions as new and skips publishing.
    """
    sessions_table = warehouse[CONVERSION_SESSIONS]
    dedup_keys = ["session_id", "is_purchase"]
    if sessions_table.has(mark):
        return
    days = collect_distinct_days(batch, "day")
    existing_df = sessions_table.read(
        {day + timedelta(days=offset) for day in days for offset in (-1, 0, 1)}
    )
    output_folder = Folder(warehouse.spark, conversions_folder(warehouse))
    partition = f"batch={mark}".replace("/", "-")
    with cached(
        without_keys(batch.dropDuplicates(dedup_keys), existing_df, dedup_keys)
    ) as new_df:
        if not output_folder.holds(partition):
            join_inputs = (
                (new_df, existing_df.unionByName(new_df)),
                (existing_df, new_df),
            )
            output_folder.publish_rows(
                partition,
                union_by_name(
                    _join_touches_to_purchases(*dfs, periods, salts)
                    for dfs in join_inputs
                ),
            )
        sessions_table.append(new_df, mark)


def _join_touches_to_purchases(
    left_df: DataFrame, right_df: DataFrame, periods: int, salts: int
) -> DataFrame:
    """Join touches in ``left_df`` to same-visitor purchases in ``right_df`` in the next 24 hours."""
    period = expr(f"unix_micros(visit_start) DIV {math.ceil(MICROS_PER_DAY / periods)}")
    touches_df = left_df.filter("NOT is_purchase").select(
        "visitor_id",
        period.alias("period"),
        pmod(F.hash("session_id"), lit(salts)).alias("salt"),
        col("session_id").alias("touch_session_id"),
        col("visit_start").alias("touch_start"),
        *TRACKING_KEY,
    )
    purchases_df = (
        right_df.filter("is_purchase")
        .select(
            "visitor_id",
            explode(sequence(period - periods, period)).alias("period"),
            col("session_id").alias("purchase_session_id"),
            col("visit_start").alias("purchase_start"),
            "web_revenue",
        )
        .withColumn("salt", explode(lit(list(range(salts)))))
    )
    # Force a sort-merge join: Spark's size estimate ignores the explodes, so it would broadcast purchases.
    return (
        touches_df.join(purchases_df.hint("merge"), ["visitor_id", "period", "salt"])
        .filter(
            micros_between("touch_start", "purchase_start").between(0, MICROS_PER_DAY)
        )
        .select(*CONVERSIONS_SCHEMA.names)
    )
