"""Flatten and filter the web session export for analysis."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from sendtally.functions.dates import DateRange, business_day_end, parse_compact_day
from sendtally.functions.evaluation import evaluate_once
from sendtally.functions.text import all_non_empty

TRACKING_KEY = ("source", "medium", "campaign")
MICROS_PER_UNIT = 1_000_000


def visits(sessions: DataFrame) -> DataFrame:
    """Flatten each exported session row. ``date`` remains a string, and revenue is in micros."""
    return sessions.select(
        "session_id",
        "visitor_id",
        "visit_start",
        "exported_at",
        "date",
        "traffic_source.*",
        "totals.*",
        coalesce(col("totals.transactions") > 0, lit(False)).alias("purchased"),
        "device",
        "landing_page",
    ).withColumnRenamed("total_transaction_revenue", "web_revenue")


def deduplicate_sessions(flat_visits: DataFrame, *columns: str | Column) -> DataFrame:
    """Select ``session_id`` and ``columns``, removing duplicates caused by redelivery.

    Redeliveries are exact copies, so a hash aggregate over just these columns removes them.
    """
    return flat_visits.select("session_id", *columns).distinct()


def with_readable_date(totals: DataFrame) -> DataFrame:
    """Parse the session ``date`` string and drop rows where it is invalid.

    Apply this after grouping by the string to parse once per group instead of once per session.
    """
    parsed_df = totals.withColumn("date", evaluate_once(parse_compact_day(col("date"))))
    return parsed_df.filter(col("date").isNotNull())


def has_tracking_key() -> Column:
    """Return whether all three tracking key columns are non-empty."""
    return all_non_empty(*TRACKING_KEY)


def filter_sessions_by_days(sessions: DataFrame, days: DateRange) -> DataFrame:
    """Filter sessions to ``days`` with a predicate that can be pushed down to the Parquet reader."""
    raw_date = col("date")
    in_range = raw_date.between(f"{days.first:%Y%m%d}", f"{days.last:%Y%m%d}")
    return sessions.filter(in_range & parse_compact_day(raw_date).isNotNull())


def filter_undated_sessions(
    sessions: DataFrame, days: DateRange | None = None
) -> DataFrame:
    """Return sessions with an unparseable date, optionally only those that started in ``days``."""
    if days:
        start = col("visit_start")
        sessions = sessions.filter(
            (start >= business_day_end(days.first, 1))
            & (start < business_day_end(days.last))
        )
    return sessions.filter(parse_compact_day(col("date")).isNull())
