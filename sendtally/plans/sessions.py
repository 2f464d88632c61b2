"""Jobs that load the web session export into read-optimised tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sendtally.analytics.audiences import build_daily_sketches
from sendtally.functions.dates import DateRange, parse_compact_day
from sendtally.operators.keyed import without_keys
from sendtally.plans.quarantine import reject_all_rows
from sendtally.plans.runs import Run
from sendtally.plans.warehouse import REACH_SKETCHES, SESSION_SHARDS
from sendtally.sources.sessions import filter_sessions_by_days
from sendtally.sources.tables import Load


def shard_sessions(run: Run, export: DataFrame) -> Load:
    """Deduplicate sessions and upsert them into daily shards.

    Sessions with an unparseable date are stored in full in the null partition, which no report
    reads, and are quarantined once. Reloading an export replaces the rows it wrote before, and
    late-arriving sessions are added to their shards without removing existing ones.
    """
    sessions = export.distinct().withColumn("day", parse_compact_day(col("date")))
    shards = run.warehouse[SESSION_SHARDS]
    existing_undated = shards.read([None])
    load = shards.upsert(sessions, ["day", "session_id"])
    new_undated = without_keys(shards.read([None]), existing_undated, ["session_id"])
    quarantined = run.quarantine(
        "shard_sessions", reject_all_rows(new_undated, "web_sessions", "bad_day")
    )
    run.record("shard_sessions", sessions=load.rows, quarantined=quarantined)
    return load


def summarise_reach(
    run: Run, sessions: DataFrame, days: DateRange | None = None
) -> Load:
    """Overwrite the visitor sketches for ``days`` (default: all dates), one per date and source."""
    sketches = build_daily_sketches(
        filter_sessions_by_days(sessions, days) if days else sessions
    )
    load = run.warehouse[REACH_SKETCHES].overwrite(sketches, days)
    run.record("summarise_reach", sketches=load.rows)
    return load
