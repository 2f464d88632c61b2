"""Jobs that write the attribution report."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sendtally.functions.dates import DateRange
from sendtally.operators.report import attribution_report
from sendtally.plans.quarantine import reject_all_rows
from sendtally.plans.runs import Run
from sendtally.plans.sessions import shard_sessions
from sendtally.plans.warehouse import FACTS, REPORT, SESSION_SHARDS, Warehouse
from sendtally.sources.inputs import Inputs
from sendtally.sources.sessions import (
    filter_sessions_by_days,
    filter_undated_sessions,
    with_readable_date,
)
from sendtally.sources.tables import Load, collect_distinct_days


def read_report_sessions(
    warehouse: Warehouse,
    inputs: Inputs,
    days: DateRange | None,
    from_shards: bool | None = None,
) -> DataFrame:
    """Read sessions from shards if every day in ``days`` has one, otherwise from the raw export.

    ``from_shards`` overrides this choice. Shards are deduplicated, so a report built from them
    counts a redelivered session only once.
    """
    if from_shards is None:
        from_shards = bool(days) and all(
            warehouse[SESSION_SHARDS].folders([day]) for day in days
        )
    return (
        warehouse.existing(SESSION_SHARDS).read(days)
        if from_shards
        else inputs["web_sessions"]
    )


def write_report(
    run: Run,
    sessions: DataFrame,
    sales: DataFrame,
    days: DateRange | None = None,
    replace: bool = False,
    count_sessions_once: bool = False,
) -> Load:
    """Write the attribution report from the stored facts for ``days`` (default: all dates).

    Rows are appended by default. With ``replace``, those date partitions are overwritten, leaving
    days without facts empty. The ``days`` filter is pushed down to all three input scans.
    """
    facts = run.warehouse.existing(FACTS).read(days)
    undated = filter_undated_sessions(sessions, days).select("session_id", "date")
    quarantined = run.quarantine(
        "write_report", reject_all_rows(undated, "web_sessions", "bad_day")
    )
    if days:
        sessions = filter_sessions_by_days(sessions, days)
        sales = sales.filter(col("date").between(days.first, days.last))
    report_rows = attribution_report(facts, sessions, sales, count_sessions_once)
    report = run.warehouse[REPORT]
    load = (
        report.overwrite(report_rows, days) if replace else report.append(report_rows)
    )
    run.record("write_report", rows=load.rows, quarantined=quarantined)
    return load


def refresh_report(run: Run, new_sessions: DataFrame, sales: DataFrame) -> Load:
    """Upsert newly exported sessions into their shards and rebuild the report for those dates.

    The dates come from the input batch, not from the changed rows, so a failed run is safe to retry.
    """
    facts = run.warehouse.existing(FACTS)
    days = collect_distinct_days(
        with_readable_date(new_sessions.select("date").distinct()), "date"
    )
    shard_sessions(run, new_sessions)
    shards = run.warehouse[SESSION_SHARDS].read(days)
    report_rows = attribution_report(
        facts.read(days), shards, sales.filter(facts.dated(days))
    )
    load = run.warehouse[REPORT].overwrite(report_rows, days)
    run.record("refresh_report", dates=len(days), rows=load.rows)
    return load
