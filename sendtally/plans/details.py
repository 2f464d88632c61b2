"""Jobs that process the landed campaign detail responses."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sendtally.functions.dates import parse_instant
from sendtally.functions.text import all_non_empty
from sendtally.operators.details import advance_times, is_usable, sent_yesterday
from sendtally.operators.lookups import join_responses
from sendtally.plans.quarantine import rejected
from sendtally.plans.runs import Run
from sendtally.plans.warehouse import (
    CATALOGUE,
    DETAIL_SUMMARIES,
    DETAILS,
    MESSAGES,
    RECENT_SENDS,
)
from sendtally.session import cached, reliable_checkpoint
from sendtally.sources.details import (
    TIME_COLUMNS,
    get_latest_details,
    get_latest_detail_responses,
    explode_messages,
)
from sendtally.sources.tables import Load

_SOURCE_TABLE = "detail_responses"


def load_campaign_details(run: Run, detail_responses: DataFrame) -> Load:
    """Rebuild the summaries table with one row per catalogue row that has a usable response."""
    job = "load_campaign_details"
    ids = (
        run.warehouse.existing(CATALOGUE)
        .read()
        .filter(all_non_empty("id"))
        .select("id")
    )
    timestamps = {name: parse_instant(col(name)) for name in TIME_COLUMNS}
    with cached(
        join_responses(ids, get_latest_details(detail_responses), ["id"])
    ) as joined:
        quarantined = run.quarantine(
            job, rejected(joined.filter(~is_usable()), _SOURCE_TABLE)
        )
        summaries = joined.filter(is_usable()).withColumns(timestamps)
        load = run.warehouse[DETAIL_SUMMARIES].overwrite(summaries)
    run.record(job, campaigns=load.rows, quarantined=quarantined)
    return load


def load_campaign_messages(run: Run, detail_responses: DataFrame) -> Load:
    """Rebuild the messages table with one row per message in each campaign's latest response."""
    job = "load_campaign_messages"
    with cached(
        explode_messages(get_latest_detail_responses(detail_responses))
    ) as messages:
        quarantined = run.quarantine(job, rejected(messages, _SOURCE_TABLE))
        load = run.warehouse[MESSAGES].overwrite(
            messages.filter(col("reason").isNull())
        )
    run.record(job, messages=load.rows, quarantined=quarantined)
    return load


def look_up_details(run: Run, ids: DataFrame, detail_responses: DataFrame) -> DataFrame:
    """Return the detail summary for each id, quarantining ids without a usable response."""
    job = "look_up_details"
    joined = reliable_checkpoint(
        join_responses(ids.select("id"), get_latest_details(detail_responses), ["id"])
    )
    run.record(
        job,
        quarantined=run.quarantine(
            job, rejected(joined.filter(~is_usable()), _SOURCE_TABLE)
        ),
    )
    return joined.filter(is_usable()).drop("request_id", "reason", "body")


def deliver_recent_sends(run: Run, detail_responses: DataFrame, run_date: date) -> Load:
    """Write summaries and channel families for campaigns last sent the day before ``run_date``."""
    job = "deliver_recent_sends"
    yesterday = run_date - timedelta(days=1)
    with cached(get_latest_details(detail_responses)) as summaries:
        quarantined = run.quarantine(job, rejected(summaries, _SOURCE_TABLE))
        sends = sent_yesterday(summaries, run_date)
        load = run.warehouse[RECENT_SENDS].overwrite(sends, [yesterday])
    run.record(job, campaigns=load.rows, quarantined=quarantined)
    return load


def advance_timestamps(run: Run, detail_responses: DataFrame) -> Load:
    """Advance the stored send and update timestamps to the latest values in any response."""
    details = run.warehouse.existing(DETAILS)
    ids = detail_responses.select(col("campaign_id").alias("id"))
    load = details.update(
        ids, lambda existing: advance_times(existing, detail_responses)
    )
    run.record("advance_timestamps", campaigns=load.rows)
    return load
