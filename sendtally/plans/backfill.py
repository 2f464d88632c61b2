"""Run the daily pipeline for a single date or backfill a date range."""

from sendtally.functions.dates import DateRange
from sendtally.plans.catalogue import sync_catalogue
from sendtally.plans.facts import load_one_offs
from sendtally.plans.report import read_report_sessions, write_report
from sendtally.plans.runs import Run
from sendtally.sources.inputs import Inputs

STAGES = ("sync_catalogue", "load_one_offs", "write_report")


def backfill(
    run: Run,
    inputs: Inputs,
    days: DateRange,
    stop_after: str = STAGES[-1],
    from_shards: bool | None = None,
) -> None:
    """Sync the catalogue, load one-off campaign facts and overwrite the report for ``days``.

    Each stage processes the whole range in one pass, commits atomically and then logs completion,
    so rerunning with the same run id resumes at the first incomplete stage. A new run over the
    same days is idempotent. Sessions are read from shards if every day has one, unless
    ``from_shards`` overrides that choice.
    """
    sessions = read_report_sessions(run.warehouse, inputs, days, from_shards)
    _check_resume_days(run, days)
    stages = {
        "sync_catalogue": lambda: sync_catalogue(run, inputs["list_pages"], days.first),
        "load_one_offs": lambda: load_one_offs(
            run, inputs["series_responses"], days, replace=True
        ),
        "write_report": lambda: write_report(
            run, sessions, inputs["bi_conversions"], days, replace=True
        ),
    }
    for name in STAGES[: STAGES.index(stop_after) + 1]:
        if run.entry(name) is None:
            stages[name]()


def _check_resume_days(run: Run, days: DateRange) -> None:
    """Reject resuming with a different date range, which would wrongly skip logged stages."""
    requested_range = f"{days.first}/{days.last}"
    start_entry = run.entry("start_backfill")
    if start_entry is None and not run.log:
        run.record("start_backfill", days=requested_range)
    elif start_entry is None or start_entry["days"] != requested_range:
        raise ValueError(
            f"Run {run.id} was not started as a backfill of {requested_range}"
        )
