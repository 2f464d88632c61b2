"""Jobs that load and repair the fact tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sendtally.functions.dates import DateRange
from sendtally.operators.catalogue import select_one_offs
from sendtally.operators.facts import deduplicate_with_counts, select_push_facts
from sendtally.operators.lookups import lookup_data_points
from sendtally.operators.normalize import CAMPAIGN_DAY_KEY, fact_rows, extract_metrics
from sendtally.plans.quarantine import rejected
from sendtally.plans.runs import Run
from sendtally.plans.warehouse import CATALOGUE, FACTS, PUSH_FACTS
from sendtally.session import cached, reliable_checkpoint
from sendtally.sources.series import daily_points, filter_whole_day_responses
from sendtally.sources.tables import Load
from sendtally.sources.uploads import read_fact_lines


class UploadRejectedError(ValueError):
    """Raised when too many lines in an upload fail schema validation."""


def load_facts(
    run: Run, series_responses: DataFrame, days: DateRange | None = None
) -> Load:
    """Upsert facts from the latest responses of all campaigns in the catalogue.

    Each campaign day that produces rows is fully replaced, so this handles both the initial load
    and late-arriving or restated metrics.
    """
    catalogue = run.warehouse.existing(CATALOGUE).read()
    with cached(extract_metrics(daily_points(series_responses, days))) as metrics:
        quarantined = run.quarantine(
            "load_facts", rejected(metrics, "series_responses")
        )
        load = run.warehouse[FACTS].upsert(
            fact_rows(catalogue, metrics), CAMPAIGN_DAY_KEY
        )
    run.record("load_facts", facts=load.rows, quarantined=quarantined)
    return load


def load_one_offs(
    run: Run,
    series_responses: DataFrame,
    days: DateRange | None = None,
    replace: bool = False,
) -> Load:
    """Load each one-off campaign's facts for the date in its name, optionally limited to ``days``.

    Rows are appended by default. With ``replace``, they are upserted by date and id.
    """
    facts = run.warehouse[FACTS]
    facts.create_if_absent()
    one_offs = select_one_offs(run.warehouse[CATALOGUE].read(), days)
    points = lookup_data_points(
        one_offs, filter_whole_day_responses(series_responses, days)
    )
    with cached(extract_metrics(points)) as metrics:
        quarantined = run.quarantine(
            "load_one_offs", rejected(metrics, "series_responses")
        )
        rows = fact_rows(one_offs, metrics, on=CAMPAIGN_DAY_KEY)
        load = facts.upsert(rows, CAMPAIGN_DAY_KEY) if replace else facts.append(rows)
    run.record("load_one_offs", facts=load.rows, quarantined=quarantined)
    return load


def append_upload(run: Run, path: str, max_bad_lines: int = 0) -> Load:
    """Append facts from JSON Lines files, quarantining lines that fail schema validation.

    If more than ``max_bad_lines`` lines fail, append nothing and raise ``UploadRejectedError``.
    """
    with cached(read_fact_lines(run.warehouse.spark, path)) as lines:
        rejects = rejected(lines, "upload")
        if bad_lines := rejects.count():
            run.quarantine("append_upload", rejects)
        if bad_lines > max_bad_lines:
            run.record("refuse_upload", path=path, bad_lines=bad_lines)
            raise UploadRejectedError(
                f"{bad_lines} lines in {path} do not fit; see the quarantine"
            )
        load = run.warehouse[FACTS].append(lines.filter(col("reason").isNull()))
    run.record("append_upload", path=path, facts=load.rows, bad_lines=bad_lines)
    return load


def load_push_table(run: Run, days: DateRange | None = None) -> Load:
    """Append the stored push facts for ``days`` (default: all dates) to the push-only table."""
    facts = run.warehouse.existing(FACTS).read(days)
    load = run.warehouse[PUSH_FACTS].append(select_push_facts(facts))
    run.record("load_push_table", facts=load.rows)
    return load


def dedupe_facts(run: Run, days: DateRange | None = None) -> DataFrame:
    """Remove exact duplicate fact rows, rewriting only the affected date partitions.

    Return the deduplicated rows with their original occurrence count in ``copies``.
    """
    facts = run.warehouse.existing(FACTS)
    deduped = reliable_checkpoint(deduplicate_with_counts(facts.read(days)))
    duplicate_counts = (
        deduped.filter("copies > 1").groupBy("date").agg(F.sum(col("copies") - 1))
    )
    removed_by_day = dict(duplicate_counts.collect())
    if removed_by_day:
        facts.overwrite(deduped.filter(facts.dated(removed_by_day)), removed_by_day)
    run.record(
        "dedupe_facts",
        removed={str(day): count for day, count in removed_by_day.items()},
    )
    return deduped
