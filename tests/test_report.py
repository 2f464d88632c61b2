"""Test the attribution report logic and the daily job that writes the report."""

from collections import Counter
from datetime import timedelta
from itertools import product
from operator import itemgetter
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from sendtally import schemas
from sendtally.functions.dates import DateRange
from sendtally.operators.report import (
    REPORT_KEY,
    WEB_METRICS,
    WEB_KEY,
    attribution_report,
)
from sendtally.plans.backfill import STAGES, backfill
from sendtally.plans.runs import Run
from sendtally.plans.sessions import shard_sessions
from sendtally.plans.warehouse import CATALOGUE, FACTS, REPORT, SESSION_SHARDS
from sendtally.sources.inputs import Inputs
from tests.awkward_tables import generate_edge_case_tables
from tests.rows import DAY, NAME, email, make_fact, page, sale, series, make_session
from tests.support import make_dataframe, collect_sorted_tuples, write_inputs

NEXT_DAY = DAY + timedelta(days=1)
OUTSIDE = DAY + timedelta(days=2)
DATE_RANGE = DateRange(DAY, NEXT_DAY)
SESSIONS = [
    make_session(1, visits=1, bounces=1),
    make_session(2, visits=1, revenue=5000, transactions=2),
    make_session(3),
]


def build_report(spark, facts, sessions, sales, **options):
    return attribution_report(
        make_dataframe(spark, schemas.FACTS, facts),
        make_dataframe(spark, schemas.SESSIONS, sessions),
        make_dataframe(spark, schemas.SALES, sales),
        **options,
    )


@pytest.mark.parametrize(
    ("fact_rows", "sales_rows", "once", "figures"),
    [
        (1, 0, False, (2, 1, 1, 5000)),
        (2, 1, False, (4, 2, 2, 10000)),
        (2, 2, False, (8, 4, 4, 20000)),
        (2, 2, True, (2, 1, 1, 5000)),
    ],
)
def test_session_metrics_fan_out_per_fact_and_sales_row(
    spark, fact_rows, sales_rows, once, figures
):
    facts = [make_fact()] * fact_rows
    sales = [sale(1.0)] * sales_rows
    report_df = build_report(spark, facts, SESSIONS, sales, count_sessions_once=once)
    assert collect_sorted_tuples(report_df, *WEB_METRICS) == [figures]


def test_empty_string_join_keys_match_and_null_keys_do_not(spark):
    links = ("", None)
    sessions = [make_session(n, link, visits=1) for n, link in enumerate(links)]
    sales = [sale(2.0, link) for link in links]
    report_df = build_report(
        spark, [make_fact(link=link) for link in links], sessions, sales
    )
    assert collect_sorted_tuples(
        report_df, "utm_campaign_name", "ga_visit", "ga_revenue", "bi_revenue"
    ) == [
        (None, 0, None, None),
        ("", 1, None, 2.0),
    ]


def test_metrics_are_selected_from_a_single_row_per_source(spark):
    facts = [make_fact(sent=1, opens=9), make_fact(sent=2, opens=None, clicks=3)]
    report_df = build_report(
        spark, facts, [], [sale(9.0, conversion=1), sale(1.0, conversion=2)]
    )
    actual = collect_sorted_tuples(
        report_df, "sent", "opens", "clicks", "bi_conversion", "bi_revenue"
    )
    assert actual == [(1, 9, None, 1, 9.0)]


def test_pre_aggregation_matches_row_level_join(spark):
    tables = generate_edge_case_tables(seed=2)
    facts = tables["campaign_analytics"]
    sessions = tables["web_sessions"]
    session_key = itemgetter("date", "traffic_source")
    sales = tables["bi_conversions"]
    sales_key = itemgetter("date", "chnl_no", "chnl_detail_no_num")
    expected = Counter()
    for row in facts:
        day, source, medium, link = (row[name] for name in WEB_KEY)
        if None in (day, source, medium, link):
            continue
        matched_sales = [s for s in sales if sales_key(s) == (day, source, link)]
        traffic_source = {"source": source, "medium": medium, "campaign": link}
        matched_sessions = [
            s for s in sessions if session_key(s) == (f"{day:%Y%m%d}", traffic_source)
        ]
        for session, _ in product(matched_sessions, matched_sales or [None]):
            if session["totals"] and session["totals"]["visits"] is not None:
                expected[tuple(row[name] for name in REPORT_KEY)] += 1
    report_df = build_report(spark, facts, sessions, sales).filter("ga_visit > 0")
    assert {
        row[:-1]: row[-1]
        for row in collect_sorted_tuples(report_df, *REPORT_KEY, "ga_visit")
    } == expected


@pytest.fixture
def inputs(spark, tmp_path, warehouse):
    """Set up an uncatalogued one-off campaign and stale report rows in and outside the range."""
    warehouse[FACTS].append(
        make_dataframe(spark, schemas.FACTS, [make_fact("recurring", "B", sent=1)])
    )
    stale_rows = [
        make_fact("stale", day=day) for day in (DAY, DAY, NEXT_DAY, OUTSIDE, None)
    ]
    warehouse[REPORT].append(make_dataframe(spark, schemas.REPORT, stale_rows))
    campaigns = [
        {"id": campaign_id, "name": NAME, "last_edited": "2022-06-01T00:00:00Z"}
        for campaign_id in "cd"
    ]
    folder = write_inputs(
        tmp_path / "inputs",
        list_pages=[page(0, campaigns)],
        series_responses=[series(1, "c", email(7))],
        web_sessions=[*SESSIONS, make_session(4, day="2022061")],
        bi_conversions=[sale(3.5)],
    )
    return Inputs(spark, folder)


def assert_backfilled(warehouse):
    reopened_warehouse = warehouse.reopened()
    assert collect_sorted_tuples(reopened_warehouse[CATALOGUE].read(), "id") == [
        ("c",),
        ("d",),
    ]
    assert collect_sorted_tuples(reopened_warehouse[FACTS].read(), "id", "sent") == [
        ("c", 7),
        ("recurring", 1),
    ]
    assert collect_sorted_tuples(
        reopened_warehouse[REPORT].read(), "date", "id", "ga_visit", "bi_revenue"
    ) == [
        (None, "stale", None, None),
        (DAY, "c", 2, 3.5),
        (DAY, "recurring", 0, None),
        (OUTSIDE, "stale", None, None),
    ]


def test_backfill_is_idempotent(warehouse, inputs):
    out_of_range_paths = warehouse[REPORT].folders([OUTSIDE, None])
    for _ in range(2):
        backfill(Run(warehouse), inputs, DATE_RANGE)
        assert_backfilled(warehouse)
    assert warehouse[REPORT].folders([OUTSIDE, None]) == out_of_range_paths


def test_stage_failure_fails_run_and_resume_retries_only_that_stage(warehouse, inputs):
    sales_file = Path(inputs.path("bi_conversions"))
    original_bytes = sales_file.read_bytes()
    # The file is deliberately corrupted for this test.
    sales_file.write_bytes(original_bytes[:-20])
    with pytest.raises(Py4JJavaError, match="bi_conversions"):
        backfill(Run(warehouse, "june"), inputs, DATE_RANGE)
    assert (
        collect_sorted_tuples(warehouse.reopened()[REPORT].read(), "id")
        == [("stale",)] * 5
    )

    sales_file.write_bytes(original_bytes)
    resumed_run = Run(warehouse.reopened(), "june")
    backfill(resumed_run, inputs, DATE_RANGE)
    assert_backfilled(warehouse)
    assert [entry["job"] for entry in resumed_run.log] == ["start_backfill", *STAGES]
    assert resumed_run.warehouse[FACTS].folders() == warehouse[FACTS].folders()


@pytest.mark.parametrize("stage", STAGES)
def test_crash_between_write_and_log_does_not_duplicate_rows(warehouse, inputs, stage):
    class CrashingRun(Run):
        def record(self, job, **metrics):
            if job == stage:
                raise ConnectionError
            super().record(job, **metrics)

    with pytest.raises(ConnectionError):
        backfill(CrashingRun(warehouse, "june"), inputs, DATE_RANGE)
    resumed_run = Run(warehouse.reopened(), "june")
    backfill(resumed_run, inputs, DATE_RANGE)
    assert_backfilled(warehouse)
    assert [resumed_run.entry(name)["quarantined"] for name in STAGES] == [0, 1, 1]
    quarantine_df = warehouse.reopened().quarantined()
    assert collect_sorted_tuples(quarantine_df, "reason") == [
        ("bad_day",),
        ("no_response",),
    ]


def test_resume_rejects_different_date_range(warehouse, inputs):
    backfill(Run(warehouse, "june"), inputs, DATE_RANGE, stop_after="sync_catalogue")
    with pytest.raises(ValueError, match="not started as a backfill of 2022-06-03"):
        backfill(Run(warehouse, "june"), inputs, DateRange.of(OUTSIDE))


def test_backfill_reads_from_session_shards(warehouse, inputs):
    with pytest.raises(FileNotFoundError):
        backfill(Run(warehouse), inputs, DATE_RANGE, from_shards=True)
    shard_sessions(Run(warehouse), inputs["web_sessions"])
    backfill(Run(warehouse), inputs, DATE_RANGE, from_shards=True)
    assert_backfilled(warehouse)


def test_sharding_handles_duplicate_and_late_arriving_exports(spark, run):
    export = [
        make_session(1),
        make_session(1),
        make_session(2, day="20220602"),
        make_session(3, day="20220631"),
    ]
    for rows in (export, export, [make_session(4)]):
        shard_sessions(run, make_dataframe(spark, schemas.SESSIONS, rows))
    shards_table = run.warehouse[SESSION_SHARDS]
    expected = [(1, DAY), (2, NEXT_DAY), (3, None), (4, DAY)]
    assert collect_sorted_tuples(shards_table.read(), "session_id", "day") == expected
    assert collect_sorted_tuples(
        spark.read.parquet(*shards_table.folders([NEXT_DAY])), "session_id"
    ) == [(2,)]
    assert collect_sorted_tuples(run.warehouse.quarantined(), "reason") == [
        ("bad_day",)
    ]
