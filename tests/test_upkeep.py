"""Incremental loads and repairs touch only changed data, are retryable, and are visible in SQL."""

import json
from datetime import timedelta

import pytest

from sendtally import schemas
from sendtally.analytics.feeds import audit_dropped_outcomes
from sendtally.functions.dates import DateRange
from sendtally.plans.details import load_campaign_messages
from sendtally.plans.quarantine import reject_all_rows
from sendtally.plans.repairs import rekey_renamed_facts, update_campaign
from sendtally.plans.report import refresh_report, read_report_sessions
from sendtally.plans.runs import Run
from sendtally.plans.sessions import shard_sessions
from sendtally.plans.warehouse import (
    CATALOGUE,
    DETAILS,
    FACTS,
    MESSAGES,
    REPORT,
    SESSION_SHARDS,
    Warehouse,
)
from sendtally.sources.inputs import Inputs
from sendtally.sources.tables import Table
from tests.rows import DAY, NOON, detail, make_fact, point, sale, series, make_session
from tests.support import make_dataframe, collect_sorted_tuples, write_inputs

NEXT_DAY = DAY + timedelta(1)
THIRD_DAY = DAY + timedelta(2)


@pytest.fixture
def store(spark, warehouse):
    return lambda spec, rows: warehouse[spec].append(
        make_dataframe(spark, spec.schema, rows)
    )


def inject_write_failure(monkeypatch, method_name, spec):
    original_write = getattr(Table, method_name)

    def fail_once(table, *args, **kwargs):
        if table.spec == spec:
            monkeypatch.undo()
            raise ConnectionError
        return original_write(table, *args, **kwargs)

    monkeypatch.setattr(Table, method_name, fail_once)
    return pytest.raises(ConnectionError)


def test_published_tables_return_current_rows_after_each_write(spark, warehouse, store):
    def make_report_df(*ids):
        return make_dataframe(
            spark, schemas.REPORT, [make_fact(key, ios_push={"sent": 1}) for key in ids]
        )

    store(REPORT, [make_fact("old"), make_fact("other day", day=NEXT_DAY)])
    new_spark = spark.newSession()
    published = Warehouse(new_spark, warehouse.root)
    assert published.publish() == ["stored_report"]
    for ids in (["a", "a"], ["b"]):
        published[REPORT].overwrite(make_report_df(*ids), [DAY])
    query = "SELECT id, ios_push.sent FROM stored_report"
    assert collect_sorted_tuples(new_spark.sql(query)) == [
        ("b", 1),
        ("other day", None),
    ]

    published[CATALOGUE].append(
        make_dataframe(spark, schemas.CAMPAIGNS, [{"tags": ["new"]}])
    )
    assert collect_sorted_tuples(new_spark.sql("SELECT tags[0] FROM campaigns")) == [
        ("new",)
    ]
    warehouse.reopened()[REPORT].overwrite(make_report_df("from elsewhere"))
    assert collect_sorted_tuples(published.sql(query)) == [("from elsewhere", 1)]


def test_each_run_has_a_separate_quarantine_version_log(spark, warehouse):
    runs = [Run(warehouse.reopened(), run_id) for run_id in "ab"]
    for run in runs:
        assert (
            run.quarantine("job", reject_all_rows(spark.range(1), "numbers", "odd"))
            == 1
        )
    assert (
        Run(warehouse, "c").quarantine(
            "job", reject_all_rows(spark.range(0), "none", "odd")
        )
        == 0
    )
    assert collect_sorted_tuples(warehouse.sql("SELECT run_id FROM quarantine")) == [
        ("a",),
        ("b",),
    ]
    assert [len(warehouse.quarantine_of(run_id).folders()) for run_id in "abc"] == [
        1,
        1,
        0,
    ]


def test_report_reads_only_the_daily_session_shard_when_available(spark, run, tmp_path):
    sessions = [make_session(1), make_session(2, day="20220602")]
    inputs = Inputs(spark, write_inputs(tmp_path / "inputs", web_sessions=sessions))
    shard_sessions(run, inputs["web_sessions"])
    input_files = read_report_sessions(
        run.warehouse, inputs, DateRange.of(DAY)
    ).inputFiles()
    assert {path.split("/")[-2] for path in input_files} == {"day=2022-06-01"}
    [path] = read_report_sessions(
        run.warehouse, inputs, DateRange(DAY, THIRD_DAY)
    ).inputFiles()
    assert path.endswith("web_sessions.parquet")


def test_refresh_retry_covers_all_affected_dates_without_double_counting_sessions(
    spark, run, store, monkeypatch
):
    store(FACTS, [make_fact(), make_fact(day=THIRD_DAY)])
    store(
        REPORT,
        [make_fact("stale", day=day) for day in (None, DAY, NEXT_DAY, THIRD_DAY)],
    )
    initial_sessions = [make_session(1, visits=1), make_session(9, day="20220603")]
    shard_sessions(run, make_dataframe(spark, schemas.SESSIONS, initial_sessions))
    folders_before = [
        run.warehouse[spec].folders([THIRD_DAY]) for spec in (REPORT, SESSION_SHARDS)
    ]
    late_sessions = [
        make_session(1, visits=1),
        make_session(2, visits=1),
        make_session(3, day="20220602"),
        make_session(4, day="?"),
    ]
    input_dfs = make_dataframe(
        spark, schemas.SESSIONS, late_sessions * 2
    ), make_dataframe(spark, schemas.SALES, [sale(3.0)])
    with inject_write_failure(monkeypatch, "overwrite", REPORT):
        refresh_report(run, *input_dfs)
    refresh_report(Run(run.warehouse), *input_dfs)
    assert collect_sorted_tuples(
        run.warehouse[REPORT].read(), "date", "id", "ga_visit", "bi_revenue"
    ) == [
        (None, "stale", None, None),
        (DAY, "c", 2, 3.0),
        (THIRD_DAY, "stale", None, None),
    ]
    assert [
        run.warehouse[spec].folders([THIRD_DAY]) for spec in (REPORT, SESSION_SHARDS)
    ] == folders_before
    assert collect_sorted_tuples(run.warehouse.quarantined(), "reason") == [
        ("bad_day",)
    ]


def test_update_campaign_reads_and_rewrites_under_ten_percent_of_catalogue(
    spark, run, store
):
    for spec in (CATALOGUE, DETAILS):
        store(spec, [{"id": f"c{n}", "name": "old"} for n in range(1000)])
    folders_before = set(run.warehouse[CATALOGUE].folders())
    edits = [{"edit_id": n, "id": f"c{n}", "name": "new"} for n in range(100)]
    responses = [
        detail(n, f"c{n}", {"last_sent": NOON.isoformat()}) for n in range(100)
    ]
    update_campaign(
        run,
        make_dataframe(spark, schemas.CAMPAIGN_EDITS, edits),
        make_dataframe(spark, schemas.DETAIL_RESPONSES, responses),
        "c7",
    )
    catalogue_df, details_df = (
        run.warehouse[spec].read() for spec in (CATALOGUE, DETAILS)
    )
    assert collect_sorted_tuples(catalogue_df.filter("name = 'new'"), "id", "tags") == [
        ("c7", ["Name changes: old"])
    ]
    assert collect_sorted_tuples(details_df.dropna(subset="last_sent"), "id") == [
        ("c7",)
    ]
    assert catalogue_df.count() == details_df.count() == 1000
    assert all(entry.get("campaigns", 0) < 100 for entry in run.log)
    assert len(folders_before - set(run.warehouse[CATALOGUE].folders())) == 1


@pytest.mark.parametrize("interrupted", [REPORT, FACTS], ids=lambda spec: spec.name)
def test_rekey_recovers_web_metrics_after_write_failure(
    spark, run, store, monkeypatch, interrupted
):
    variations = [
        make_fact(link="typo", variation_name=name) for name in ("A", "", "C", None)
    ]
    store(FACTS, [*variations, make_fact("other", day=NEXT_DAY), make_fact(day=None)])
    store(
        REPORT,
        [make_fact(link="typo"), make_fact("other"), make_fact("other", day=NEXT_DAY)],
    )
    folders_before = [
        run.warehouse[spec].folders([NEXT_DAY, None]) for spec in (FACTS, REPORT)
    ]
    input_dfs = (
        make_dataframe(
            spark,
            schemas.CAMPAIGN_EDITS,
            [{"edit_id": 1, "id": "c", "name": "x$app$push$A,B"}],
        ),
        make_dataframe(spark, schemas.SESSIONS, [make_session(1, visits=1)]),
        make_dataframe(spark, schemas.SALES, []),
    )
    with inject_write_failure(monkeypatch, "upsert", interrupted):
        rekey_renamed_facts(run, *input_dfs)
    assert [rekey_renamed_facts(run, *input_dfs).count() for _ in range(2)] == [4, 0]
    assert collect_sorted_tuples(
        run.warehouse[REPORT].read([DAY]), "id", "utm_campaign_name", "ga_visit"
    ) == [
        ("c", "", 0),
        ("c", "A", 1),
        ("c", "A,B", 0),
        ("other", "A", None),
    ]
    assert [
        run.warehouse[spec].folders([NEXT_DAY, None]) for spec in (FACTS, REPORT)
    ] == folders_before


def test_load_campaign_messages_preserves_strings_and_extra_keys(spark, run):
    # The malformed and duplicate entries are synthetic test data.
    message = {
        "channel": "email",
        "name": 5,
        "text": ' "Hi" #1\n\\ 봄 ',
        "link": {"to": "[x]"},
    }
    bodies = {
        "object": '{"messages": {"m": {"text": "old"},'
        ' "m": {"name": true, "text": 1, "text": "5"}}}',
        "array": {"messages": ["{}", message, None, {}]},
        "empty": {"messages": {}},
        "error": {"message": "busy"},
    }
    responses = [
        detail(n, campaign_id, body)
        for n, (campaign_id, body) in enumerate(bodies.items())
    ]
    responses.append(detail(-1, "error", {"messages": [message]}))
    for _ in range(2):
        load_campaign_messages(
            run, make_dataframe(spark, schemas.DETAIL_RESPONSES, responses)
        )
    assert collect_sorted_tuples(run.warehouse[MESSAGES].read()) == [
        ("array", "1", "email", None, message["text"], [("link", '{"to":"[x]"}')]),
        ("array", "3", None, None, None, []),
        ("object", "m", None, None, "5", []),
    ]
    assert set(
        collect_sorted_tuples(run.warehouse.quarantined(), "id", "reason", "body")
    ) == {
        ("array", "bad_entry", '"{}"'),
        ("array", "bad_entry", "null"),
        ("error", "no_payload", json.dumps(bodies["error"])),
    }


def test_audit_assigns_exactly_one_outcome_per_reported_item(spark):
    def item(recipients, sent=1, name="A"):
        return {"variation_name": name, "sent": sent, "unique_recipients": recipients}

    bodies = {
        "a": point(
            {
                "email": [
                    item("1.9"),
                    item(2, name="Control Group"),
                    item(4, sent=0),
                    "x",
                ]
            }
        ),
        "b": point({"sms": [item(8), item(16, name="Control Group")]}),
        "c": point({"ios_push": [item(999)], "email": []}, unique_recipients=32),
        "d": point({"email": [], "ios_push": [item(999)]}, unique_recipients=64),
        "unknown": point({"email": [item(128), item("n/a")]}),
    }
    responses = [
        series(n, campaign_id, body)
        for n, (campaign_id, body) in enumerate(bodies.items())
    ]
    audit_df = audit_dropped_outcomes(
        make_dataframe(spark, schemas.SERIES_RESPONSES, responses * 2),
        make_dataframe(
            spark, schemas.CAMPAIGNS, [{"id": campaign_id} for campaign_id in "aabcd"]
        ),
    )
    assert collect_sorted_tuples(audit_df, "fate", "items", "recipients") == [
        ("control_group", 2, 18),
        ("inactive", 1, 4),
        ("loaded", 2, 33),
        ("multi_channel", 1, 64),
        ("not_catalogued", 2, 128),
        ("unknown_channel", 1, 8),
    ]
