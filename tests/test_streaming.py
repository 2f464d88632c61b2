"""Tests that streaming matches batch results despite out-of-order data, restarts and failures."""

from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from sendtally import schemas
from sendtally.plans import warehouse as tables
from sendtally.queries.statements import statement
from sendtally.sources.files import Folder
from sendtally.sources.inputs import INPUT_SCHEMAS, Inputs
from sendtally.sources.tables import Table
from sendtally.streaming import campaigns, metrics, traffic
from sendtally.streaming.feed import StreamFeed, create_replay_feed, await_queries
from tests.rows import NAME, NOON, detail, email, make_fact, series, make_session
from tests.support import (
    make_arrow_table,
    make_dataframe,
    collect_sorted_tuples,
    write_inputs,
)

# Maps each result's SQL statement name to its streaming job, input feed and target table.
STREAMS = {
    "new_campaigns": (
        campaigns.add_new_campaigns,
        "campaign_edits",
        tables.ADDED_CAMPAIGNS,
    ),
    "advance_timestamps": (
        campaigns.track_latest_times,
        "detail_responses",
        tables.LATEST_TIMES,
    ),
    "fact_upserts": (metrics.upsert_facts, "series_responses", tables.FACTS),
    "response_health": (
        metrics.watch_response_health,
        "series_responses",
        tables.RESPONSE_HEALTH,
    ),
    "daily_traffic": (
        traffic.track_daily_traffic,
        "web_sessions",
        tables.DAILY_TRAFFIC,
    ),
    "attribution": (traffic.track_attribution, "web_sessions", tables.LIVE_ATTRIBUTION),
    "visit_to_purchase": (traffic.emit_conversions, "web_sessions", None),
}


@pytest.fixture
def deliver(warehouse, tmp_path):
    """Return a helper that writes one input file and runs a job until all input is processed."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_and_run(job, schema, rows, **options):
        file_index = len(list(landing_dir.iterdir()))
        pq.write_table(
            make_arrow_table(schema, rows), landing_dir / f"{file_index}.parquet"
        )
        queries = job(
            warehouse,
            StreamFeed(str(landing_dir), str(tmp_path / "progress"), **options),
        )
        await_queries(queries)
        return queries[0]

    return write_and_run


def conversions(warehouse):
    return warehouse.spark.read.parquet(traffic.conversions_folder(warehouse))


def inject_write_failure(monkeypatch, spec):
    original_upsert = Table.upsert

    def fail_once(table, *args, **kwargs):
        if table.spec == spec:
            monkeypatch.undo()
            raise ConnectionError("lost the cluster")
        return original_upsert(table, *args, **kwargs)

    monkeypatch.setattr(Table, "upsert", fail_once)
    return pytest.raises(StreamingQueryException, match="lost the cluster")


def test_out_of_order_edit_corrects_new_campaign_after_write_failure(
    spark, warehouse, deliver, monkeypatch
):
    def ingest_edits(*edits):
        rows = [dict(zip(("edit_id", "id", "name"), edit)) for edit in edits]
        deliver(campaigns.add_new_campaigns, schemas.CAMPAIGN_EDITS, rows)

    catalogue = [{"id": "a", "name": "old"}]
    warehouse[tables.CATALOGUE].append(
        make_dataframe(spark, schemas.CAMPAIGNS, catalogue)
    )
    ingest_edits((5, "b", "second"), (6, "a", "ignored"))
    with inject_write_failure(monkeypatch, tables.CATALOGUE):
        ingest_edits((4, "b", "first"), (7, "c", "new"), (8, "", "no id"))
    ingest_edits((9, "b", "third"))
    reopened = warehouse.reopened()
    expected = [("a", "old"), ("b", "first"), ("c", "new")]
    assert (
        collect_sorted_tuples(reopened[tables.CATALOGUE].read(), "id", "name")
        == expected
    )
    assert collect_sorted_tuples(reopened.quarantined(), "reason") == [("no_id",)]


def test_failed_refetch_deletes_daily_facts_despite_write_failure_and_stale_response(
    spark, warehouse, deliver, monkeypatch
):
    def ingest_responses(*responses):
        deliver(metrics.upsert_facts, schemas.SERIES_RESPONSES, responses)

    catalogue = [{"id": key, "name": NAME} for key in "ab"]
    warehouse[tables.CATALOGUE].append(
        make_dataframe(spark, schemas.CAMPAIGNS, catalogue)
    )
    ingest_responses(series(1, "a", email(1)), series(2, "b", email(2)))
    with inject_write_failure(monkeypatch, tables.APPLIED_RESPONSES):
        ingest_responses(series(5, "a", None), series(6, "b", email(6)))
    ingest_responses(series(3, "a", email(3)), series(5, "a", None))
    reopened = warehouse.reopened()
    assert collect_sorted_tuples(reopened[tables.FACTS].read(), "id", "sent") == [
        ("b", 6)
    ]
    assert collect_sorted_tuples(reopened.quarantined(), "request_id") == [(5,)]


@pytest.mark.parametrize(
    ("job", "kept", "column", "expected"),
    [
        (traffic.track_daily_traffic, tables.DAILY_TRAFFIC, "sessions", 3),
        (traffic.track_attribution, tables.LIVE_ATTRIBUTION, "ga_visit", 2),
        (traffic.track_attribution, tables.QUARANTINE, "reason", "bad_day"),
    ],
)
def test_state_recovers_from_failure_after_table_commit(
    spark, warehouse, deliver, monkeypatch, job, kept, column, expected
):
    original_publish = Folder.publish

    def publish_then_fail(folder, name, document):
        original_publish(folder, name, document)
        if folder.path.startswith(warehouse.location(kept)):
            raise ConnectionError("lost the cluster")

    warehouse[tables.FACTS].append(make_dataframe(spark, schemas.FACTS, [make_fact()]))
    first_batch = [make_session(1, visits=1), make_session(2, day="")]
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost the"
    ):
        patch.setattr(Folder, "publish", publish_then_fail)
        deliver(job, schemas.SESSIONS, first_batch)
    deliver(job, schemas.SESSIONS, [*first_batch, make_session(3, visits=1)])
    assert collect_sorted_tuples(
        warehouse.sql(f"SELECT {column} FROM {kept.name}")
    ) == [(expected,)]


def test_session_without_date_is_quarantined_once(spark, warehouse, deliver):
    warehouse[tables.FACTS].append(make_dataframe(spark, schemas.FACTS, [make_fact()]))
    for _ in range(2):
        deliver(
            traffic.track_attribution,
            schemas.SESSIONS,
            [make_session(1, visits=1), make_session(2, day="")],
        )
    reopened = warehouse.reopened()
    assert collect_sorted_tuples(
        reopened[tables.LIVE_ATTRIBUTION].read(), "ga_visit"
    ) == [(1,)]
    assert collect_sorted_tuples(reopened.quarantined(), "reason") == [("bad_day",)]


@pytest.mark.parametrize(("periods", "salts"), [(1, 1), (7, 3)])
def test_conversion_window_is_exactly_one_day_and_accepts_late_data(
    warehouse, deliver, periods, salts
):
    day = timedelta(days=1)
    microsecond = timedelta(microseconds=1)
    start_times = [
        NOON - day - microsecond,
        NOON - day,
        NOON - day / 2,
        NOON,
        NOON + microsecond,
    ]
    purchase = make_session(9, None, revenue=5)
    future_session = make_session(8, start=NOON + 300 * day)
    job = partial(traffic.emit_conversions, periods=periods, salts=salts)
    deliver(job, schemas.SESSIONS, [purchase, future_session])
    deliver(
        job,
        schemas.SESSIONS,
        [purchase, *(make_session(n, start=ts) for n, ts in enumerate(start_times))],
    )
    pairs = collect_sorted_tuples(
        conversions(warehouse), "touch_session_id", "purchase_session_id"
    )
    assert pairs == [(1, 9), (2, 9), (3, 9)]


def test_conversions_keep_no_sessions_in_state_store(warehouse, deliver):
    deliver(
        traffic.emit_conversions, schemas.SESSIONS, [make_session(n) for n in range(50)]
    )
    query = deliver(
        traffic.emit_conversions,
        schemas.SESSIONS,
        [make_session(0), make_session(50, revenue=5)],
    )
    assert (
        sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)
        == 0
    )
    assert collect_sorted_tuples(conversions(warehouse), "touch_session_id") == [
        (n,) for n in range(51)
    ]


@pytest.mark.parametrize(
    "step", [(Folder, "_reveal"), (Table, "append")], ids=["before", "after"]
)
def test_conversions_are_emitted_exactly_once_despite_failure_around_publish(
    warehouse, deliver, monkeypatch, step
):
    def raise_connection_error(*_):
        raise ConnectionError("lost the cluster")

    first_batch = [make_session(1, revenue=5)]
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost the"
    ):
        patch.setattr(*step, raise_connection_error)
        deliver(traffic.emit_conversions, schemas.SESSIONS, first_batch)
    deliver(traffic.emit_conversions, schemas.SESSIONS, [*first_batch, make_session(2)])
    pairs = collect_sorted_tuples(
        conversions(warehouse), "touch_session_id", "purchase_session_id"
    )
    assert pairs == [(1, 1), (2, 1)]


def test_late_sessions_update_daily_totals(warehouse, deliver):
    future_session = make_session(2, start=NOON + timedelta(days=500))
    for rows in ([make_session(1), future_session], [make_session(1), make_session(3)]):
        deliver(traffic.track_daily_traffic, schemas.SESSIONS, rows)
    assert collect_sorted_tuples(
        warehouse.reopened()[tables.DAILY_TRAFFIC].read(), "sessions"
    ) == [(1,), (2,)]


@pytest.mark.parametrize("copies", [3, 6_000])
def test_replay_runs_multiple_batches_and_deduplicates_sessions(
    spark, warehouse, tmp_path, copies
):
    sessions = [make_session(n) for n in range(100)] + [make_session(0)] * copies
    inputs = Inputs(spark, write_inputs(tmp_path / "inputs", web_sessions=sessions))
    [query] = traffic.track_daily_traffic(
        warehouse, create_replay_feed(inputs, "web_sessions", str(tmp_path))
    )
    await_queries([query])
    assert len(query.recentProgress) == 3
    assert collect_sorted_tuples(
        warehouse.reopened()[tables.DAILY_TRAFFIC].read(), "sessions"
    ) == [(100,)]


@pytest.mark.parametrize("name", ["new_campaigns", "advance_timestamps"])
def test_single_row_batch_rewrites_one_bucket(warehouse, deliver, name):
    job, feed, target_spec = STREAMS[name]
    rows = [
        detail(n, f"c{n % 200}", {}) | {"edit_id": -n, "id": f"c{n % 200}"}
        for n in range(201)
    ]
    specs = (
        {target_spec, tables.CATALOGUE} if name == "new_campaigns" else {target_spec}
    )
    deliver(job, INPUT_SCHEMAS[feed], rows[:-1])
    folders_before = {spec: set(warehouse.reopened()[spec].folders()) for spec in specs}
    deliver(job, INPUT_SCHEMAS[feed], rows[-1:])
    for spec, folders in folders_before.items():
        table = warehouse.reopened()[spec]
        assert len(folders) == tables.ID_BUCKETS and table.read().count() == 200
        assert (
            len(
                {folder.rpartition("/")[2] for folder in folders ^ set(table.folders())}
            )
            == 1
        )
    assert not Folder(warehouse.spark, warehouse.root).holds(tables.QUARANTINE.name)
