"""Tests for the catalogue and detail jobs. The malformed response bodies are synthetic."""

import json
from datetime import timedelta

import pytest

from sendtally import schemas
from sendtally.operators.catalogue import apply_renames
from sendtally.plans import catalogue, details
from sendtally.plans.warehouse import CATALOGUE, DETAIL_SUMMARIES, DETAILS, RECENT_SENDS
from sendtally.session import settings
from tests.rows import DAY, NOON, detail, page
from tests.support import at, collect_dicts, make_dataframe, collect_sorted_tuples

RECENT_TIMESTAMP = "2022-05-30T15:00:01Z"


def test_initial_load_preserves_tag_arrays_and_quarantines_invalid_pages(spark, run):
    pages = [
        page(0, [{"id": "a", "tags": ["x", None]}, {}]),
        page(1, {"message": "busy"}),
    ]
    catalogue.load_catalogue(run, make_dataframe(spark, schemas.LIST_PAGES, pages))
    catalogue_df = run.warehouse[CATALOGUE].read()
    assert collect_sorted_tuples(catalogue_df, "id", "tags") == [
        (None, None),
        ("a", ["x", None]),
    ]
    assert collect_sorted_tuples(
        run.warehouse.quarantined(), "request_id", "reason"
    ) == [(1, "no_payload")]
    assert run.entry("load_catalogue")["campaigns"] == 2


def test_sync_creates_missing_table_and_is_idempotent(spark, run):
    records = [
        {"id": "on the cutoff", "last_edited": "2022-05-31T00:00:00+09:00"},
        {"id": "new", "last_edited": RECENT_TIMESTAMP},
        {"id": "new", "last_edited": RECENT_TIMESTAMP},
        {"id": "", "last_edited": RECENT_TIMESTAMP},
    ]
    pages_df = make_dataframe(spark, schemas.LIST_PAGES, [page(0, records)])
    catalogue.sync_catalogue(run, pages_df, DAY)
    assert collect_sorted_tuples(run.warehouse.quarantined(), "reason") == [("no_id",)]
    catalogue.sync_catalogue(run, pages_df, DAY)
    assert collect_sorted_tuples(run.warehouse[CATALOGUE].read(), "id") == [
        ("new",),
        ("new",),
    ]
    assert [(entry["fetched"], entry["added"]) for entry in run.log] == [(3, 2), (3, 0)]


@pytest.mark.parametrize("slice_rows", [1, 100], ids=["sliced", "whole"])
def test_rename_appends_previous_name_as_tag(spark, slice_rows):
    existing_rows = [
        {"id": "a", "name": "x", "tags": ["t"]},
        {"id": "a", "name": None},
        {"id": "same", "name": "x"},
        {"id": None, "name": "x"},
    ]
    renames = [("a", name) for name in ("y", "y", None, "w", "z")] + [
        ("same", "x"),
        (None, "n"),
    ]
    edits = [
        {"edit_id": n, "id": key, "name": name} for n, (key, name) in enumerate(renames)
    ]
    renamed_df = apply_renames(
        make_dataframe(spark, schemas.CAMPAIGNS, existing_rows),
        make_dataframe(spark, schemas.CAMPAIGN_EDITS, edits[::-1] + edits),
        slice_rows,
    )
    assert collect_sorted_tuples(renamed_df, "id", "name", "tags") == [
        (None, "x", None),
        ("a", "z", ["Name changes: w"]),
        ("a", "z", ["t", "Name changes: x", "Name changes: w"]),
        ("same", "x", None),
    ]


def test_rename_distributes_skewed_id_across_all_write_tasks(spark, run):
    table = run.warehouse[CATALOGUE]
    table.append(
        make_dataframe(
            spark, schemas.CAMPAIGNS, [{"id": "", "name": f"s{n}"} for n in range(120)]
        )
    )
    edits = [{"edit_id": n, "id": "", "name": f"e{n}"} for n in range(50)]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        catalogue.rename_campaigns(
            run, make_dataframe(spark, schemas.CAMPAIGN_EDITS, edits)
        )
    shared_tags = [f"Name changes: e{n}" for n in range(49)]
    expected = sorted(
        ("e49", [f"Name changes: s{n}", *shared_tags]) for n in range(120)
    )
    assert collect_sorted_tuples(table.read(), "name", "tags") == expected
    file_counts_df = (
        spark.read.parquet(*table.folders()).groupBy("_metadata.file_name").count()
    )
    rows_per_file = collect_sorted_tuples(file_counts_df, "count")
    assert len(rows_per_file) == 3 and max(rows_per_file) < (80,)


def test_upsert_ignores_stale_edits_and_is_idempotent(spark, run):
    existing_rows = [
        dict(id=key, name="old", last_edited=NOON, is_api_campaign=True) for key in "ab"
    ]
    run.warehouse[CATALOGUE].append(
        make_dataframe(spark, schemas.CAMPAIGNS, [*existing_rows, {"name": "no id"}])
    )
    edits = [
        {"edit_id": 1, "id": "a", "name": "tie", "last_edited": NOON, "tags": ["t"]},
        {
            "edit_id": 2,
            "id": "b",
            "name": "stale",
            "last_edited": NOON - timedelta(seconds=1),
        },
        {"edit_id": 3, "id": "c", "name": "new"},
    ]
    for _ in range(2):
        catalogue.upsert_catalogue(
            run, make_dataframe(spark, schemas.CAMPAIGN_EDITS, edits)
        )
        assert collect_sorted_tuples(run.warehouse[CATALOGUE].read()) == [
            ("a", "tie", ["t"], NOON, True),
            ("b", "old", None, NOON, True),
            ("c", "new", None, None, None),
        ]
    assert collect_sorted_tuples(run.warehouse.quarantined(), "body") == [
        ('{"name":"no id"}',)
    ]


def test_failed_response_does_not_fall_back_to_earlier_success(spark, run):
    campaigns_df = make_dataframe(
        spark, schemas.CAMPAIGNS, [{"id": key} for key in ("good", "failed", "silent")]
    )
    run.warehouse[CATALOGUE].append(campaigns_df)
    body = {"messages": [], "priority": 2}
    responses = [
        detail(1, "good", body),
        detail(2, "failed", body),
        detail(3, "failed", "{"),
    ]
    details.load_campaign_details(
        run, make_dataframe(spark, schemas.DETAIL_RESPONSES, responses)
    )
    summaries_df = run.warehouse[DETAIL_SUMMARIES].read()
    assert collect_sorted_tuples(summaries_df, "id", "messages", "extra") == [
        ("good", 0, [("priority", "2")])
    ]
    assert collect_sorted_tuples(run.warehouse.quarantined(), "id", "reason") == [
        ("failed", "bad_json"),
        ("silent", "no_response"),
    ]


def test_recent_sends_cover_previous_day_with_exclusive_bounds(spark, run):
    sends = {
        "at the start": ("2022-05-31T15:00:00Z", ["email"]),
        "offset ignored": ("2022-05-31T16:00:00+09:00", ["email", "ios_push"]),
        "at the end": ("2022-06-01T15:00:00Z", ["email"]),
        "no channel": ("2022-06-01T10:00:00Z", []),
    }
    common_fields = {"messages": {}, "draft": True, "message": "success", "tags": ["t"]}
    responses = [
        detail(n, key, {"last_sent": sent_at, "channels": channels} | common_fields)
        for n, (key, (sent_at, channels)) in enumerate(sends.items())
    ]
    responses = make_dataframe(spark, schemas.DETAIL_RESPONSES, responses)
    details.deliver_recent_sends(run, responses, DAY + timedelta(days=1))
    [row] = collect_dicts(run.warehouse[RECENT_SENDS].read([DAY]))
    assert (row["id"], row["channel_family"]) == ("offset ignored", "push")
    assert {key: json.loads(value) for key, value in row["extra"]} == {"tags": ["t"]}
    quarantined_df = run.warehouse.quarantined()
    assert collect_sorted_tuples(quarantined_df, "id", "reason") == [
        ("no channel", "no_channel")
    ]


def test_timestamps_advance_monotonically_and_independently(spark, run):
    later_timestamp = at("2022-06-02T00:00:00")
    existing_df = make_dataframe(
        spark, schemas.CAMPAIGN_DETAILS, [{"id": "a", "updated_at": later_timestamp}]
    )
    run.warehouse[DETAILS].append(existing_df)
    valid_body = dict.fromkeys(("last_sent", "updated_at"), NOON.isoformat())
    invalid_body = {"last_sent": "None"}
    responses = [
        detail(1, "a", valid_body),
        detail(2, "a", invalid_body),
        detail(3, "b", valid_body),
    ]
    details.advance_timestamps(
        run, make_dataframe(spark, schemas.DETAIL_RESPONSES, responses)
    )
    assert collect_sorted_tuples(run.warehouse[DETAILS].read()) == [
        ("a", NOON, later_timestamp, None)
    ]
