"""Tests for parsing and validating raw API responses. The malformed bodies are synthetic."""

import json

from sendtally import schemas
from sendtally.analytics.feeds import profile_variation_fields, restatements
from sendtally.operators.normalize import extract_metrics
from sendtally.operators.validation import check_details, check_series
from sendtally.operators.variations import (
    extract_all_variations,
    aggregate_push_periods,
)
from sendtally.plans.responses import (
    look_up_series,
    snapshot_variations,
    validate_responses,
)
from sendtally.plans.warehouse import CATALOGUE, SNAPSHOTS
from sendtally.queries.details import jobs as detail_queries
from sendtally.sources.details import get_latest_details
from sendtally.sources.listing import get_latest_pages, extract_listed_campaigns
from sendtally.sources.series import daily_points
from tests.rows import DAY, detail, email, page, point, series
from tests.support import (
    collect_dicts,
    make_dataframe,
    collect_sorted_tuples,
    write_inputs,
)

RUN_DATE = DAY.replace(day=3)

REJECTION_REASONS = {
    None: "empty_body",
    "": "empty_body",
    " ": "bad_json",
    "null": "bad_json",
    '[{"data": []}]': "bad_json",
    '{"data": []': "bad_json",
    '{"data": []}}': "bad_json",
    '{"data": []} trailing': "bad_json",
    '{"data": []},{"data": []}': "bad_json",
    '{"data": []}],"x":[1': "bad_json",
    '{"data": []}]},"x":{"y":[1': "bad_json",
    '{}]},"sealed":{"":[{"data": []}': "bad_json",
    '{"data": [7]}]': "bad_json",
    "{'data': []}": "bad_json",
    '{"data": [{"revenue": NaN}]}': "bad_json",
    '{"data": [{"revenue": "\\q"}]}': "bad_json",
    '{"message": "busy"}': "no_payload",
    '{"data": {}}': "no_payload",
    '{"data": "[]"}': "no_payload",
    '{"Data": []}': "no_payload",
    '{"data": [null]}': "no_channel",
    json.dumps({"data": [json.dumps({"messages": {"email": []}})]}): "no_channel",
    '{"data": [{"messages": {}}]}': "no_channel",
    '{"data": [{"messages": {"sms": [], "sms": []}}]}': "unknown_channel",
    '{"data": [{"messages": {"email": 7}}, "x"]}': None,
    '{"data": [{"messages": []}]}': "no_channel",
    '{"data": [{"messages": {"sms": []}}]}': "unknown_channel",
    '{"data": [{"messages": {"sms": [], "fax": []}}]}': None,
    ' {"data": []}\n': None,
}


def test_validation_and_loading_report_same_rejection_reasons(spark):
    rows = [series(n, f"c{n}", body) for n, body in enumerate(REJECTION_REASONS)]
    responses = make_dataframe(spark, schemas.SERIES_RESPONSES, rows)
    for parse in (check_series, daily_points):
        assert collect_sorted_tuples(parse(responses), "request_id", "reason") == list(
            enumerate(REJECTION_REASONS.values())
        )


def test_element_type_mismatch_does_not_affect_valid_elements(spark):
    variation = {"variation_name": "A", "variation_api_id": "v", "sent": 5}
    bodies = {
        "later point": {"data": [{"messages": {"email": [variation]}}, "x"]},
        "later channel": point({"ios_push": [variation], "email": [], "sms": {}}),
        "variations": point(
            {"email": [[], variation, "x", None, json.dumps(variation)]}
        ),
        "repeated keys": '{"data": 1, "data": [{"messages": {"email": [{"sent": 1}],'
        ' "email": [{"sent": 2, "sent": 5, "tags": {"a": 1, "a": 2}}]}}]}',
    }
    rows = [series(n, name, body) for n, (name, body) in enumerate(bodies.items())]
    responses = make_dataframe(spark, schemas.SERIES_RESPONSES, rows)
    assert collect_sorted_tuples(check_series(responses), "reason") == [(None,)] * 4
    assert collect_sorted_tuples(
        extract_metrics(daily_points(responses)),
        "id",
        "channel",
        "sent",
        "ios_push.sent",
    ) == [
        ("later channel", "ios_push,email,sms", None, 5),
        ("later point", "email", 5, None),
        ("repeated keys", "email", 5, None),
        ("variations", "email", 5, None),
    ]
    assert collect_sorted_tuples(
        extract_all_variations(responses), "position", "sent"
    ) == [(0, 5)] * 3 + [(1, 5)]
    assert collect_sorted_tuples(aggregate_push_periods(responses), "id", "sent") == [
        ("later channel", 5)
    ]
    profile = collect_sorted_tuples(
        profile_variation_fields(responses),
        "channel",
        "field",
        "json_type",
        "occurrences",
    )
    assert {("email", "sent", "number", 3), ("email", "tags", "object", 1)} < set(
        profile
    )


def test_detects_restatements_despite_invalid_data_point(spark):
    rows = [series(n, "c", {"data": [{"conversions": n}, "x"]}) for n in (1, 2)]
    restated_df = restatements(make_dataframe(spark, schemas.SERIES_RESPONSES, rows))
    assert collect_sorted_tuples(
        restated_df, "changes", "first_conversions", "last_conversions"
    ) == [(1, 1, 2)]


def test_listing_skips_invalid_entries_and_continues_pagination(spark):
    edge_case_entry = {
        "id": '#"e\\',
        "name": "[x]",
        "tags": ["t", None, 1],
        "is_api_campaign": "maybe",
    }
    rows = [
        page(0, [edge_case_entry, 7]),
        page(1, [None]),
        page(2, [{"id": "f", "is_api_campaign": True}]),
    ]
    pages = get_latest_pages(make_dataframe(spark, schemas.LIST_PAGES, rows))
    assert collect_sorted_tuples(pages, "page", "reason") == [
        (0, "bad_entry"),
        (1, "bad_entry"),
        (2, None),
    ]
    assert collect_sorted_tuples(
        extract_listed_campaigns(pages), "id", "name", "tags", "is_api_campaign"
    ) == [
        ('#"e\\', "[x]", ["t", None, "1"], None),
        ("f", None, None, True),
    ]


def test_detail_jobs_use_last_value_of_duplicate_json_key(spark, tmp_path):
    body_suffix = '"channels": ["email"], "last_sent": "2022-06-01T03:00:00Z"}'
    bodies = {
        "top": '{"name": "a", "name": "b", "messages": {"m": {}}, ' + body_suffix,
        "nested": '{"name": "b", "messages": {"m": 1, "m": {"k": 1, "k": 2}}, '
        + body_suffix,
        "quoted": '{"name": "b", "messages": "{}", ' + body_suffix,
    }
    responses = [detail(n, name, body) for n, (name, body) in enumerate(bodies.items())]
    ids = [{"id": name} for name in bodies]
    input_dir = write_inputs(
        tmp_path, detail_responses=responses, campaigns=ids, campaign_edits=ids
    )
    for query in (detail_queries.details_for_ids, detail_queries.recently_sent):
        actual = collect_sorted_tuples(
            query(spark, input_dir), "id", "name", "messages"
        )
        assert actual == [("nested", "b", 1), ("top", "b", 1)]
    details_df = detail_queries.load_campaign_details(spark, input_dir)
    assert collect_sorted_tuples(details_df, "id", "extra_keys") == [
        ("nested", "name"),
        ("top", "name"),
    ]
    assert collect_sorted_tuples(detail_queries.group_by_family(spark, input_dir)) == [
        (DAY, "email", 2, 2)
    ]
    validation_df = check_details(
        make_dataframe(spark, schemas.DETAIL_RESPONSES, responses)
    )
    assert collect_sorted_tuples(validation_df.dropna(), "id", "reason") == [
        ("quoted", "no_payload")
    ]


def test_listing_stops_at_first_pagination_gap(spark):
    def make_records(*ids):
        return [{"id": campaign_id} for campaign_id in ids]

    listings = [
        [
            (0, make_records("a", "a")),
            (1, make_records("b")),
            (2, []),
            (3, make_records("after the end")),
        ],
        [(0, make_records("c")), (2, make_records("after a gap"))],
        [
            (1, make_records("no first page")),
            (-1, make_records("before the first page")),
        ],
        [
            (0, "cut off"),
            (0, make_records("d")),
            (1, make_records("superseded")),
            (1, {"message": "busy"}),
        ],
    ]
    rows = [
        page(page_number, body, request_id=10 * listing_id + n, listing_id=listing_id)
        for listing_id, fetches in enumerate(listings)
        for n, (page_number, body) in enumerate(fetches)
    ]
    campaigns_df = extract_listed_campaigns(
        get_latest_pages(make_dataframe(spark, schemas.LIST_PAGES, rows))
    )
    assert collect_sorted_tuples(campaigns_df, "id") == [
        ("a",),
        ("a",),
        ("b",),
        ("c",),
        ("d",),
    ]


def test_details_keep_unknown_keys_and_drop_message_bodies(spark):
    body = {
        "messages": {"m1": {"text": "long"}, "m2": {}},
        "message": "success",
        "channels": ["email"],
        "conversion_behaviors": [{"type": "purchase"}],
        "priority": "1",
        "team": {"id": 7},
        "note": None,
    }
    [row] = collect_dicts(
        get_latest_details(
            make_dataframe(spark, schemas.DETAIL_RESPONSES, [detail(1, "c", body)])
        )
    )
    assert (row["messages"], row["reason"], row["body"]) == (2, None, None)
    assert json.loads(row["conversion_behaviors"]) == [{"type": "purchase"}]
    extra = {key: json.loads(value) for key, value in row["extra"]}
    assert extra == {"priority": "1", "team": {"id": 7}, "note": None}


def test_validation_quarantines_raw_bodies_and_logs_counts_per_table(spark, run):
    invalid_row = series(2, "c", "<html>")
    metrics = [
        series(1, "c", email(1)),
        invalid_row,
        invalid_row,
        series(3, "c", email(1), "20220601"),
    ]
    tables = {
        "series_responses": make_dataframe(spark, schemas.SERIES_RESPONSES, metrics),
        "list_pages": make_dataframe(spark, schemas.LIST_PAGES, []),
    }
    validate_responses(run, tables)
    assert collect_sorted_tuples(
        run.warehouse.quarantined(), "request_id", "reason", "body"
    ) == [
        (2, "bad_json", "<html>"),
        (3, "bad_day", json.dumps(email(1))),
    ]
    entry = run.entry("validate_responses")
    assert entry["series_responses"] == {"accepted": 1, "rejected": 2}
    assert entry["list_pages"] == {"accepted": 0, "rejected": 0}


def test_raw_lookup_quarantines_ids_without_response(spark, run):
    ids = make_dataframe(
        spark, schemas.CAMPAIGNS, [{"id": "c"}, {"id": "c"}, {"id": "silent"}]
    )
    responses = make_dataframe(
        spark, schemas.SERIES_RESPONSES, [series(1, "c", "x"), series(2, "c", None)]
    )
    matched_df = look_up_series(run, ids, responses, RUN_DATE)
    assert (
        collect_sorted_tuples(matched_df, "id", "request_id", "body")
        == [("c", 2, None)] * 2
    )
    assert collect_sorted_tuples(run.warehouse.quarantined(), "id", "reason") == [
        ("silent", "no_response")
    ]


def test_snapshot_keeps_campaigns_and_channels_without_data(spark, run):
    run.warehouse[CATALOGUE].append(
        make_dataframe(spark, schemas.CAMPAIGNS, [{"id": "a"}, {"id": "b"}, {}])
    )
    body = point({"sms": [{"sent": 0}], "email": []})
    responses = make_dataframe(
        spark, schemas.SERIES_RESPONSES, [series(1, "a", body, f"{DAY}T15:00:00")]
    )
    for _ in range(2):
        snapshot_variations(run, responses, RUN_DATE)
    assert collect_sorted_tuples(
        run.warehouse[SNAPSHOTS].read(), "id", "channel", "variation"
    ) == [
        ("a", "email", None),
        ("a", "sms", '{"sent":0}'),
        ("b", None, None),
    ]
    assert run.entry("snapshot_variations")["campaigns"] == 2
