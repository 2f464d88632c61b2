"""Tests for the jobs that write the fact tables. The malformed bodies and lines are synthetic."""

import json
from datetime import timedelta

import pytest

from sendtally import schemas
from sendtally.functions.dates import DateRange
from sendtally.plans import facts as jobs
from sendtally.plans.warehouse import CATALOGUE, FACTS, PUSH_FACTS
from tests.rows import DAY, NAME, email, make_fact, series
from tests.support import at, collect_dicts, make_dataframe, collect_sorted_tuples

NEXT_DAY = DAY + timedelta(days=1)

MALFORMED_PAYLOADS = {
    '{"id": "cut': "bad_json",
    '{"sent": "12"}': "wrong_type",
    '{"ios_push": {"sent": 1.5}}': "wrong_type",
    '{"date": "20220601"}': "bad_day",
    '{"errors": 1}': "unknown_field",
    '{"ios_push": {"errors": 1}}': "unknown_field",
}


def test_ensure_tables_creates_only_missing_tables(spark, warehouse):
    warehouse[FACTS].append(make_dataframe(spark, schemas.FACTS, [make_fact()]))
    assert warehouse.ensure_tables() == [PUSH_FACTS.name]
    assert warehouse.reopened().ensure_tables() == []
    assert warehouse.reopened()[FACTS].read().count() == 1
    assert warehouse.reopened()[PUSH_FACTS].read().schema == schemas.PUSH_FACTS


def test_load_one_offs_without_catalogue_creates_empty_fact_table(spark, run):
    jobs.load_one_offs(
        run, make_dataframe(spark, schemas.SERIES_RESPONSES, [series(1, "c", email(1))])
    )
    assert run.warehouse[FACTS].exists and run.warehouse[FACTS].read().isEmpty()


@pytest.mark.parametrize(("replace", "sent"), [(False, [1, 5]), (True, [5])])
def test_one_offs_are_loaded_only_for_their_campaign_date(spark, run, replace, sent):
    campaigns = [{"id": key, "name": NAME} for key in ("c", "failed", "silent")]
    campaigns += [
        {"id": "later", "name": "220602_x"},
        {"id": "recurring", "name": "weekly"},
    ]
    run.warehouse[CATALOGUE].append(make_dataframe(spark, schemas.CAMPAIGNS, campaigns))
    run.warehouse[FACTS].append(
        make_dataframe(spark, schemas.FACTS, [make_fact("c", sent=1)])
    )
    responses = [
        series(1, "c", email(5)),
        series(2, "c", email(6), "2022-06-02"),
        series(3, "failed", email(7)),
        series(4, "failed", ""),
        series(5, "later", email(8), "2022-06-02"),
        series(6, "recurring", "<html>"),
    ]
    responses = make_dataframe(spark, schemas.SERIES_RESPONSES, responses)
    jobs.load_one_offs(run, responses, DateRange.of(DAY), replace)
    assert collect_sorted_tuples(run.warehouse[FACTS].read(), "id", "sent") == [
        ("c", n) for n in sent
    ]
    assert collect_sorted_tuples(
        run.warehouse.quarantined(), "id", "date", "reason"
    ) == [
        ("failed", DAY, "empty_body"),
        ("silent", DAY, "no_response"),
    ]


def test_restated_metrics_overwrite_only_affected_campaign_days(spark, run):
    fact_table = run.warehouse[FACTS]
    existing_rows = [make_fact("c", sent=1), make_fact("c", "B", sent=2)]
    existing_rows += [make_fact("idle", sent=3), make_fact("c", day=NEXT_DAY, sent=4)]
    fact_table.append(make_dataframe(spark, schemas.FACTS, existing_rows))
    run.warehouse[CATALOGUE].append(
        make_dataframe(spark, schemas.CAMPAIGNS, [{"id": "c"}, {"id": "idle"}])
    )
    responses = [series(1, "c", email(9)), series(2, "idle", email(0))]
    unaffected_paths = fact_table.folders([NEXT_DAY])
    for _ in range(2):
        jobs.load_facts(run, make_dataframe(spark, schemas.SERIES_RESPONSES, responses))
        assert collect_sorted_tuples(fact_table.read(), "sent") == [(3,), (4,), (9,)]
    assert fact_table.folders([NEXT_DAY]) == unaffected_paths


def test_upload_preserves_values_and_fills_missing_fields_with_null(run, tmp_path):
    record = {
        "id": "",
        "original_name": '"봄"\n🎁',
        "ios_push": {"sent": 2**62},
        "revenue": 0.1,
    }
    (tmp_path / "facts.json").write_text(f"{json.dumps(record)}\n\n")
    jobs.append_upload(run, str(tmp_path / "facts.json"))
    push_counters = dict.fromkeys(schemas.PUSH_COUNTERS) | record["ios_push"]
    expected = dict.fromkeys(schemas.FACTS.names) | record | {"ios_push": push_counters}
    assert collect_dicts(run.warehouse[FACTS].read()) == [expected]


def test_upload_is_rejected_only_when_malformed_lines_exceed_limit(run, tmp_path):
    upload_path = tmp_path / "facts.json"
    upload_path.write_text("\n".join([*MALFORMED_PAYLOADS, '{"date": "2022-06-01"}']))
    with pytest.raises(jobs.UploadRejectedError):
        jobs.append_upload(run, str(upload_path))
    assert run.warehouse[FACTS].read().isEmpty()
    assert (
        dict(collect_sorted_tuples(run.warehouse.quarantined(), "body", "reason"))
        == MALFORMED_PAYLOADS
    )
    jobs.append_upload(run, str(upload_path), max_bad_lines=len(MALFORMED_PAYLOADS))
    assert collect_sorted_tuples(run.warehouse[FACTS].read(), "date") == [(DAY,)]


def test_push_table_truncates_revenue_and_casts_dates_to_midnight_utc(spark, run):
    amounts = [-2.9, 2.9, 2.0**63, -1e19, float("nan")]
    existing_rows = [make_fact(ios_push={}, revenue=amount) for amount in amounts] + [
        make_fact(sent=1)
    ]
    run.warehouse[FACTS].append(make_dataframe(spark, schemas.FACTS, existing_rows))
    jobs.load_push_table(run)
    midnight = at("2022-06-01T00:00:00")
    expected = [(midnight, amount) for amount in (None, None, None, -2, 2)]
    assert (
        collect_sorted_tuples(run.warehouse[PUSH_FACTS].read(), "date", "revenue")
        == expected
    )


def test_deduplication_rewrites_only_partitions_with_duplicates(spark, run):
    fact_table = run.warehouse[FACTS]
    existing_rows = [
        make_fact(),
        make_fact(ios_push={}),
        make_fact(sent=1),
        *[make_fact(day=None)] * 3,
        make_fact(day=NEXT_DAY),
    ]
    fact_table.append(make_dataframe(spark, schemas.FACTS, existing_rows))
    unaffected_paths = fact_table.folders([NEXT_DAY])
    assert collect_sorted_tuples(jobs.dedupe_facts(run), "copies") == [
        (1,),
        (1,),
        (2,),
        (3,),
    ]
    assert run.entry("dedupe_facts")["removed"] == {"2022-06-01": 1, "None": 2}
    assert collect_sorted_tuples(fact_table.read(), "date") == [
        (None,),
        (DAY,),
        (DAY,),
        (NEXT_DAY,),
    ]
    assert fact_table.folders([NEXT_DAY]) == unaffected_paths
    jobs.dedupe_facts(run)
    assert run.entry("dedupe_facts")["removed"] == {}
