"""Example-based tests for column expressions."""

from datetime import date

import pytest
from pyspark.sql.functions import array, col

from sendtally.functions import channels, dates, names, numbers, text
from sendtally.schemas import DATE, STRING, STRING_ARRAY, TIMESTAMP, record
from sendtally.session import settings
from tests.support import at, collect_dicts, make_dataframe


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(request, spark):
    def check_cases(column_fn, cases, data_type=STRING):
        input_df = make_dataframe(
            spark, record(value=data_type), [{"value": value} for value in cases]
        )
        with settings(spark, {"spark.sql.ansi.enabled": request.param}):
            results = collect_dicts(
                input_df.select(column_fn(col("value")).alias("result"))
            )
        assert dict(zip(cases, (row["result"] for row in results))) == cases

    return check_cases


def test_utm_triple_is_the_last_three_of_at_least_four_fields(check):
    cases = {
        "220601_sale$app$push$A,B": ["app", "push", "A,B"],
        "220601_5$off$app$push$A": ["app", "push", "A"],
        "220601_sale$app$push$": ["app", "push", ""],
        "220601_sale$app$push": ["", "", ""],
        None: ["", "", ""],
    }
    check(lambda name: array(*names.utm_triple(name)), cases)


def test_one_off_date_requires_valid_ascii_date_and_label(check):
    invalid = [
        "220601_",
        "220601_\nx",
        "2206011_x",
        "220631_x",
        "２２０６０１_x",
        " 220601_x",
        None,
    ]
    cases = {"220601_x": date(2022, 6, 1), "000229_\r": date(2000, 2, 29)}
    check(names.one_off_date, cases | dict.fromkeys(invalid))


def test_name_problems_reports_naming_violations(check):
    cases = {
        "220601_sale$app$push$A,B": [],
        "weekly$app$push$two words": [],
        None: ["no_name"],
        "": ["no_name"],
        "220601-sale": ["no_utm", "bad_date_prefix"],
        "２２０６０１_x$app$$A, B": [
            "empty_utm_part",
            "padded_ab_name",
            "bad_date_prefix",
        ],
        "x$app$push$A \n": [],
    }
    check(names.name_problems, cases)


def test_label_words_exclude_date_prefix_and_utm_triple(check):
    cases = {
        "220601_Soldes d'été 특가 soldes$app$push$A": ["soldes", "été", "특가"],
        None: [],
    }
    check(names.label_words, cases)


def test_date_parsing_requires_exact_format(check):
    invalid = [
        "2022-6-1",
        "2022-06-31",
        "2022-06-01\n",
        "2022-06-01T15:00:00",
        "0000-01-01",
        "",
        None,
    ]
    check(dates.parse_day, {"2022-06-01": date(2022, 6, 1)} | dict.fromkeys(invalid))
    invalid = [
        "2022061",
        "20220631",
        "202206011",
        "2022-06-01",
        "２０２２０６０１",
        " 20220601",
        None,
    ]
    check(
        dates.parse_compact_day, {"20220601": date(2022, 6, 1)} | dict.fromkeys(invalid)
    )


def test_parse_instant_applies_offset_and_defaults_to_utc(check):
    cases = {
        "2022-06-01T10:00:00Z": at("2022-06-01T10:00:00"),
        "2022-06-01T10:00:00": at("2022-06-01T10:00:00"),
        "2022-06-01T10:00:00.250+09:00": at("2022-06-01T01:00:00.250"),
        "2022-06-01T10:00-0230": at("2022-06-01T12:30:00"),
        "2022-06-01": at("2022-06-01T00:00:00"),
    }
    invalid = ["2022-13-40T10:00:00Z", "2022", "10:00:00", "None", "", None]
    check(dates.parse_instant, cases | dict.fromkeys(invalid))


def test_parse_send_time_discards_suffix(check):
    valid = [
        "2022-06-01T10:00:00Z",
        "2022-06-01T10:00:00+09:00",
        "2022-06-01T10:00:00.1234Z",
    ]
    invalid = [
        "2022-06-01T10:00:00",
        "2022-06-01T10:00:00.123Z",
        "2022-06-01T24:00:00Z",
        None,
    ]
    cases = dict.fromkeys(valid, at("2022-06-01T10:00:00")) | dict.fromkeys(invalid)
    check(dates.parse_send_time, cases)


def test_business_day_boundary_is_3pm_utc(check):
    before, boundary, after = (
        at(f"2022-06-01T{t}") for t in ("14:59:59", "15:00:00", "15:00:01")
    )
    day, next_day = date(2022, 6, 1), date(2022, 6, 2)
    check(
        dates.business_day,
        {before: day, boundary: next_day, after: next_day},
        TIMESTAMP,
    )
    check(dates.send_day, {before: day, boundary: None, after: next_day}, TIMESTAMP)


def test_weeks_start_on_monday(check):
    monday = date(2022, 5, 30)
    check(dates.week_start, {monday: monday, date(2022, 6, 5): monday}, DATE)


def test_parse_counter_truncates_toward_zero(check):
    large_value = 2**62 + 1
    cases = {
        "12": 12,
        "2.9": 2,
        "-2.9": -2,
        "0.5": 0,
        "1.2E7": 12_000_000,
        str(large_value): large_value,
    }
    invalid = ["n/a", "", "true", "1e30", str(2**63), None]
    check(numbers.parse_counter, cases | dict.fromkeys(invalid))


def test_parse_amount_accepts_only_numeric_strings(check):
    invalid = ["NaN", "Infinity", "1d", "n/a", "", None]
    check(
        numbers.parse_amount,
        {"137.61": 137.61, "-1e2": -100.0} | dict.fromkeys(invalid),
    )


def test_channel_family_prefers_push_then_in_app(check):
    cases = {
        ("trigger_in_app_message", "ios_push"): "push",
        ("email", None, "trigger_in_app_message"): "inappmsg",
        ("webhook", "email"): "webhook",
        (): None,
    }
    check(channels.channel_family, cases, STRING_ARRAY)


def test_fold_trims_only_spaces_and_lowercases_only_ascii(check):
    check(text.fold, {"  Sale É🎁 ": "sale É🎁", "\tA": "\ta", None: None})


def test_date_range():
    cross_month_range = dates.DateRange.parse("2022-02-28/2022-03-01")
    assert list(cross_month_range) == [date(2022, 2, 28), date(2022, 3, 1)]
    assert dates.DateRange.parse("2022-06-01") == dates.DateRange.of(date(2022, 6, 1))
    with pytest.raises(ValueError, match="after its end"):
        dates.DateRange.parse("2022-06-02/2022-06-01")
