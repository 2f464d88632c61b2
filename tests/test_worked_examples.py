"""Tests for dashboard metrics, attribution rules and experiments against hand-computed values."""

import math
from datetime import date, timedelta

import pytest

from sendtally import schemas
from sendtally.analytics import credit, experiments, journeys, performance, traffic
from sendtally.analytics.worklist import pending_requests
from tests.rows import (
    DAY,
    NAME,
    NOON,
    detail,
    email,
    make_fact,
    page,
    point,
    sale,
    series,
    make_session,
)
from tests.support import make_dataframe, collect_sorted_tuples

MONDAY = date(2022, 5, 30)


@pytest.fixture
def facts(spark):
    """Return a factory that builds a facts DataFrame with the first row duplicated."""
    return lambda *rows: make_dataframe(spark, schemas.FACTS, [*rows, rows[0]])


@pytest.fixture
def sessions(spark):
    """Return a factory that builds a sessions DataFrame with every row duplicated."""
    return lambda *rows: make_dataframe(spark, schemas.SESSIONS, rows * 2)


def after(days):
    return DAY + timedelta(days)


def make_session_after(days, session_id, utm_campaign="A", **fields):
    time_fields = {"start": NOON + timedelta(days), "day": f"{after(days):%Y%m%d}"}
    return make_session(session_id, utm_campaign, **time_fields, **fields)


def make_variant_fact(campaign_id, name, recipients, conversions=0):
    metrics = {"unique_recipients": recipients, "conversions": conversions}
    return make_fact(campaign_id, variation_name=name, **metrics)


def test_shared_traffic_is_weighted_by_recipients_or_split_evenly(facts, sessions):
    facts_df = facts(
        make_fact("a", unique_recipients=30),
        make_fact("b", unique_recipients=10),
        make_fact("c", "B", unique_recipients=-5),
        make_fact("d", "B"),
        make_fact("", unique_recipients=99),
        make_fact("e", ""),
    )
    attributed_df = credit.attribute_traffic_by_recipients(
        facts_df,
        sessions(make_session(1, revenue=8), make_session(2), make_session(3, "B")),
    )
    assert collect_sorted_tuples(
        attributed_df, "id", "claimants", "share", "sessions", "web_revenue"
    ) == [
        ("a", 2, 0.75, 1.5, 6),
        ("b", 2, 0.25, 0.5, 2),
        ("c", 2, 0.5, 0.5, 0),
        ("d", 2, 0.5, 0.5, 0),
    ]


def test_traffic_is_attributed_to_latest_send_within_six_day_lookback(facts, sessions):
    sessions_df = sessions(
        *(make_session_after(days, days) for days in (-1, 0, 1, 2, 8, 9))
    )
    attributed_df = credit.attribute_traffic_to_latest_send(
        facts(make_fact(), make_fact(day=after(2))), sessions_df
    )
    expected = [(DAY, 0, 1), (DAY, 1, 1), (after(2), 0, 1), (after(2), 6, 1)]
    assert (
        collect_sorted_tuples(attributed_df, "send_date", "lag_days", "sessions")
        == expected
    )


def test_unmatched_traffic_is_classified_as_unknown_key_or_date_mismatch(
    facts, sessions
):
    sessions_df = sessions(
        make_session(1),
        make_session_after(3, 2, revenue=7),
        make_session(3, "a"),
        make_session(4, ""),
    )
    unmatched_df = credit.find_unmatched_traffic(facts(make_fact()), sessions_df).drop(
        "source", "medium"
    )
    assert collect_sorted_tuples(unmatched_df) == [
        ("A", "other_day", 1, 7, after(3), after(3)),
        ("a", "unknown_key", 1, 0, DAY, DAY),
    ]


def test_reconciles_revenue_across_facts_sessions_and_sales(spark, facts, sessions):
    sales_df = make_dataframe(
        spark, schemas.SALES, [sale(5.0), sale(5.0), sale(-1.0), sale(None, "B")]
    )
    facts_df = facts(make_fact(revenue=2.0), make_fact(link=""))
    sessions_df = sessions(make_session(1, revenue=3_000_000))
    assert collect_sorted_tuples(
        credit.reconcile_revenue(facts_df, sessions_df, sales_df).drop("date", "source")
    ) == [
        ("A", 2.0, 3.0, 4.0, 3),
        ("B", None, None, 0.0, 1),
    ]


def test_report_overcount_is_broken_down_by_cause(spark, facts):
    sessions_df = make_dataframe(
        spark, schemas.SESSIONS, [make_session(1, visits=1), make_session(2, visits=1)]
    )
    sales_df = make_dataframe(spark, schemas.SALES, [sale(1.0), sale(2.0)])
    facts_df = facts(
        make_fact("loaded twice"), make_fact("same key"), make_fact(day=after(1))
    )
    overcount_df = credit.explain_report_overcount(facts_df, sessions_df, sales_df)
    assert collect_sorted_tuples(overcount_df) == [
        (DAY, 12, 4, 2, 6.0),
        (after(1), 0, 0, 0, None),
    ]


def test_ab_significance_uses_first_variant_by_name_as_baseline(facts):
    variants_df = facts(
        make_variant_fact("a", "B", 100, 30),
        make_variant_fact("a", "A", 100, 10),
        make_variant_fact("a", "impossible", 5, 6),
        make_variant_fact("flat", "A", 10),
        make_variant_fact("flat", "B", 10),
        make_variant_fact("alone", "A", 10, 1),
    )
    assert collect_sorted_tuples(
        experiments.ab_significance(variants_df), "id", "baseline", "z", "significant"
    ) == [
        ("a", "A", pytest.approx(0.2 / math.sqrt(0.2 * 0.8 * 0.02)), True),
        ("flat", "A", None, False),
    ]


def test_variant_without_recipients_triggers_sample_ratio_mismatch(facts):
    sample_sizes = {"a": [1000, None], "b": [1000, 1000, 0], "even": [510, 490]}
    sample_sizes |= {"idle": [0, 0], "alone": [9]}
    variants = [
        make_variant_fact(key, str(n), size)
        for key, sizes in sample_sizes.items()
        for n, size in enumerate(sizes)
    ]
    result_df = experiments.sample_ratio_check(facts(*variants))
    assert collect_sorted_tuples(result_df, "id", "arms", "chi_square", "uneven") == [
        ("a", 2, pytest.approx(1000), True),
        ("b", 3, pytest.approx(1000), True),
        ("even", 2, pytest.approx(0.4), False),
    ]


def test_lift_requires_holdout_with_conversions(spark):
    def make_body(*holdout_conversions):
        groups = [
            ("A", 100, 6),
            *(
                ("Control Group", 50, conversions)
                for conversions in holdout_conversions
            ),
        ]
        field_names = ("variation_name", "unique_recipients", "conversions")
        return point({"sms": [dict(zip(field_names, group)) for group in groups]})

    rows = [
        series(1, "a", make_body(1)),
        series(2, "b", make_body(0)),
        series(3, "c", make_body()),
    ]
    lift = experiments.holdout_lift(
        make_dataframe(spark, schemas.SERIES_RESPONSES, rows)
    )
    assert collect_sorted_tuples(lift, "id", "expected_conversions", "lift") == [
        ("a", 2, 3),
        ("b", 0, None),
    ]


def test_pending_requests_include_only_missing_and_failed_responses(spark):
    details = [detail(1, "a", {"messages": {}}), detail(2, "b", {"message": "busy"})]
    metrics = [
        series(1, "a", email(1)),
        series(2, "a", ""),
        series(3, "b", point({"fax": []})),
    ]
    pages = [page(0, [{}]), page(2, [{}]), page(0, [], 3, listing_id=2)]
    pending_df = pending_requests(
        make_dataframe(
            spark,
            schemas.CAMPAIGNS,
            [{"id": key, "name": NAME} for key in ("a", "a", "b", "")],
        ),
        make_dataframe(spark, schemas.LIST_PAGES, pages),
        make_dataframe(spark, schemas.DETAIL_RESPONSES, details),
        make_dataframe(spark, schemas.SERIES_RESPONSES, metrics),
    )
    assert collect_sorted_tuples(pending_df) == [
        ("detail_responses", "no_payload", None, None, "b", None),
        ("list_pages", "no_response", 1, 1, None, None),
        ("series_responses", "empty_body", None, None, "a", DAY),
    ]


def test_funnel_rolls_up_channels_and_returns_null_rates_without_messages(facts):
    facts_df = facts(
        make_fact(channel="email", sent=10, unique_opens=5, clicks=2),
        make_fact(channel="ios_push", ios_push={"sent": 30, "total_opens": 3}),
        make_fact(channel="idle", conversions=1),
        make_fact(channel="email", day=None, sent=99),
    )
    funnel = performance.channel_funnel(facts_df).filter("week IS NULL")
    assert collect_sorted_tuples(
        funnel, "channel", "messages", "open_rate", "click_rate", "conversion_rate"
    ) == [
        (None, 40, 0.2, 0.05, 0.025),
        ("email", 10, 0.5, 0.2, 0),
        ("idle", 0, None, None, None),
        ("ios_push", 30, 0.1, 0, 0),
    ]


def test_weekly_top_campaigns_breaks_ties_by_lowest_id(facts):
    rows = (make_fact(key, conversions=count) for key, count in zip("cba", (4, 3, 3)))
    ranked_df = performance.weekly_top_campaigns(
        facts(*rows, make_fact("d", medium=None)), places=2
    )
    assert collect_sorted_tuples(
        ranked_df, "week", "medium", "place", "id", "conversion_share"
    ) == [
        (MONDAY, None, 1, "d", None),
        (MONDAY, "push", 1, "c", 0.4),
        (MONDAY, "push", 2, "a", 0.3),
    ]


def test_rolling_window_spans_seven_calendar_days(facts):
    facts_df = facts(
        make_fact(unique_recipients=10, conversions=1, revenue=2.0),
        make_fact(day=after(6), conversions=3),
        make_fact(day=after(7), revenue=0.5),
    )
    rolling_df = performance.rolling_metrics(facts_df)
    assert collect_sorted_tuples(
        rolling_df, "date", "rate_7d", "revenue_to_date", "days_since_previous"
    ) == [
        (DAY, 0.1, 2.0, None),
        (after(6), 0.4, 2.0, 6),
        (after(7), None, 2.5, 1),
    ]


def test_day_adjusted_rates_handle_far_future_date(facts):
    facts_df = facts(
        make_variant_fact("a", "A", 10, 1),
        make_variant_fact("b", "A", 10, 5) | {"date": date.max},
    )
    adjusted_rates = collect_sorted_tuples(
        performance.day_adjusted_rates(facts_df), "id", "adjusted_rate"
    )
    assert adjusted_rates == [("a", pytest.approx(0.1)), ("b", pytest.approx(0.5))]


def test_campaign_is_counted_once_per_normalized_tag(spark, facts):
    rows = [
        {"id": "c", "tags": [" Sale", "sale", None, " "]},
        {"id": "d", "tags": ["SALE", "x"]},
    ]
    catalogue = make_dataframe(spark, schemas.CAMPAIGNS, rows)
    tags = performance.tag_performance(catalogue, facts(make_variant_fact("c", "A", 7)))
    assert collect_sorted_tuples(
        tags, "tag", "campaigns", "active_campaigns", "recipients"
    ) == [
        ("sale", 2, 1, 7),
        ("x", 1, 0, 0),
    ]


def test_cohort_starts_at_first_campaign_session(sessions):
    sessions_df = sessions(
        make_session_after(-1, 1, None, revenue=99),
        make_session(2),
        make_session_after(4, 3, None),
        make_session_after(5, 4, None, revenue=6),
        make_session(5, visitor=2),
        make_session(6, None, visitor=3),
    )
    assert collect_sorted_tuples(journeys.cohort_retention(sessions_df)) == [
        (MONDAY, "app", 0, 2, 2, 0, 0),
        (MONDAY, "app", 1, 2, 1, 1, 6),
    ]


def test_audience_fatigue_counts_touches_within_seven_day_lookback(sessions):
    sessions_df = sessions(
        *(make_session(n) for n in range(3)),
        make_session_after(7, 3, bounces=1),
        make_session_after(8, 4, revenue=1),
        make_session_after(8, 5, None),
    )
    fatigue_df = journeys.audience_fatigue(sessions_df).drop("bounces", "purchases")
    assert collect_sorted_tuples(fatigue_df) == [
        (0, 3, 0, 0),
        (1, 1, 0, 1),
        (2, 1, 1, 0),
    ]


def test_anomaly_scores_zero_fill_missing_days_and_require_nonzero_variance(sessions):
    days = [0, 1, 2, 2, 2, 4]
    sessions_df = sessions(*(make_session_after(day, n) for n, day in enumerate(days)))
    scored_df = traffic.detect_anomalies(sessions_df, baseline_days=2)
    assert collect_sorted_tuples(
        scored_df, "date", "sessions", "baseline_mean", "z"
    ) == [
        (after(2), 3, 1, None),
        (after(3), 0, 2, pytest.approx(-2 / math.sqrt(2))),
        (after(4), 1, 1.5, pytest.approx(-0.5 / math.sqrt(4.5))),
    ]
