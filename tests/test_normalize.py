"""Test the rules that normalize data points to fact rows, for a campaign with UTM name ``A,B``."""

import pytest

from sendtally import schemas
from sendtally.operators.facts import flatten_push
from sendtally.operators.normalize import fact_rows, extract_metrics
from sendtally.sources.series import daily_points
from tests.rows import DAY, NAME, point, series
from tests.support import collect_dicts, make_dataframe, collect_sorted_tuples

IN_APP = "trigger_in_app_message"


def make_variation(name, **metrics):
    return {"variation_name": name, **metrics}


def make_single_variation_row(channel, variation, utm_name, **figures):
    return dict(
        channel=channel, variation_name=variation, utm_campaign_name=utm_name, **figures
    )


def make_multi_variation_row(channel, **figures):
    return dict(
        channel=channel, utm_campaign_name="A,B", conversions=9, revenue=1.5, **figures
    )


CASES = {
    "listed variations are tracked under their own names": (
        {
            "email": [
                make_variation("A", sent=10, opens=0),
                make_variation("B", sent=5, conversions=2, revenue="3.5"),
            ]
        },
        [
            make_single_variation_row("email", "A", "A", sent=10),
            make_single_variation_row(
                "email", "B", "B", sent=5, conversions=2, revenue=3.5
            ),
        ],
    ),
    "another variation keeps the whole UTM name": (
        {"email": [make_variation("C", sent=3)]},
        [make_single_variation_row("email", "C", "A,B", sent=3)],
    ),
    "an unnamed variation loses the UTM name, and a webhook has no clicks": (
        {"webhook": [{"sent": 3, "clicks": 2}]},
        [make_single_variation_row("webhook", "", "", sent=3)],
    ),
    "the control group is dropped": (
        {"email": [make_variation("Control Group", sent=9)]},
        [],
    ),
    "idle variations are dropped with their conversions": (
        {
            "email": [
                make_variation("A", sent=0, conversions=4),
                make_variation("B"),
                {"sent": None},
                {"sent": 0.5},
            ]
        },
        [],
    ),
    "quoted, fractional and negative counters count": (
        {"email": [make_variation("A", sent="-12", opens=2.7, clicks="n/a")]},
        [make_single_variation_row("email", "A", "A", sent=-12, opens=2)],
    ),
    "a push fills its own struct only": (
        {"ios_push": [make_variation("A", sent=7, bounces=1)]},
        [make_single_variation_row("ios_push", "A", "A", ios_sent=7, ios_bounces=1)],
    ),
    "in-app messages go by impressions": (
        {
            IN_APP: [
                make_variation("A", impressions=4, sent=1),
                make_variation("B", impressions=0, sent=1),
            ]
        },
        [make_single_variation_row(IN_APP, "A", "A", impressions=4)],
    ),
    "an unknown channel gives nothing": ({"sms": [make_variation("A", sent=1)]}, []),
    "several channels give their first variations and the day's outcomes": (
        {
            "ios_push": [{"sent": 2, "conversions": 1}, {"sent": 9}],
            "android_push": [{"sent": 3}],
        },
        [make_multi_variation_row("ios_push,android_push", ios_sent=2, android_sent=3)],
    ),
    "an idle platform is skipped, and a leading control group counts": (
        {
            "ios_push": [{"sent": 0}],
            "android_push": [make_variation("Control Group", sent=3)],
        },
        [make_multi_variation_row("ios_push,android_push", android_sent=3)],
    ),
    "an empty channel hides the later ones": (
        {"ios_push": [], "android_push": [{"sent": 3}]},
        [],
    ),
    "an empty channel does not hide the earlier ones": (
        {"ios_push": [{"sent": 3}], "email": [], "android_push": [{}]},
        [make_multi_variation_row("ios_push,email,android_push", ios_sent=3)],
    ),
    "a channel without sent drops the day": (
        {"ios_push": [{"sent": 2}], IN_APP: [{"impressions": 4}]},
        [],
    ),
    "several channels need a push": (
        {"email": [{"sent": 2}], "webhook": [{"sent": 3}]},
        [],
    ),
    "other channels beside a push add no figures": (
        {"email": [{"sent": 3}], "ios_push": [{"sent": 2}]},
        [make_multi_variation_row("email,ios_push", ios_sent=2)],
    ),
}


@pytest.fixture(scope="module")
def figures(spark):
    responses = [
        series(
            index,
            case,
            point(messages, conversions=9, revenue=1.5, unique_recipients=0),
        )
        for index, (case, (messages, _)) in enumerate(CASES.items())
    ]
    return extract_metrics(
        daily_points(make_dataframe(spark, schemas.SERIES_RESPONSES, responses))
    )


@pytest.fixture(scope="module")
def facts(spark, figures):
    campaigns_df = make_dataframe(
        spark, schemas.CAMPAIGNS, [{"id": case, "name": NAME} for case in CASES]
    )
    return collect_dicts(
        flatten_push(fact_rows(campaigns_df, figures)).orderBy("variation_name")
    )


@pytest.mark.parametrize("case", CASES)
def test_normalization_rule_produces_expected_rows(facts, case):
    common_fields = {
        "date": DAY,
        "id": case,
        "original_name": NAME,
        "utm_campaign_source": "app",
        "utm_campaign_medium": "push",
    }
    actual = [
        {k: v for k, v in row.items() if v is not None}
        for row in facts
        if row["id"] == case
    ]
    assert actual == [common_fields | row for row in CASES[case][1]]


def test_only_invalid_points_have_rejection_reason_and_raw_body(figures):
    assert collect_sorted_tuples(
        figures.filter("reason IS NOT NULL AND body IS NOT NULL"), "id", "reason"
    ) == [
        ("a channel without sent drops the day", "missing_sent"),
        ("an unknown channel gives nothing", "unknown_channel"),
    ]
    assert figures.filter("(reason IS NULL) <> (body IS NULL)").isEmpty()
