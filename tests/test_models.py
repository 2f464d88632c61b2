"""Test holdout accuracy on the sample tables and recovery of known effects in synthetic data."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from sendtally import schemas
from sendtally.models import open_rate, propensity, segments, themes
from sendtally.models.forecast import forecast_visits, forecast_totals
from sendtally.models.incrementality import incremental_revenue
from sendtally.models.media_mix import CHANNEL_FAMILIES
from sendtally.queries.models import fits
from sendtally.queries.statements import statement
from sendtally.sources.inputs import Inputs
from tests.rows import DAY, NOON, detail, email, make_fact, sale, series, make_session
from tests.support import (
    collect_dicts,
    make_dataframe,
    run_duckdb_sql,
    collect_sorted_tuples,
    write_inputs,
)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def sample(request, data_root):
    return str(data_root / request.param)


def test_propensity_auc_and_calibration_on_holdout_sessions(spark, sample, tmp_path):
    model_path = str(tmp_path / "model")
    scored_pdf = (
        fits.purchase_propensity(spark, sample, model_path=model_path)
        .toArrow()
        .to_pandas()
    )
    positives = scored_pdf.purchased.sum()
    negatives = (~scored_pdf.purchased).sum()
    auc = (
        scored_pdf.score.rank()[scored_pdf.purchased].mean() - (positives + 1) / 2
    ) / negatives
    assert scored_pdf.session_id.is_unique and scored_pdf.score.between(0, 1).all()
    assert auc >= 0.78
    assert scored_pdf.score.mean() == pytest.approx(
        scored_pdf.purchased.mean(), rel=0.3
    )

    edge_cases_df = make_dataframe(
        spark,
        schemas.SESSIONS,
        [{"session_id": 1}, make_session(2, source="?", pageviews=-5)],
    )
    rescored_df = propensity.score(PipelineModel.load(model_path), edge_cases_df)
    assert [0 < row["score"] < 1 for row in collect_dicts(rescored_df)] == [True, True]


def test_open_rate_model_beats_mean_baseline_on_holdout_sends(spark, sample, tmp_path):
    model_path = str(tmp_path / "model")
    holdout_pdf = (
        fits.push_open_rate_model(spark, sample, model_path=model_path)
        .toArrow()
        .to_pandas()
    )
    sends_df = open_rate.push_sends(Inputs(spark, sample)["campaign_analytics"])
    sends_pdf = sends_df.toArrow().to_pandas()
    baseline_mae = (
        (holdout_pdf.open_rate - sends_pdf.open_rate[sends_pdf.date < DAY].mean())
        .abs()
        .mean()
    )
    assert (
        len(holdout_pdf) == (sends_pdf.date >= DAY).sum()
        and holdout_pdf.predicted_rate.between(0, 1).all()
    )
    assert (
        holdout_pdf.open_rate - holdout_pdf.predicted_rate
    ).abs().mean() <= 0.9 * baseline_mae
    predictions_df = open_rate.predict(
        PipelineModel.load(model_path), sends_df.drop("open_rate")
    )
    assert predictions_df.where("predicted_rate BETWEEN 0 AND 1").count() == len(
        sends_pdf
    )


def test_push_sends_aggregates_distinct_valid_rows_per_platform(spark):
    opened_fact = make_fact(
        ios_push={"sent": 10, "total_opens": 4}, android_push={"sent": -1}
    )
    rows = [
        opened_fact,
        opened_fact,
        make_fact(ios_push={"sent": 30}),
        make_fact(None, ios_push={"sent": 5}),
    ]
    sends_df = open_rate.push_sends(make_dataframe(spark, schemas.FACTS, rows))
    assert collect_sorted_tuples(sends_df, "date", "id", "platform", "open_rate") == [
        (DAY, "c", "ios", 0.1)
    ]


def test_holdout_labels_do_not_leak_into_predictions(spark, tmp_path):
    lookback = timedelta(days=9)
    train_sessions = [
        make_session(n, start=NOON - lookback, pageviews=n, transactions=n % 3)
        for n in range(30)
    ]
    train_sends = [
        make_fact(str(n), "A", DAY - lookback, ios_push=dict(sent=50, total_opens=n))
        for n in range(9)
    ]
    results = []
    for label in (0, 1):
        folder = write_inputs(
            tmp_path / str(label),
            web_sessions=[
                *train_sessions,
                make_session(99, pageviews=4, transactions=label),
            ],
            campaign_analytics=[
                *train_sends,
                make_fact(ios_push={"sent": 2, "total_opens": label}),
            ],
        )
        [(score,)] = collect_sorted_tuples(
            fits.purchase_propensity(spark, folder), "score"
        )
        [(rate,)] = collect_sorted_tuples(
            fits.push_open_rate_model(spark, folder), "predicted_rate"
        )
        results.append((score, rate))
    assert results[0] == pytest.approx(results[1], rel=1e-9)


def test_saved_model_scores_new_sessions_without_training_data(spark, tmp_path):
    start = NOON - timedelta(days=9)
    train_sessions = [
        make_session(n, start=start, pageviews=n, transactions=n // 20)
        for n in range(30)
    ]
    new_sessions = [make_session(99, pageviews=2)]
    model_path = str(tmp_path / "model")
    scores = [
        collect_sorted_tuples(
            fits.purchase_propensity(spark, folder, model_path=model_path), "score"
        )
        for folder in (
            write_inputs(
                tmp_path / "first", web_sessions=train_sessions + new_sessions
            ),
            write_inputs(tmp_path / "second", web_sessions=new_sessions),
        )
    ]
    assert scores[0] == scores[1] < [(0.2,)]


def test_segments_are_compact_and_well_separated(spark, sample):
    result_pdf = fits.campaign_segments(spark, sample).toArrow().to_pandas()
    recipients = result_pdf.recipients
    features = np.c_[
        np.log(recipients),
        np.log(result_pdf.days),
        result_pdf.conversions / recipients,
        result_pdf.revenue / recipients,
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(result_pdf.segment) == set(range(5))
    centroids = np.array(
        [features[result_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == result_pdf.segment).mean() >= 0.95
    assert (
        squared_distances[result_pdf.index, result_pdf.segment].sum()
        <= 0.5 * (features**2).sum()
    )


@pytest.mark.parametrize("sizes", [[7], [7, 8, 9], [1000, 1001, 1002, 1003, 1]])
def test_few_distinct_feature_vectors_map_one_to_one_to_segments(spark, sizes):
    rows = [
        make_fact(f"{size}-{n}", unique_recipients=size)
        for size in sizes
        for n in range(3)
    ]
    result_df = segments.segment_campaigns(
        make_dataframe(spark, schemas.FACTS, [*rows, make_fact("unreached")])
    )
    pairs = set(collect_sorted_tuples(result_df, "recipients", "segment"))
    assert len(pairs) == len({segment for _, segment in pairs}) == len(sizes)


def test_media_mix_matches_least_squares_ridge_solution(spark, folder):
    features_by_key = {}
    for row in run_duckdb_sql(folder, statement("unique_facts")).to_pylist():
        if row["date"] and row["source"]:
            family = {"email": "email", "trigger_in_app_message": "inappmsg"}.get(
                row["channel"]
            )
            family = (
                "push" if row["ios_push"] or row["android_push"] else family or "other"
            )
            features = features_by_key.setdefault(
                (row["date"], row["source"]), [0, 0, 0, 0, 1]
            )
            features[CHANNEL_FAMILIES.index(family)] += (
                row["unique_recipients"] or 0
            ) / 1000
    revenue_by_key = dict.fromkeys(features_by_key, 0)
    for row in run_duckdb_sql(
        folder, "SELECT DISTINCT * FROM bi_conversions"
    ).to_pylist():
        if (row["date"], row["chnl_no"]) in revenue_by_key:
            revenue_by_key[row["date"], row["chnl_no"]] += (
                row["conversion_revenue"] or 0
            )
    design_matrix = np.vstack([*features_by_key.values(), np.eye(4, 5)])
    coefficients = np.linalg.lstsq(
        design_matrix, [*revenue_by_key.values(), 0, 0, 0, 0], rcond=None
    )[0]
    terms = sorted(zip([*CHANNEL_FAMILIES, "intercept"], coefficients))
    expected = [
        (term, pytest.approx(value, rel=1e-7), len(features_by_key))
        for term, value in terms
    ]
    assert collect_sorted_tuples(fits.media_mix_regression(spark, folder)) == expected


@pytest.mark.parametrize(("scale", "allowed"), [("sf0.01", 1.3), ("sf0.1", 0.75)])
def test_forecast_error_relative_to_per_source_mean_baseline(
    spark, data_root, scale, allowed
):
    folder = str(data_root / scale)
    cutoff_date = date(2022, 6, 12)
    sessions_sql = (
        f"{statement('unique_sessions')} WHERE source <> '' AND date IS NOT NULL"
    )
    sessions_pdf = run_duckdb_sql(folder, sessions_sql).to_pandas()
    train_pdf = sessions_pdf[sessions_pdf.date <= cutoff_date]
    holdout_pdf = sessions_pdf[sessions_pdf.date > cutoff_date]
    daily_means = train_pdf.source.value_counts() / (
        (cutoff_date - train_pdf.date.min()).days + 1
    )
    forecast_pdf = fits.traffic_forecast(spark, folder).toArrow().to_pandas()
    assert (
        len(forecast_pdf) == 14 * len(daily_means)
        and (forecast_pdf.forecast >= 0).all()
    )
    assert (
        forecast_pdf.sessions.sum() == holdout_pdf.source.isin(daily_means.index).sum()
    )
    baseline_error = (
        (forecast_pdf.sessions - forecast_pdf.source.map(daily_means)).abs().sum()
    )
    assert (
        forecast_pdf.sessions - forecast_pdf.forecast
    ).abs().sum() <= allowed * baseline_error


def test_forecast_captures_weekly_seasonality_and_ignores_spikes_and_future_data(spark):
    def baseline_count(day):
        return 6 if day.weekday() == 4 else 2

    counts = {
        day: baseline_count(day)
        for day in (DAY - timedelta(days_ago) for days_ago in range(38))
    }
    counts |= {DAY - timedelta(2): 90, DAY + timedelta(1): 50}
    days = [f"{day:%Y%m%d}" for day, count in counts.items() for _ in range(count)]
    rows = [make_session(n, day=day) for n, day in enumerate([*days, None, "20220631"])]
    sessions_df = make_dataframe(spark, schemas.SESSIONS, rows * 2)
    actual = collect_sorted_tuples(
        forecast_visits(sessions_df, DAY), "date", "forecast"
    )
    assert [forecast for _, forecast in actual] == pytest.approx(
        [baseline_count(day) for day, _ in actual]
    )


def test_oldest_training_day_affects_forecast(spark):
    def compute_total_forecast(oldest_count):
        counts = [*np.random.default_rng(0).poisson(12, 97), oldest_count]
        days = [
            DAY - timedelta(days_ago)
            for days_ago, count in enumerate(counts)
            for _ in range(count)
        ]
        rows = [make_session(n, day=f"{day:%Y%m%d}") for n, day in enumerate(days)]
        forecast_df = forecast_visits(
            make_dataframe(spark, schemas.SESSIONS, rows), DAY
        )
        return sum(row["forecast"] for row in collect_dicts(forecast_df))

    assert (
        compute_total_forecast(oldest_count=8)
        > compute_total_forecast(oldest_count=18) + 0.1
    )


@pytest.mark.parametrize("stray", [date(1900, 1, 1), date(2021, 12, 1)])
def test_old_outlier_date_does_not_create_spurious_trend(stray):
    totals = {
        DAY - timedelta(days_ago): 100 + days_ago % 5 for days_ago in range(98)
    } | {stray: 1}
    assert forecast_totals(totals, DAY, 14) == pytest.approx([102] * 14, rel=0.03)


def test_baseline_excludes_days_before_link_exists(spark, tmp_path):
    """Active links earn a baseline of 10 a day. Only the "late" and "busy" sends add lift."""
    days = [DAY + timedelta(offset) for offset in range(-60, 21)]
    link_ages = {"late": 28, "dud": 28, "busy": 7, "held": 28}
    sales = [
        sale(10.0, link, day) for link, age in link_ages.items() for day in days[-age:]
    ]
    sales += [sale(500.0, "late"), sale(40.0, "busy", days[-1]), sale(900.0, "held")]
    sends = [
        make_fact("late", "late"),
        make_fact("dud", "dud"),
        make_fact("busy", "busy", days[-7]),
    ]
    control_group = email(0, "Control Group")
    folder = write_inputs(
        tmp_path,
        campaign_analytics=[
            *sends,
            make_fact("measured", "held"),
            make_fact("declared", "held"),
        ],
        web_sessions=[
            make_session(n, None, day=f"{day:%Y%m%d}") for n, day in enumerate(days)
        ],
        bi_conversions=sales,
        series_responses=[
            series(1, "measured", control_group),
            series(2, "measured", ""),
        ],
        detail_responses=[
            detail(1, "declared", {"messages": [{"name": "Control Group"}]})
        ],
    )
    result_df = fits.incremental_revenue_estimate(spark, folder)
    assert collect_sorted_tuples(
        result_df, "id", "incremental_revenue", "quiet_days", "borrowed"
    ) == [
        ("busy", pytest.approx(40), 0, True),
        ("dud", pytest.approx(0), 21, False),
        ("late", pytest.approx(500), 21, False),
    ]


def test_placebo_sends_have_near_zero_incremental_revenue(spark):
    rng = np.random.default_rng(0)
    demand = {DAY + timedelta(offset): 3 + offset % 7 for offset in range(-60, 10)}
    days = [f"{day:%Y%m%d}" for day, count in demand.items() for _ in range(count)]
    sales = [
        sale(float(rng.poisson(link * count)), str(link), day)
        for link in range(5, 45)
        for day, count in list(demand.items())[link:]
    ]
    result_pdf = incremental_revenue(
        make_dataframe(
            spark,
            schemas.FACTS,
            [make_fact(str(link), str(link)) for link in range(5, 45)],
        ),
        make_dataframe(
            spark,
            schemas.SESSIONS,
            [make_session(n, None, day=day) for n, day in enumerate(days)],
        ),
        make_dataframe(spark, schemas.SALES, sales),
    ).toPandas()
    assert (
        result_pdf.incremental_revenue.abs().sum()
        < 0.05 * result_pdf.booked_revenue.sum()
    )


def test_incremental_revenue_recovers_known_effect(spark):
    """Both links earn 10 per untagged visit, even on the peak day. Only A's send adds lift."""
    demand = {DAY + timedelta(offset): 2 for offset in range(-20, 20)} | {DAY: 9}
    days = [f"{day:%Y%m%d}" for day, count in demand.items() for _ in range(count)]
    sessions = [make_session(n, link=None, day=day) for n, day in enumerate(days)] + [
        make_session(-1)
    ]
    sales = [
        sale(10.0 * count, link, day) for day, count in demand.items() for link in "AB"
    ]
    sales += [
        sale(300.0),
        sale(100.0, day=DAY + timedelta(1)),
        sale(5.0, day=None),
        sale(None),
    ]
    facts = [
        make_fact("big", unique_recipients=75),
        make_fact("small", unique_recipients=25),
    ]
    facts += [make_fact("dud", "B")]
    result_df = incremental_revenue(
        make_dataframe(
            spark,
            schemas.FACTS,
            [*facts, facts[0], make_fact(None), make_fact("untracked", "")],
        ),
        make_dataframe(spark, schemas.SESSIONS, sessions * 2),
        make_dataframe(spark, schemas.SALES, sales * 2),
    )
    expected = {"big": 300, "small": 100, "dud": 0}
    assert dict(
        collect_sorted_tuples(result_df, "id", "incremental_revenue")
    ) == pytest.approx(expected, abs=1e-6)


def test_themes_recover_known_topics_in_multilingual_names(spark):
    topics = ["flash sale", "봄맞이 할인", "Soldes d'été"]
    products = ["toys", "linen", "denim", "paper"]
    rows = [
        {
            "id": f"{topic}/{product}",
            "name": f"220601_{product} {topic}$app$push${product}",
            "tags": [None],
        }
        for topic in topics
        for product in products
    ]
    rows += [
        {"id": "unique", "name": "zzz", "tags": ["t"]},
        {"id": "unnamed"},
        {"name": "no id"},
    ]
    themed_df = themes.assign_themes(
        make_dataframe(spark, schemas.CAMPAIGNS, rows * 2), themes=3
    )
    facts_df = make_dataframe(
        spark, schemas.FACTS, [make_fact("flash sale/toys", revenue=2.5)] * 2
    )
    report_df = themes.results_by_theme(themed_df, facts_df)
    assert collect_sorted_tuples(
        report_df, "top_words", "campaigns", "untagged_campaigns", "untagged_revenue"
    ) == [
        (None, 2, 1, 0),
        ("flash sale", 4, 4, 2.5),
        ("soldes été", 4, 4, 0),
        ("봄맞이 할인", 4, 4, 0),
    ]


def test_distinct_names_get_separate_themes_when_fewer_than_theme_count(spark):
    words = ["red", "green", "blue", "linen", "denim", "paper", "toys"]
    names = [" ".join(words[:length]) for length in (5, 6, 7)]
    rows = [{"id": f"{name}/{n}", "name": name} for name in names for n in range(2)]
    themed_df = themes.assign_themes(
        make_dataframe(spark, schemas.CAMPAIGNS, rows), themes=12
    )
    assert (
        collect_sorted_tuples(themed_df.groupBy("theme").count(), "count") == [(2,)] * 3
    )


@pytest.mark.parametrize("features", [100, 2**18])
def test_every_campaign_that_shares_a_word_has_a_theme(spark, features):
    word_expr = "translate(string(id DIV 2 + 10), '0123456789', 'abcdefghij')"
    catalogue_df = spark.range(50_000).selectExpr(
        "string(id) AS id", f"{word_expr} AS name"
    )
    themed_df = themes.assign_themes(catalogue_df.to(schemas.CAMPAIGNS), 3, features)
    assert (
        themed_df.where(f"theme != {themes.NO_THEME} AND top_words != ''").count()
        == 50_000
    )


def test_propensity_uses_deep_landing_page_path_segments(spark):
    def make_landing_session(session_id, last_segment, **totals):
        return make_session(session_id, **totals) | {
            "landing_page": f"/shop/toys/wood/{last_segment}"
        }

    train_sessions = [
        make_landing_session(n, n % 2, transactions=n % 2) for n in range(40)
    ]
    model = propensity.train(make_dataframe(spark, schemas.SESSIONS, train_sessions))
    test_df = make_dataframe(
        spark, schemas.SESSIONS, [make_landing_session(n, n) for n in range(2)]
    )
    (_, non_buyer_score), (_, buyer_score) = collect_sorted_tuples(
        propensity.score(model, test_df), "session_id", "score"
    )
    assert non_buyer_score < 0.1 < 0.9 < buyer_score
