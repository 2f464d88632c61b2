"""Test iterative and approximate analyses against brute force, and sliced histories against SQL."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pytest

from sendtally import schemas
from sendtally.analytics import feeds, journeys, markov
from sendtally.operators.catalogue import name_history
from sendtally.queries.performance.reports import day_adjusted_conversion_rates
from sendtally.queries.statements import statement
from sendtally.queries.traffic import jobs as traffic
from sendtally.sources.inputs import Inputs
from tests.rows import NOON, make_session
from tests.support import (
    assert_same_rows,
    collect_dicts,
    make_dataframe,
    run_duckdb_sql,
    collect_sorted_tuples,
)


def run_sql_statement(folder, name):
    return run_duckdb_sql(folder, statement(name)).to_pylist()


@pytest.mark.parametrize(
    ("analysis", "table", "name"),
    [
        (journeys.last_touch, "web_sessions", "last_touch_attribution"),
        (journeys.multi_touch, "web_sessions", "multi_touch_attribution"),
        (feeds.restatements, "series_responses", "metric_restatements"),
        (name_history, "campaign_edits", "campaign_name_history"),
    ],
)
def test_sliced_histories_match_reference_sql(spark, folder, analysis, table, name):
    result_df = analysis(Inputs(spark, folder)[table], slice_rows=15)
    assert_same_rows(result_df.toArrow(), run_duckdb_sql(folder, statement(name)))


def test_attribution_window_is_exactly_thirty_days(spark):
    lookback = timedelta(days=30)
    microsecond = timedelta(microseconds=1)
    sessions = [
        make_session(1, "too old", start=NOON - lookback - microsecond),
        make_session(2, "oldest", start=NOON - lookback),
        make_session(3, "recent", start=NOON - lookback + timedelta(days=7)),
        make_session(4, None, revenue=600),
        make_session(5, "same time but later"),
    ]
    attribution_df = journeys.multi_touch(
        make_dataframe(spark, schemas.SESSIONS, sessions)
    ).drop("source", "medium")
    assert collect_sorted_tuples(attribution_df) == [
        ("oldest", 1, 600, 300, pytest.approx(200)),
        ("recent", 1, 0, 300, pytest.approx(400)),
    ]


def compute_conversion_probability(transitions, removed_state=None):
    states = sorted({origin for origin, _ in transitions} - {removed_state}, key=str)
    outgoing_counts = Counter(origin for origin, _ in transitions.elements())
    probabilities = np.array(
        [
            [transitions[a, b] / outgoing_counts[a] for b in [*states, True]]
            for a in states
        ]
    )
    return np.linalg.solve(
        np.eye(len(states)) - probabilities[:, :-1], probabilities[:, -1]
    )[states.index(())]


@pytest.mark.parametrize("block_sources", [3, 256])
def test_removal_effects_match_per_source_markov_solution(spark, folder, block_sources):
    """Paths start in state ``()`` and end in ``True`` (converted) or ``False`` (not converted)."""
    sessions = run_sql_statement(folder, "unique_sessions")
    transitions, state_by_visitor = Counter(), {}
    for row in sorted(
        sessions, key=lambda row: (row["visit_start"], row["session_id"])
    ):
        state = row["source"] or markov.UNSET
        transitions[state_by_visitor.pop(row["visitor_id"], ()), state] += 1
        if row["purchased"]:
            transitions[state, True] += 1
        else:
            state_by_visitor[row["visitor_id"]] = state
    transitions.update((state, False) for state in state_by_visitor.values())
    session_counts = Counter(row["source"] or markov.UNSET for row in sessions)
    effects = {
        source: 1
        - compute_conversion_probability(transitions, source)
        / compute_conversion_probability(transitions)
        for source in session_counts
    }
    purchases_per_effect = sum(row["purchased"] for row in sessions) / sum(
        effects.values()
    )

    result_df = markov.removal_effects(
        Inputs(spark, folder)["web_sessions"], block_sources, 50
    )
    assert collect_sorted_tuples(result_df) == [
        (
            source,
            session_counts[source],
            pytest.approx(effect, abs=1e-9),
            pytest.approx(effect * purchases_per_effect, abs=1e-6),
        )
        for source, effect in sorted(effects.items())
    ]


def test_removal_effects_handle_many_sources_and_cyclic_crawler_path(spark):
    rng = np.random.default_rng(0)
    paths = [[f"s{n}" for n in rng.integers(1000, size=8)] for _ in range(1500)]
    paths.append(["s1", *["ping", "pong"] * 3000, "s2"])
    rows, transitions = [], Counter()
    for visitor, path in enumerate(paths):
        converted = visitor % 5 == 0
        transitions.update(zip([(), *path], [*path, converted]))
        rows += [
            make_session(len(rows) + n, visitor=visitor, source=s)
            for n, s in enumerate(path)
        ]
        rows[-1]["totals"] = {"transactions": int(converted)}
    result_df = markov.removal_effects(make_dataframe(spark, schemas.SESSIONS, rows))
    effects = dict(collect_sorted_tuples(result_df, "source", "removal_effect"))
    assert effects.keys() == set().union(*paths)
    baseline_probability = compute_conversion_probability(transitions)
    for source in ("s2", "s500", "ping"):
        expected = (
            1
            - compute_conversion_probability(transitions, source) / baseline_probability
        )
        assert effects[source] == pytest.approx(expected, rel=1e-7)


def test_solver_converges_on_long_crawler_cycle():
    """A crawler cycles through 60 sources 500 times. Removing any one loses its only purchase."""
    cycle_edges = [
        (str(n), str((n + 1) % 60), 500 - (n == 59), int(n == 58), True)
        for n in range(60)
    ]
    columns = zip(*cycle_edges, (None, "0", 1, 0, True))
    transitions = pa.table(
        list(map(list, columns)), ["origin", "target", "moves", "purchases", "own"]
    )
    assert markov.lost_purchases(transitions)["lost"].to_pylist() == pytest.approx(
        [1] * 60
    )


def test_removal_effects_are_null_without_a_purchase(spark):
    sessions_df = make_dataframe(
        spark, schemas.SESSIONS, [make_session(1), make_session(2, source="")]
    )
    effects_df = markov.removal_effects(sessions_df)
    assert collect_sorted_tuples(effects_df) == [
        (markov.UNSET, 1, None, None),
        ("app", 1, None, None),
    ]


def test_day_adjusted_rates_match_ten_reference_iterations(spark, folder):
    daily_totals = run_sql_statement(folder, "campaign_day_totals")
    daily_totals = [
        row for row in daily_totals if row["recipients"] > 0 and row["conversions"] >= 0
    ]

    def fit_factors(group_column, weight_column, weights):
        observed, expected = Counter(), Counter()
        for row in daily_totals:
            observed[row[group_column]] += row["conversions"]
            expected[row[group_column]] += (
                row["recipients"] * weights[row[weight_column]]
            )
        return {
            key: observed[key] / expected[key] if expected[key] else 0
            for key in observed
        }

    day_factors = defaultdict(lambda: 1)
    for _ in range(10):
        rates = fit_factors("id", "date", day_factors)
        day_factors = fit_factors("date", "id", rates)
    result_df = day_adjusted_conversion_rates(spark, folder)
    assert dict(
        collect_sorted_tuples(result_df, "id", "adjusted_rate")
    ) == pytest.approx(rates, rel=1e-9)
    assert dict(collect_sorted_tuples(result_df, "id", "days")) == Counter(
        row["id"] for row in daily_totals
    )


def assert_estimates_within_tolerance(estimates, audiences):
    assert estimates.keys() == audiences.keys()
    errors = [
        (abs(estimates[key] - len(visitors)), len(visitors))
        for key, visitors in audiences.items()
    ]
    assert all(error <= max(5, 0.15 * size) for error, size in errors)
    assert np.mean([error <= max(2, 0.05 * size) for error, size in errors]) >= 0.95


def test_campaign_reach_is_close_to_the_exact_count(spark, folder):
    visitors_by_key = defaultdict(set)
    keys_by_campaign = defaultdict(set)
    for row in run_sql_statement(folder, "unique_sessions"):
        if row["tagged"]:
            visitors_by_key[row["source"], row["medium"], row["campaign"]].add(
                row["visitor_id"]
            )
    for row in run_sql_statement(folder, "unique_facts"):
        join_key = row["source"], row["medium"], row["campaign"]
        if row["id"] is not None and join_key in visitors_by_key:
            keys_by_campaign[row["id"]].add(join_key)
    result_rows = collect_dicts(traffic.approx_campaign_reach(spark, folder))
    audiences = {
        campaign_id: set().union(*map(visitors_by_key.get, keys))
        for campaign_id, keys in keys_by_campaign.items()
    }
    assert_estimates_within_tolerance(
        {row["id"]: row["visitors"] for row in result_rows}, audiences
    )
    assert all(
        row["keys_visited"] == len(keys_by_campaign[row["id"]]) for row in result_rows
    )


def test_reach_rollup_is_close_to_the_exact_counts(spark, folder):
    audiences = defaultdict(set)
    days_by_group = defaultdict(set)
    for row in run_sql_statement(folder, "unique_sessions"):
        if (source := row["source"]) and (day := row["date"]):
            week = day - timedelta(day.weekday())
            for group in [
                ("source_week", source, week),
                ("source", source, None),
                ("week", None, week),
                ("all", None, None),
            ]:
                audiences[group].add(row["visitor_id"])
                days_by_group[group].add(day)
    result_rows = collect_sorted_tuples(traffic.approx_reach_rollup(spark, folder))
    assert_estimates_within_tolerance(
        {row[:3]: row[4] for row in result_rows}, audiences
    )
    assert all(row[3] == len(days_by_group[row[:3]]) for row in result_rows)


def test_order_value_quantiles_are_within_half_a_percent_in_rank(spark, folder):
    order_values = defaultdict(list)
    for row in run_sql_statement(folder, "unique_sessions"):
        if row["purchased"] and row["web_revenue"] is not None:
            order_values[row["source"], row["medium"]].append(row["web_revenue"])
    result_rows = collect_sorted_tuples(
        traffic.approx_order_value_quantiles(spark, folder)
    )
    assert {row[:2]: row[2] for row in result_rows} == {
        key: len(v) for key, v in order_values.items()
    }
    for source, medium, order_count, *estimates in result_rows:
        values = sorted(order_values[source, medium])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = math.floor((quantile - 0.005) * order_count)
            max_rank = math.ceil((quantile + 0.005) * order_count)
            assert estimate in values[max(min_rank - 1, 0) : max_rank]
