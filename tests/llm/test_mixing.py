"""Tests that source mixing meets quotas with whole documents at minimum repetition cost."""

from collections import Counter
from fractions import Fraction
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sendtally.llm.mixing import MixConfig, mix_documents, plan_mix
from sendtally.llm.quota_flow import Pool, allocate_capped_shares, route_quotas
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_documents, generate_text
from tests.support import collect_dicts, collect_sorted_tuples


def test_capped_source_shortfall_is_redistributed_by_weight():
    weights = {"a": 3, "b": 1, "c": 2, "d": 1}
    caps = {"a": 10, "b": 99, "c": 40, "d": 99, "e": 99}
    assert allocate_capped_shares(Fraction(100), weights, caps) == caps | {
        "b": 25,
        "d": 25,
        "e": 0,
    }
    assert allocate_capped_shares(Fraction(999), weights, caps) == caps | {"e": 0}


POOLS = st.builds(
    Pool,
    st.integers(1, 2),
    st.dictionaries(st.sampled_from("abc"), st.integers(0, 3), max_size=2),
)


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.lists(POOLS, max_size=3),
    st.fixed_dictionaries(dict.fromkeys("abc", st.integers(0, 4))),
)
def test_route_quotas_finds_min_cost_max_flow(pools, quotas):
    def score_flows(flows):
        pool_usage = [
            (pool.size, sum(flow.values())) for pool, flow in zip(pools, flows)
        ]
        cost = sum(
            (i // size).bit_length()
            for size, n_words in pool_usage
            for i in range(n_words)
        )
        return sum(n_words for _, n_words in pool_usage), -cost

    candidate_flows = [
        [
            dict(zip(limits, word_counts))
            for word_counts in product(*(range(n + 1) for n in limits.values()))
        ]
        for _, limits in pools
    ]
    feasible_flows = [
        f
        for f in product(*candidate_flows)
        if sum(map(Counter, f), Counter()) <= Counter(quotas)
    ]
    actual = tuple(route_quotas(pools, quotas))
    assert actual in feasible_flows and score_flows(actual) == max(
        map(score_flows, feasible_flows)
    )


def test_shared_texts_are_allocated_to_source_without_unique_texts(spark):
    shared_texts = [generate_text(n, 10) for n in range(20)]
    unique_texts = [generate_text(-n, 10) for n in range(1, 31)]
    docs_df = documents(
        spark,
        make_documents(shared_texts, source="small")
        + make_documents(shared_texts + unique_texts, source="big"),
    )
    actual = collect_sorted_tuples(
        mix_documents(docs_df, MixConfig({"small": 2, "big": 3}, 5 / 7)),
        "source",
        "text",
    )
    assert actual == sorted(
        [*product(["small"], shared_texts), *product(["big"], unique_texts)]
    )


def test_sources_meet_targets_regardless_of_partitioning(spark):
    sources = ["a", "a", "a", "b", "c", None, "unwanted"]
    rows = [
        {
            "doc_id": n,
            "text": generate_text(n % 500, 1 + n % 50),
            "source": sources[n % 7],
        }
        for n in range(700)
    ]
    weights = {"a": 2, "b": 9, "c": 2, None: 1}
    plan = collect_dicts(
        plan_mix(documents(spark, rows), MixConfig(weights, volume=0.8))
    )
    sampled_words = Counter()
    targets = {row["source"]: row["target"] for row in plan}
    for row in plan:
        assert row["taken"] == row["copies"] * row["size"] and 0 <= row["copies"] <= 2
        assert row["source"] != "b" or row["target"] == 2 * row["source_size"]
        sampled_words[row["source"]] += row["taken"]
    assert (
        sampled_words == pytest.approx(targets, abs=26)
        and sampled_words["unwanted"] == 0
    )
    assert sum(targets.values()) == pytest.approx(
        0.8 * sum(row["size"] for row in plan)
    )

    baseline_copies = sorted((row["doc_id"], row["copies"]) for row in plan)
    repartitioned_df = documents(spark, rows[::-1]).repartition(5)
    for seed in (0, 1):
        rerun_copies = collect_sorted_tuples(
            plan_mix(repartitioned_df, MixConfig(weights, 0.8, seed=seed)),
            "doc_id",
            "copies",
        )
        assert (rerun_copies == baseline_copies) == (seed == 0)


def test_compensates_for_long_document_at_quota_boundary(spark):
    """The target is 500 words. Rounding alone selects nothing if the longest document comes first."""
    docs_df = documents(
        spark, make_documents(generate_text(size, size) for size in (300, 500, 1200))
    )
    for seed in range(3):
        plan = collect_dicts(
            plan_mix(docs_df, MixConfig({"web": 1}, volume=0.25, seed=seed))
        )
        assert sum(row["taken"] for row in plan) in (300, 500)


def test_upsamples_non_blank_edge_case_rows_and_preserves_columns(spark):
    config = MixConfig(lambda sources: dict.fromkeys(sources, 1), volume=2)
    non_blank_rows = [row for row in EDGE_CASE_ROWS if row.get("text", "").strip()]
    mixed_df = mix_documents(documents(spark, EDGE_CASE_ROWS), config)
    assert collect_sorted_tuples(mixed_df) == collect_sorted_tuples(
        documents(spark, non_blank_rows * 2)
    )


def test_raises_when_flow_network_exceeds_max_arcs(spark):
    with pytest.raises(ValueError, match="max_arcs"):
        plan_mix(documents(spark, EDGE_CASE_ROWS), MixConfig({}, max_arcs=1))
