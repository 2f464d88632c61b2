"""Tests for quality signals against reference counts, and cutoffs against the false rejection bound."""

import math
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from sendtally.llm.frames import WORD_PATTERN
from sendtally.llm.quality import (
    RULES,
    FalseRejectionBound,
    binomial_cdf,
    calibrate_cutoffs,
    evaluate_quality,
)
from sendtally.llm.quality_signals import text_counts
from sendtally.schemas import LONG, STRING, record
from tests.llm.corpus import (
    LABELS,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    make_documents,
    generate_text,
)
from tests.support import collect_dicts, make_dataframe, collect_sorted_tuples


def compute_expected_counts(text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for j in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def exact_binomial_cdf(successes, trials, probability):
    def pmf(k):
        return math.comb(trials, k) * probability**k * (1 - probability) ** (trials - k)

    return float(sum(map(pmf, range(successes + 1))))


def test_text_counts_match_reference_implementation(spark):
    parts = ["a ", "a ", "B ", "\n", "\r", "#🙂", " ", "\x0b"]
    texts = ["".join(random.Random(seed).choices(parts, k=seed)) for seed in range(120)]
    rows = [
        *make_documents([*texts, "a a a", "a a a a", "a " * 30_000]),
        *EDGE_CASE_ROWS,
    ]
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    expected = sort_rows(
        (row.get("doc_id"), *compute_expected_counts(row.get("text", "")))
        for row in rows
    )
    assert (
        collect_sorted_tuples(text_counts(documents(spark, rows)), *columns) == expected
    )


def test_binomial_cdf_is_accurate_when_terms_underflow(spark):
    cases = [(0, 0), (0, 59), (3, 200), (7, 7), (960, 2_000)]
    cases_df = spark.createDataFrame(cases, "hits long, trials long")
    actual = collect_sorted_tuples(
        cases_df.withColumn("p", binomial_cdf(col("hits"), col("trials"), 0.5))
    )
    expected = [exact_binomial_cdf(*case, Fraction(1, 2)) for case in cases]
    assert [row[2] for row in actual] == pytest.approx(expected, rel=1e-9, abs=0)


def test_population_false_rejection_rate_is_within_bound_per_stratum(spark):
    """The symbol ratio of good texts is uniformly distributed up to a per-stratum maximum."""
    max_ratios = {f"s{n}": 0.1 + n / 100 for n in range(20)}
    rng, rows = np.random.default_rng(0), []
    for stratum, max_ratio in max_ratios.items():
        symbol_ratios = [*rng.uniform(0, max_ratio, 900), *rng.uniform(0.12, 0.5, 900)]
        rows += [
            {
                "stratum": stratum,
                "quality": int(n < 900),
                "n_symbols": round(ratio * 10**6),
            }
            for n, ratio in enumerate(symbol_ratios)
        ]
    rows = [row | {"doc_id": n} for n, row in enumerate(rows)]
    default_columns = dict.fromkeys(
        set().union(*RULES.values()) - {"n_symbols"}, lit(0)
    )
    default_columns |= {
        "word_chars": lit(10**6),
        "n_words": lit(99),
        "text_hash": col("doc_id"),
    }
    counts_df = make_dataframe(
        spark, record(doc_id=LONG, stratum=STRING, n_symbols=LONG), rows
    )
    cutoffs_df = calibrate_cutoffs(
        counts_df.withColumns(default_columns),
        make_dataframe(spark, LABELS, rows),
        FalseRejectionBound(),
    )

    false_rejection_rates = []
    for row in collect_dicts(cutoffs_df):
        expected_p_value = exact_binomial_cdf(
            row["n_rejected"], row["n_good"], Fraction(1, 20)
        )
        assert row["p_value"] == pytest.approx(
            expected_p_value
        ) and expected_p_value <= 0.05 / len(max_ratios)
        assert row["cutoffs"]["capitals"] is None
        false_rejection_rates.append(
            1 - row["cutoffs"]["symbols"] / max_ratios[row["stratum"]]
        )
    assert (
        len(false_rejection_rates) == len(max_ratios)
        and 0 < max(false_rejection_rates) <= 0.05
    )


def test_calibrated_rules_reject_documents_only_in_certified_strata(spark):
    def make_text(doc_id):
        corrupt = {0: str.upper, 1: lambda text: text.replace(" ", " | ")}.get(
            doc_id % 10, str
        )
        return corrupt(generate_text(doc_id))

    rows = make_documents(map(make_text, range(800)))
    for n, row in enumerate(rows):
        row["lang"] = "rare" if n % 200 < 10 else "en" if n % 20 < 10 else None
    labels = [{"doc_id": n, "quality": int(n % 10 > 1)} for n in range(600)]
    labels += [{"quality": 0}, {"doc_id": 700}, *labels[:50]]
    results = collect_dicts(
        evaluate_quality(
            documents(spark, rows + EDGE_CASE_ROWS),
            make_dataframe(spark, LABELS, labels),
        )
    )

    edge_case_results = [row for row in results if row["doc_id"] not in range(800)]
    assert sort_rows(
        (row["doc_id"], row["base_failed"], row["kept"]) for row in edge_case_results
    ) == [
        *((doc_id, False, True) for doc_id in (None, -5, -5, -5, -4)),
        *((doc_id, True, False) for doc_id in (-3, -2, -1)),
    ]
    for row in (row for row in results if row not in edge_case_results):
        assert row["certified"] == (row["stratum"] != "rare")
        assert row["kept"] == (row["doc_id"] % 10 > 1 or not row["certified"])
        if not row["kept"]:
            expected_failures = (
                ["symbols", "marks"] if row["doc_id"] % 10 else ["capitals"]
            )
            assert row["failed_rules"][:2] == expected_failures


def test_duplicate_labelled_texts_do_not_certify_stratum(spark):
    rows = make_documents([generate_text(0)] * 300 + [generate_text(1).upper()] * 300)
    labels_df = make_dataframe(
        spark, LABELS, [{"doc_id": n, "quality": int(n < 300)} for n in range(600)]
    )
    result_df = evaluate_quality(documents(spark, rows), labels_df)
    assert set(collect_sorted_tuples(result_df, "certified", "kept")) == {(False, True)}
