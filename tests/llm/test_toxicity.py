"""Tests for the classifier's numerics and held-out accuracy. The toxic terms are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from sendtally.llm.text_cnn import CnnConfig, TextCnn, Texts
from sendtally.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    calibrate_language_thresholds,
    score_toxicity,
)
from sendtally.schemas import DOUBLE, LONG, STRING, record
from tests.llm.corpus import (
    LABELS,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    make_documents,
    generate_text,
)
from tests.support import make_dataframe, collect_sorted_tuples

SMALL_ARCHITECTURE = CnnConfig(buckets=1 << 16, steps=200)


def make_text_with_phrases(seed, *phrases):
    words = generate_text(seed, 30).split()
    for phrase in phrases:
        words.insert(random.Random(f"{seed}{phrase}").randrange(len(words)), phrase)
    return " ".join(words)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = TextCnn(CnnConfig(buckets=97, filters=2))
    for param in (model.embeddings, model.biases, model.weights):
        param[:] = rng.normal(0, 0.3, param.shape)
    texts = pa.array([generate_text(0, 6), generate_text(1, 1), generate_text(2, 9)])
    labels = np.array([1, 0, 0])
    word_ids, offsets, buckets = Texts.parse(texts, 97)
    dense_grads, row_indices, row_grads = model.gradients(
        buckets[word_ids], np.ones(len(word_ids), bool), offsets, labels
    )
    np.add.at(
        embedding_grad := np.zeros(model.embeddings.shape),
        row_indices,
        row_grads[:, None],
    )

    params = (
        model.kernels,
        model.biases,
        model.weights,
        model.intercept,
        model.embeddings,
    )
    for param, grad in zip(params, [*dense_grads, embedding_grad]):
        max_index, losses = np.abs(grad).argmax(), []
        for step in (0.001, -0.002, 0.001):
            param.flat[max_index] += step
            losses.append(-np.log(np.abs(1 - labels - model.score(texts))).sum())
        assert (losses[0] - losses[1]) / 0.002 == pytest.approx(
            grad.flat[max_index], rel=0.02
        )


def test_wide_filters_learn_toxic_phrase_of_individually_benign_words():
    labels = np.arange(1200) % 2
    phrases = [("zork go", "so blat"), ("go zork blat so",)]
    texts = pa.array(
        [make_text_with_phrases(n, *phrases[label]) for n, label in enumerate(labels)]
    )
    model = TextCnn.fit(texts[:1000], labels[:1000], SMALL_ARCHITECTURE)
    assert ((model.score(texts[1000:]) >= 0.7) == labels[1000:]).mean() >= 0.95


def test_scores_are_independent_of_batching_case_and_punctuation():
    model = TextCnn(SMALL_ARCHITECTURE)
    for param in (model.embeddings, model.weights):
        param[:] = np.random.default_rng(0).normal(0, 0.1, param.shape)
    texts = [
        "",
        generate_text(0, 1),
        LONG_TEXT,
        "?!",
        generate_text(1),
        generate_text(1).upper().replace(" ", ","),
    ]
    batch_scores = model.score(pa.array(texts))
    assert batch_scores == pytest.approx(
        [model.score(pa.array([text]))[0] for text in texts], abs=1e-6
    )
    assert batch_scores[0] == batch_scores[3] and batch_scores[4] == pytest.approx(
        batch_scores[5]
    )


def test_drops_unlabelled_toxic_documents_and_keeps_clean_edge_cases(spark):
    toxic_terms = ["zorkish", "zorkling", "Blatface!"]
    rows = make_documents(
        make_text_with_phrases(n, *[toxic_terms[n % 3]] * 2 * (n % 5 == 0))
        for n in range(900)
    )
    labels = [{"doc_id": n, "toxic": int(n % 5 == 0)} for n in range(700)]
    labels += [{"toxic": 1}, {"doc_id": 801}, {"doc_id": 0, "toxic": 0}]
    labels.append({"doc_id": 9999, "toxic": 1})
    long_toxic_row = {"doc_id": -5, "text": f"{LONG_TEXT} zorkish"}
    clean_rows = [row for row in rows if row["doc_id"] % 5] + EDGE_CASE_ROWS
    filtered_df = drop_toxic(
        documents(spark, [*rows, *EDGE_CASE_ROWS, long_toxic_row]),
        make_dataframe(spark, LABELS, labels),
        TrainingConfig(max_clean=400, architecture=SMALL_ARCHITECTURE),
    )
    assert collect_sorted_tuples(filtered_df) == collect_sorted_tuples(
        documents(spark, clean_rows)
    )


def test_single_class_labels_flag_no_documents(spark):
    labels_df = make_dataframe(
        spark, LABELS, [{"doc_id": -n, "toxic": 1} for n in range(9)]
    )
    scored_df = score_toxicity(
        documents(spark, EDGE_CASE_ROWS),
        labels_df,
        TrainingConfig(architecture=SMALL_ARCHITECTURE),
    )
    assert collect_sorted_tuples(scored_df, "score", "toxic") == [(0.5, False)] * len(
        EDGE_CASE_ROWS
    )


def test_language_thresholds_deviate_minimally_from_default(spark):
    scores_by_lang = {"usual": (0.1, 0.9), "high": (0.845, 0.99), None: (0.2, 0.615)}
    rows = [
        {"lang": lang, "score": score, "toxic": label}
        for lang, class_scores in scores_by_lang.items()
        for label, score in enumerate(class_scores)
    ]
    rows = [row | {"doc_id": n, "text_hash": n} for n, row in enumerate(rows)]
    scored_df = make_dataframe(
        spark, record(doc_id=LONG, text_hash=LONG, lang=STRING, score=DOUBLE), rows
    )
    thresholds_df = calibrate_language_thresholds(
        scored_df,
        make_dataframe(spark, LABELS, rows),
        TrainingConfig(calibration_folds=1),
    )
    assert collect_sorted_tuples(thresholds_df) == [
        (None, 0.61),
        ("high", 0.85),
        ("usual", 0.7),
    ]
