"""Tests for near-duplicate clustering against a brute-force pairwise comparison of TF-IDF vectors."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from sendtally.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from sendtally.llm.shingle_weights import hash_shingles
from sendtally.llm.weighted_sets import (
    ENTRY_DTYPE,
    SetBatch,
    consistent_weighted_samples,
    weighted_jaccard,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    make_documents,
    generate_text,
)
from tests.support import collect_sorted_tuples


def brute_force_classes(texts, smoothing):
    def count_shingles(words):
        return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))

    counts_by_text = {text: count_shingles(text.lower().split()) for text in texts}
    doc_frequency = Counter(
        shingle for counts in counts_by_text.values() for shingle in counts
    )
    n_texts = smoothing + len(counts_by_text)
    idf = {s: 1 + math.log(n_texts / (smoothing + n)) for s, n in doc_frequency.items()}
    vectors = [
        Counter(
            {s: (1 + math.log(n)) * idf[s] for s, n in counts_by_text[text].items()}
        )
        for text in texts
    ]
    class_ids = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(vectors), 2):
        intersection = (left & right).total()
        if intersection >= 0.8 * (left.total() + right.total() - intersection):
            min_id, max_id = sorted((class_ids[i], class_ids[j]))
            class_ids = [min_id if label == max_id else label for label in class_ids]
    return class_ids


def replace_words(text, *positions):
    return " ".join(
        "edit" if i in positions else word for i, word in enumerate(text.split())
    )


@pytest.mark.parametrize(("plain", "spaced"), [("a b", " A\n b  "), ("", " \n\t ")])
def test_shingle_hashes_ignore_whitespace_and_case(plain, spaced):
    assert hash_shingles(pa.array([plain]), 5) == hash_shingles(pa.array([spaced]), 5)


@pytest.mark.parametrize("size", [3, 1500])
def test_sample_collision_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    left = np.empty(size, ENTRY_DTYPE)
    left["shingle"] = np.sort(rng.integers(0, 2**64, size, np.uint64))
    left["weight"] = rng.uniform(1, 20, size)
    right = left[1:].copy()
    right["weight"] *= rng.choice([0.4, 1, 1, 3], size - 1)
    similarity = weighted_jaccard(left, right)
    assert SetBatch([left, right]).similarities(1) == pytest.approx([similarity, 1])
    collisions = consistent_weighted_samples(
        left, 1000, seed=0
    ) == consistent_weighted_samples(right, 1000, seed=0)
    assert collisions.mean() == pytest.approx(similarity, abs=0.05)


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(idf_smoothing=1),
        SimilarityConfig(idf_smoothing=1, bands=6, rows=1, tile_texts=7),
    ],
    ids=["default", "textbook weights", "crowded buckets"],
)
def test_clusters_match_brute_force(spark, similarity):
    rng = random.Random(0)
    chain_words = generate_text("chain", 400).split()
    texts = [
        " ".join(chain_words[start : start + 100])
        for start in range(0, 300, 8)
        if start != 200
    ]
    texts += [
        replace_words(generate_text(0, 120), *rng.sample(range(0, 120, 6), n % 6))
        for n in range(90)
    ]
    texts += [
        f"{generate_text('notice', 90)} {generate_text(n, 2 + n)}" for n in range(25)
    ]
    texts += [
        generate_text(1),
        generate_text(1).upper(),
        f"{generate_text(1)} {generate_text(1)}",
        "a b",
        "A\nb",
        "a b c",
    ]
    texts += texts[:9]
    rng.shuffle(texts)
    expected = brute_force_classes(texts, similarity.idf_smoothing)
    assert 30 < len(set(expected)) < len(texts) - 60
    clustered_df = cluster_near_duplicates(
        documents(spark, make_documents(texts)), similarity
    )
    assert collect_sorted_tuples(
        clustered_df, "doc_id", "class_id", "class_size", "kept"
    ) == [
        (doc_id, label, expected.count(label), doc_id == label)
        for doc_id, label in enumerate(expected)
    ]


def test_idf_smoothing_preserves_recall_for_frequently_copied_text(spark):
    original = generate_text("popular", 204)
    texts = [
        original,
        *(replace_words(original, *range(start, 190, 46)) for start in range(6, 46)),
    ]
    cluster_size = len(texts)
    texts += [generate_text(n, 20) for n in range(200)]
    assert brute_force_classes(texts, smoothing=1) == list(range(len(texts)))
    expected = [0 if doc_id < cluster_size else doc_id for doc_id in range(len(texts))]
    assert brute_force_classes(texts, SimilarityConfig().idf_smoothing) == expected
    actual = collect_sorted_tuples(
        cluster_near_duplicates(documents(spark, make_documents(texts))),
        "doc_id",
        "class_id",
    )
    # LSH banding misses 1 in 1,000 pairs at this similarity (0.82). A missed copy forms a singleton cluster.
    missed = [(doc_id, label) for doc_id, label in actual if label != expected[doc_id]]
    assert (
        len(actual) == len(texts)
        and len(missed) <= 1
        and all(doc_id == label for doc_id, label in missed)
    )


def test_common_boilerplate_does_not_cause_false_positives(spark):
    # Every pair shares 96 of 118 shingles, so the unweighted Jaccard similarity exceeds the threshold.
    texts = [
        f"{generate_text('notice', 100)} {generate_text(n, 11)}" for n in range(3000)
    ]
    assert (
        cluster_near_duplicates(documents(spark, make_documents(texts)))
        .filter("kept")
        .count()
        == 3000
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    duplicates = make_documents(
        [replace_words(LONG_TEXT, 5, 59_999), *[generate_text("twice")] * 500]
    )
    duplicates.append({"text": LONG_TEXT})
    deduplicated = collect_sorted_tuples(
        drop_near_duplicates(documents(spark, duplicates + EDGE_CASE_ROWS))
    )
    assert deduplicated == collect_sorted_tuples(
        documents(spark, EDGE_CASE_ROWS[2:]).distinct()
    )
