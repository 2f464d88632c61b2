"""Tests for trie-based token counting against per-text Viterbi and the Hugging Face Unigram model."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

from sendtally.llm.queries import COUNTING_VOCABULARY, resolve_vocabulary_path
from sendtally.llm.token_counts import count_tokens
from sendtally.llm.unigram_trie import (
    UNKNOWN_PENALTY,
    UnigramModel,
    load_sentencepiece_scores,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    make_documents,
    generate_text,
)
from tests.support import collect_sorted_tuples


def viterbi_segment(text, scores):
    unknown_score = min(scores.values()) - UNKNOWN_PENALTY
    max_piece_length = max(map(len, scores))
    best = [(0.0, 0)]
    for end, char in enumerate(text, 1):
        candidates = [
            (best[start][0] + scores[text[start:end]], best[start][1] - 1)
            for start in range(max(end - max_piece_length, 0), end)
            if text[start:end] in scores
        ]
        if char not in scores:
            candidates.append(
                (best[-1][0] + unknown_score, best[-1][1] - len(char.encode()))
            )
        best.append(max(candidates))
    return -best[-1][1], best[-1][0]


@pytest.fixture(scope="module")
def scores():
    return load_sentencepiece_scores(resolve_vocabulary_path(COUNTING_VOCABULARY))


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=5), st.integers(-9, -1), min_size=1
    ),
    st.lists(st.text("abé봄🙂", max_size=12)),
)
def test_trie_segmentation_matches_viterbi_and_prefers_fewer_tokens_on_ties(
    piece_scores, words
):
    actual = UnigramModel(piece_scores).segment(words)
    expected = [viterbi_segment(word, piece_scores) for word in words]
    assert list(zip(actual.n_tokens, actual.log_prob)) == expected


def test_common_prefix_is_scored_once():
    assert (
        UnigramModel({"a": -1})
        .segment(["card", "care", "cart", "car", "car"])
        .trie_nodes
        == 6
    )


def test_counts_match_reference_unigram_tokenizer(scores):
    assert sum(map(math.exp, scores.values())) == pytest.approx(1)
    words = [
        f" {word}"
        for word in [
            *generate_text(0, 300).split(),
            "internationalisation",
            "2022-06-01",
        ]
    ]
    reference_model = Unigram(list(scores.items()), 0)
    actual = UnigramModel(scores).segment(words)
    assert actual.n_tokens.tolist() == [
        len(reference_model.tokenize(word)) for word in words
    ]


def test_rejects_pieces_that_cross_word_boundaries():
    with pytest.raises(ValueError, match="space"):
        UnigramModel({"a b": -1})


def test_document_counts_match_viterbi_on_unsplit_text(spark, scores):
    rows = [
        *make_documents(["a", "  two   gaps   \nend ", "x" * 3000, "𐍈 ⸘"]),
        *EDGE_CASE_ROWS,
    ]
    expected = [
        (row.get("doc_id"), *viterbi_segment(f" {text}" if text else "", scores))
        for row in rows
        for text in [row.get("text")]
    ]
    actual = collect_sorted_tuples(count_tokens(documents(spark, rows), scores))
    assert actual == [pytest.approx(row) for row in sort_rows(expected)]
