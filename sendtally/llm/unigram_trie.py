"""Batched Viterbi segmentation of pre-tokens with a unigram model, reusing common prefixes.

The forward score at a position depends only on the preceding characters, so pre-tokens are
inserted into a trie and each node is scored once. The trie is built level by level, so each step
is a few vectorised operations over all nodes at that depth.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import sentencepiece

from sendtally.llm.batches import lengths_to_offsets

# A trie edge packs the parent node ID into the high bits and a code point into this many low bits.
_CHAR_BITS = 21

# SentencePiece scores an out-of-vocabulary character as the minimum piece score minus this penalty.
UNKNOWN_PENALTY = 10.0


class Segmentations(NamedTuple):
    """Token count and log-probability of the best segmentation of each pre-token."""

    n_tokens: np.ndarray
    log_prob: np.ndarray
    trie_nodes: int


def load_sentencepiece_scores(path: str) -> dict[str, float]:
    """Load a SentencePiece model's log-probabilities by piece, decoding space markers to spaces.

    BPE models store only the merge order, so their pieces are scored using Zipf's law instead.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_unknown,
        model.is_control,
        model.is_byte,
        model.is_unused,
    )
    scores = {
        model.id_to_piece(i).replace("▁", " "): model.get_score(i)
        for i in range(model.get_piece_size())
        if not any(check(i) for check in special_checks)
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    return {
        piece: -math.log(rank * harmonic_sum) for rank, piece in enumerate(scores, 1)
    }


class UnigramModel:
    """Unigram model backed by a flat-array trie. Unknown characters use a token per UTF-8 byte."""

    def __init__(self, scores: Mapping[str, float]):
        if not scores or any(" " in piece.lstrip(" ") for piece in scores):
            raise ValueError(
                "Give at least one piece, and none with a space after its start"
            )
        transitions: dict[int, int] = {}
        terminal_scores = {}
        for piece, score in scores.items():
            state = 0
            for char in piece:
                state = transitions.setdefault(
                    state << _CHAR_BITS | ord(char), len(transitions) + 1
                )
            terminal_scores[state] = score
        self._edges, self._targets = np.array(sorted(transitions.items())).T.copy()
        self._scores = np.full(len(transitions) + 1, -np.inf)
        self._scores[list(terminal_scores)] = list(terminal_scores.values())
        self._unknown = min(scores.values()) - UNKNOWN_PENALTY

    def segment(self, pre_tokens: Sequence[str]) -> Segmentations:
        """Find each pre-token's most likely segmentation, breaking ties by fewest tokens."""
        chars = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), np.uint32)
        offsets = lengths_to_offsets(
            np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
        )
        n_tokens = np.zeros(len(pre_tokens), np.int64)
        log_prob = np.zeros(len(pre_tokens))
        active = np.flatnonzero(np.diff(offsets))
        cursor = offsets[active]
        node = np.zeros(len(active), np.int64)
        level, trie_nodes = _Level.root(), 0
        while len(active):
            edges, node = np.unique(
                node << _CHAR_BITS | chars[cursor], return_inverse=True
            )
            level = self._descend(
                level, edges >> _CHAR_BITS, edges & (1 << _CHAR_BITS) - 1
            )
            trie_nodes += len(edges)
            cursor = cursor + 1
            at_end = cursor == offsets[active + 1]
            n_tokens[active[at_end]] = level.tokens[0, node[at_end]]
            log_prob[active[at_end]] = level.scores[0, node[at_end]]
            active = active[~at_end]
            cursor = cursor[~at_end]
            node = node[~at_end]
        return Segmentations(n_tokens, log_prob, trie_nodes)

    def _descend(
        self, level: "_Level", parents: np.ndarray, chars: np.ndarray
    ) -> "_Level":
        """Advance each parent's partial matches by a character and pick the best complete match."""
        states, scores, tokens = (array.take(parents, axis=1) for array in level)
        is_active = states >= 0
        edge_keys = (states << _CHAR_BITS | chars)[is_active]
        edge_idx = np.searchsorted(self._edges, edge_keys).clip(
            max=len(self._edges) - 1
        )
        states[is_active] = np.where(
            self._edges[edge_idx] == edge_keys, self._targets[edge_idx], -1
        )

        piece_scores = np.where(states >= 0, self._scores[states], -np.inf)
        is_unknown = np.isinf(piece_scores[0])
        piece_scores[0, is_unknown] = self._unknown
        path_scores = scores + piece_scores
        counts = tokens + 1
        counts[0, is_unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], chars[is_unknown], "right"
        )
        best_scores = path_scores.max(axis=0)
        min_tokens = np.where(
            path_scores == best_scores, counts, np.iinfo(np.int64).max
        ).min(axis=0)

        active_rows = (states >= 0).any(axis=1)
        return _Level(
            np.vstack([np.zeros_like(parents), states[active_rows]]),
            np.vstack([best_scores, scores[active_rows]]),
            np.vstack([min_tokens, tokens[active_rows]]),
        )


class _Level(NamedTuple):
    """Viterbi state at one trie depth, with a column per node and a row per partial piece match.

    Each row holds the vocabulary trie state (-1 after a mismatch), plus the forward score and
    token count of the ancestor where the match started. Row 0 starts at the node itself.
    """

    states: np.ndarray
    scores: np.ndarray
    tokens: np.ndarray

    @classmethod
    def root(cls) -> "_Level":
        return cls(
            np.zeros((1, 1), np.int64), np.zeros((1, 1)), np.zeros((1, 1), np.int64)
        )
