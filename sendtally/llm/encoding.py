"""Encode text with the tokenizers library, caching the token ids of each distinct word."""

import json
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from sendtally.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    split_before_delimiters,
)

_MAX_CACHE_BYTES = 64 << 20
_WORDS_PER_CALL = 5_000


class Encoder:
    """Equivalent to ``Tokenizer.encode(text, add_special_tokens=False)``, unpadded and untruncated.

    A plain byte-level tokenizer never merges across the start of whitespace or from a letter into
    punctuation, so texts are split at those boundaries and each segment's token ids are stored in
    a size-limited cache. Other tokenizers encode whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._marks = _safe_split_punctuation(json.loads(definition))
        self.highest_id = max(self._tokenizer.get_vocab().values())
        self._dtype = np.min_scalar_type(self.highest_id)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets."""
        if self._marks is None:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            ids = pa.array([encoding.ids for encoding in encodings], self._ids.type)
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        words, offsets = split_before_delimiters(texts, b" \n\t", self._marks)
        ids = self._ids_of(words.dictionary).take(words.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[offsets]

    def _ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        input_indices = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        batches = (
            new_words.slice(start, _WORDS_PER_CALL)
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        )
        self._ids = pa.concat_arrays([self._ids, *map(self._encode_each, batches)])
        self._words = pa.concat_arrays([self._words, new_words])
        return self._ids.take(cache_indices)

    def _encode_each(self, words: pa.Array) -> pa.ListArray:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        encoding = self._tokenizer.encode(
            word_list, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return to_list_array(
            np.array(encoding.ids, self._dtype), lengths_to_offsets(lengths)
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.from_numpy_dtype(self._dtype)))


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """Return a per-process encoder so that tasks on the same worker share its word cache."""
    return Encoder(definition)


def _safe_split_punctuation(definition: dict) -> bytes | None:
    """Return the punctuation that is safe to split before, or None if texts must not be split."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens", [])
    reserved_chars = "".join(token["content"] for token in added_tokens)
    is_splittable = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not definition["model"].get("dropout")
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(char.isspace() for char in reserved_chars)
    )
    return (
        "".join(sorted(set(string.punctuation) - set(reserved_chars))).encode()
        if is_splittable
        else None
    )
