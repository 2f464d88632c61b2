"""Text quality signals, computed per row without a shuffle."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from sendtally.llm.frames import WORD_PATTERN, bind, doc_id, text_hash, text_or_empty


def text_counts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``extra_cols`` and the following counts for each input row.

    ``n_words``, ``word_chars``: words, and the code points they contain.
    ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    ``n_capitals``, ``n_digits``, ``n_marks``: upper-case letters, digits, and other non-letters.
    ``n_lines``, ``n_dup_lines``: lines containing a word, and those that duplicate an earlier line.
    ``n_repeat_words``: words covered by a word trigram that occurs more than once in the text.

    All counts are longs, and are 0 for null or empty text.
    """
    texts = docs.select(
        struct(doc_id(), text_hash(), *extra_cols).alias("row"), text_or_empty()
    )
    tokenized = texts.select(
        "row",
        regexp_extract_all("text", lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    concatenated = tokenized.withColumn("letters", concat_ws("", "words"))
    # Prose is mostly lower-case, so stripping those letters once shortens each later regex scan.
    stripped = concatenated.withColumn(
        "rest", regexp_replace("letters", r"[\p{Ll}\p{Lo}\p{M}]+", "")
    )

    def count_chars_excluding(pattern: str) -> Column:
        return length(regexp_replace("rest", pattern, ""))

    counts = {
        "n_words": size("words"),
        "word_chars": length("letters"),
        "n_symbols": count_chars_excluding(r"[^#*$%&|<>]+"),
        "n_capitals": count_chars_excluding(r"\P{Lu}+"),
        "n_digits": count_chars_excluding(r"\P{N}+"),
        "n_marks": count_chars_excluding(r"[\p{L}\p{N}]+"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
    }
    return stripped.select(
        "row.*", *(n.cast("long").alias(name) for name, n in counts.items())
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated word trigrams.

    Trigrams are first sorted as longs that pack their hash and position, so the words themselves
    are compared only when hashes match.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def encode_key(start: Column) -> Column:
        return shiftleft(xxhash64(*get_trigram(start)), 32).bitwiseOR(start)

    def decode_key(key: Column) -> Column:
        start = key.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(start)).alias("text"), start.alias("start")
        )

    keys = transform(sequence(lit(0), size(words) - 3), encode_key)
    candidates = _filter_duplicate_entries(keys, lambda key: shiftright(key, 32))
    repeats = _filter_duplicate_entries(
        transform(candidates, decode_key), lambda entry: entry["text"]
    )
    word_indices = flatten(
        transform(repeats["start"], lambda i: array(i, i + 1, i + 2))
    )
    return when(size(words) > 3, size(array_distinct(word_indices))).otherwise(0)


def _filter_duplicate_entries(
    entries: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Keep entries whose key occurs more than once. Entries must sort primarily by that key."""

    def keep_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: (key_fn(entry) == key_fn(get(sorted_entries, i + 1)))
            | (key_fn(entry) == key_fn(get(sorted_entries, i - 1))),
        )

    return bind(sort_array(entries), keep_adjacent_duplicates)
