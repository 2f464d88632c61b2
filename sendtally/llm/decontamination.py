"""Detect benchmark questions in a corpus, even when numbers, names or units have changed.

Documents and benchmark items are converted to templates and joined on template window hashes.
Windows that match an item at the same document offset form an alignment. An alignment counts if
its slot substitutions are consistent: values repeated in the item are repeated in the document,
and distinct names stay distinct. This separates a re-parameterised question from text that only
shares its structure. Verbatim window matches always count.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    flatten,
    least,
    lit,
    lower,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
)

from sendtally.llm.frames import (
    doc_id,
    materialize,
    text_hash,
    text_or_empty,
    exclude_documents,
)
from sendtally.llm.templates import (
    NAME,
    is_placeholder,
    template_windows,
    with_templates,
)
from sendtally.operators.keyed import lookup

# Windows with fewer fixed words (e.g. a row of numbers) are too generic and must match verbatim.
_MIN_FIXED_WORDS = 2


@dataclass(frozen=True)
class ContaminationConfig:
    """Settings for benchmark contamination detection.

    An item has leaked if matching windows cover at least ``min_words`` of its words, or at least
    the fraction ``min_share``. Items shorter than ``window`` form a single window. Items shorter
    than ``min_item_words`` are ignored as common phrases. Up to ``broadcast_windows`` window hashes
    (8 bytes each) are broadcast to avoid shuffling the corpus; this does not affect the result.
    """

    window: int = 8
    min_words: int = 13
    min_share: float = 0.7
    min_item_words: int = 4
    broadcast_windows: int = 10_000_000


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return one row per document and leaked item of ``benchmark`` (``item_id``, ``text``).

    The columns are ``doc_id``, ``text_hash``, ``item_id``, ``matched_words`` (number of item words
    matched), ``coverage`` (fraction of item words matched), ``changed_slots`` (number of matched
    words that were substituted) and ``first_word`` (zero-based word index of the match in the
    document). Duplicate documents and items are reported once.
    """
    alignments = (
        _join_matching_windows(docs, benchmark, config)
        .groupBy("doc", "item", "form", (col("at") - col("item_at")).alias("shift"))
        .agg(
            _collect_distinct_elements(col("cells")).alias("cells"),
            _collect_distinct_elements(when(col("verbatim"), col("cells"))).alias(
                "copied"
            ),
        )
    )
    valid_pairs = when(
        _is_consistent_substitution(col("cells")), col("cells")
    ).otherwise(col("copied"))
    changed_pairs = F.filter("cells", lambda pair: pair["asked"] != pair["found"])
    matches = (
        alignments.withColumn("cells", valid_pairs)
        .groupBy("doc", "item")
        .agg(
            size(_collect_distinct_elements(col("cells.position"))).alias(
                "matched_words"
            ),
            size(_collect_distinct_elements(changed_pairs["position"])).alias(
                "changed_slots"
            ),
            F.min(array_min("cells.position") + col("shift") - 1).alias("first_word"),
        )
        .withColumn("coverage", col("matched_words") / col("item.n_words"))
    )
    is_leaked = (col("matched_words") >= config.min_words) | (
        col("coverage") >= config.min_share
    )
    return matches.filter(is_leaked).select(
        "doc.*",
        "item.item_id",
        "matched_words",
        "coverage",
        "changed_slots",
        "first_word",
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and the leaked item count ``n_items`` per input row.

    ``item_id``, ``coverage`` and ``changed_slots`` describe the item with the highest coverage,
    with ties broken by lowest id, and are null for clean documents. Null and empty texts are clean.
    Null items, empty items and an empty benchmark match nothing. Other columns are ignored.
    """
    doc_key = struct("doc_id", "text_hash").alias("doc")
    best_match = F.min(struct(-col("coverage"), "item_id", "coverage", "changed_slots"))
    matches = find_contamination(docs, benchmark, config)
    summary = matches.groupBy(doc_key).agg(
        count("*").alias("n_items"), best_match.alias("best")
    )
    return lookup(
        docs.select(doc_id(), text_hash()).select(doc_key), summary, ["doc"]
    ).select(
        "doc.doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        *(f"best.{name}" for name in ("item_id", "coverage", "changed_slots")),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the rows of ``docs`` that ``flag_contaminated`` reports as clean, with all columns."""
    return exclude_documents(docs, find_contamination(docs, benchmark, config))


def _build_benchmark_windows(
    benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Build windows for each item, both as written and lowercased to match uncased copies."""
    case_variants = array(text_or_empty(), lower(text_or_empty()))
    texts = benchmark.select(
        "item_id", text_hash(), posexplode(case_variants).alias("form", "text")
    )
    item = struct("item_id", "text_hash", size("words").alias("n_words")).alias("item")
    items = with_templates(texts.distinct()).select(item, "form", "words", "template")
    length = size("template")
    widths = when(
        length >= config.min_item_words, array(least(length, lit(config.window)))
    )
    return template_windows(items, widths).withColumnsRenamed(
        {"at": "item_at", "words": "asked"}
    )


def _join_matching_windows(
    docs: DataFrame, benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Join document and item windows on template hash; ``cells`` holds the aligned word pairs."""
    item_windows = materialize(_build_benchmark_windows(benchmark, config))
    counts_by_width = dict(
        item_windows.groupBy(size("asked")).agg(count_distinct("window")).collect()
    )
    texts = docs.select(struct(doc_id(), text_hash()).alias("doc"), text_or_empty())
    doc_windows = template_windows(
        with_templates(texts), lit(sorted(counts_by_width)).cast("array<int>")
    )
    doc_windows = doc_windows.select("doc", "at", "window", col("words").alias("found"))
    if sum(counts_by_width.values()) <= config.broadcast_windows:
        benchmark_hashes = broadcast(item_windows.select("window").distinct())
        doc_windows = doc_windows.join(benchmark_hashes, "window", "left_semi")
    is_verbatim = col("asked") == col("found")
    is_distinctive = (
        size(F.filter("template", lambda token: ~is_placeholder(token)))
        >= _MIN_FIXED_WORDS
    )
    positions = sequence("item_at", col("item_at") + size("asked") - 1).alias(
        "position"
    )
    word_pairs = arrays_zip(positions, "template", "asked", "found")
    return (
        doc_windows.join(
            item_windows.withColumn("telling", is_distinctive).hint("shuffle_hash"),
            "window",
        )
        .filter(col("telling") | is_verbatim)
        .withColumns({"verbatim": is_verbatim, "cells": word_pairs})
    )


def _collect_distinct_elements(arrays: Column) -> Column:
    """Collect the distinct elements of a group's arrays. Size is bounded by one item's length."""
    return array_distinct(flatten(collect_set(arrays)))


def _is_consistent_substitution(word_pairs: Column) -> Column:
    def has_unique_mapping(slots: Column, key_field: str) -> Column:
        bindings = transform(
            slots, lambda slot: concat_ws(" ", slot["asked"], slot["found"])
        )
        return size(array_distinct(slots[key_field])) == size(array_distinct(bindings))

    slots = F.filter(word_pairs, lambda pair: is_placeholder(pair["template"]))
    name_slots = F.filter(word_pairs, lambda pair: pair["template"] == NAME)
    return has_unique_mapping(slots, "asked") & has_unique_mapping(name_slots, "found")
