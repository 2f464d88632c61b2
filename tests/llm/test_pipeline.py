"""Tests that each pipeline stage is applied. Toxic texts and benchmark questions are synthetic."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from sendtally.llm.frames import materialize
from sendtally.llm.queries import ENCODING_VOCABULARY, resolve_vocabulary_path
from sendtally.llm.token_files import TokenSequences
from tests.llm.corpus import (
    BENCHMARK,
    DOCUMENTS,
    LABELS,
    EDGE_CASE_ROWS,
    documents,
    make_documents,
    generate_text,
)
from tests.support import make_arrow_table, collect_sorted_tuples

TOXIC = set(range(0, 900, 5))
COPIES = {901, 902}
LEAK = 903


@pytest.fixture(scope="module")
def rows():
    texts = [
        f"zork {generate_text(n, 30)} zork" if n in TOXIC else generate_text(n, 30)
        for n in range(900)
    ]
    original = generate_text("original", 200)
    texts += [
        original,
        original,
        f"{original} more",
        f"{generate_text(-1)} {generate_text('item', 20)}",
    ]
    return [
        row | {"source": f"s{row['doc_id'] % 2 * 2}"} for row in make_documents(texts)
    ]


@pytest.fixture(scope="module")
def tables(rows, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    labels = [{"doc_id": n, "toxic": int(n in TOXIC)} for n in range(800)]
    benchmark_items = [{"item_id": 0, "text": generate_text("item", 20)}]
    for name, table in {
        "documents": make_arrow_table(DOCUMENTS, rows),
        "labels": make_arrow_table(LABELS, labels),
        "benchmark": make_arrow_table(BENCHMARK, benchmark_items),
    }.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_drops_only_expected_rows_and_preserves_schema(spark, rows, tables):
    docs_df = documents(spark, rows + EDGE_CASE_ROWS)
    input_dtypes = docs_df.dtypes
    id_counts = Counter(doc_id for doc_id, in collect_sorted_tuples(docs_df, "doc_id"))
    removed_ids = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, tables))
        prev_id_counts = id_counts
        id_counts = Counter(
            doc_id for doc_id, in collect_sorted_tuples(docs_df, "doc_id")
        )
        removed_ids[name] = sorted((prev_id_counts - id_counts).elements(), key=str)
        assert name == "mixing" or id_counts <= prev_id_counts
    assert removed_ids["toxicity"] == sorted(TOXIC, key=str)
    assert removed_ids["near_duplicates"] == [-1, -2, -5, *sorted(COPIES)]
    assert removed_ids["decontamination"] == [LEAK]
    assert removed_ids["mixing"] == [-3] and removed_ids["token_files"] == []
    # Two distinct texts share doc_id -5, and each can be sampled twice.
    assert id_counts.pop(-5) <= 4 and max(id_counts.values()) == 2


def test_run_writes_tokens_for_mixed_corpus(spark, rows, tables, tmp_path):
    index = collect_sorted_tuples(corpus_pipeline.run(spark, tables, str(tmp_path)))
    assert {row[0] for row in index} <= set(range(901)) - TOXIC
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(ENCODING_VOCABULARY))
    offset, words_by_source = 0, Counter()
    for doc_id, *index_entry in index:
        token_ids = [
            *tokenizer.encode(rows[doc_id]["text"], add_special_tokens=False).ids,
            2,
        ]
        assert index_entry == [
            offset,
            len(token_ids),
            zlib.crc32(np.array(token_ids, "<u4")),
        ]
        offset += len(token_ids)
        words_by_source[rows[doc_id]["source"]] += len(rows[doc_id]["text"].split())
    assert words_by_source == pytest.approx(
        {"s0": 2 * 11_000, "s2": 1.5 * 21_800 - 2 * 11_000}, abs=15
    )
    assert sum(mask.true_count for _, mask in TokenSequences(str(tmp_path))) == offset


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_returns_no_rows_for_empty_input(spark, tables, name, stage):
    assert stage(spark, documents(spark, []), tables).count() == 0
