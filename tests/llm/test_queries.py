"""Tests for the built-in corpus queries on sample and empty tables."""

import hashlib
import html
import re
import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow.parquet as pq
import pytest

from sendtally.llm import queries, statements
from tests.support import assert_same_rows, collect_sorted_tuples

QUERIES = [
    queries.token_counts,
    queries.secret_spans,
    queries.document_shards,
    queries.page_texts,
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.benchmark_leaks,
    queries.token_file_index,
    queries.source_mix,
    queries.duplicate_classes,
]
TABLES = ("documents", "labels", "benchmark", "pages")


@pytest.fixture(scope="module")
def sample(data_root):
    return {
        name: pq.read_table(data_root / "sf0.01" / f"{name}.parquet") for name in TABLES
    }


@pytest.fixture(scope="module")
def results(spark, data_root):
    with ThreadPoolExecutor(max_workers=3) as pool:
        tables = pool.map(
            lambda query: query(spark, str(data_root / "sf0.01")).toArrow(), QUERIES
        )
        return dict(zip(QUERIES, tables))


@pytest.fixture
def beside_documents(sample, results):
    labelled_docs_pdf = (
        sample["documents"].to_pandas().merge(sample["labels"].to_pandas(), how="left")
    )
    return lambda query: labelled_docs_pdf.merge(
        results[query].to_pandas(), on="doc_id", suffixes=("", "_")
    )


@pytest.mark.parametrize("query", QUERIES)
def test_returns_one_result_per_row_and_same_columns_for_empty_input(
    spark, sample, results, tmp_path, query
):
    input_ids = sample["pages" if query is queries.page_texts else "documents"][0]
    assert sorted(results[query][0].to_pylist()) == sorted(input_ids.to_pylist())
    for name, table in sample.items():
        pq.write_table(table.slice(0, 0), tmp_path / f"{name}.parquet")
    assert_same_rows(query(spark, str(tmp_path)).toArrow(), results[query].slice(0, 0))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.secret_spans, statements.SECRET_COUNTS_SQL),
        (queries.quality_verdicts, statements.QUALITY_COUNTS_SQL),
        (queries.source_mix, statements.SOURCE_SIZES_SQL),
    ],
    ids=["secrets", "quality", "mix"],
)
def test_counts_match_reference_sql(sample, results, query, sql):
    with duckdb.connect() as connection:
        expected = (
            connection.register("documents", sample["documents"])
            .sql(sql)
            .to_arrow_table()
        )
    assert_same_rows(results[query].select(expected.column_names), expected)


def test_base_sha256_matches_hash_of_base_spans(results):
    for row in results[queries.secret_spans].to_pylist():
        base_spans = [
            span
            for span in row["spans"].split(",")
            if re.match("(assign|access|hex):", span)
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )


def test_adding_shard_moves_rows_only_to_new_shard(spark, data_root, beside_documents):
    result_pdf = beside_documents(queries.document_shards)
    encoded = result_pdf.text.str.encode("utf-8")
    assert (result_pdf["size"] == encoded.map(len) + 16).all()
    assert (result_pdf.text_crc32 == encoded.map(zlib.crc32)).all()
    assert set(result_pdf.shard) == set(range(40))
    assert set(result_pdf.grown_shard[result_pdf.grown_shard != result_pdf.shard]) == {
        40
    }
    resharded_df = queries.document_shards(spark, str(data_root / "sf0.01"), shards=41)
    assert collect_sorted_tuples(resharded_df, "doc_id", "shard") == sorted(
        zip(result_pdf.doc_id, result_pdf.grown_shard)
    )


def test_page_texts_match_article_blocks(sample, results):
    texts = {
        row["page_id"]: row["text"] for row in results[queries.page_texts].to_pylist()
    }
    for page in sample["pages"].to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        assert texts[page["page_id"]] == "\n".join(filter(None, blocks))


def test_quality_rules_keep_high_quality_and_reject_low_quality_documents(
    beside_documents,
):
    result_pdf = beside_documents(queries.quality_verdicts).query(
        "certified and not base_failed"
    )
    assert result_pdf.kept[result_pdf.quality == 1].mean() >= 0.95
    assert result_pdf.kept[result_pdf.quality == 0].mean() <= 0.2


def test_predicts_toxicity_on_held_out_documents(beside_documents):
    result_pdf = beside_documents(queries.toxicity_scores)
    assert list(result_pdf.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in result_pdf.doc_id
    ]
    assert (
        result_pdf.score.between(0, 1).all()
        and (result_pdf.predicted == (result_pdf.score >= 0.7)).all()
    )
    positive_rates = result_pdf[result_pdf.held_out].groupby("toxic").predicted.mean()
    assert positive_rates[0] <= 0.03 and positive_rates[1] >= 0.8


def test_toxicity_scores_ignore_language_source_and_held_out_labels(
    spark, sample, results, tmp_path
):
    labels_pdf = sample["labels"].to_pandas()
    labels_pdf.loc[
        [zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in labels_pdf.doc_id], "toxic"
    ] = 1
    labels_pdf.to_parquet(tmp_path / "labels.parquet")
    blank_metadata_pdf = sample["documents"].to_pandas().assign(lang="", source="")
    blank_metadata_pdf.to_parquet(tmp_path / "documents.parquet")
    rerun_scores = (
        queries.toxicity_scores(spark, str(tmp_path))
        .select("doc_id", "score")
        .toArrow()
    )
    assert_same_rows(
        rerun_scores, results[queries.toxicity_scores].select(rerun_scores.column_names)
    )


def test_contamination_flags_match_benchmark_ngram_overlap(sample, beside_documents):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return {tuple(words[i : i + 13]) for i in range(len(words) - 12)}

    benchmark_ngrams = set().union(
        *map(extract_ngrams, sample["benchmark"]["text"].to_pylist())
    )
    result_pdf = beside_documents(queries.benchmark_leaks)
    assert list(result_pdf.contaminated) == [
        not benchmark_ngrams.isdisjoint(extract_ngrams(text))
        for text in result_pdf.text
    ]
    assert result_pdf.contaminated.any()


def test_exact_duplicates_share_class_id(beside_documents):
    result_pdf = beside_documents(queries.duplicate_classes)
    assert result_pdf.groupby("text").class_id.nunique().max() == 1
    assert (
        result_pdf.kept.sum()
        == result_pdf.class_id.nunique()
        <= result_pdf.text.nunique()
    )
