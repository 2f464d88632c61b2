"""Entry points that run each corpus operator on a folder of tables, given ``(spark, folder)``.

The folder contains ``documents`` and, where required, ``labels``, ``benchmark`` and ``pages``.
"""

import os
from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from sendtally.llm.decontamination import flag_contaminated
from sendtally.llm.frames import doc_id, text_or_empty
from sendtally.llm.mixing import MixConfig, Source, Weights, plan_mix
from sendtally.llm.near_duplicates import cluster_near_duplicates
from sendtally.llm.page_diff import extract_main_text
from sendtally.llm.quality import evaluate_quality
from sendtally.llm.secret_scan import BASE_RULES, find_secrets
from sendtally.llm.sharding import assign_shards, uniform_shard_weights, shard_for_key
from sendtally.llm.token_counts import count_tokens
from sendtally.llm.token_files import TokenLayout, read_token_files, write_token_files
from sendtally.llm.toxicity import score_toxicity
from sendtally.llm.unigram_trie import load_sentencepiece_scores
from sendtally.session import new_scratch_path

NUM_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
TOXICITY_THRESHOLD = 0.7
COUNTING_VOCABULARY = "piece_bpe_32k.model"
ENCODING_VOCABULARY = "byte_bpe_50k.json"
TOKEN_LAYOUT = TokenLayout(end_id=2)


def rotating_weights(sources: Sequence[Source]) -> Weights:
    """Assign the repeating weights 3, 1, 2 to the sources in order."""
    return dict(zip(sources, cycle((3, 1, 2))))


MIX_CONFIG = MixConfig(rotating_weights, volume=1.5, max_copies=2)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from the folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def resolve_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary file's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    if not (folder := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            "Pass tokenizer_dir, or set TOKENIZER_DIR to the folder of vocabularies"
        )
    return os.path.join(folder, name)


def is_held_out() -> Column:
    """Flag the third of document ids whose toxicity labels are held out from training."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the token count and log-probability of each document's best unigram segmentation."""
    scores = load_sentencepiece_scores(
        resolve_vocabulary_path(COUNTING_VOCABULARY, tokenizer_dir)
    )
    return count_tokens(table(spark, folder, "documents"), scores)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest for base rules."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(table(spark, folder, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def document_shards(
    spark: SparkSession, folder: str, shards: int = NUM_SHARDS
) -> DataFrame:
    """Return each document's shard and slot, plus its shard after scaling out by one shard."""
    records = table(spark, folder, "documents").select(
        doc_id(),
        (octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("key").alias("law"),
    )
    scaled_out_shard = shard_for_key(col("doc_id"), uniform_shard_weights(shards + 1))
    return assign_shards(records, uniform_shard_weights(shards)).withColumn(
        "grown_shard", scaled_out_shard
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    texts = extract_main_text(table(spark, folder, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "n_shared_lines")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality counts and whether it passes its language's certified cutoffs."""
    results = evaluate_quality(
        table(spark, folder, "documents"), table(spark, folder, "labels")
    )
    return results.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "certified"),
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity and classify it with fixed and per-language thresholds."""
    labels = table(spark, folder, "labels").filter(~is_held_out())
    return score_toxicity(table(spark, folder, "documents"), labels).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "toxic",
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different parameters."""
    return flag_contaminated(
        table(spark, folder, "documents"), table(spark, folder, "benchmark")
    )


def token_file_index(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files and read them back to index each document's offset."""
    return encode_and_index(table(spark, folder, "documents"), tokenizer_dir)


def encode_and_index(
    docs: DataFrame, tokenizer_dir: str | None = None, output: str | None = None
) -> DataFrame:
    """Write token files and return each document's offset, token count and checksum.

    ``output`` defaults to a new path in the shared scratch folder.
    """
    output = output or new_scratch_path(docs.sparkSession, "tokens")
    write_token_files(
        docs,
        resolve_vocabulary_path(ENCODING_VOCABULARY, tokenizer_dir),
        output,
        TOKEN_LAYOUT,
    )
    return read_token_files(docs.sparkSession, output).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words taken from each document for a mix 1.5 times the corpus size."""
    plan = plan_mix(table(spark, folder, "documents"), MIX_CONFIG)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, flagging the one to keep in each cluster."""
    return cluster_near_duplicates(table(spark, folder, "documents")).drop("text_hash")
