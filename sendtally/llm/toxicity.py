"""Toxicity scoring with a convolutional classifier and per-language thresholds.

The classifier is trained on a bounded sample, with text as its only input. All documents are then
scored in a single pass. Thresholds are calibrated on all labelled documents in the held-out fold.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    explode,
    floor,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from sendtally.llm.batches import Batches, slice_batches, map_batches
from sendtally.llm.frames import (
    doc_id,
    materialize,
    text_hash,
    text_or_empty,
    exclude_documents,
)
from sendtally.llm.text_cnn import CnnConfig, TextCnn
from sendtally.operators.keyed import lookup

# Candidate thresholds are integer percentages above 50%, the score of an untrained model.
_THRESHOLD_PERCENTS = range(51, 100)


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training and calibrating the classifier.

    The sample has at most ``max_toxic`` and ``max_clean`` untruncated texts, and at most ``max_bytes``
    per class. One in ``calibration_folds`` labelled ids is held out to calibrate thresholds. A language
    uses ``default_threshold`` unless another threshold makes fewer errors on its calibration texts.
    """

    max_toxic: int = 2_500
    max_clean: int = 6_000
    max_bytes: int = 16 << 20
    calibration_folds: int = 7
    default_threshold: float = 0.7
    architecture: CnnConfig = CnnConfig()


def score_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``lang``, ``score`` and the prediction for each input row.

    A document is ``toxic`` if its score is at least its language's ``threshold``; null is treated as
    its own language. Null and empty texts are scored as texts with no words, and identical texts get
    the same score. Other columns are ignored.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Rows with nulls are ignored, and an id with
    conflicting labels is toxic. If either class is missing, every score is 0.5 and nothing is toxic.
    """
    scored = materialize(score_texts(docs, fit_classifier(docs, labels, config)))
    thresholds = materialize(calibrate_language_thresholds(scored, labels, config))
    join_key = struct("lang").alias("key")
    return (
        lookup(
            scored.select("*", join_key),
            thresholds.select(join_key, "threshold"),
            ["key"],
        )
        .fillna({"threshold": config.default_threshold})
        .withColumn("toxic", col("score") >= col("threshold"))
        .drop("key")
    )


def drop_toxic(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Drop the rows of ``docs`` that ``score_toxicity`` flags as toxic, keeping all columns."""
    return exclude_documents(docs, score_toxicity(docs, labels, config).filter("toxic"))


def fit_classifier(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> TextCnn:
    """Fit on distinct texts, sampled by a hash of their id so the result is independent of partitioning."""
    sample_key = xxhash64(lit(config.architecture.seed), "doc_id").alias("draw")
    train_labels = _deduplicate_labels(labels).filter(~_is_calibration_fold(config))
    candidates = materialize(
        train_labels.join(docs.select(doc_id()), "doc_id", "left_semi").select(
            "*", sample_key
        )
    )
    quotas = [(0, config.max_clean), (1, config.max_toxic)]
    clean, toxic = (
        candidates.filter(col("label") == label).orderBy("draw").limit(quota)
        for label, quota in quotas
    )
    texts = materialize(
        docs.select(doc_id(), text_or_empty())
        .join(broadcast(clean.union(toxic)), "doc_id")
        .groupBy("text")
        .agg(F.max("label").alias("label"))
        .withColumns({"draw": xxhash64("text"), "bytes": octet_length("text")})
    )
    selected_keys = [
        key
        for label, quota in quotas
        for key in _sample_within_byte_budget(texts, label, quota, config)
    ]
    selected_df = docs.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(selected_keys, pa.int64())})
    )
    sample = texts.join(broadcast(selected_df), "draw").toArrow().sort_by("draw")
    sample_labels = np.array(sample["label"].to_pylist(), np.int64)
    return TextCnn.fit(
        sample["text"].combine_chunks(), sample_labels, config.architecture
    )


def score_texts(docs: DataFrame, model: TextCnn) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``lang`` and ``score`` per row, using a fixed-size broadcast model."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_partition(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            scores = pa.array(broadcast_model.value.score(batch["text"]))
            yield batch.drop_columns("text").append_column("score", scores)

    lang = col("lang").cast("string").alias("lang")
    texts = docs.select(doc_id(), text_hash(), lang, text_or_empty())
    return map_batches(
        texts, score_partition, "doc_id long, text_hash long, lang string, score double"
    )


def calibrate_language_thresholds(
    scored: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Select the ``threshold`` with the fewest errors per ``lang``; ties go to the one nearest the default."""
    calibration_labels = _deduplicate_labels(labels).filter(
        _is_calibration_fold(config)
    )
    histogram = (
        lookup(scored, calibration_labels, ["doc_id"], "inner")
        .groupBy("lang", "label", floor(col("score") * 100).alias("percent"))
        .agg(count_distinct("text_hash").alias("texts"))
    )
    is_misclassified = (col("percent") >= col("cut")) != (col("label") == 1)
    threshold = (col("cut") / 100).alias("threshold")
    sort_key = struct(
        "mistakes", F.abs(threshold - config.default_threshold), threshold
    )
    return (
        histogram.withColumn("cut", explode(lit(list(_THRESHOLD_PERCENTS))))
        .groupBy("lang", "cut")
        .agg(F.sum(when(is_misclassified, col("texts")).otherwise(0)).alias("mistakes"))
        .groupBy("lang")
        .agg(F.min(sort_key)["threshold"].alias("threshold"))
    )


def _sample_within_byte_budget(
    texts: DataFrame, label: int, quota: int, config: TrainingConfig
) -> Iterator[int]:
    """Yield the sampling keys of a class's texts that fit within its byte budget."""
    remaining_bytes = config.max_bytes
    sizes = texts.filter(col("label") == label).select("draw", "bytes")
    for sample_key, size in sizes.orderBy("draw").take(quota):
        if size <= remaining_bytes:
            remaining_bytes -= size
            yield sample_key


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.select(
        doc_id(), (col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    return valid_labels.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))


def _is_calibration_fold(config: TrainingConfig) -> Column:
    return pmod(xxhash64(lit("fold"), "doc_id"), lit(config.calibration_folds)) == 0
