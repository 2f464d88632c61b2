"""Cluster near duplicates using weighted MinHash over TF-IDF shingles.

Two texts share an edge if they match in an LSH band of consistent weighted samples and their
weighted Jaccard similarity meets the threshold. Clusters are the connected components of this
graph. IDF weighting stops common notices or templates from making unrelated texts look similar.

Buckets are not capped, and their pairs are never enumerated. Each member is first compared with
its bucket's pivot (the most representative text), which resolves a group of duplicates in one
comparison per member. Members still outside the bucket's largest cluster are then compared with
the whole bucket, in size-bounded tiles that emit only the edges needed to connect them.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    inline,
    length,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from sendtally.llm.batches import Batches, slice_batches, map_batches
from sendtally.llm.frames import (
    doc_id,
    materialize,
    replicate_documents,
    text_hash,
    text_or_empty,
)
from sendtally.llm.shingle_weights import (
    CorpusSize,
    fingerprint,
    tf_idf,
    build_weighted_shingle_sets,
)
from sendtally.llm.weighted_sets import (
    SetBatch,
    band_keys,
    unpack_sets,
    weighted_jaccard,
)
from sendtally.operators.components import connected_components, relabel
from sendtally.operators.keyed import lookup

# Weights are single precision, and a similarity exactly at the threshold must still match.
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching and candidate generation.

    The default bands detect a pair at the threshold with probability 0.998, and a pair at 0.85 with
    probability 0.9999. Each side of a tile is limited to roughly ``tile_texts`` texts and
    ``tile_bytes`` bytes; neither limit affects the result.

    Duplicates raise the document frequency of their shared shingles, so the few words that differ
    would gain weight as the number of duplicates grows. To prevent this, shingles found in far
    fewer than ``idf_smoothing`` texts get about the same weight, and only more frequent ones are
    down-weighted. Set it to 1 for standard IDF weights.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    idf_smoothing: int = 1000
    bands: int = 20
    rows: int = 6
    seed: int = 0
    tile_texts: int = 100
    tile_bytes: int = 1 << 20

    @property
    def least(self) -> float:
        """The minimum accepted similarity: the threshold minus the rounding tolerance."""
        return self.threshold - _ROUNDING_TOLERANCE


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each input row to a near-duplicate cluster.

    Returns ``doc_id``, ``text_hash``, ``class_id``, ``class_size`` and ``kept`` per input row.
    ``class_id`` is the lowest id in the cluster, and that document is marked ``kept``. Null ids
    sort last, and ties are broken by text hash. Duplicate rows all count towards the size and get
    the same result. Matching ignores case and whitespace type. Null, empty and blank texts form one
    cluster, and a text shorter than a shingle only matches texts with the same words. Other columns
    are ignored.
    """
    byte_length = octet_length(text_or_empty()).alias("bytes")
    rows = materialize(docs.select(doc_id(), text_hash(), fingerprint(), byte_length))
    distinct_texts = rows.select("fingerprint", "bytes").distinct()
    corpus_size = CorpusSize(
        *distinct_texts.agg(count("*"), coalesce(F.sum("bytes"), lit(0))).first()
    )

    band_keys_fn = partial(
        band_keys, bands=config.bands, rows=config.rows, seed=config.seed
    )
    weight_fn = partial(
        tf_idf, n_texts=corpus_size.texts, smoothing=config.idf_smoothing
    )
    shingle_sets = materialize(
        build_weighted_shingle_sets(
            docs,
            corpus_size,
            config.shingle_words,
            weight_fn,
            config.least,
            band_keys_fn,
        )
    )
    members = materialize(_bucket_members(shingle_sets, config))
    pivot_labels = connected_components(
        _find_pivot_edges(members, shingle_sets, config)
    )
    merged_labels = connected_components(
        _find_cross_cluster_edges(members, shingle_sets, pivot_labels, config)
    )

    for labels in (pivot_labels, merged_labels):
        rows = relabel(rows, "fingerprint", labels)
    sort_key = struct(col("doc_id").isNull(), "doc_id", "text_hash")
    clusters = rows.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first"), count("*").alias("class_size")
    )
    return lookup(rows, clusters, ["fingerprint"]).select(
        "doc_id",
        "text_hash",
        col("first.doc_id").alias("class_id"),
        "class_size",
        (sort_key == col("first")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return exactly one row per cluster from ``cluster_near_duplicates``, with all columns."""
    representatives = cluster_near_duplicates(docs, config).filter("kept")
    copy_counts = (
        representatives.select("doc_id", "text_hash")
        .distinct()
        .withColumn("copies", lit(1))
    )
    return replicate_documents(docs, copy_counts)


def _bucket_members(shingle_sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the candidate texts in each LSH ``bucket``, along with the bucket's ``pivot``.

    The pivot is the text with the lowest ``private`` (unshared) weight. Any other member adds at
    least that much to the union, giving an upper bound on a text's similarity within the bucket.
    """
    bucket = explode("buckets").alias("bucket")
    size_bytes = length("entries").alias("bytes")
    members = shingle_sets.select(bucket, "fingerprint", "private", "total", size_bytes)
    buckets = (
        members.groupBy("bucket")
        .agg(
            F.min(struct("private", "fingerprint")).alias("pivot"),
            count("*").alias("size"),
        )
        .filter(col("size") > 1)
    )
    max_similarity = (col("total") - col("private")) / (
        col("total") + col("pivot.private")
    )
    return (
        lookup(members, buckets, ["bucket"], "inner")
        .filter(max_similarity >= config.least)
        .select(
            "bucket", "fingerprint", "bytes", col("pivot.fingerprint").alias("pivot")
        )
    )


def _find_pivot_edges(
    members: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    def filter_similar_pairs(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "of_a"):
            similarities = map(
                weighted_jaccard, *(unpack_sets(batch[f"of_{side}"]) for side in "ab")
            )
            yield batch.select(["a", "b"]).filter(
                np.fromiter(similarities, float) >= config.least
            )

    pairs = members.select(col("fingerprint").alias("a"), col("pivot").alias("b"))
    pairs = pairs.filter(col("a") != col("b")).distinct()
    for side in ("a", "b"):
        side_sets = shingle_sets.select(
            col("fingerprint").alias(side), col("entries").alias(f"of_{side}")
        )
        pairs = pairs.join(side_sets, side)
    return map_batches(pairs, filter_similar_pairs, "a binary, b binary")


def _find_cross_cluster_edges(
    members: DataFrame,
    shingle_sets: DataFrame,
    labels: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Find edges between clusters by comparing the pairs that the pivot pass left unresolved."""
    members = relabel(members.withColumn("label", col("fingerprint")), "label", labels)
    largest_cluster = F.max(struct("texts", "bytes", "label"))

    def count_chunks(n_texts: Column, n_bytes: Column) -> Column:
        return ceil(greatest(n_texts / config.tile_texts, n_bytes / config.tile_bytes))

    n_texts, n_bytes = F.sum("texts"), F.sum("bytes")
    tile_grids = (
        members.groupBy("bucket", "label")
        .agg(count("*").alias("texts"), n_bytes.alias("bytes"))
        .groupBy("bucket")
        .agg(
            largest_cluster["label"].alias("main"),
            count_chunks(
                n_texts - largest_cluster["texts"], n_bytes - largest_cluster["bytes"]
            ).alias("tile_rows"),
            count_chunks(n_texts, n_bytes).alias("tile_columns"),
        )
        .filter(col("tile_rows") > 0)
    )

    def assign_tiles(
        count_col: str, coordinates_fn: Callable[[Column], tuple], is_query: bool
    ) -> Column:
        indices = sequence(lit(0), col(count_col) - 1)
        tiles = transform(
            indices, lambda index: struct(*coordinates_fn(index), lit(is_query))
        )
        return tiles.cast("array<struct<row:long,column:long,asks:boolean>>")

    tile_row, tile_column = (
        pmod(xxhash64("fingerprint"), n) for n in ("tile_rows", "tile_columns")
    )
    candidate_tiles = assign_tiles(
        "tile_rows", lambda index: (index, tile_column), is_query=False
    )
    query_tiles = assign_tiles(
        "tile_columns", lambda index: (tile_row, index), is_query=True
    )
    is_unresolved = col("label") != col("main")
    tiles = when(is_unresolved, concat(candidate_tiles, query_tiles)).otherwise(
        candidate_tiles
    )
    return (
        lookup(members, tile_grids, ["bucket"], "inner")
        .join(shingle_sets.select("fingerprint", "entries"), "fingerprint")
        .select("bucket", "label", "entries", inline(tiles))
        .groupBy("bucket", "row", "column")
        .applyInArrow(
            lambda tile: _build_spanning_forest(tile, config.least),
            "a binary, b binary",
        )
    )


def _build_spanning_forest(tile: pa.Table, min_similarity: float) -> pa.Table:
    """Build a spanning forest of the edges between a tile's query texts and all of its texts."""
    labels = tile["label"].combine_chunks().dictionary_encode()
    components = labels.indices.to_numpy().copy()
    shingle_sets = SetBatch(unpack_sets(tile["entries"]))
    edges = []
    for query_index in np.flatnonzero(tile["asks"].to_numpy()):
        is_disconnected = components != components[query_index]
        if is_disconnected.any():
            matched = np.unique(
                components[
                    is_disconnected
                    & (shingle_sets.similarities(query_index) >= min_similarity)
                ]
            )
            edges += [(components[query_index], other) for other in matched]
            components[np.isin(components, matched)] = components[query_index]
    endpoints = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table(
        [labels.dictionary.take(indices) for indices in endpoints], ["a", "b"]
    )
