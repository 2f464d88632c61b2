"""TF-IDF weights for word shingles, using exact document frequencies over the whole corpus.

Texts are partitioned by fingerprint into blocks of a few megabytes, which also co-locates exact
duplicates. Each block counts its shingles locally and sends the counts, as arrays, to the owners of
their hash ranges. The owners sum the counts and return the totals. A shingle that occurs in every
document is therefore shuffled once per block, and no join needs one row per shingle.

A shingle that is unique to one text cannot match any other text. All such shingles of a text are
merged into one private entry with their total weight, which preserves weighted Jaccard similarity.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, sha2, substring, unhex

from sendtally.llm.batches import (
    Batches,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    hash_strings,
    slice_batches,
    map_batches,
    concat_ranges,
    split_words,
)
from sendtally.llm.frames import text_or_empty
from sendtally.llm.weighted_sets import ENTRY_DTYPE, splitmix64, unpack_sets

_BLOCK_BYTES = 4 << 20
_SETS_SCHEMA = "fingerprint binary, entries binary, private double, total double, buckets array<long>"

Weighting = Callable[[np.ndarray, np.ndarray], np.ndarray]


class CorpusSize(NamedTuple):
    """The number of distinct texts and their total size in bytes."""

    texts: int
    bytes: int


class _Postings(NamedTuple):
    """A block's inverted index: sorted distinct ``shingles``, each occurring in ``holders`` texts.

    ``texts`` and ``counts`` hold each posting's text index and term frequency, grouped by shingle.
    """

    fingerprints: pa.Array
    shingles: np.ndarray
    holders: np.ndarray
    texts: np.ndarray
    counts: np.ndarray


def fingerprint() -> Column:
    """Return a 128-bit hash that identifies a text."""
    return unhex(substring(sha2(text_or_empty(), 256), 1, 32)).alias("fingerprint")


def tf_idf(
    count: np.ndarray, frequency: np.ndarray, n_texts: int, smoothing: int
) -> np.ndarray:
    """Compute a shingle's TF-IDF weight from its ``count`` in a text and its document ``frequency``.

    Term frequency is log-scaled so that one heavily repeated line does not dominate. IDF is
    smoothed as if ``smoothing`` additional texts contained every shingle.
    """
    return (1 + np.log(count)) * (
        1 + np.log((smoothing + n_texts) / (smoothing + frequency))
    )


def build_weighted_shingle_sets(
    docs: DataFrame,
    corpus_size: CorpusSize,
    shingle_size: int,
    weighting: Weighting,
    min_shared_fraction: float,
    bucket_fn: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Build sets for distinct texts that share at least ``min_shared_fraction`` of their weight.

    The remaining texts cannot reach that similarity with any text. Each row has the ``fingerprint``,
    the set's ``entries``, its ``private`` and ``total`` weight, and the ``buckets`` that ``bucket_fn``
    computes from its entries. A text with fewer than ``shingle_size`` words is a single shingle.
    ``weighting`` maps a shingle's term frequency and document frequency to a weight.
    """
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_blocks = n_partitions * (1 + corpus_size.bytes // (n_partitions * _BLOCK_BYTES))

    def repartition_and_group(
        df: DataFrame, id_col: str, *dedup_cols: str
    ) -> GroupedData:
        """Partition directly by id and group, since hashing so few keys would skew partitions."""
        partitioned = df.repartitionById(n_partitions, id_col)
        return (
            partitioned.dropDuplicates([id_col, *dedup_cols])
            if dedup_cols
            else partitioned
        ).groupBy(id_col)

    def count_shingles(key: tuple, texts: pa.Table) -> pa.Table:
        return _build_frequency_requests(
            key[0], _build_postings(texts, shingle_size), n_blocks
        )

    def build_sets(texts: pa.Table, responses: pa.Table) -> pa.Table:
        frequencies = pc.list_flatten(
            responses.sort_by("owner")["frequencies"]
        ).to_numpy()
        sets = _apply_weights(
            _build_postings(texts, shingle_size),
            frequencies,
            weighting,
            min_shared_fraction,
        )
        buckets = pa.array(
            map(bucket_fn, unpack_sets(sets["entries"])), pa.list_(pa.int64())
        )
        return sets.append_column("buckets", buckets)

    block_id = pmod(F.hash("fingerprint"), lit(n_blocks)).alias("block")
    texts = docs.select(fingerprint(), text_or_empty()).select(block_id, "*")
    compressed = map_batches(
        texts, _deduplicate_and_compress, "block int, fingerprint binary, text binary"
    )
    blocks = repartition_and_group(compressed, "block", "fingerprint")
    requests = blocks.applyInArrow(
        count_shingles, "asker int, owner int, shingles binary, holders array<int>"
    )
    responses = repartition_and_group(requests, "owner").applyInArrow(
        _resolve_frequency_requests, "asker int, owner int, frequencies array<float>"
    )
    return blocks.cogroup(repartition_and_group(responses, "asker")).applyInArrow(
        build_sets, _SETS_SCHEMA
    )


def hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every shingle of lowercased words, and the index of its source text."""
    words, offsets = split_words(texts)
    word_hashes = hash_strings(words.dictionary)[words.indices.to_numpy()]
    padded = np.insert(word_hashes, offsets[1:].repeat(shingle_size), 0)
    rolling_hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for shift in range(shingle_size):
        rolling_hashes = (
            rolling_hashes * 0x9E3779B97F4A7C15
            + padded[shift : shift + len(rolling_hashes)]
        )
    counts = np.maximum(np.diff(offsets) - shingle_size + 1, 1)
    starts = concat_ranges(offsets[:-1] + shingle_size * np.arange(len(texts)), counts)
    return splitmix64(rolling_hashes[starts]), np.arange(
        len(texts), dtype=np.int32
    ).repeat(counts)


def _deduplicate_and_compress(batches: Batches) -> Batches:
    """Drop duplicates within each batch and compress the remaining texts for the shuffle."""
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        first_indices = pc.index_in(
            batch["fingerprint"].unique(), value_set=batch["fingerprint"]
        )
        for chunk in slice_batches([batch.take(first_indices)]):
            compressed = map(compress, chunk["text"].cast(pa.binary()).to_pylist())
            yield chunk.drop_columns("text").append_column(
                "text", pa.array(compressed, pa.binary())
            )


def _build_postings(block: pa.Table, shingle_size: int) -> _Postings:
    decompressed = map(
        zstandard.ZstdDecompressor().decompress, block["text"].to_pylist()
    )
    shingles, text_indices = hash_shingles(
        pa.array(decompressed, pa.string()), shingle_size
    )
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    text_indices = text_indices[order]
    is_new_shingle = np.append(True, shingles[1:] != shingles[:-1])
    posting_starts = np.flatnonzero(
        is_new_shingle | np.append(True, text_indices[1:] != text_indices[:-1])
    )
    return _Postings(
        block["fingerprint"].combine_chunks(),
        shingles[is_new_shingle],
        np.diff(
            np.flatnonzero(is_new_shingle[posting_starts]), append=len(posting_starts)
        ).astype(np.int32),
        text_indices[posting_starts],
        np.diff(posting_starts, append=len(shingles)),
    )


def _build_frequency_requests(
    block_id: pa.Scalar, postings: _Postings, n_owners: int
) -> pa.Table:
    owners, starts = np.unique(
        (postings.shingles >> 32) * n_owners >> 32, return_index=True
    )
    offsets = np.append(starts, len(postings.shingles))
    return pa.table(
        {
            "asker": pa.repeat(block_id, len(owners)),
            "owner": owners.astype(np.int32),
            "shingles": to_binary_array(postings.shingles, offsets),
            "holders": to_list_array(postings.holders, offsets),
        }
    )


def _resolve_frequency_requests(requests: pa.Table) -> pa.Table:
    """Replace each request's shingles with their corpus-wide document frequencies."""
    shingles = np.frombuffer(b"".join(requests["shingles"].to_pylist()), np.uint64)
    shingle_indices = pa.array(shingles).dictionary_encode().indices.to_numpy()
    totals = np.bincount(
        shingle_indices, pc.list_flatten(requests["holders"]).to_numpy()
    )
    offsets = lengths_to_offsets(pc.list_value_length(requests["holders"]).to_numpy())
    frequencies = to_list_array(totals.astype(np.float32)[shingle_indices], offsets)
    return requests.select(["asker", "owner"]).append_column("frequencies", frequencies)


def _apply_weights(
    postings: _Postings,
    frequencies: np.ndarray,
    weighting: Weighting,
    min_shared_fraction: float,
) -> pa.Table:
    doc_frequency = frequencies.repeat(postings.holders)
    weights = weighting(postings.counts, doc_frequency).astype(np.float32)
    total_weight = np.bincount(postings.texts, weights)
    private_weight = np.bincount(postings.texts, weights * (doc_frequency == 1))
    is_candidate = total_weight - private_weight >= min_shared_fraction * total_weight

    is_shared = (doc_frequency > 1) & is_candidate[postings.texts]
    private_indices = np.flatnonzero(is_candidate & (private_weight > 0))
    text_indices = np.append(postings.texts[is_shared], private_indices)
    entries = np.empty(len(text_indices), ENTRY_DTYPE)
    entries["weight"] = np.append(weights[is_shared], private_weight[private_indices])
    entries["shingle"] = np.append(
        postings.shingles.repeat(postings.holders)[is_shared],
        hash_strings(postings.fingerprints)[private_indices],
    )
    offsets = lengths_to_offsets(
        np.bincount(text_indices, minlength=len(total_weight))[is_candidate]
    )
    return pa.table(
        {
            "fingerprint": postings.fingerprints.filter(is_candidate),
            "entries": to_binary_array(
                entries[np.lexsort((entries["shingle"], text_indices))], offsets
            ),
            "private": private_weight[is_candidate],
            "total": total_weight[is_candidate],
        }
    )
