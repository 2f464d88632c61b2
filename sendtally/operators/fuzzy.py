"""An exact similarity join on edit distance at most 2, without comparing all pairs.

Each text is indexed by deletion signatures: hashes of the text with two segments removed. Texts
within two edits always share a signature, so an equi-join on signatures finds every match with few
false positives.

Signatures are first built from a short suffix, which gives 28 per text regardless of length. If a
suffix signature is shared by too many reference texts to compare them all, the texts that have it
are joined on full-text signatures instead. These delete single characters from short texts and
whole chunks from long ones, which caps the number of signatures per text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    floor,
    greatest,
    length,
    levenshtein,
    lit,
    lpad,
    right,
    sequence,
    xxhash64,
)

from sendtally.session import reliable_checkpoint, materialize_to_parquet

MAX_DISTANCE = 2
_MAX_SHORT_TEXT_LENGTH = 48
_NUM_CHUNKS = 24
_SUFFIX_LENGTH = 8
_MAX_TEXTS_PER_SUFFIX = 64


def find_fuzzy_matches(
    queries: DataFrame, reference: DataFrame, blocking_keys: Sequence[str]
) -> DataFrame:
    """Pair each query ``text`` with similar reference texts (``match``) in the same block.

    Returns the ``blocking_keys``, both texts and their Levenshtein ``distance`` in code points.
    """
    queries, reference = (
        reliable_checkpoint(
            df.select(*blocking_keys, "text")
            .distinct()
            .withColumn("_block", xxhash64(*blocking_keys))
        )
        for df in (queries, reference)
    )
    matches = reference.select(
        *blocking_keys, _id().alias("_match_id"), col("text").alias("match")
    )
    return (
        _generate_candidate_pairs(queries, reference)
        .join(queries.withColumn("_id", _id()), "_id")
        .join(matches, ["_match_id", *blocking_keys])
        .select(*blocking_keys, "text", "match")
        .withColumn("distance", levenshtein("text", "match", MAX_DISTANCE))
        .filter(col("distance") >= 0)
    )


def _id(text_column: str = "text") -> Column:
    return xxhash64("_block", text_column)


def _generate_candidate_pairs(queries: DataFrame, reference: DataFrame) -> DataFrame:
    """Return the ``_id`` and ``_match_id`` of every match, plus a few false positives.

    Spark estimates one signature row per text and would broadcast them without the merge hints.
    """
    probes = _build_suffix_signatures(queries)
    index = _build_suffix_signatures(reference)
    counts = index.groupBy("signature").count()
    hot_keys = materialize_to_parquet(
        counts.filter(col("count") > _MAX_TEXTS_PER_SUFFIX).select("signature")
    )

    rare_index = index.join(hot_keys, "signature", "left_anti").selectExpr(
        "signature", "text AS match"
    )
    suffix_pairs = (
        probes.join(hot_keys, "signature", "left_anti")
        .join(rare_index.hint("merge"), "signature")
        .filter(levenshtein("text", "match", MAX_DISTANCE) >= 0)
        .select(_id().alias("_id"), _id("match").alias("_match_id"))
    )

    def build_full_signatures(
        suffix_signatures: DataFrame, max_length_diff: int
    ) -> DataFrame:
        texts = (
            suffix_signatures.join(hot_keys, "signature", "left_semi")
            .drop("signature")
            .distinct()
        )
        return _build_signatures(texts, max_length_diff)

    full_index = build_full_signatures(index, max_length_diff=0).withColumnRenamed(
        "_id", "_match_id"
    )
    full_text_pairs = build_full_signatures(probes, max_length_diff=MAX_DISTANCE).join(
        full_index.hint("merge"), "signature"
    )
    return suffix_pairs.unionByName(full_text_pairs.drop("signature")).distinct()


def _build_suffix_signatures(texts: DataFrame) -> DataFrame:
    """Hash the last ``_SUFFIX_LENGTH`` characters, left-padded, with positions i < j deleted.

    Two matching texts reduce to the same string after at most two deletions each. The end of that
    string can therefore be obtained from either suffix by some two deletions.
    """
    i, j = col("i"), col("j")
    suffix = lpad(right("text", lit(_SUFFIX_LENGTH)), _SUFFIX_LENGTH, " ")
    retained_spans = ((lit(0), i), (i + 1, j), (j + 1, lit(_SUFFIX_LENGTH)))
    variant = concat(*(_span(start, end, "ending") for start, end in retained_spans))
    return (
        texts.select("_block", "text", suffix.alias("ending"))
        .withColumn("i", explode(sequence(lit(0), lit(_SUFFIX_LENGTH - 2))))
        .withColumn("j", explode(sequence(i + 1, lit(_SUFFIX_LENGTH - 1))))
        .select("_block", "text", xxhash64("_block", variant).alias("signature"))
    )


def _build_signatures(texts: DataFrame, max_length_diff: int) -> DataFrame:
    """Build signatures that match reference texts up to ``max_length_diff`` longer or shorter."""
    with_length = texts.select(
        _id().alias("_id"), "text", "_block", length("text").alias("size")
    )
    short_texts = with_length.filter(
        col("size") <= _MAX_SHORT_TEXT_LENGTH + max_length_diff
    )
    long_texts = with_length.filter(
        col("size") > _MAX_SHORT_TEXT_LENGTH - max_length_diff
    )
    return _build_char_deletion_signatures(short_texts).unionByName(
        _build_chunk_deletion_signatures(long_texts, max_length_diff)
    )


def _span(start: Column, end: Column, text_column: str = "text") -> Column:
    return col(text_column).substr(start + 1, end - start)


def _build_char_deletion_signatures(texts: DataFrame) -> DataFrame:
    """Hash each text with positions i < j deleted. Positions past the end give fewer deletions.

    Deleting any character in a run of repeats gives the same text, so only the first is deleted.
    """
    i, j, size = col("i"), col("j"), col("size")

    def is_run_start(position: Column) -> Column:
        return (position == 0) | (
            _span(position, position + 1) != _span(position - 1, position)
        )

    variant = concat(_span(lit(0), i), _span(i + 1, j), _span(j + 1, size))
    return (
        texts.withColumn("i", explode(sequence(lit(0), size)))
        .filter(is_run_start(i))
        .withColumn("j", explode(sequence(i + 1, greatest(i + 1, size))))
        .filter((j == i + 1) | is_run_start(j))
        .select("_id", xxhash64("_block", variant).alias("signature"))
    )


def _build_chunk_deletion_signatures(
    texts: DataFrame, max_length_diff: int
) -> DataFrame:
    """Hash each text without reference chunks i < j, whose lengths the edits changed by d1, d2."""
    i, j, d1, d2, size = map(col, ("i", "j", "d1", "d2", "size"))
    reference_size = size - d1 - d2

    def chunk_start(chunk_index: Column) -> Column:
        return floor(chunk_index * reference_size / _NUM_CHUNKS).cast("int")

    segments = (
        _span(lit(0), chunk_start(i)),
        _span(chunk_start(i + 1) + d1, chunk_start(j) + d1),
        _span(chunk_start(j + 1) + d1 + d2, size),
    )
    return (
        texts.withColumn(
            "d1", explode(sequence(lit(-max_length_diff), lit(max_length_diff)))
        )
        .withColumn(
            "d2",
            explode(sequence(F.abs(d1) - max_length_diff, max_length_diff - F.abs(d1))),
        )
        .withColumn("i", explode(sequence(lit(0), lit(_NUM_CHUNKS - 2))))
        .withColumn("j", explode(sequence(i + 1, lit(_NUM_CHUNKS - 1))))
        .select(
            "_id",
            xxhash64("_block", reference_size, i, j, *segments).alias("signature"),
        )
    )
