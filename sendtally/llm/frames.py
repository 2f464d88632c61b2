"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    explode,
    lit,
    row_number,
    struct,
    transform,
    xxhash64,
)

from sendtally.operators.keyed import lookup
from sendtally.session import settings, materialize_to_parquet

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def doc_id() -> Column:
    """Return the document id cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the document text, replacing null with an empty string."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def text_hash() -> Column:
    """Return a hash of the text, used to distinguish documents that share an id."""
    return xxhash64(text_or_empty()).alias("text_hash")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if nested lambdas reuse it."""
    return transform(array(value), lambda x: func(x))[0]


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared directory and let Spark clean up upstream shuffle files."""
    with settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize_to_parquet(rows)


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``rejected`` on ``doc_id`` and ``text_hash``."""
    keys = rejected.select(struct("doc_id", "text_hash").alias("key")).distinct()
    # The rejected keys grow with the corpus, so use a shuffle hash join instead of a broadcast.
    return lookup(
        _pack_with_join_keys(docs), keys.hint("shuffle_hash"), ["key"], "left_anti"
    ).select("row.*")


def replicate_documents(
    docs: DataFrame, plan: DataFrame, also_by: Sequence[str] = ()
) -> DataFrame:
    """Repeat each document according to the sum of its ``copies`` in ``plan``.

    The join key is ``doc_id``, ``text_hash`` and the string columns in ``also_by``. Rows that share
    a key are deduplicated deterministically before replication.
    """
    join_key = struct("doc_id", "text_hash", *also_by).alias("key")
    copy_counts = plan.groupBy(join_key).agg(
        F.sum("copies").cast("int").alias("copies")
    )
    rank = row_number().over(Window.partitionBy("key").orderBy("rest"))
    return (
        _pack_with_join_keys(docs, also_by)
        .withColumn("rest", xxhash64(col("row").dropFields("text").cast("string")))
        .withColumn("rank", rank)
        .filter(col("rank") == 1)
        .join(copy_counts.hint("shuffle_hash"), "key")
        .select("row", explode(array_repeat(lit(0), "copies")))
        .select("row.*")
    )


def _pack_with_join_keys(docs: DataFrame, also_by: Sequence[str] = ()) -> DataFrame:
    """Pack each row into a struct to avoid column name collisions, and add its join key."""
    extra_keys = (col(name).cast("string").alias(name) for name in also_by)
    join_key = struct(doc_id(), text_hash(), *extra_keys)
    return docs.select(struct("*").alias("row"), join_key.alias("key"))
