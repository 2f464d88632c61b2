"""Pipeline that converts raw documents into token files for training.

Filters out toxic documents, removes near duplicates, and drops documents that contain a benchmark
item. The remaining documents are resampled to the target source weights and written as token ids.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``labels`` and ``benchmark`` tables. Every stage except the last returns rows of ``docs`` with all
input columns preserved, regardless of their names. Null and empty texts form a single duplicate
group and are excluded by mixing; null ids, languages and sources are treated as ordinary values;
repeated rows count as duplicates; and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sendtally.llm.decontamination import drop_contaminated
from sendtally.llm.frames import materialize
from sendtally.llm.mixing import mix_documents
from sendtally.llm.near_duplicates import drop_near_duplicates
from sendtally.llm.queries import MIX_CONFIG, encode_and_index, is_held_out, table
from sendtally.llm.toxicity import drop_toxic
from sendtally.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that score below their language's toxicity threshold."""
    return drop_toxic(docs, table(spark, sf_dir, "labels").filter(~is_held_out()))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or with different parameters."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice, preserving its id, to meet the target source weights."""
    return mix_documents(docs, MIX_CONFIG)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the token files, then read them back to return each row's position and checksum."""
    return encode_and_index(docs, output=output)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages on ``documents`` in order, materializing each result as Parquet.

    Token files are written to the new directory ``output``, which defaults to a location in the
    cluster's shared directory.
    """
    *filter_stages, write_stage = (stage for _, stage in STAGES)
    docs = table(spark, sf_dir, "documents")
    for stage in (*filter_stages, partial(write_stage, output=output)):
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the token files")
    arguments = parser.parse_args()
    print(
        f"Wrote {run(build_session(), arguments.tables, arguments.output).count()} documents"
    )
