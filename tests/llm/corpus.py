"""Small test corpora of synthetic texts generated from random syllables."""

import random
from collections.abc import Iterable, Mapping
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sendtally.schemas import INT, LONG, STRING, record
from tests.support import make_dataframe

DOCUMENTS = record(doc_id=LONG, text=STRING, lang=STRING, source=STRING)
LABELS = record(doc_id=LONG, quality=INT, toxic=INT)
BENCHMARK = record(item_id=LONG, text=STRING)

SYLLABLES = "ba de fi go ku la me ni po ru sa té".split()
WORDS = ["".join(parts) for parts in product(SYLLABLES, repeat=3)]

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = """
    row key rank rest copies score toxic label size offset draw words lines template at window block
    bit bytes text_hash fingerprint kept stratum pattern cell host path outline origin _slice a.b
""".split()


def generate_text(seed, length: int = 80) -> str:
    return " ".join(random.Random(str(seed)).choices(WORDS, k=length))


LONG_TEXT = generate_text("long", 60_000)

# Covers nulls in every column, blank texts, a very long text, a duplicate row and a duplicate ID.
EDGE_CASE_ROWS = [
    {"doc_id": -1},
    {"doc_id": -2, "text": "", "lang": "", "source": ""},
    {"doc_id": -3, "text": " \n\t ", "lang": "en", "source": "web"},
    {"doc_id": -4, "text": LONG_TEXT, "lang": "en", "source": "web"},
    *[{"doc_id": -5, "text": generate_text("twice"), "lang": "en", "source": "web"}]
    * 2,
    {"doc_id": -5, "text": generate_text("same id"), "lang": "en", "source": "web"},
    {"text": generate_text("no id") + " 봄 🙂"},
]


def make_documents(texts: Iterable[str | None], **fields) -> list[dict]:
    defaults = {"lang": "en", "source": "web", **fields}
    return [
        {"doc_id": doc_id, "text": text, **defaults}
        for doc_id, text in enumerate(texts)
    ]


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        "*", *(lit("theirs").alias(name) for name in CONFLICTING_COLUMNS)
    )


def documents(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Build a documents DataFrame with extra columns that collide with operator column names."""
    return with_conflicting_columns(make_dataframe(spark, DOCUMENTS, rows))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """The order of ``tests.support.tuples``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
