"""Tests for which variants of a benchmark question count as contamination. Questions are synthetic."""

import pytest

from sendtally.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    find_contamination,
    flag_contaminated,
)
from sendtally.llm.templates import with_templates
from tests.llm.corpus import (
    BENCHMARK,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    make_documents,
    generate_text,
)
from tests.support import make_dataframe, collect_sorted_tuples

QUESTION_TEMPLATE = "{} walks {} {} to school and {} rides {} {} to work. How many more {} than {} does {} travel?"
BENCHMARK_QUESTION = QUESTION_TEMPLATE.format(
    "Ada", 3, "km", "Ben", "12.5", "km", "km", "Ada", "Ben"
)
PASSAGE_WORDS = generate_text("passage", 40).split()
BENCHMARK_ITEMS = [
    BENCHMARK_QUESTION,
    " ".join(PASSAGE_WORDS),
    "Why is the sky blue?",
    "Yes or no?",
    "1 2 3 4 5 6 7 8 9",
]
BENCHMARK_ITEMS += ["", None]

# Maps each text to its expected (item_id, changed_slots), or None if it is not contaminated.
CASES = {
    BENCHMARK_QUESTION: (0, 0),
    BENCHMARK_QUESTION.upper().replace(" ", " ,\n"): (0, 0),
    BENCHMARK_QUESTION.lower(): (0, 0),
    QUESTION_TEMPLATE.format(
        "Zoë", "seven", "miles", "Kim", "1,200", *["miles"] * 2, "Zoë", "Kim"
    ): (0, 9),
    QUESTION_TEMPLATE.format(
        "Zoë", 7, "miles", "Kim", 9, "miles", "miles", "Max", "Kim"
    ): None,
    QUESTION_TEMPLATE.format(
        "Zoë", 7, "miles", "Kim", 9, "hours", "kg", "Zoë", "Kim"
    ): None,
    QUESTION_TEMPLATE.format(
        "Zoë", 7, "miles", "Zoë", 9, "miles", "miles", "Zoë", "Zoë"
    ): None,
    " ".join(PASSAGE_WORDS[5:18]): (1, 0),
    " ".join(PASSAGE_WORDS[5:17]): None,
    " ".join([*PASSAGE_WORDS[:9], "inserted", *PASSAGE_WORDS[9:18]]): (1, 0),
    "why is the sky blue": (2, 0),
    "Yes or no?": None,
    "1 2 3 4 5 6 7 8 9": (4, 0),
    "9 8 7 6 5 4 3 2 1": None,
}


@pytest.fixture
def items(spark):
    return make_dataframe(
        spark,
        BENCHMARK,
        [{"item_id": i, "text": text} for i, text in enumerate(BENCHMARK_ITEMS)] * 2,
    )


def test_replaces_numbers_names_and_units_with_typed_placeholders(spark):
    texts_df = spark.createDataFrame(
        [("The café: Émile pays $1,200.50 for TWO 5kg 数学.",)], ["text"]
    )
    [(template,)] = collect_sorted_tuples(with_templates(texts_df), "template")
    expected = "the café <name> pays <unit> <number> for <number> <number> <unit> 数 学"
    assert template == expected.split()


@pytest.mark.parametrize(
    "broadcast_windows", [0, 10_000], ids=["shuffled", "broadcast"]
)
def test_flags_consistent_variants_but_not_near_misses(spark, items, broadcast_windows):
    docs_df = documents(
        spark,
        make_documents(
            f"{generate_text(0, 9)} {text} {generate_text(1, 9)}" for text in CASES
        ),
    )
    flagged_df = flag_contaminated(
        docs_df, items, ContaminationConfig(broadcast_windows=broadcast_windows)
    )
    expected = [
        (i, bool(leak), *(leak or (None, None)))
        for i, leak in enumerate(CASES.values())
    ]
    assert (
        collect_sorted_tuples(
            flagged_df, "doc_id", "contaminated", "item_id", "changed_slots"
        )
        == expected
    )


def test_variants_in_one_document_have_independent_slot_bindings(spark, items):
    variants = " ".join(
        BENCHMARK_QUESTION.replace("Ada", name) for name in ("Eve", "Joy")
    )
    leaks_df = find_contamination(
        documents(spark, make_documents([f"{LONG_TEXT} {variants}"])), items
    )
    actual = collect_sorted_tuples(
        leaks_df, "item_id", "coverage", "changed_slots", "first_word"
    )
    assert actual == [(0, 1, 2, 60_000)]


def test_drops_only_contaminated_rows_with_duplicate_or_null_ids(spark, items):
    contaminated_rows = [
        {"doc_id": -5, "text": BENCHMARK_QUESTION},
        {"text": BENCHMARK_QUESTION},
    ] * 2
    docs_df = documents(spark, EDGE_CASE_ROWS + contaminated_rows)
    assert collect_sorted_tuples(
        drop_contaminated(docs_df, items)
    ) == collect_sorted_tuples(documents(spark, EDGE_CASE_ROWS))
    expected_flags = [(False, 0)] * len(EDGE_CASE_ROWS) + [(True, 1)] * len(
        contaminated_rows
    )
    assert (
        collect_sorted_tuples(
            flag_contaminated(docs_df, items), "contaminated", "n_items"
        )
        == expected_flags
    )
    assert drop_contaminated(docs_df, items.limit(0)).count() == len(expected_flags)
