"""Tests for the trigram-indexed secret scan against a full regex scan.

All credentials in these tests are fake.
"""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from sendtally.llm.secret_scan import (
    RULES,
    SecretRule,
    find_candidate_blocks,
    find_secrets,
    build_trigram_index,
)
from sendtally.llm.trigram_query import MATCH_ALL, AllOf, AnyOf, build_trigram_query
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    make_documents,
)
from tests.support import collect_dicts, collect_sorted_tuples

HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "TEST" * 4
TEXTS = [
    f'🙂 İ token = "{HEX}" and {ACCESS}',
    f"PassWord:hunter API_KEY='a.b-c_d' apikey=short {ACCESS[:-1]} {HEX[:23]} {ACCESS.lower()}",
    "token=token = swallowed; secret\t=tabbed1; toKen=kelvin1",
    "-----BEGIN TEST PRIVATE KEY-----\nbWFkZSB1cA==\n-----END TEST PRIVATE KEY-----",
    f"Bearer eyJ{'a' * 9}.eyJ{'b' * 9}.{'c' * 9} at https://me:madeup@example.org",
    f"ghp_{'X' * 36} xoxb-{'0' * 12}",
    f"{LONG_TEXT} passwd=at-the-end",
    f"{HEX} " * 3000,
]


def matches_query(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        matches_query(part, text) for part in query.parts
    )


def compute_expected_spans(rows, rules):
    def find_spans(text):
        matches = sorted(
            (
                match.start(0 if rule.whole_match else rule.group),
                rule_index,
                match.end(rule.group),
            )
            for rule_index, rule in enumerate(rules)
            for match in re.finditer(rule.pattern, text, re.ASCII)
            if len(match[rule.group]) >= rule.min_length
        )
        return [
            (rules[rule_index].kind, start, end) for start, rule_index, end in matches
        ]

    return sort_rows(
        (row.get("doc_id"), find_spans(row.get("text") or "")) for row in rows
    )


def listed(secrets_df):
    return sort_rows(
        (row["doc_id"], [tuple(span.values()) for span in row["spans"]])
        for row in collect_dicts(secrets_df)
    )


def test_trigram_query_extracts_required_trigrams():
    assert build_trigram_query("AKIA[A-Z0-9]+") == AllOf(frozenset({"aki", "kia"}))
    alternatives = AnyOf(frozenset({"abc", "abd"}))
    assert build_trigram_query("ab[cd].*xyz") == AllOf(frozenset({alternatives, "xyz"}))
    for pattern in ("[0-9a-f]{24,}", "long|no", "(abc)*", "(?!abc)d", "[^a]bc"):
        assert build_trigram_query(pattern) == MATCH_ALL


PATTERNS = st.recursive(
    st.sampled_from(["a", "B", "abc", "bca", "[ab]", "[^a]", "[a-z]", ".", "é", r"\d"]),
    lambda inner: st.builds(
        str.format, st.sampled_from(["{}{}", "(?:{}|{})"]), inner, inner
    )
    | st.builds(
        "({}){}".format, inner, st.sampled_from(["?", "*", "+", "{2}", "{1,3}", "{9}"])
    ),
    max_leaves=7,
)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(PATTERNS, st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    assert matches_query(
        build_trigram_query(pattern), data.draw(st.from_regex(pattern, fullmatch=True))
    )


def test_spans_match_full_scan(spark):
    duplicate_id_rows = [{"doc_id": -5, "text": TEXTS[0]}, {"text": TEXTS[1]}]
    rows = [
        *make_documents(TEXTS),
        *EDGE_CASE_ROWS,
        *duplicate_id_rows,
        {"doc_id": 2**63 - 1, "text": ACCESS},
    ]
    expected = compute_expected_spans(rows, RULES)
    assert {span[0] for _, spans in expected for span in spans} == {
        rule.kind for rule in RULES
    }
    assert listed(find_secrets(documents(spark, rows))) == expected


def test_assignment_span_includes_name_but_min_length_applies_to_value(spark):
    rows = make_documents(
        [f'🙂 Token = "{HEX}"', "password=short passwd:longer", "token=token = hidden"]
    )
    assert listed(find_secrets(documents(spark, rows))) == [
        (0, [("assign", 2, 43), ("hex", 11, 43)]),
        (1, [("assign", 15, 28)]),
        (2, []),
    ]


def test_stored_index_prunes_candidates_for_new_rules(spark, tmp_path):
    rows = make_documents(["key-1", "ey- key", "monkey", "KEY-2", None])
    docs_df = documents(spark, rows)
    build_trigram_index(docs_df).write.parquet(str(tmp_path / "index"))
    index_df = spark.read.parquet(str(tmp_path / "index"))
    assert collect_sorted_tuples(
        find_candidate_blocks(index_df, [build_trigram_query(r"key-\d")])
    ) == [(0, [0b1011])]
    for rules in (
        [SecretRule("key", r"key-(\d)", group=1)],
        [SecretRule("digit", r"\d")],
        [],
    ):
        assert listed(find_secrets(docs_df, rules, index_df)) == compute_expected_spans(
            rows, rules
        )
