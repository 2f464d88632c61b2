"""Test the generic operators against brute-force implementations on skewed inputs."""

import random
import re
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from sendtally.operators.components import connected_components
from sendtally.operators.fuzzy import find_fuzzy_matches
from sendtally.operators.keyed import lookup
from sendtally.operators.overlap import find_similar_sets
from sendtally.operators.timeline import SLICE_COLUMN, Timeline
from sendtally.schemas import LONG, STRING, record
from tests.support import (
    make_dataframe,
    get_physical_plan,
    count_exchanged_rows,
    collect_sorted_tuples,
)


def table(spark, rows, **columns):
    return make_dataframe(
        spark, record(**columns), [dict(zip(columns, row)) for row in rows]
    )


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="id"):
        lookup(spark.range(1), spark.range(1).select(col("id").cast("int")), ["id"])


@hypothesis_settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    events=st.lists(
        st.tuples(
            st.sampled_from("aaabc"),
            st.integers(-40, 40),
            st.none() | st.integers(0, 9),
        ),
        min_size=20,
        max_size=80,
    ),
    backward=st.booleans(),
)
def test_sliced_scan_matches_sequential_scan_per_key(spark, events, backward):
    rows = [
        (key, time, index, value) for index, (key, time, value) in enumerate(events)
    ]
    events_df = table(spark, rows, key=STRING, time=LONG, number=LONG, value=LONG)
    timeline = Timeline("key", ["time", "number"], slice_rows=6)
    totals = {"sum": col("time")}
    previous = {"last": col("value")}
    scanned_df = timeline.scan(
        timeline.cut(events_df), totals, previous, backward=backward
    )

    expected, running_sums, last_values = [], {}, {}
    for key, time, index, value in sorted(rows, reverse=backward):
        running_sums[key] = running_sums.get(key, 0) + time
        expected.append((index, running_sums[key], last_values.get(key)))
        if value is not None:
            last_values[key] = value
    assert collect_sorted_tuples(scanned_df, "number", "sum", "last") == sorted(
        expected
    )


@pytest.mark.parametrize(
    "time", ["if(id = 0, -7430400, id % 3600)", "0"], ids=["burst", "equal"]
)
def test_slices_are_balanced_with_skewed_timestamps(spark, time):
    timeline = Timeline("key", ["time", "id"])
    sliced_df = timeline.cut(
        spark.range(300_000).selectExpr("7 AS key", f"{time} AS time", "id")
    )
    assert max(
        collect_sorted_tuples(sliced_df.groupBy(SLICE_COLUMN).count(), "count")
    ) == (2_000,)
    scanned_table = timeline.scan(sliced_df, totals={"place": lit(1)}).toArrow()
    row_numbers = scanned_table.sort_by([("time", "ascending"), ("id", "ascending")])[
        "place"
    ]
    assert row_numbers.to_pylist() == list(range(1, 300_001))


def test_connected_components_of_chain_star_and_ring_graphs(spark):
    nodes = list(range(200))
    random.Random(0).shuffle(nodes)
    chain = nodes[:100]
    star = nodes[100:190]
    ring = nodes[190:193]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star),
        *combinations(ring, 2),
    ]
    edges += [(nodes[-1], nodes[-1]), (nodes[-2], None), *edges[:10]]
    labels_df = connected_components(table(spark, edges, a=LONG, b=LONG))
    nodes_by_component = {}
    for node, component in collect_sorted_tuples(labels_df):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == sorted(
        map(sorted, (chain, star, ring))
    )


def test_long_chain_forms_one_component_without_inflating_size_estimates(spark):
    labels_df = connected_components(
        spark.range(20_000).selectExpr("id AS a", "id + 1 AS b")
    )
    assert collect_sorted_tuples(labels_df.groupBy("component").count(), "count") == [
        (20_001,)
    ]
    assert re.search(
        r"sizeInBytes=[\d.]+ KiB", get_physical_plan(labels_df, mode="cost")
    )


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def test_fuzzy_matching_finds_all_pairs_across_string_lengths(spark):
    rng, alphabet = random.Random(0), "aab봄🎁"

    def add_typos(text):
        for _ in range(rng.randrange(4)):
            pos = rng.choice([0, len(text), rng.randint(0, len(text))])
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randrange(2) :]
            )
        return text

    lengths = [0, 1, 2, 3, 5, 5, 14, 46, 47, 48, 49, 50, 51, 130]
    references = {"".join(rng.choices(alphabet, k=length)) for length in lengths} | {
        "a" * 30
    }
    queries = {add_typos(text) for text in sorted(references) for _ in range(25)}
    other_block_row = ("y", "a" * 30)
    matches_df = find_fuzzy_matches(
        table(
            spark,
            [("x", text) for text in queries] + [other_block_row],
            block=STRING,
            text=STRING,
        ),
        table(spark, [("x", text) for text in references], block=STRING, text=STRING),
        ["block"],
    )
    candidate_pairs = [
        (a, b) for a in queries for b in references if abs(len(a) - len(b)) <= 2
    ]
    scored_pairs = [("x", a, b, edit_distance(a, b)) for a, b in candidate_pairs]
    assert collect_sorted_tuples(matches_df) == sorted(
        row for row in scored_pairs if row[-1] <= 2
    )


def test_fuzzy_matching_limits_exchanged_rows_and_does_not_broadcast_signatures(spark):
    rng = random.Random(2)
    texts = [f"spring_sale_{rng.getrandbits(48):012x}" for _ in range(300)]
    queries_df, references_df = (
        table(spark, [("x", text + typo) for text in texts], block=STRING, text=STRING)
        for typo in ("!", "")
    )
    matches_df = find_fuzzy_matches(queries_df, references_df, ["block"])
    assert collect_sorted_tuples(matches_df) == sorted(
        ("x", f"{text}!", text, 1) for text in texts
    )
    assert 0 < count_exchanged_rows(matches_df) < 40 * 2 * len(texts)
    assert not re.search(
        r"BroadcastHashJoin \[signature.*Inner", get_physical_plan(matches_df)
    )


def test_fuzzy_matching_finds_all_pairs_with_common_suffix(spark):
    rng = random.Random(3)

    def add_typos(text):
        for _ in range(rng.randrange(4)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos] + rng.choice(["", *"a봄🎁"]) + text[pos + rng.randrange(2) :]
            )
        return text

    lengths = [*range(14)] * 8 + [*range(37, 45), 90]
    references = {
        "".join(rng.choices("ab봄🎁", k=length)) + "_monthly" for length in lengths
    }
    queries = {
        add_typos(text)
        for text in sorted(references)
        for _ in range(10 if len(text) > 40 else 1)
    }
    references |= {add_typos(text) for text in sorted(references)[::4]}
    join_sides = [[("x", text) for text in texts] for texts in (queries, references)]
    matches_df = find_fuzzy_matches(
        *(table(spark, side, block=STRING, text=STRING) for side in join_sides),
        ["block"],
    )
    candidate_pairs = [
        (a, b) for a in queries for b in references if abs(len(a) - len(b)) <= 2
    ]
    scored_pairs = [("x", a, b, edit_distance(a, b)) for a, b in candidate_pairs]
    assert collect_sorted_tuples(matches_df) == sorted(
        row for row in scored_pairs if row[-1] <= 2
    )


@pytest.mark.parametrize("threshold", [0.25, 0.4, 1.0])
def test_set_similarity_finds_all_pairs_with_members_common_to_all_sets(
    spark, threshold
):
    rng = random.Random(1)
    sets = {}
    for index in range(150):
        start = rng.randrange(0, 300, 15)
        size = rng.choice([2, 6, 8, 12, 40, 90])
        sets[f"s{index}"] = {
            -1,
            -2,
            *rng.sample(range(start, start + size * 5 // 4), size),
        }
    rows = [(name, member) for name, members in sets.items() for member in members]
    rows += [*rows[:50], (None, 1), ("s0", None)]
    memberships_df = table(spark, rows, set=STRING, member=LONG)

    eligible_sets = sorted(
        (name, members) for name, members in sets.items() if len(members) >= 5
    )
    pairs = [
        (name_a, name_b, len(a), len(b), len(a & b), len(a & b) / len(a | b))
        for (name_a, a), (name_b, b) in combinations(eligible_sets, 2)
    ]
    expected = [pair for pair in pairs if pair[-1] >= threshold]
    assert expected
    assert (
        collect_sorted_tuples(find_similar_sets(memberships_df, threshold, min_size=5))
        == expected
    )
