"""Tests that shard sizes are proportional to weights and resharding minimises data movement."""

from collections import Counter, defaultdict

import pytest

from sendtally.llm.sharding import (
    assign_shards,
    uniform_shard_weights,
    find_reassigned_rows,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import collect_sorted_tuples


@pytest.fixture
def ids(spark):
    return spark.range(12_000).toDF("doc_id")


def assert_contiguous_positions(shard_slot_pairs):
    slots_by_shard = defaultdict(list)
    for shard, slot in sorted(shard_slot_pairs):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def test_assignment_follows_weights_and_is_independent_of_partitioning(ids):
    weights = {0: 1, 5: 2, 9: 3}
    assignments = collect_sorted_tuples(assign_shards(ids, weights))
    shard_sizes = Counter(shard for _, shard, _ in assignments)
    assert shard_sizes == pytest.approx({0: 2000, 5: 4000, 9: 6000}, rel=0.05)
    assert_contiguous_positions(row[1:] for row in assignments)
    int_ids_df = ids.selectExpr("int(doc_id) AS doc_id").repartition(5)
    assert (
        collect_sorted_tuples(
            assign_shards(int_ids_df, dict(reversed(weights.items())))
        )
        == assignments
    )


@pytest.mark.parametrize(
    ("after", "side", "shard", "share"),
    [
        (uniform_shard_weights(11), "to_shard", 10, 1 / 11),
        (uniform_shard_weights(9), "from_shard", 9, 1 / 10),
        (uniform_shard_weights(10) | {3: 3}, "to_shard", 3, 3 / 12 - 1 / 10),
    ],
    ids=["added", "removed", "heavier"],
)
def test_resharding_moves_rows_only_to_or_from_changed_shard(
    ids, after, side, shard, share
):
    reassigned = collect_sorted_tuples(
        find_reassigned_rows(ids, uniform_shard_weights(10), after), side
    )
    assert Counter(reassigned) == {(shard,): pytest.approx(12_000 * share, rel=0.1)}


def test_rows_with_same_key_are_assigned_to_same_shard(ids):
    hosts_df = ids.selectExpr("*", "if(doc_id % 3 = 0, NULL, doc_id % 50) AS host")
    assignments = collect_sorted_tuples(
        assign_shards(hosts_df, uniform_shard_weights(4), key="host"),
        "host",
        "shard",
        "slot",
    )
    assert len({row[:2] for row in assignments}) == 51
    assert_contiguous_positions(row[1:] for row in assignments)


def test_preserves_columns_and_writes_all_edge_case_rows(spark, tmp_path):
    docs_df = documents(spark, EDGE_CASE_ROWS).selectExpr("*", "'old' AS shard")
    assigned_df = assign_shards(docs_df, uniform_shard_weights(3))
    assert assigned_df.columns == [*docs_df.columns, "slot"]
    assert collect_sorted_tuples(
        assigned_df.drop("shard", "slot")
    ) == collect_sorted_tuples(docs_df.drop("shard"))
    write_shards(assigned_df, str(tmp_path / "shards"))
    written_rows = collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "shards")), "doc_id", "shard", "slot"
    )
    assert len({shard for doc_id, shard, _ in written_rows if doc_id == -5}) == 1
    assert len(written_rows) == len(EDGE_CASE_ROWS)
    assert_contiguous_positions(row[1:] for row in written_rows)


@pytest.mark.parametrize("weights", [{}, {0: 0}, {0: float("nan")}])
def test_rejects_invalid_weights(ids, weights):
    with pytest.raises(ValueError, match="positive weight"):
        assign_shards(ids, weights)
