"""Tests that table writes are atomic and rewrite only the affected partitions or buckets."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from sendtally.schemas import DATE, LONG, STRING, record
from sendtally.sources.tables import IdempotencyKey, Table, TableSpec
from tests.support import make_dataframe, collect_sorted_tuples

SCHEMA = record(date=DATE, id=STRING, value=LONG)
PARTITIONED_SPEC = TableSpec("by_date", SCHEMA, "date")
UNPARTITIONED_SPEC = TableSpec("plain", SCHEMA)
BUCKETED_SPEC = TableSpec("by_id", SCHEMA, buckets=4)
FIRST, SECOND = date(2022, 6, 1), date(2022, 6, 2)
EXISTING_ROWS = [(None, "a", 0), (FIRST, None, 1), (FIRST, "a", 2), (SECOND, "a", 3)]


@pytest.fixture
def rows(spark):
    return lambda *values: make_dataframe(
        spark, SCHEMA, [dict(zip(SCHEMA.names, row)) for row in values]
    )


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda spec=PARTITIONED_SPEC: Table(spark, str(tmp_path / "the table"), spec)


@pytest.fixture(params=["written", "adopted"])
def fill(request, open_table, rows, tmp_path):
    def populate_table(spec=PARTITIONED_SPEC):
        if request.param == "written":
            open_table(spec).append(rows(*EXISTING_ROWS))
        else:
            rows(*EXISTING_ROWS).write.parquet(str(tmp_path / "plain parquet"))
            open_table(spec).adopt(str(tmp_path / "plain parquet"))
        return open_table(spec)

    return populate_table


def test_missing_table_reads_as_empty(open_table):
    assert not open_table().exists
    assert open_table().read().schema == SCHEMA
    assert open_table().read([FIRST]).isEmpty()


def test_create_if_absent_preserves_existing_data_and_schema(fill, open_table):
    fill()
    redeclared = open_table(
        TableSpec("by_date", record(date=DATE, other=STRING), "date")
    )
    assert not redeclared.create_if_absent()
    assert collect_sorted_tuples(redeclared.read()) == EXISTING_ROWS


def test_read_returns_only_requested_partitions(fill):
    table = fill()
    assert collect_sorted_tuples(table.read([SECOND, None])) == [
        EXISTING_ROWS[0],
        EXISTING_ROWS[3],
    ]
    assert collect_sorted_tuples(table.read([])) == []


def test_overwrite_with_empty_dataframe_clears_partition(fill, open_table, rows):
    fill().overwrite(rows(), [FIRST])
    assert collect_sorted_tuples(open_table().read()) == [
        EXISTING_ROWS[0],
        EXISTING_ROWS[3],
    ]
    assert collect_sorted_tuples(open_table().read([FIRST])) == []


def test_overwrite_replaces_null_partition(fill, open_table, rows):
    fill().overwrite(rows((None, "b", 9)), [None])
    assert collect_sorted_tuples(open_table().read()) == [
        (None, "b", 9),
        *EXISTING_ROWS[1:],
    ]


def test_overwrite_rejects_rows_outside_target_partitions(fill, open_table, rows):
    with pytest.raises(ValueError, match="2022-06-02"):
        fill().overwrite(rows((SECOND, "b", 9)), [FIRST])
    assert collect_sorted_tuples(open_table().read()) == EXISTING_ROWS


@pytest.mark.parametrize(
    "spec",
    [PARTITIONED_SPEC, UNPARTITIONED_SPEC, BUCKETED_SPEC],
    ids=lambda spec: spec.name,
)
def test_upsert_replaces_matching_keys_and_inserts_new_keys(
    fill, open_table, rows, spec
):
    fill(spec).upsert(
        rows((FIRST, None, 7), (FIRST, None, 7), (SECOND, "b", 8)), ["date", "id"]
    )
    expected = [
        EXISTING_ROWS[0],
        (FIRST, None, 7),
        (FIRST, None, 7),
        *EXISTING_ROWS[2:],
        (SECOND, "b", 8),
    ]
    assert collect_sorted_tuples(open_table(spec).read()) == expected


def test_upsert_can_delete_keys_without_replacement_rows(fill, open_table, rows):
    fill().upsert(rows(), ["date", "id"], replacing=rows((SECOND, "a", None)))
    assert collect_sorted_tuples(open_table().read()) == EXISTING_ROWS[:3]


def test_upsert_rewrites_only_matched_partitions_and_deletes_no_files(
    open_table, rows, tmp_path
):
    table = open_table()
    table.append(rows(*EXISTING_ROWS))
    replaced_folders = table.folders([FIRST])
    unchanged_folders = table.folders([SECOND, None])
    files = set(tmp_path.rglob("*.parquet"))
    table.upsert(rows((FIRST, "a", 7), (SECOND, "b", 8)), ["date", "id"])
    assert set(unchanged_folders) < set(table.folders())
    assert table.unused_folders() == replaced_folders
    assert all(map(Path.exists, files))


def test_repeated_small_upserts_keep_folder_count_bounded(open_table, rows):
    table = open_table(UNPARTITIONED_SPEC)
    for value in range(18):
        table.upsert(rows((FIRST, "a", value)), ["value"])
    assert len(table.folders()) < 5
    assert collect_sorted_tuples(table.read(), "value") == [
        (value,) for value in range(18)
    ]


@pytest.mark.parametrize(
    "spec",
    [PARTITIONED_SPEC, UNPARTITIONED_SPEC, BUCKETED_SPEC],
    ids=lambda spec: spec.name,
)
def test_compaction_merges_folders_and_preserves_rows_and_idempotency_keys(
    fill, open_table, rows, spec
):
    table = fill(spec)
    new_rows = [(SECOND, "b", 4), (SECOND, "b", 5)]
    for row in new_rows:
        table.append(rows(row), IdempotencyKey("job", str(row[2])))
    initial_folder_count = len(table.folders())
    table.compact()
    assert len(table.folders()) < initial_folder_count and table.has(
        IdempotencyKey("job", "5")
    )
    assert collect_sorted_tuples(open_table(spec).read()) == EXISTING_ROWS + new_rows


def test_upsert_does_not_compact_unaffected_partitions(open_table, rows):
    table = open_table()
    for value in range(17):
        table.append(rows((FIRST, "a", value)))
    folders_before = table.folders([FIRST])
    table.upsert(rows((SECOND, "a", 0)), ["date", "id"])
    assert table.folders([FIRST]) == folders_before


def test_update_reads_and_rewrites_only_matching_buckets(fill, open_table, rows):
    table = fill(TableSpec("by_id", SCHEMA, buckets=64))
    table.update(
        rows((None, "a", None)), lambda bucket_df: bucket_df.withColumn("value", lit(9))
    )
    expected = [(day, key, 9 if key else value) for day, key, value in EXISTING_ROWS]
    assert collect_sorted_tuples(open_table(BUCKETED_SPEC).read()) == expected
    assert collect_sorted_tuples(
        open_table(BUCKETED_SPEC).read_near(rows((None, None, None)))
    ) == [EXISTING_ROWS[1]]


def test_failed_write_leaves_table_unchanged(fill, open_table):
    table = fill()
    failing_expr = when(col("value") == 3, raise_error("lost")).otherwise(9)
    with pytest.raises(PySparkException, match="lost"):
        table.overwrite(table.read().withColumn("value", failing_expr))
    assert collect_sorted_tuples(open_table().read()) == EXISTING_ROWS


def test_dataframe_reads_original_snapshot_after_overwrite(fill):
    table = fill()
    snapshot_df = table.read()
    table.overwrite(snapshot_df.withColumn("value", col("value") + 10))
    assert collect_sorted_tuples(snapshot_df) == EXISTING_ROWS
    assert collect_sorted_tuples(table.read(), "value") == [(10,), (11,), (12,), (13,)]


def test_append_skips_duplicate_idempotency_key(open_table, rows):
    for step in ("1", "1", "2"):
        open_table().append(rows((FIRST, step, 0)), IdempotencyKey("job", step))
    assert collect_sorted_tuples(open_table().read(), "id") == [("1",), ("2",)]


def test_stale_writer_fails_without_overwriting_concurrent_commit(
    fill, open_table, rows
):
    stale_table = fill()
    stale_table.read()
    open_table().overwrite(rows((FIRST, "winner", 0)))
    with pytest.raises(FileExistsError):
        stale_table.append(rows((FIRST, "loser", 0)))
    assert collect_sorted_tuples(open_table().read(), "id") == [("winner",)]


def test_plain_parquet_is_not_treated_as_missing_table(open_table, rows):
    rows(*EXISTING_ROWS).write.parquet(open_table().path)
    with pytest.raises(ValueError, match="adopt"):
        open_table().read()


def test_adopt_rejects_data_with_missing_columns(open_table, rows, tmp_path):
    rows(*EXISTING_ROWS).drop("value").write.parquet(str(tmp_path / "other"))
    with pytest.raises(ValueError, match="value"):
        open_table().adopt(str(tmp_path / "other"))
    assert not open_table().exists
