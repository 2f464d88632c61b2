"""Helpers for building small test inputs and comparing results."""

import io
import json
import math
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sendtally.session import settings
from sendtally.sources.inputs import INPUT_SCHEMAS


def at(timestamp: str) -> datetime:
    """Parse a timezone-naive ISO timestamp as UTC."""
    return datetime.fromisoformat(timestamp).replace(tzinfo=UTC)


def make_arrow_table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from dicts using a Spark schema. Missing keys become null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_inputs(input_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    input_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.pop(name, [])),
            input_dir / f"{name}.parquet",
        )
    assert not tables
    return str(input_dir)


def collect_dicts(rows: DataFrame) -> list[dict]:
    return rows.toArrow().to_pylist()


def collect_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    selected_df = rows.select(*columns) if columns else rows
    values = zip(*(column.to_pylist() for column in selected_df.toArrow().columns))
    return sorted(values, key=lambda row: [(value is not None, value) for value in row])


def run_duckdb_sql(input_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB over views of the tables in ``input_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            connection.read_parquet(f"{input_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, json_columns: Iterable[str] = ()
) -> None:
    """Assert equal columns, types and unordered rows, tolerating floating-point summation error."""
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        *(_sort_rows(table, json_columns) for table in (actual, expected))
    ):
        mismatched_columns = [
            name
            for name in actual_row
            if not _close(actual_row[name], expected_row[name])
        ]
        assert not mismatched_columns, (actual_row, expected_row)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sort_rows(table: pa.Table, json_columns: Iterable[str]) -> list[dict]:
    rows = table.to_pylist()
    for row in rows:
        for name, value in row.items():
            if isinstance(value, datetime):
                row[name] = value.astimezone(UTC).isoformat()
            elif name in json_columns and value is not None:
                row[name] = json.dumps(json.loads(value), sort_keys=True)
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]

    def sort_key(row: dict) -> tuple:
        exact_values = [
            value for name, value in row.items() if name not in float_columns
        ]
        return repr(exact_values), [
            math.inf if row[name] is None else round(row[name], 6)
            for name in float_columns
        ]

    return sorted(rows, key=sort_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def get_physical_plan(rows: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as text. This is the final plan if ``rows`` has been executed."""
    explain_conf = {
        "spark.sql.maxMetadataStringLength": "10000",
        "spark.sql.debug.maxToStringFields": "1000",
    }
    with settings(rows.sparkSession, explain_conf), redirect_stdout(
        io.StringIO()
    ) as output:
        rows.explain(mode=mode)
    return output.getvalue()


def count_exchanged_rows(rows: DataFrame) -> int:
    """Count the rows shuffled or broadcast when ``rows`` was executed."""

    def count_in_subtree(node) -> int:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return count_in_subtree(node.executedPlan())
        if name.endswith("QueryStage"):
            return count_in_subtree(node.plan())
        metric_names = {
            "Exchange": "shuffleRecordsWritten",
            "BroadcastExchange": "numOutputRows",
        }
        row_count = (
            node.metrics().apply(metric_names[name]).value()
            if name in metric_names
            else 0
        )
        children = node.children()
        return row_count + sum(
            count_in_subtree(children.apply(i)) for i in range(children.size())
        )

    return count_in_subtree(rows._jdf.queryExecution().executedPlan())
