"""Quarantine rejected input with its rejection reason so that it can be fixed or refetched."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, to_json

from sendtally.operators.keyed import union_by_name
from sendtally.plans.warehouse import QUARANTINE, Warehouse
from sendtally.sources.tables import IdempotencyKey, Table


def rejected(rows: DataFrame, source_table: str) -> DataFrame:
    """Return the rows with a non-null ``reason``, conformed to the quarantine schema."""
    invalid_rows = rows.filter(col("reason").isNotNull())
    return invalid_rows.withColumn("source_table", lit(source_table)).to(
        QUARANTINE.schema
    )


def reject_all_rows(rows: DataFrame, source_table: str, reason: str) -> DataFrame:
    """Reject every row with the same ``reason``, serialising each row as JSON."""
    serialised = rows.select(
        to_json(struct("*")).alias("body"), lit(reason).alias("reason")
    )
    return rejected(serialised, source_table)


def write_rejects(
    table: Table,
    rejects: Iterable[DataFrame],
    job: str,
    key: IdempotencyKey,
    run_id: str,
) -> int:
    """Append deduplicated rejects to a writer's quarantine table and return the count written."""
    rows = union_by_name(rejects)
    if rows.isEmpty():
        return 0
    audit_columns = {"job": lit(job), "run_id": lit(run_id)}
    return table.append(rows.distinct().withColumns(audit_columns), key).rows


def quarantine_batch(
    warehouse: Warehouse, rejects: DataFrame, job: str, key: IdempotencyKey
) -> None:
    """Quarantine a micro-batch's rejects under its idempotency key, as streams have no run id."""
    table = warehouse.quarantine_of(key.writer.replace("/", "-"))
    write_rejects(table, [rejects], job, key, str(key))
