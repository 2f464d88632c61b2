"""Data quality checks for stored tables: duplicate loads, gaps, drift and naming violations."""

import json
from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    from_json,
    greatest,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from sendtally.functions.dates import business_day, parse_day
from sendtally.functions.names import name_problems
from sendtally.functions.numbers import null_to_zero, total
from sendtally.functions.text import all_non_empty
from sendtally.operators.catalogue import select_one_offs
from sendtally.operators.keyed import lookup, union_by_name, without_keys
from sendtally.operators.normalize import validate_points, row_count
from sendtally.operators.report import REPORT_KEY
from sendtally.sources.series import daily_points, string_struct

AUDIT_ORDER = ("date", "original_name", "id")


def find_duplicate_loads(
    rows: DataFrame, after: date, figures: Sequence[str] = ()
) -> DataFrame:
    """Count fact or report rows after a date, grouped by campaign day, send volume and ``figures``.

    A ``name_count`` above 1 suggests that the day was loaded more than once.
    """
    key_cols = ["date", "id", "original_name"]
    metric_cols = ["sent", "android_sent", "ios_sent", *figures]
    return (
        rows.filter(col("date") > after)
        .selectExpr(
            "*", "android_push.sent AS android_sent", "ios_push.sent AS ios_sent"
        )
        .groupBy(*key_cols, *metric_cols)
        .agg(count("original_name").alias("name_count"))
        .select(*key_cols, "name_count", *metric_cols)
        .orderBy(*AUDIT_ORDER, *metric_cols)
    )


def find_naming_violations(catalogue: DataFrame) -> DataFrame:
    """Return one row per campaign name and naming convention violation."""
    violation = explode(name_problems(col("name"))).alias("problem")
    return catalogue.select("id", "name", violation).distinct()


def find_catalogue_mismatches(listing: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Find and classify mismatches between the service's listing and the stored catalogue by id."""
    combined = union_by_name(
        df.select("id", "name", lit(True).alias(flag_col))
        for flag_col, df in (("listed", listing), ("stored", catalogue))
    )
    counts_by_name = (
        combined.filter(all_non_empty("id"))
        .groupBy("id", "name")
        .agg(count("listed").alias("listed"), count("stored").alias("stored"))
    )
    counts_by_id = counts_by_name.groupBy("id").agg(
        F.sum("listed").alias("listed_rows"),
        F.sum("stored").alias("stored_rows"),
        bool_or(col("name").isNotNull() & (col("stored") == 0)).alias("has_new_name"),
    )
    finding = (
        when(col("stored_rows") == 0, "not_stored")
        .when(col("listed_rows") == 0, "not_listed")
        .when(col("has_new_name"), "renamed")
        .when(col("stored_rows") > 1, "repeated")
    )
    findings = counts_by_id.select(
        "id", finding.alias("finding"), "listed_rows", "stored_rows"
    )
    return findings.dropna(subset="finding")


def join_point_in_time_names(facts: DataFrame, edits: DataFrame) -> DataFrame:
    """Join each stored campaign day to its name in the edit feed as of the end of that day.

    Edits are first reduced to the latest per day, so a campaign's window partition grows with the
    number of days rather than the number of edits.
    """
    campaign_days = (
        facts.select("date", "id", "original_name")
        .dropna(subset=["date", "id"])
        .distinct()
    )
    name_edits = edits.dropna(subset=["id", "name", "last_edited"]).select(
        business_day(col("last_edited")).alias("date"),
        "id",
        struct("last_edited", "edit_id", "name").alias("edit"),
    )
    as_of_window = Window.partitionBy("id").orderBy("date")
    effective_edits = (
        union_by_name([campaign_days, name_edits])
        .groupBy("date", "id")
        .agg(F.max(F.max("edit")).over(as_of_window).alias("edit"))
    )
    return lookup(campaign_days, effective_edits, ["date", "id"]).select(
        *campaign_days.columns,
        col("edit.name").alias("name_then"),
        col("edit.last_edited").alias("edited_at"),
        coalesce(col("original_name") != col("edit.name"), lit(False)).alias("differs"),
    )


def find_missing_one_offs(
    catalogue: DataFrame, facts: DataFrame, series_responses: DataFrame
) -> DataFrame:
    """Find one-off campaigns with no facts for their date, and count the responses fetched for it."""
    join_keys = ["date", "id"]
    expected = (
        select_one_offs(catalogue.filter(all_non_empty("id")))
        .select(*join_keys)
        .distinct()
    )
    requested_date = parse_day(col("ending_at")).alias("date")
    fetch_stats = series_responses.groupBy(
        requested_date, col("campaign_id").alias("id")
    ).agg(
        count_distinct("request_id").alias("responses"),
        F.max("fetched_at").alias("last_fetched"),
    )
    missing = without_keys(expected, facts, join_keys).join(
        fetch_stats, join_keys, "left"
    )
    return missing.withColumn("responses", null_to_zero("responses"))


def backfill_stage_counts(
    catalogue: DataFrame, series_responses: DataFrame
) -> DataFrame:
    """Count the one-off campaigns at each backfill stage and the resulting fact rows, per date."""
    join_keys = ["date", "id"]
    variation_schema = string_struct("variation_name", "sent", "impressions")
    points = validate_points(daily_points(series_responses, variation=variation_schema))
    point_stats = points.select(*join_keys, "has_data", row_count().alias("rows"))
    catalogue_count = col("count")
    return (
        select_one_offs(catalogue)
        .groupBy(*join_keys)
        .count()
        .join(point_stats, join_keys, "left")
        .groupBy("date")
        .agg(
            total(catalogue_count).alias("selected"),
            total(when(col("has_data").isNotNull(), catalogue_count)).alias("answered"),
            total(when(col("has_data"), catalogue_count)).alias("with_data"),
            total(col("rows") * catalogue_count).alias("fact_rows"),
        )
    )


def find_report_discrepancies(facts: DataFrame, report: DataFrame) -> DataFrame:
    """Count the report's missing, orphaned (no facts) and duplicate campaign days, per date."""
    combined = union_by_name(
        df.select(*REPORT_KEY, lit(True).alias(flag_col))
        for flag_col, df in (("in_facts", facts), ("in_report", report))
    )
    has_facts = col("facts") > 0
    report_count = col("reported")
    return (
        combined.dropna(subset="date")
        .groupBy(*REPORT_KEY)
        .agg(count("in_facts").alias("facts"), count("in_report").alias("reported"))
        .groupBy("date")
        .agg(
            count_if(has_facts).alias("fact_groups"),
            F.sum(report_count).alias("report_rows"),
            count_if(report_count == 0).alias("missing_groups"),
            count_if(~has_facts).alias("unknown_groups"),
            F.sum(greatest(report_count - 1, lit(0))).alias("surplus_rows"),
        )
    )


def describe_table_schema(table_name: str, rows: DataFrame) -> DataFrame:
    """Return one row per leaf field, with its position, data type and the table's row count."""
    leaf_fields = [
        {"field": path, "position": position, "data_type": data_type}
        for position, (path, data_type) in enumerate(
            _iter_leaf_fields(rows.schema), start=1
        )
    ]
    fields_array = from_json(
        lit(json.dumps(leaf_fields)),
        "array<struct<field: string, position: int, data_type: string>>",
    )
    return rows.agg(count("*").alias("table_rows")).select(
        lit(table_name).alias("table_name"), inline(fields_array), "table_rows"
    )


def _iter_leaf_fields(
    schema: StructType, prefix: str = ""
) -> Iterator[tuple[str, str]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _iter_leaf_fields(field.dataType, f"{prefix}{field.name}.")
        else:
            yield prefix + field.name, field.dataType.simpleString()
