"""Fact table transformations: push struct flattening, the push-only table and deduplication."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, count, struct, when

from sendtally.functions.channels import PUSH_PLATFORMS
from sendtally.functions.dates import utc_midnight
from sendtally.functions.names import utm_triple, variation_utm_name
from sendtally.functions.numbers import total
from sendtally.operators.keyed import lookup
from sendtally.schemas import FACTS, PUSH_COUNTERS, PUSH_FACTS, UTM_COLUMNS
from sendtally.sources.sessions import TRACKING_KEY


def has_push() -> Column:
    """Return whether a fact row has a non-null struct for either push platform."""
    return coalesce(*PUSH_PLATFORMS).isNotNull()


def outcome_aggregates() -> list[Column]:
    """Return the ``recipients``, ``conversions`` and ``revenue`` aggregates for fact rows."""
    return [
        total("unique_recipients").alias("recipients"),
        total("conversions").alias("conversions"),
        total("revenue").alias("revenue"),
    ]


def with_tracking_key(facts: DataFrame) -> DataFrame:
    """Rename the UTM columns to match the session fields: source, medium and campaign."""
    return facts.withColumnsRenamed(dict(zip(UTM_COLUMNS, TRACKING_KEY)))


def apply_current_names(facts: DataFrame, names: DataFrame) -> DataFrame:
    """Apply each id's current ``name`` and its UTM triple, flagging changed rows as ``stale``."""
    name = col("name")
    is_stale = name.isNotNull() & ~name.eqNullSafe(col("original_name"))
    source, medium, utm_name = utm_triple(name)
    current_values = (
        name,
        source,
        medium,
        variation_utm_name(utm_name, col("variation_name")),
    )
    updates = {
        column: when(is_stale, value).otherwise(col(column))
        for column, value in zip(("original_name", *UTM_COLUMNS), current_values)
    }
    return (
        lookup(facts, names, ["id"])
        .withColumns(updates | {"stale": is_stale})
        .drop("name")
    )


def flatten_push(rows: DataFrame) -> DataFrame:
    """Flatten the push structs into columns such as ``ios_sent``, preserving column order."""
    columns = []
    for name in rows.columns:
        if prefix := PUSH_PLATFORMS.get(name):
            columns += [
                f"{name}.{counter} AS {prefix}_{counter}" for counter in PUSH_COUNTERS
            ]
        else:
            columns.append(f"`{name}`")
    return rows.selectExpr(*columns)


def select_push_facts(facts: DataFrame) -> DataFrame:
    """Select the push rows and convert them to the push-only table's schema."""
    converted_columns = {
        "date": utc_midnight(col("date")),
        "varation_name": col("variation_name"),
        "revenue": when(col("revenue") < 2.0**63, col("revenue").try_cast("long")),
    }
    return (
        facts.filter(has_push())
        .withColumns(converted_columns)
        .select(*PUSH_FACTS.names)
    )


def deduplicate_with_counts(facts: DataFrame) -> DataFrame:
    """Deduplicate facts on their leaf fields, adding each group's row count as ``copies``.

    A null push struct is treated as equal to one whose fields are all null. The output struct is
    non-null if it is non-null in any duplicate.
    """
    flags = {platform: f"has_{platform}" for platform in PUSH_PLATFORMS}
    flattened = flatten_push(
        facts.withColumns({f: col(p).isNotNull() for p, f in flags.items()})
    )
    leaf_columns = [name for name in flattened.columns if name not in flags.values()]
    deduplicated = flattened.groupBy(*leaf_columns).agg(
        count("*").alias("copies"),
        *(bool_or(flag).alias(flag) for flag in flags.values()),
    )
    for platform, prefix in PUSH_PLATFORMS.items():
        counters = struct(
            *(col(f"{prefix}_{name}").alias(name) for name in PUSH_COUNTERS)
        )
        deduplicated = deduplicated.withColumn(
            platform, when(col(flags[platform]), counters)
        )
    return deduplicated.select(*FACTS.names, "copies")
