"""Campaign catalogue operations: new campaigns, one-offs, renames, upserts and name history."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    when,
)

from sendtally.functions.dates import DateRange, business_day_end
from sendtally.functions.names import one_off_date, rename_tag
from sendtally.functions.text import all_non_empty
from sendtally.operators.keyed import (
    get_latest_per_key,
    repartitioned_lookup,
    without_keys,
)
from sendtally.operators.timeline import ROWS_PER_SLICE, Timeline


def filter_recently_edited(campaigns: DataFrame, day: date) -> DataFrame:
    """Keep campaigns edited since the start of the business day before ``day`` (no upper bound)."""
    return campaigns.filter(col("last_edited") > business_day_end(day, days_back=2))


def find_new_campaigns(fetched: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return fetched records whose ID is not in the catalogue, preserving duplicates.

    The catalogue is first semi-joined to the fetched IDs to avoid shuffling it for a small batch.
    """
    valid_records = fetched.filter(all_non_empty("id"))
    existing_ids, fetched_ids = (
        df.select("id").distinct() for df in (catalogue, valid_records)
    )
    return without_keys(
        valid_records, existing_ids.join(fetched_ids, "id", "left_semi"), ["id"]
    )


def search_by_name(catalogue: DataFrame, substring: str) -> DataFrame:
    """Return rows whose name contains the literal ``substring``."""
    return catalogue.filter(col("name").contains(substring))


def select_one_offs(catalogue: DataFrame, days: DateRange | None = None) -> DataFrame:
    """Return ``date``, ``id`` and ``name`` for date-prefixed names, optionally within ``days``."""
    if days and days.first.year // 100 == days.last.year // 100:
        # Names sort by date prefix, so Parquet predicate pushdown can skip other dates.
        start_prefix = f"{days.first:%y%m%d}"
        end_prefix = f"{days.last:%y%m%d}"
        catalogue = catalogue.filter(
            col("name").between(start_prefix, f"{end_prefix}~")
        )
    dated = catalogue.select(one_off_date(col("name")).alias("date"), "id", "name")
    date_col = col("date")
    return dated.filter(
        date_col.between(days.first, days.last) if days else date_col.isNotNull()
    )


def apply_renames(
    catalogue: DataFrame,
    edits: DataFrame,
    slice_rows: int = ROWS_PER_SLICE,
    sorted_by: Sequence[str] = (),
) -> DataFrame:
    """Apply edits to existing catalogue rows in arrival order, without inserting new rows.

    Each edit overwrites ``name`` and ``last_edited``, and each rename appends the previous name as
    a tag. Edits are aggregated to one row per ID before the join to the catalogue.

    Every row for an ID gets all of its tags, so the output can be much larger than the inputs. The
    extra ``sorted_by`` columns are passed through and sorted within each partition, so the writer
    does not need to sort the output.
    """
    timeline = Timeline("id", ["edit_id"], slice_rows)
    changes = (
        edits.select("id", "edit_id", "name", "last_edited")
        .dropna(subset="id")
        .distinct()
    )
    with_previous = timeline.scan(
        timeline.cut(changes), previous={"before": struct("name")}
    )
    tag = rename_tag(col("before.name"), col("name"))
    numbered_tag = when(tag.isNotNull(), struct("edit_id", tag.alias("tag")))
    updates = with_previous.groupBy("id").agg(
        min_by("name", "edit_id").alias("first_name"),
        max_by(struct("name", "last_edited"), "edit_id").alias("final"),
        sort_array(collect_list(numbered_tag)).getField("tag").alias("later_tags"),
    )

    first_tag = rename_tag(col("name"), col("first_name"))
    is_renamed = first_tag.isNotNull() | (size("later_tags") > 0)
    first_tags = when(first_tag.isNotNull(), array(first_tag)).otherwise(array())
    all_tags = concat(coalesce("tags", array()), first_tags, "later_tags")
    latest = coalesce("final", struct("name", "last_edited"))
    return repartitioned_lookup(catalogue, updates, ["id"], sorted_by).select(
        "id",
        latest["name"].alias("name"),
        when(is_renamed, all_tags).otherwise(col("tags")).alias("tags"),
        latest["last_edited"].alias("last_edited"),
        "is_api_campaign",
        *sorted_by,
    )


def merge_edits(catalogue: DataFrame, edits: DataFrame) -> DataFrame:
    """Upsert edits into the catalogue, returning the current row and merge ``action`` per ID.

    The row with the latest ``last_edited`` is kept. Ties go to the last edit, or to the greatest
    name among stored rows. Edits lack ``is_api_campaign``, so it comes from the latest stored row.
    """
    versions = catalogue.unionByName(edits, allowMissingColumns=True).filter(
        all_non_empty("id")
    )
    version = struct("last_edited", "edit_id", "name", "tags", "is_api_campaign")
    merged = versions.groupBy("id").agg(
        F.max(version).alias("winner"),
        F.max(when(col("edit_id").isNull(), version)).alias("stored"),
    )
    action = (
        when(col("stored").isNull(), "inserted")
        .when(col("winner.edit_id").isNotNull(), "updated")
        .otherwise("kept")
    )
    return merged.select(
        "id",
        "winner.name",
        "winner.tags",
        "winner.last_edited",
        "stored.is_api_campaign",
        action.alias("action"),
    )


def name_history(edits: DataFrame, slice_rows: int = ROWS_PER_SLICE) -> DataFrame:
    """Build an SCD Type 2 history of campaign names, ordered by edit time rather than arrival."""
    valid_edits = edits.filter(all_non_empty("id")).dropna(
        subset=["name", "last_edited"]
    )
    name_edits = valid_edits.select(
        "id", col("last_edited").alias("valid_from"), "edit_id", "name"
    )
    timeline = Timeline("id", ["valid_from"], slice_rows)
    deduplicated = get_latest_per_key(name_edits, ["id", "valid_from"], "edit_id")
    with_previous = timeline.scan(
        timeline.cut(deduplicated), previous={"former_name": col("name")}
    )
    changes = with_previous.filter(~col("name").eqNullSafe(col("former_name")))
    versioned = timeline.scan(changes, totals={"version": lit(1)})
    periods = timeline.scan(
        versioned, previous={"valid_to": col("valid_from")}, backward=True
    )
    return periods.select(
        "id", col("version").cast("int"), "name", "valid_from", "valid_to"
    )
