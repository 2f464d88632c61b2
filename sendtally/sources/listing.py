"""Parse raw paginated campaign list responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    exists,
    explode,
    inline,
    isnull,
    lit,
    size,
    try_add,
    when,
)
from pyspark.sql.types import ArrayType

from sendtally.functions.dates import parse_instant
from sendtally.operators.keyed import get_latest_per_key, lookup
from sendtally.schemas import BOOLEAN, STRING, STRING_ARRAY, record
from sendtally.sources.responses import (
    body_error_reason,
    decode_body,
    with_error_reason,
)

_PAGE_SCHEMA = record(
    campaigns=ArrayType(
        record(
            id=STRING,
            name=STRING,
            tags=STRING_ARRAY,
            last_edited=STRING,
            is_api_campaign=BOOLEAN,
        )
    )
)


def get_latest_pages(list_pages: DataFrame) -> DataFrame:
    """Return the latest response for each page, with its ``campaigns`` and any error ``reason``.

    A non-object entry becomes null and flags the page, but the page's other records stay valid.
    """
    responses_df = list_pages.select("listing_id", "page", "request_id", "body")
    decoded_df = decode_body(
        get_latest_per_key(responses_df, ["listing_id", "page"], "request_id"),
        _PAGE_SCHEMA,
    )
    campaigns = col("document.campaigns")
    error_reason = body_error_reason(campaigns).when(
        exists(campaigns, isnull), "bad_entry"
    )
    return with_error_reason(decoded_df, error_reason).select(
        *responses_df.columns, "reason", campaigns
    )


def extract_listed_campaigns(pages: DataFrame) -> DataFrame:
    """Extract the campaigns from all listings in the catalogue schema, keeping duplicates.

    A listing starts at page 0 and ends before its first missing, invalid or empty page.
    """
    numbered_pages_df = pages.filter(col("page") >= 0)
    return (
        lookup(
            numbered_pages_df,
            find_listing_ends(numbered_pages_df),
            ["listing_id"],
            "inner",
        )
        .filter(col("page") < col("end_page"))
        .select(inline(array_compact("campaigns")))
        .withColumn("last_edited", parse_instant(col("last_edited")))
    )


def find_listing_ends(pages: DataFrame) -> DataFrame:
    """Find each listing's first page without campaigns: page 0 or one following a fetched page."""
    page = col("page")
    candidate = explode(array(lit(0), page, try_add(page, lit(1)))).alias("candidate")
    return (
        pages.select(
            "listing_id", when(size("campaigns") > 0, page).alias("full"), candidate
        )
        .filter(col("candidate") >= 0)
        .groupBy("listing_id", "candidate")
        .agg(bool_or(col("full").eqNullSafe(col("candidate"))).alias("is_full"))
        .filter(~col("is_full"))
        .groupBy("listing_id")
        .agg(F.min("candidate").alias("end_page"))
    )
