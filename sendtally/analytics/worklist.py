"""Pending API requests for the upstream process that ingests responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from sendtally.functions.text import all_non_empty
from sendtally.operators.catalogue import select_one_offs
from sendtally.operators.keyed import union_by_name
from sendtally.operators.lookups import NO_RESPONSE, join_responses, lookup_data_points
from sendtally.schemas import DATE, INT, LONG, STRING, record
from sendtally.sources.details import get_latest_details
from sendtally.sources.listing import get_latest_pages, find_listing_ends

_REQUEST_SCHEMA = record(
    source_table=STRING, reason=STRING, listing_id=LONG, page=INT, id=STRING, date=DATE
)

# Only transport and service errors are retryable. A retry won't change a campaign's channels.
_RETRYABLE_REASONS = (NO_RESPONSE, "empty_body", "bad_json", "no_payload")


def pending_requests(
    catalogue: DataFrame,
    list_pages: DataFrame,
    detail_responses: DataFrame,
    series_responses: DataFrame,
) -> DataFrame:
    """Return one row per request with a missing or failed response, including its input table.

    Covers the page at which a listing was interrupted, the details of every catalogued campaign
    and the metrics of every one-off campaign for its send date.
    """
    pages = get_latest_pages(list_pages)
    last_pages = find_listing_ends(pages).withColumnRenamed("end_page", "page")
    campaigns = catalogue.filter(all_non_empty("id"))
    ids = campaigns.select("id").distinct()
    requests_by_table = {
        "list_pages": join_responses(last_pages, pages, ["listing_id", "page"]),
        "detail_responses": join_responses(
            ids, get_latest_details(detail_responses), ["id"]
        ),
        "series_responses": lookup_data_points(
            select_one_offs(campaigns), series_responses
        ),
    }
    all_requests = union_by_name(
        df.withColumn("source_table", lit(table)).to(_REQUEST_SCHEMA)
        for table, df in requests_by_table.items()
    )
    return all_requests.filter(col("reason").isin(*_RETRYABLE_REASONS))
