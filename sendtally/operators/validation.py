"""Validation of all landed responses, including superseded ones.

Only the outer structure of each body is parsed, so errors are reported at the level they occur.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit, map_keys, regexp_replace

from sendtally.functions.dates import DAY_END_SUFFIX, parse_day
from sendtally.schemas import STRING, STRING_ARRAY, record
from sendtally.sources.details import detail_summaries
from sendtally.sources.responses import (
    body_error_reason,
    decode_body,
    with_error_reason,
)
from sendtally.sources.series import series_error_reason, build_series_schema

_RESULT_COLUMNS = ("request_id", "id", "reason", "body")


def check_list_pages(list_pages: DataFrame) -> DataFrame:
    """Validate each list page. ``reason`` and the raw ``body`` are null for valid pages."""
    decoded = decode_body(list_pages, record(campaigns=STRING_ARRAY))
    validated = with_error_reason(decoded, body_error_reason(col("document.campaigns")))
    return validated.withColumn("id", lit(None).cast("string")).select(*_RESULT_COLUMNS)


def check_details(detail_responses: DataFrame) -> DataFrame:
    """Validate each detail response."""
    return detail_summaries(detail_responses).select(*_RESULT_COLUMNS)


def check_series(series_responses: DataFrame) -> DataFrame:
    """Validate each metric response, deduplicating the results of redelivered responses."""
    decoded = decode_body(series_responses, build_series_schema(STRING))
    data = col("document.data")
    channels = map_keys(get(data, 0)["messages"])
    requested_day = parse_day(regexp_replace("ending_at", rf"{DAY_END_SUFFIX}\z", ""))
    validated = with_error_reason(
        decoded,
        series_error_reason(data, channels).when(requested_day.isNull(), "bad_day"),
    )
    return (
        validated.withColumnRenamed("campaign_id", "id")
        .select(*_RESULT_COLUMNS)
        .distinct()
    )


CHECKS_BY_TABLE = {
    "list_pages": check_list_pages,
    "detail_responses": check_details,
    "series_responses": check_series,
}
