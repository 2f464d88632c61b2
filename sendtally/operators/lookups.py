"""Bulk lookups of landed responses, replacing one request per campaign."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode_outer,
    get_json_object,
    lit,
    posexplode_outer,
    when,
)

from sendtally.functions.dates import DAY_END_SUFFIX
from sendtally.functions.text import all_non_empty
from sendtally.operators.keyed import lookup
from sendtally.schemas import STRING
from sendtally.sources.series import (
    REQUEST_KEY,
    get_latest_series_responses,
    extract_first_points,
)

NO_RESPONSE = "no_response"

# Delay before a day's metrics are requested, so that they have time to stabilise.
SETTLING_TIME = timedelta(days=2)


def join_responses(
    requests: DataFrame, responses: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each request to its decoded response, flagging missing responses in ``reason``."""
    return _flag_missing_responses(lookup(requests, responses, keys))


def _flag_missing_responses(joined: DataFrame) -> DataFrame:
    reason = when(col("request_id").isNull(), NO_RESPONSE).otherwise(col("reason"))
    return joined.withColumn("reason", reason)


def lookup_data_points(
    campaign_days: DataFrame, series_responses: DataFrame
) -> DataFrame:
    """Return the data point for each distinct ``id`` and ``date``, or the ``reason`` it is missing.

    Both sides have one row per request, so the join reuses their shuffles. Only the bodies of
    matched responses are parsed.
    """
    requests = (
        campaign_days.select("id", col("date").cast("string"))
        .toDF(*REQUEST_KEY)
        .distinct()
    )
    joined = requests.join(
        get_latest_series_responses(series_responses), list(REQUEST_KEY), "left"
    )
    return _flag_missing_responses(extract_first_points(joined))


def lookup_raw_series(
    ids: DataFrame, series_responses: DataFrame, run_date: date
) -> DataFrame:
    """Return each id with its raw response for the last settled day, or nulls if none landed."""
    is_target_day = col("ending_at") == (run_date - SETTLING_TIME).isoformat()
    responses = get_latest_series_responses(series_responses.filter(is_target_day))
    joined = lookup(
        ids.select("id"), responses.withColumnRenamed("campaign_id", "id"), ["id"]
    )
    return joined.select("id", "request_id", "ending_at", "fetched_at", "body")


def build_variation_snapshot(
    catalogue: DataFrame, series_responses: DataFrame, run_date: date
) -> DataFrame:
    """Return every campaign's raw variations as JSON text, as of the end of the last settled day.

    Variations are not filtered: empty channels and campaigns without data each produce one row.
    """
    snapshot_date = run_date - SETTLING_TIME
    is_target_day = col("ending_at") == f"{snapshot_date.isoformat()}{DAY_END_SUFFIX}"
    points = extract_first_points(
        get_latest_series_responses(series_responses.filter(is_target_day)),
        variation=STRING,
    )
    campaigns = catalogue.filter(all_non_empty("id")).select("id", "name")
    return (
        lookup(campaigns, points.select("id", "messages"), ["id"])
        .select("id", "name", explode_outer("messages").alias("channel", "variations"))
        .select("*", posexplode_outer("variations").alias("position", "variation"))
        .select(
            lit(snapshot_date).alias("date"),
            "id",
            "name",
            col("name").alias("utm_source"),
            "channel",
            "position",
            get_json_object("variation", "$.variation_name").alias("variation_name"),
            "variation",
        )
    )
