"""Reader for uploaded fact files in JSON Lines format, where fields may be omitted."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, exists, get_json_object, json_object_keys, when

from sendtally.functions.channels import PUSH_PLATFORMS
from sendtally.functions.dates import parse_day
from sendtally.schemas import FACTS, PUSH_COUNTERS, STRING, record
from sendtally.sources.responses import decode_body, with_error_reason

# Read the date as a string because Spark's JSON reader also accepts "2022" or "20220601" as dates.
_LINE_SCHEMA = record(
    **{field.name: field.dataType for field in FACTS} | {"date": STRING}
)


def _has_unknown_key(json_object: Column, allowed_keys: Sequence[str]) -> Column:
    return exists(json_object_keys(json_object), lambda key: ~key.isin(*allowed_keys))


def read_fact_lines(spark: SparkSession, path: str) -> DataFrame:
    """Parse lines with the fact schema; invalid rows get an error ``reason`` and the raw ``body``."""
    body = col("body")
    lines_df = spark.read.text(path).toDF("body").filter(body.rlike(r"\S"))
    parsed_date = parse_day(col("document.date"))
    error_reason = (
        when(col("document").isNull(), "bad_json")
        .when(~col("fits"), "wrong_type")
        .when(col("document.date").isNotNull() & parsed_date.isNull(), "bad_day")
        .when(_has_unknown_key(body, FACTS.names), "unknown_field")
    )
    for platform in PUSH_PLATFORMS:
        has_unknown_key = _has_unknown_key(
            get_json_object(body, f"$.{platform}"), PUSH_COUNTERS
        )
        error_reason = error_reason.when(
            col("document")[platform].isNotNull() & has_unknown_key, "unknown_field"
        )
    return (
        with_error_reason(decode_body(lines_df, _LINE_SCHEMA), error_reason)
        .select("document.*", "reason", "body")
        .withColumn("date", parse_day(col("date")))
    )
