"""Parse raw campaign detail responses. The schema is not fixed, so unknown keys are preserved."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    explode_outer,
    expr,
    from_json,
    lit,
    map_filter,
    struct,
    when,
)

from sendtally.functions.dates import parse_instant
from sendtally.functions.evaluation import evaluate_once
from sendtally.functions.json_text import (
    entries,
    entry_count,
    lenient_parse_sql,
    members,
    string_value,
)
from sendtally.operators.keyed import get_latest_per_key
from sendtally.schemas import STRING, STRING_ARRAY, record
from sendtally.sources.responses import (
    body_error_reason,
    decode_body,
    decode_body_as_map,
    with_error_reason,
)

TIME_COLUMNS = ("last_sent", "updated_at")
MESSAGE_TEXT_FIELDS = ("channel", "name", "text")

_FLAG_FIELDS = ("archived", "draft")
_KNOWN_KEYS = [
    *TIME_COLUMNS,
    "channels",
    *_FLAG_FIELDS,
    "messages",
    "conversion_behaviors",
    "message",
]


def detail_summaries(detail_responses: DataFrame) -> DataFrame:
    """Summarise each response, dropping the status message and reducing ``messages`` to a count.

    ``extra`` maps the remaining keys to their raw JSON. Timestamps also stay as strings because
    jobs parse them differently. A response is valid if ``messages`` is not null. ``reason``
    explains an invalid response or flags a valid one that has no channel.
    """
    document = col("document")
    string_fields = {
        key: expr(lenient_parse_sql(f"document['{key}']", STRING))
        for key in ("name", *TIME_COLUMNS, *_FLAG_FIELDS)
    }
    summary = struct(
        *(string_fields[key].alias(key) for key in ("name", *TIME_COLUMNS)),
        from_json(document["channels"], STRING_ARRAY).alias("channels"),
        *(string_fields[key].try_cast("boolean").alias(key) for key in _FLAG_FIELDS),
        entry_count(document["messages"]).alias("messages"),
    )
    error_reason = body_error_reason(col("summary.messages")).when(
        coalesce(array_size("summary.channels"), lit(0)) == 0, "no_channel"
    )
    decoded_df = decode_body_as_map(detail_responses)
    return with_error_reason(
        decoded_df.withColumn("summary", evaluate_once(summary)), error_reason
    ).select(
        col("campaign_id").alias("id"),
        "request_id",
        "body",
        "reason",
        "summary.*",
        document["conversion_behaviors"].alias("conversion_behaviors"),
        map_filter(document, lambda key, _: ~key.isin(_KNOWN_KEYS)).alias("extra"),
    )


def get_latest_detail_responses(detail_responses: DataFrame) -> DataFrame:
    """Return the latest response per campaign, even if invalid, with no fallback to earlier ones."""
    responses_df = detail_responses.select("campaign_id", "request_id", "body")
    return get_latest_per_key(responses_df, ["campaign_id"], "request_id")


def get_latest_details(detail_responses: DataFrame) -> DataFrame:
    """Return the summary of each campaign's latest response."""
    return detail_summaries(get_latest_detail_responses(detail_responses))


def explode_messages(detail_responses: DataFrame) -> DataFrame:
    """Explode ``messages`` into one row per entry, with its text fields and ``extra`` keys.

    Invalid responses and non-object entries each produce a row with ``reason`` and ``body`` set.
    """
    decoded_df = decode_body_as_map(detail_responses).withColumn(
        "entries", evaluate_once(entries("document['messages']"))
    )
    message = col("message")
    return (
        with_error_reason(decoded_df, body_error_reason(col("entries")))
        .select("*", explode_outer("entries").alias("message_key", "entry"))
        .filter(col("reason").isNotNull() | col("message_key").isNotNull())
        .withColumn("message", evaluate_once(members("entry")))
        .select(
            col("campaign_id").alias("id"),
            "request_id",
            coalesce("reason", when(message.isNull(), "bad_entry")).alias("reason"),
            coalesce("body", when(message.isNull(), col("entry"))).alias("body"),
            "message_key",
            *(string_value(message[key]).alias(key) for key in MESSAGE_TEXT_FIELDS),
            map_filter(message, lambda key, _: ~key.isin(*MESSAGE_TEXT_FIELDS)).alias(
                "extra"
            ),
        )
    )


def extract_reported_times(detail_responses: DataFrame) -> DataFrame:
    """Extract the send and update timestamps from every response that is a JSON object."""
    decoded_df = decode_body(
        detail_responses, record(**dict.fromkeys(TIME_COLUMNS, STRING))
    )
    return decoded_df.filter(col("document").isNotNull()).select(
        col("campaign_id").alias("id"),
        *(parse_instant(col("document")[name]).alias(name) for name in TIME_COLUMNS),
    )
