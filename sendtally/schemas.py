"""Explicit schemas for the input tables and the tables that the jobs maintain.

Every field is nullable. Schemas are never inferred, so a sparse file cannot cause schema drift.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()
STRING_ARRAY = ArrayType(STRING)
STRING_MAP = MapType(STRING, STRING)


def record(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


UTM_COLUMNS = ("utm_campaign_source", "utm_campaign_medium", "utm_campaign_name")
PUSH_COUNTERS = ("sent", "direct_opens", "total_opens", "bounces", "body_clicks")
CHANNEL_COUNTERS = (
    "sent",
    "impressions",
    "clicks",
    "first_button_clicks",
    "second_button_clicks",
    "opens",
    "unique_opens",
    "unique_clicks",
    "delivered",
)
OUTCOME_COUNTERS = (
    "conversions",
    "conversions1",
    "conversions2",
    "conversions3",
    "unique_recipients",
)

PUSH = record(**dict.fromkeys(PUSH_COUNTERS, LONG))
_UTM_FIELDS = dict.fromkeys(UTM_COLUMNS, STRING)
_OUTCOME_FIELDS = dict.fromkeys(OUTCOME_COUNTERS, LONG)

LIST_PAGES = record(
    request_id=LONG, listing_id=LONG, page=INT, fetched_at=TIMESTAMP, body=STRING
)

DETAIL_RESPONSES = record(
    request_id=LONG, campaign_id=STRING, fetched_at=TIMESTAMP, body=STRING
)

SERIES_RESPONSES = record(
    request_id=LONG,
    campaign_id=STRING,
    ending_at=STRING,
    fetched_at=TIMESTAMP,
    body=STRING,
)

CAMPAIGNS = record(
    id=STRING,
    name=STRING,
    tags=STRING_ARRAY,
    last_edited=TIMESTAMP,
    is_api_campaign=BOOLEAN,
)

CAMPAIGN_EDITS = record(
    edit_id=LONG,
    id=STRING,
    name=STRING,
    tags=STRING_ARRAY,
    last_edited=TIMESTAMP,
    received_at=TIMESTAMP,
)

CAMPAIGN_DETAILS = record(
    id=STRING, last_sent=TIMESTAMP, updated_at=TIMESTAMP, schedule_type=STRING
)

FACTS = record(
    date=DATE,
    id=STRING,
    channel=STRING,
    original_name=STRING,
    **_UTM_FIELDS,
    variation_name=STRING,
    ios_push=PUSH,
    android_push=PUSH,
    **dict.fromkeys(CHANNEL_COUNTERS, LONG),
    **_OUTCOME_FIELDS,
    revenue=DOUBLE,
)

# The spelling "varation_name" is part of this table's published schema.
PUSH_FACTS = record(
    date=TIMESTAMP,
    channel=STRING,
    original_name=STRING,
    **_UTM_FIELDS,
    varation_name=STRING,
    ios_push=PUSH,
    android_push=PUSH,
    **_OUTCOME_FIELDS,
    revenue=LONG,
)

REPORT = record(
    date=DATE,
    id=STRING,
    original_name=STRING,
    **_UTM_FIELDS,
    channel=STRING,
    ios_push=PUSH,
    android_push=PUSH,
    sent=LONG,
    opens=LONG,
    unique_opens=LONG,
    unique_clicks=LONG,
    delivered=LONG,
    impressions=LONG,
    clicks=LONG,
    first_button_clicks=LONG,
    second_button_clicks=LONG,
    **_OUTCOME_FIELDS,
    revenue=DOUBLE,
    ga_visit=LONG,
    ga_bounces=LONG,
    ga_transaction=LONG,
    ga_revenue=LONG,
    bi_conversion=LONG,
    bi_revenue=DOUBLE,
)

SESSIONS = record(
    session_id=LONG,
    visitor_id=LONG,
    visit_start=TIMESTAMP,
    date=STRING,
    traffic_source=record(source=STRING, medium=STRING, campaign=STRING),
    totals=record(
        visits=LONG,
        bounces=LONG,
        transactions=LONG,
        total_transaction_revenue=LONG,
        pageviews=LONG,
        time_on_site=LONG,
    ),
    device=STRING,
    landing_page=STRING,
    exported_at=TIMESTAMP,
)

SALES = record(
    date=DATE,
    chnl_no=STRING,
    chnl_detail_no_num=STRING,
    conversion=LONG,
    conversion_revenue=DOUBLE,
)
