"""Test physical plan properties that affect performance on a large cluster."""

import re

import pytest
from pyspark.sql.functions import col, md5, when

from sendtally.functions.dates import DateRange
from sendtally.operators.keyed import lookup, without_keys
from sendtally.operators.report import attribution_report
from sendtally.plans.warehouse import FACTS
from sendtally.queries import all_queries
from sendtally.session import settings
from sendtally.sources.inputs import Inputs
from sendtally.sources.series import daily_points
from sendtally.sources.sessions import filter_sessions_by_days
from tests.rows import DAY
from tests.support import get_physical_plan

# Lower the thresholds so Spark plans a few megabytes of data as it would terabytes.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def inputs(spark, data_root):
    return Inputs(spark, str(data_root / "sf0.001"))


@pytest.mark.parametrize("join", [lookup, without_keys])
def test_skewed_join_key_is_split_across_tasks(spark, join):
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    skewed_df = spark.range(30_000, numPartitions=8).select(
        skewed_key, md5(col("id").cast("string"))
    )
    aggregated_df = spark.range(30_000).groupBy(col("id").alias("key")).count()
    with settings(spark, LARGE_DATA_CONF):
        joined_df = join(skewed_df, aggregated_df, ["key"])
        joined_df.toArrow()
        assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize(
    ("name", "table", "envelopes"),
    [
        ("flatten_single_channel", "series_responses", 2),
        ("pivot_multi_channel", "series_responses", 2),
        ("union_rows", "series_responses", 2),
        ("stage_counts", "series_responses", 2),
        ("group_by_family", "detail_responses", 1),
    ],
)
def test_each_response_body_is_parsed_once(spark, inputs, name, table, envelopes):
    """A typed feed has a second envelope in the fallback branch, used only for irregular bodies."""
    plan = get_physical_plan(all_queries()[name](spark, inputs.folder))
    assert plan.count('{"sealed"') == envelopes
    assert plan.count(f"{table}.parquet") == 1


def test_report_prunes_unused_session_columns(inputs):
    tables = (
        inputs[name]
        for name in ("campaign_analytics", "web_sessions", "bi_conversions")
    )
    [read_schema] = re.findall(
        r"ReadSchema: .*traffic_source.*",
        get_physical_plan(attribution_report(*tables)),
    )
    assert not re.search("session_id|visitor_id|landing_page|pageviews", read_schema)


def test_date_range_filter_is_pushed_down_to_scans(inputs, warehouse):
    date_range = DateRange.of(DAY)
    responses_plan = get_physical_plan(
        daily_points(inputs["series_responses"], date_range)
    )
    assert "GreaterThanOrEqual(ending_at,2022-06-01)" in responses_plan
    assert "LessThanOrEqual(date,20220601)" in get_physical_plan(
        filter_sessions_by_days(inputs["web_sessions"], date_range)
    )

    facts_table = warehouse[FACTS]
    facts_table.adopt(inputs.path(FACTS.name))
    assert "EqualTo(date,2022-06-01)" in get_physical_plan(facts_table.read(date_range))
    facts_table.overwrite(facts_table.read())
    assert {
        path.split("/")[-2] for path in facts_table.read(date_range).inputFiles()
    } == {"date=2022-06-01"}


def test_weekly_top_campaigns_applies_group_limit_before_shuffle(spark, inputs):
    plan = get_physical_plan(
        all_queries()["top_campaigns_weekly"](spark, inputs.folder)
    )
    assert re.search(r"WindowGroupLimit.*Partial", plan)
