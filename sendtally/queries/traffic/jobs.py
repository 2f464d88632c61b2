"""Session storage, visitor journeys, reach and tracking-key checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from sendtally.analytics import audiences, journeys, markov, tracking_keys, traffic
from sendtally.functions.numbers import total
from sendtally.plans import sessions as jobs
from sendtally.plans.warehouse import REACH_SKETCHES, SESSION_SHARDS
from sendtally.queries.trial import trial
from sendtally.sources.inputs import Inputs


def shard_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Write sessions to daily partitions and summarise each; the null day holds quarantined rows."""
    inputs, run = trial(spark, folder)
    jobs.shard_sessions(run, inputs["web_sessions"])
    sessions = run.warehouse[SESSION_SHARDS].read()
    return sessions.groupBy("day").agg(
        count("*").alias("sessions"),
        count_distinct("visitor_id").alias("visitors"),
        total("totals.total_transaction_revenue").alias("web_revenue"),
    )


def last_touch_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each purchase to the buyer's latest campaign visit within a 30-day lookback."""
    return journeys.last_touch(Inputs(spark, folder)["web_sessions"])


def multi_touch_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute purchase revenue to tracking keys using first-touch, linear and time-decay models."""
    return journeys.multi_touch(Inputs(spark, folder)["web_sessions"])


def markov_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each source's contribution to purchases from its Markov chain removal effect."""
    return markov.removal_effects(Inputs(spark, folder)["web_sessions"])


def campaign_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly visitor retention after the first campaign visit, by acquisition source."""
    return journeys.cohort_retention(Inputs(spark, folder)["web_sessions"])


def message_fatigue(spark: SparkSession, folder: str) -> DataFrame:
    """Compute bounce and purchase rates of campaign visits by the visitor's prior-week frequency."""
    return journeys.audience_fatigue(Inputs(spark, folder)["web_sessions"])


def traffic_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Score each source's daily visits against a trailing four-week baseline."""
    return traffic.detect_anomalies(Inputs(spark, folder)["web_sessions"])


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value by source and medium."""
    return traffic.order_value_quantiles(Inputs(spark, folder)["web_sessions"])


def approx_campaign_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct visitors per campaign."""
    inputs = Inputs(spark, folder)
    return audiences.campaign_reach(
        inputs["campaign_analytics"], inputs["web_sessions"]
    )


def approx_reach_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct visitors by source and week, with subtotals, from stored daily sketches."""
    inputs, run = trial(spark, folder)
    jobs.summarise_reach(run, inputs["web_sessions"])
    return audiences.reach_rollup(run.warehouse[REACH_SKETCHES].read())


def similar_audiences(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of links with nearly identical audiences, which suggests duplicate messaging."""
    return audiences.find_similar_audiences(Inputs(spark, folder)["web_sessions"])


def heavy_tracking_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find the heavy-hitter tracking keys that dominate web traffic."""
    return tracking_keys.find_heavy_hitters(Inputs(spark, folder)["web_sessions"])


def near_miss_tracking_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Fuzzy match UTM triples with case, whitespace or spelling errors to their intended keys."""
    inputs = Inputs(spark, folder)
    return tracking_keys.find_fuzzy_key_matches(
        inputs["campaign_analytics"], inputs["web_sessions"]
    )


def campaign_key_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster campaigns whose shared tracking keys make web attribution ambiguous."""
    return tracking_keys.cluster_campaigns_by_key(Inputs(spark, folder)["campaigns"])
