"""Daily visits and order values per traffic source."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    percentile_approx,
    sequence,
    stddev_samp,
    try_divide,
)

from sendtally.functions.text import all_non_empty
from sendtally.session import reliable_checkpoint
from sendtally.sources.sessions import deduplicate_sessions, visits, with_readable_date

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_visits(sessions: DataFrame) -> DataFrame:
    """Count deduplicated sessions by source and valid date, omitting dates with no sessions."""
    deduplicated = deduplicate_sessions(
        visits(sessions).filter(all_non_empty("source")), "source", "date"
    )
    return with_readable_date(
        deduplicated.groupBy("source", "date").agg(count("*").alias("sessions"))
    )


def _fill_missing_dates(daily: DataFrame) -> DataFrame:
    """Zero-fill each source's missing dates over the date range of the whole dataset."""
    dates = daily.agg(sequence(F.min("date"), F.max("date"))).scalar()
    date_spine = (
        daily.select("source")
        .distinct()
        .withColumn("dates", dates)
        .select("source", explode("dates").alias("date"))
    )
    return date_spine.join(daily, ["source", "date"], "left").fillna({"sessions": 0})


def detect_anomalies(sessions: DataFrame, baseline_days: int = 28) -> DataFrame:
    """Compute the z-score of each source's daily visits against its previous ``baseline_days``."""
    baseline_window = (
        Window.partitionBy("source").orderBy("date").rowsBetween(-baseline_days, -1)
    )
    return (
        _fill_missing_dates(reliable_checkpoint(daily_visits(sessions)))
        .withColumns(
            {
                "baseline_mean": avg("sessions").over(baseline_window),
                "baseline_sd": stddev_samp("sessions").over(baseline_window),
                "days_before": count("*").over(baseline_window),
            }
        )
        .filter(col("days_before") == baseline_days)
        .withColumn(
            "z", try_divide(col("sessions") - col("baseline_mean"), "baseline_sd")
        )
        .drop("days_before")
    )


def order_value_quantiles(sessions: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate order value quantiles by source and medium, with rank error <= 1/``accuracy``."""
    purchases = visits(sessions).filter("transactions > 0 AND web_revenue IS NOT NULL")
    quantiles = percentile_approx("web_revenue", list(_QUANTILES.values()), accuracy)
    return (
        deduplicate_sessions(purchases, "source", "medium", "web_revenue")
        .groupBy("source", "medium")
        .agg(
            count("*").alias("purchases"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )
