"""A/B test and holdout analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    cbrt,
    coalesce,
    col,
    count,
    greatest,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from sendtally.functions.numbers import total
from sendtally.functions.text import all_non_empty
from sendtally.operators.facts import outcome_aggregates
from sendtally.operators.keyed import lookup
from sendtally.operators.variations import extract_all_variations
from sendtally.session import reliable_checkpoint


def _aggregate_variations(facts: DataFrame) -> DataFrame:
    variation_facts = facts.filter(
        col("id").isNotNull() & all_non_empty("variation_name")
    ).distinct()
    return variation_facts.groupBy("id", "variation_name").agg(*outcome_aggregates())


def ab_significance(facts: DataFrame, critical_z: float = 1.96) -> DataFrame:
    """Run a two-proportion z-test of each variation against its campaign's baseline.

    The baseline is the testable variation whose name sorts first.
    """
    is_testable = "recipients > 0 AND conversions BETWEEN 0 AND recipients"
    arms = reliable_checkpoint(_aggregate_variations(facts).filter(is_testable))
    baselines = arms.groupBy("id").agg(
        F.min(struct("variation_name", "recipients", "conversions")).alias("base")
    )
    arm_size = col("recipients")
    baseline_size = col("base.recipients")
    arm_rate = col("conversions") / arm_size
    baseline_rate = col("base.conversions") / baseline_size
    pooled_rate = (col("conversions") + col("base.conversions")) / (
        arm_size + baseline_size
    )
    standard_error = sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / arm_size + 1 / baseline_size)
    )
    return (
        lookup(arms, baselines, ["id"], "inner")
        .filter(col("variation_name") != col("base.variation_name"))
        .select(
            "id",
            "variation_name",
            col("base.variation_name").alias("baseline"),
            "recipients",
            "conversions",
            arm_rate.alias("rate"),
            baseline_rate.alias("baseline_rate"),
            try_divide(arm_rate - baseline_rate, standard_error).alias("z"),
        )
        .withColumn("significant", coalesce(F.abs("z") > critical_z, lit(False)))
    )


def sample_ratio_check(facts: DataFrame, critical_z: float = 3.09) -> DataFrame:
    """Check each A/B test for sample ratio mismatch (SRM) against an even split of recipients.

    If an even split was intended, a mismatch indicates faulty assignment and invalidates the test.
    The chi-square statistic is converted to a z-score with the Wilson-Hilferty approximation; 3.09
    corresponds to p = 0.001. Arms with no recipients are included with size 0, since they are the
    most severe imbalance.
    """
    recipients = col("recipients")
    num_arms = col("arms")
    variance = 2 / (9 * (num_arms - 1))
    return (
        _aggregate_variations(facts)
        .withColumn("recipients", greatest(recipients, lit(0)))
        .groupBy("id")
        .agg(
            count("*").alias("arms"),
            F.sum(recipients).alias("recipients"),
            try_divide(count("*") * var_pop(recipients), avg(recipients)).alias(
                "chi_square"
            ),
        )
        .filter((num_arms > 1) & (recipients > 0))
        .withColumn(
            "z",
            (cbrt(col("chi_square") / (num_arms - 1)) - 1 + variance) / sqrt(variance),
        )
        .withColumn("uneven", col("z") > critical_z)
    )


def holdout_lift(series_responses: DataFrame) -> DataFrame:
    """Compute each campaign's lift: treated conversions over those expected at the holdout rate.

    A lift of 1 means no effect.
    """
    group_filters = {"treated": ~col("is_control"), "control": col("is_control")}
    metric_cols = {"recipients": "unique_recipients", "conversions": "conversions"}
    aggregates = [
        total(when(condition, col(source_col))).alias(f"{group}_{metric}")
        for group, condition in group_filters.items()
        for metric, source_col in metric_cols.items()
    ]
    treated_recipients = col("treated_recipients").cast("double")
    expected_conversions = (
        treated_recipients * col("control_conversions") / col("control_recipients")
    )
    return (
        extract_all_variations(series_responses)
        .groupBy("id")
        .agg(*aggregates)
        .filter("treated_recipients > 0 AND control_recipients > 0")
        .withColumn("expected_conversions", expected_conversions)
        .withColumn("lift", try_divide("treated_conversions", "expected_conversions"))
    )
