"""Estimate the booked revenue associated with 1,000 additional recipients per channel family."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, covar_pop, when

from sendtally.functions.channels import EMAIL, IN_APP
from sendtally.functions.numbers import total
from sendtally.functions.text import all_non_empty
from sendtally.operators.facts import has_push, with_tracking_key

CHANNEL_FAMILIES = ("push", "email", "inappmsg", "other")


def observations(facts: DataFrame, sales: DataFrame) -> DataFrame:
    """Aggregate recipients per family (in thousands) and ``booked`` revenue by date and source."""
    family = (
        when(has_push(), "push")
        .when(col("channel") == EMAIL, "email")
        .when(col("channel") == IN_APP, "inappmsg")
        .otherwise("other")
    )
    recipients = (
        total(when(family == name, col("unique_recipients")))
        for name in CHANNEL_FAMILIES
    )
    daily_reach = (
        with_tracking_key(facts)
        .filter(col("date").isNotNull() & all_non_empty("source"))
        .distinct()
        .groupBy("date", "source")
        .agg(
            *(
                (count / 1000).alias(name)
                for name, count in zip(CHANNEL_FAMILIES, recipients)
            )
        )
    )
    daily_revenue = (
        sales.distinct()
        .groupBy("date", col("chnl_no").alias("source"))
        .agg(F.sum("conversion_revenue").alias("booked"))
    )
    return daily_reach.join(daily_revenue, ["date", "source"], "left").fillna(
        {"booked": 0.0}
    )


def fit_media_mix(
    facts: DataFrame, sales: DataFrame, penalty: float = 1.0
) -> DataFrame:
    """Fit a ridge regression with one coefficient per family and an unpenalised intercept.

    A single aggregation computes the means and covariances for the four normal equations.
    """
    columns = (*CHANNEL_FAMILIES, "booked")
    row_count, means, covariances = (
        observations(facts, sales)
        .agg(
            F.count("*"),
            array(*map(avg, columns)),
            array(
                *(array(*(covar_pop(a, b) for b in columns)) for a in CHANNEL_FAMILIES)
            ),
        )
        .first()
    )
    terms = {}
    if row_count:
        scatter = row_count * np.array(covariances)
        slopes = np.linalg.solve(
            scatter[:, :-1] + penalty * np.eye(len(CHANNEL_FAMILIES)), scatter[:, -1]
        )
        terms = dict(
            zip(CHANNEL_FAMILIES, slopes), intercept=means[-1] - slopes @ means[:-1]
        )
    table = {
        "term": pa.array(terms, pa.string()),
        "coefficient": pa.array(terms.values(), pa.float64()),
        "observations": pa.array([row_count] * len(terms), pa.int64()),
    }
    return facts.sparkSession.createDataFrame(pa.table(table))
