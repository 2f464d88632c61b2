"""Top-down forecast of daily visits per source.

Most sources have too little traffic to estimate their own trend or weekly seasonality. Both are
fitted on the shop's total, and the forecast is allocated by each source's recent traffic share.
"""

from collections.abc import Mapping, Sequence
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, lit, posexplode, try_divide

from sendtally.analytics.traffic import daily_visits
from sendtally.functions.dates import DateRange
from sendtally.functions.numbers import null_to_zero
from sendtally.session import reliable_checkpoint

_TREND_HALF_LIFE_DAYS = 42
_SHARE_HALF_LIFE_DAYS = 21

# Standard deviations of the zero-mean priors on daily growth and weekday effects, in log space.
_USUAL_GROWTH, _USUAL_WEEKDAY_EFFECT = 0.01, 0.3
_REWEIGHTING_ITERATIONS = 50


def forecast_visits(
    sessions: DataFrame, last_training_day: date, days_ahead: int = 14
) -> DataFrame:
    """Return a ``forecast`` per known source and future date, with any actual ``sessions``."""
    daily = reliable_checkpoint(daily_visits(sessions))
    training = daily.filter(col("date") <= last_training_day)
    totals = dict(training.groupBy("date").sum("sessions").collect())
    total_forecast = forecast_totals(totals, last_training_day, days_ahead)

    age_days = datediff(lit(last_training_day), "date")
    decayed_sum = F.sum(col("sessions") * F.pow(0.5, age_days / _SHARE_HALF_LIFE_DAYS))
    weights = training.groupBy("source").agg(decayed_sum.alias("recent"))
    share = null_to_zero(try_divide("recent", training.agg(decayed_sum).scalar()))
    forecasts = weights.select(
        "*", posexplode(lit(total_forecast)).alias("offset", "total")
    ).select(
        "source",
        date_add(lit(last_training_day), col("offset") + 1).alias("date"),
        (share * col("total")).alias("forecast"),
    )
    return forecasts.join(daily, ["source", "date"], "left").select(
        "source", "date", null_to_zero("sessions").alias("sessions"), "forecast"
    )


def forecast_totals(
    totals: Mapping[date, int], last_day: date, days_ahead: int
) -> Sequence[float]:
    """Forecast totals with a log-linear level, trend and weekday model fitted on all training days.

    Older days and outliers, such as promotions, are downweighted. Trend and weekday effects shrink
    towards zero in proportion to the noise, so a short or sparse history gives a flat forecast.
    Empty days after a week with no visits are treated as missing from the export rather than as
    zeros, since a single outlying date can create such a gap.
    """
    days = DateRange(min(totals, default=last_day), last_day)
    history = np.log1p([totals.get(day, 0) for day in days])
    offsets = np.arange(1 - len(history), days_ahead + 1)
    design = np.column_stack([np.ones(len(offsets)), offsets, np.eye(7)[offsets % 7]])
    x_train = design[: len(history)]
    x_future = design[len(history) :]
    in_gap = np.convolve(history, np.ones(7))[: len(history)] == 0
    recency = 0.5 ** (-offsets[: len(history)] / _TREND_HALF_LIFE_DAYS) * np.where(
        in_gap, 1e-9, 1
    )
    prior_precision = np.diag([0, _USUAL_GROWTH**-2, *[_USUAL_WEEKDAY_EFFECT**-2] * 7])
    weights, noise = recency, 1.0
    for _ in range(_REWEIGHTING_ITERATIONS):
        weighted = x_train.T * weights
        coefs = np.linalg.solve(
            weighted @ x_train + noise**2 * prior_precision, weighted @ history
        )
        abs_errors = np.abs(history - x_train @ coefs)
        median_error = np.quantile(
            abs_errors, 0.5, weights=recency, method="inverted_cdf"
        )
        noise = max(1.5 * median_error, 1e-5)
        weights = recency / (1 + (abs_errors / (2.4 * noise)) ** 2)
    return np.expm1((x_future @ coefs).clip(0, history.max() + 1)).tolist()
