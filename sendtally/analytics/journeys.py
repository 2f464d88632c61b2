"""Attribution over each visitor's session history.

A touch is a session with a complete tracking key. Histories are scanned with ``Timeline``, so a
very active visitor causes neither task skew nor a cross join of purchases and touches.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    floor,
    lag,
    least,
    length,
    lit,
    sequence,
    struct,
    unix_date,
    unix_micros,
    when,
)

from sendtally.functions.dates import (
    MICROS_PER_DAY,
    business_day,
    micros_between,
    week_start,
)
from sendtally.functions.numbers import null_to_zero, total
from sendtally.operators.keyed import lookup
from sendtally.operators.timeline import ROWS_PER_SLICE, Timeline
from sendtally.sources.sessions import (
    TRACKING_KEY,
    has_tracking_key,
    deduplicate_sessions,
    visits,
)

VISIT_ORDER = ("visit_start", "session_id")

# Decay weights are relative to the start of a time bucket (the ``era`` column) spanning this many
# lookback periods. This prevents double overflow regardless of how far apart two sessions are.
_LOOKBACKS_PER_TIME_BUCKET = 12


def last_touch(
    sessions: DataFrame, lookback_days: int = 30, slice_rows: int = ROWS_PER_SLICE
) -> DataFrame:
    """Return each purchase with its visitor's latest touch within the lookback window, if any.

    The purchase session itself can be that touch.
    """
    touches_and_purchases = visits(sessions).filter(
        has_tracking_key() | col("purchased")
    )
    timeline = Timeline("visitor_id", VISIT_ORDER, slice_rows)
    current_touch = when(has_tracking_key(), struct(*VISIT_ORDER, *TRACKING_KEY))
    history = deduplicate_sessions(
        touches_and_purchases,
        "visitor_id",
        "visit_start",
        *TRACKING_KEY,
        "purchased",
        "web_revenue",
    )
    with_previous = timeline.scan(
        timeline.cut(history), previous={"earlier_touch": current_touch}
    )
    latest_touch = coalesce(current_touch, "earlier_touch")
    age_micros = micros_between(latest_touch["visit_start"], "visit_start")
    return (
        with_previous.filter("purchased")
        .withColumn(
            "touch", when(age_micros <= lookback_days * MICROS_PER_DAY, latest_touch)
        )
        .select(
            "session_id",
            "visitor_id",
            "web_revenue",
            col("touch.session_id").alias("touch_session_id"),
            col("touch.visit_start").alias("touch_start"),
            *(f"touch.{name}" for name in TRACKING_KEY),
        )
    )


def multi_touch(
    sessions: DataFrame,
    lookback_days: int = 30,
    half_life_days: float = 7,
    slice_rows: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Attribute purchase revenue to tracking keys with first-touch, linear and time-decay models.

    Uses a sweep-line algorithm in which a touch is open from its start until its lookback window
    ends. A forward scan computes the count and total weight of open touches at each purchase. A
    backward scan computes cumulative revenue per touch, so a touch's credit is the cumulative value
    at its open event minus the value at its close event.
    """
    if (_LOOKBACKS_PER_TIME_BUCKET + 1) * lookback_days / half_life_days > 900:
        raise ValueError("The half-life is too short for this look-back")
    lookback_micros = lookback_days * MICROS_PER_DAY
    timestamped_visits = visits(sessions).withColumn("at", unix_micros("visit_start"))
    order_cols = ["at", "closes", "session_id", "is_purchase"]
    timeline = Timeline("visitor_id", order_cols, slice_rows)
    events = timeline.cut(
        _build_sweep_events(
            timestamped_visits, lookback_micros, half_life_days * MICROS_PER_DAY
        )
    )

    sign = col("sign")
    weight = col("weight")
    is_purchase = col("is_purchase")
    forward_scan = timeline.scan(
        events,
        totals={"open_touches": sign, "open_weight": sign * weight},
        within=["era"],
    )

    def revenue_per(denominator_col: str) -> Column:
        return when(is_purchase, col("value") / col(denominator_col)).otherwise(0.0)

    backward_scan = timeline.scan(
        forward_scan.filter(~is_purchase | (col("open_touches") > 0)),
        totals={
            "ahead": is_purchase.cast("long"),
            "per_touch": revenue_per("open_touches"),
            "per_weight": revenue_per("open_weight"),
        },
        previous={"next_to_close": when(col("closes"), col("touch"))},
        within=["era"],
        backward=True,
    )
    # The next touch to close after a purchase is the oldest open one, so it is the first touch.
    touch_credits = (
        backward_scan.groupBy(
            "visitor_id", "era", coalesce("touch", "next_to_close").alias("touch")
        )
        .agg(
            F.min("ahead").alias("low"),
            F.max("ahead").alias("high"),
            total(when(is_purchase, col("value"))).alias("first_revenue"),
            F.sum(sign * col("per_touch")).alias("linear_revenue"),
            F.sum(sign * weight * col("per_weight")).alias("decay_revenue"),
        )
        .filter("low < high")
        .select("*", "touch.*")
    )
    return _aggregate_credit_by_key(touch_credits, lookback_micros)


def _build_sweep_events(
    timestamped_visits: DataFrame, lookback_micros: int, half_life_micros: float
) -> DataFrame:
    """Build the sweep-line events.

    Each touch emits an open (``sign`` 1) and a close (-1) event per time bucket that it overlaps.
    Each purchase emits a single event (0).
    """
    bucket_micros = _LOOKBACKS_PER_TIME_BUCKET * lookback_micros
    event_time = col("at")
    bucket = col("era")
    sign = col("sign")
    start_bucket = floor(event_time / bucket_micros)
    touches_and_purchases = timestamped_visits.filter(
        has_tracking_key() | col("purchased")
    )
    return (
        deduplicate_sessions(
            touches_and_purchases,
            "visitor_id",
            "at",
            *TRACKING_KEY,
            "purchased",
            "web_revenue",
        )
        .withColumn(
            "era",
            explode(
                sequence(
                    start_bucket, floor((event_time + lookback_micros) / bucket_micros)
                )
            ),
        )
        .withColumn("sign", explode(lit([1, 0, -1])))
        .filter(
            when(sign == 0, col("purchased") & (bucket == start_bucket)).otherwise(
                has_tracking_key()
            )
        )
        .select(
            "visitor_id",
            "era",
            when(sign < 0, event_time + lookback_micros)
            .otherwise(event_time)
            .alias("at"),
            (sign < 0).alias("closes"),
            "session_id",
            (sign == 0).alias("is_purchase"),
            "sign",
            when(sign != 0, struct("session_id", "at", *TRACKING_KEY)).alias("touch"),
            F.pow(2.0, (event_time - bucket * bucket_micros) / half_life_micros).alias(
                "weight"
            ),
            null_to_zero("web_revenue").cast("double").alias("value"),
        )
    )


def _aggregate_credit_by_key(
    touch_credits: DataFrame, lookback_micros: int
) -> DataFrame:
    """Sum attributed revenue by tracking key, counting each purchase at most once per key.

    A touch covers the purchase index range ``low`` to ``high``. Ranges of touches in the same
    lookback period overlap and are merged, leaving about a dozen to compare per time bucket.
    """
    revenue_cols = ("first_revenue", "linear_revenue", "decay_revenue")
    revenue_sums = [F.sum(name).alias(name) for name in revenue_cols]
    partition_cols = ["visitor_id", "era", *TRACKING_KEY]
    ranges = touch_credits.groupBy(
        *partition_cols, floor(col("at") / lookback_micros).alias("period")
    ).agg(F.min("low").alias("low"), F.max("high").alias("high"), *revenue_sums)
    previous_low = lag("low").over(
        Window.partitionBy(*partition_cols).orderBy("period")
    )
    return (
        ranges.withColumn("purchases", least("high", previous_low) - col("low"))
        .groupBy(*TRACKING_KEY)
        .agg(F.sum("purchases").alias("purchases"), *revenue_sums)
    )


def cohort_retention(sessions: DataFrame) -> DataFrame:
    """Compute weekly visitor retention for cohorts defined by first-touch week and source."""
    all_visits = visits(sessions)
    first_touches = (
        all_visits.filter(has_tracking_key())
        .groupBy("visitor_id")
        .agg(
            F.min(struct(struct(*VISIT_ORDER).alias("place"), "source")).alias("entry")
        )
    )
    history = deduplicate_sessions(
        all_visits, "visitor_id", "visit_start", "purchased", "web_revenue"
    )
    cohort_week = week_start(business_day(col("entry.place.visit_start")))
    week_offset = floor(datediff(business_day(col("visit_start")), cohort_week) / 7)
    cohort_cols = ["cohort_week", "source"]
    return (
        lookup(history, first_touches, ["visitor_id"], "inner")
        .filter(struct(*VISIT_ORDER) >= col("entry.place"))
        .groupBy(
            cohort_week.alias("cohort_week"),
            "entry.source",
            week_offset.cast("int").alias("week_offset"),
            "visitor_id",
        )
        .agg(
            bool_or("purchased").alias("bought"),
            total("web_revenue").alias("web_revenue"),
        )
        .groupBy(*cohort_cols, "week_offset")
        .agg(
            F.max(count("*"))
            .over(Window.partitionBy(*cohort_cols))
            .alias("cohort_size"),
            count("*").alias("visitors"),
            count_if("bought").alias("buyers"),
            F.sum("web_revenue").alias("web_revenue"),
        )
    )


def audience_fatigue(sessions: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute bounce and purchase rates by the visitor's touch count in the prior ``window_days``.

    ``earlier_touches`` is the lower bound of a power-of-two bucket: 0, 1, 2 to 3, 4 to 7 and so on.
    """
    day = unix_date(business_day(col("visit_start"))).alias("day")
    tagged_visits = visits(sessions).filter(has_tracking_key())
    trailing_window = (
        Window.partitionBy("visitor_id").orderBy("day").rangeBetween(-window_days, -1)
    )
    prior_touches = F.sum("touches").over(trailing_window)
    frequency_bucket = null_to_zero(F.pow(2, length(F.bin(prior_touches)) - 1)).cast(
        "long"
    )
    return (
        deduplicate_sessions(tagged_visits, "visitor_id", day, "bounces", "purchased")
        .groupBy("visitor_id", "day")
        .agg(
            count("*").alias("touches"),
            count("bounces").alias("bounces"),
            count_if("purchased").alias("purchases"),
        )
        .withColumn("earlier_touches", frequency_bucket)
        .groupBy("earlier_touches")
        .agg(*(F.sum(name).alias(name) for name in ("touches", "bounces", "purchases")))
        .withColumn("bounce_rate", col("bounces") / col("touches"))
        .withColumn("purchase_rate", col("purchases") / col("touches"))
    )
