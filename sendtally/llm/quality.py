"""Quality rules with a bounded false rejection rate (Learn then Test; Angelopoulos et al., 2021).

One third of the labelled texts is used to fit an initial cutoff per rule. Scaling all cutoffs by an
increasing slack factor gives a sequence of progressively more lenient rule sets. The other two
thirds are held out: in each stratum, an exact binomial test checks whether each rule set rejects
too many good documents, and the strictest one that passes is selected.

Multiple testing is corrected at two levels. A Bonferroni correction applies across strata. Within a
stratum the rule sets are nested, so their p-values are ordered and form a fixed-sequence test. Each
rule set is tested as a whole, so the bound holds jointly for all rules.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    ceil,
    col,
    desc,
    exp,
    get,
    greatest,
    lead,
    lit,
    log,
    log1p,
    pmod,
    sequence,
    size,
    struct,
    when,
)

from sendtally.llm.frames import doc_id, materialize
from sendtally.llm.quality_signals import text_counts
from sendtally.operators.keyed import lookup, sum_preceding

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Each rule limits a ratio of two counts, given as (numerator, denominator).
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "marks": ("n_marks", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}

_RATIO_STEPS = 1000
_SLACK_FACTORS = tuple(1.1**level for level in range(82))


@dataclass(frozen=True)
class FalseRejectionBound:
    """Upper bound on the fraction of good documents rejected in any stratum, at ``confidence``."""

    false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self) -> None:
        if not (0 < self.false_rejection < 1 and 0.5 <= self.confidence < 1):
            raise ValueError(
                "false_rejection must lie in (0, 1) and confidence in [0.5, 1)"
            )


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    bound: FalseRejectionBound = FalseRejectionBound(),
) -> DataFrame:
    """Return one row per input row with the ``text_counts`` columns and quality check results.

    ``base_failed`` flags texts that are too short or too repetitive, including all null and empty
    texts. ``failed_rules`` lists the calibrated rules a text violates, and ``kept`` is true if it
    passes both sets of checks. ``bound`` applies to the calibrated rules, among texts that pass the
    base checks. If a stratum has too few good labels to certify the bound, ``certified`` is false
    and no calibrated rules apply. Null is treated as its own stratum. Other columns are ignored.

    ``labels`` has ``doc_id`` and ``quality`` (1 is good); rows with nulls are ignored. Texts are
    deduplicated within each stratum and count as good if any duplicate is labelled good.
    """
    counts = materialize(
        text_counts(docs, col(stratum_col).cast("string").alias("stratum"))
    )
    cutoffs = materialize(calibrate_cutoffs(counts, labels, bound))
    join_key = struct("stratum").alias("key")
    with_cutoffs = lookup(
        counts.select("*", join_key), cutoffs.select(join_key, "cutoffs"), ["key"]
    )
    violations = (
        when(_rule_ratio(rule) > col("cutoffs")[rule], rule) for rule in RULES
    )
    failed_rules = array_compact(array(*violations))
    return with_cutoffs.select(
        *counts.columns,
        _fails_base_checks().alias("base_failed"),
        (~_fails_base_checks() & (size(failed_rules) == 0)).alias("kept"),
        failed_rules.alias("failed_rules"),
        col("cutoffs").isNotNull().alias("certified"),
    )


def calibrate_cutoffs(
    counts: DataFrame, labels: DataFrame, bound: FalseRejectionBound
) -> DataFrame:
    """Return ``cutoffs`` and test statistics for each ``stratum`` where the bound is certified.

    A rule that does not separate good texts from bad has a null cutoff. ``n_rejected`` counts how
    many of the stratum's ``n_good`` held-out texts exceed a cutoff. If the bound does not hold, the
    probability of so few rejections is at most ``p_value``.
    """
    examples = materialize(_select_labelled_examples(counts, labels))
    proposed = _propose_cutoffs(examples.filter(~col("held_out")))
    limits = {rule: lit(proposed.get(rule)).cast("double") for rule in RULES}
    slack_factors = lit(list(_SLACK_FACTORS))

    def is_rejected(slack: Column) -> Column:
        return greatest(*(col(rule) > limit * slack for rule, limit in limits.items()))

    # A text is rejected at every slack level below the first one that accepts it.
    first_accepted = (
        examples.filter(col("held_out") & col("good"))
        .groupBy("stratum", size(F.filter(slack_factors, is_rejected)).alias("rung"))
        .count()
    )
    num_strata = max(examples.select("stratum").distinct().count(), 1)
    slack_levels = first_accepted.select(
        "stratum",
        get(slack_factors, col("rung")).alias("slack"),
        F.sum("count").over(Window.partitionBy("stratum")).alias("n_good"),
        sum_preceding(col("count"), ["stratum"], [desc("rung")]).alias("n_rejected"),
    )
    # At or above the expected rejection count, the p-value is at least 0.5 and the test cannot pass.
    rejections = col("n_rejected")
    trials = col("n_good")
    max_rate = bound.false_rejection
    p_value = when(
        rejections < max_rate * trials, binomial_cdf(rejections, trials, max_rate)
    )
    cutoffs = struct(
        *((limit * col("slack")).alias(rule) for rule, limit in limits.items())
    )
    return (
        slack_levels.withColumn("p_value", p_value)
        .filter(col("p_value") <= (1 - bound.confidence) / num_strata)
        .groupBy("stratum")
        .agg(
            F.min(struct("slack", "n_good", "n_rejected", "p_value")).alias("strictest")
        )
        .select("stratum", "strictest.*")
        .withColumn("cutoffs", cutoffs)
    )


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Compute the exact probability of at most ``successes`` in ``trials``, summing in log space."""

    def add_term(acc: Column, k: Column) -> Column:
        term = (
            acc["term"]
            + log((trials - k + 1) / k)
            + math.log(probability / (1 - probability))
        )
        total = greatest(term, acc["total"]) + log1p(exp(-F.abs(term - acc["total"])))
        return struct(term.alias("term"), total.alias("total"))

    log_p_zero = trials * math.log1p(-probability)
    initial = struct(log_p_zero, log_p_zero).cast("struct<term:double,total:double>")
    log_cdf = aggregate(sequence(lit(1), successes), initial, add_term)["total"]
    return exp(when(successes > 0, log_cdf).otherwise(log_p_zero))


def _fails_base_checks() -> Column:
    n_words = col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def _rule_ratio(rule: str) -> Column:
    numerator, denominator = RULES[rule]
    return col(numerator) / greatest(denominator, lit(1))


def _select_labelled_examples(counts: DataFrame, labels: DataFrame) -> DataFrame:
    """Select labelled texts that pass the base checks, deduplicated to keep trials independent."""
    valid_labels = labels.select(
        doc_id(), (col("quality").cast("int") == 1).alias("good")
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("good").alias("good"))
    return (
        lookup(counts.filter(~_fails_base_checks()), doc_labels, ["doc_id"], "inner")
        .groupBy("stratum", "text_hash")
        .agg(
            F.max("good").alias("good"),
            *(F.max(_rule_ratio(rule)).alias(rule) for rule in RULES),
        )
        .withColumn("held_out", pmod("text_hash", lit(3)) != 0)
    )


def _propose_cutoffs(examples: DataFrame) -> Mapping[str, float]:
    """For each rule, pick the midpoint between bins that maximizes bad minus good texts above it."""
    histogram = (
        examples.unpivot("good", list(RULES), "rule", "share")
        .groupBy("rule", ceil(col("share") * _RATIO_STEPS).alias("step"))
        .agg(F.sum(when(col("good"), -1).otherwise(1)).alias("gain"))
    )
    desc_window = Window.partitionBy("rule").orderBy(desc("step"))
    midpoint = (col("step") - 1 + lead("step").over(desc_window)) / 2
    splits = histogram.select(
        "rule",
        F.sum("gain").over(desc_window).alias("gain"),
        when(midpoint < 0.5, 0.5).otherwise(midpoint).alias("step"),
    )
    candidates = splits.filter((col("gain") > 0) & col("step").isNotNull())
    best = candidates.groupBy("rule").agg(
        F.max(struct("gain", "step"))["step"] / _RATIO_STEPS
    )
    return dict(best.collect())
