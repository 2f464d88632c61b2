"""Removal effects of traffic sources in a first-order Markov chain of visitor paths.

The removal effect of source s is the fraction of all purchases lost without it:
``sessions(s) * conversion_prob(s) / (expected_visits(s) * purchases)``. Here ``conversion_prob`` is
the probability of eventually purchasing from s, and ``expected_visits`` is the expected number of
visits to s starting from s. Both come from the same sparse linear system, so the chain is never
rebuilt.

Spark aggregates the sessions into transition counts between consecutive sources. Blocks of sources
are then solved in parallel against those counts with a matrix-free iterative solver, so the dense
transition matrix is never materialized.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from sendtally.analytics.journeys import VISIT_ORDER
from sendtally.functions.text import all_non_empty
from sendtally.operators.timeline import ROWS_PER_SLICE, Timeline
from sendtally.session import reliable_checkpoint, ship_library
from sendtally.sources.sessions import deduplicate_sessions, visits

UNSET = "(unset)"

# Removal effects below this threshold are reported as 0.
_MIN_REMOVAL_EFFECT = 1e-9
_TOLERANCE = 1e-13
_MAX_SEARCH_DIRECTIONS = 40


def removal_effects(
    sessions: DataFrame, sources_per_block: int = 128, slice_rows: int = ROWS_PER_SLICE
) -> DataFrame:
    """Compute each source's removal effect and the purchases attributed to it."""
    transitions = reliable_checkpoint(_count_transitions(sessions, slice_rows))
    num_sources, total_purchases = transitions.agg(
        count_distinct("target"), F.sum("purchases")
    ).first()
    num_blocks = max(math.ceil(num_sources / sources_per_block), 1)
    ship_library(sessions.sparkSession)
    source_losses = reliable_checkpoint(
        transitions.withColumn("block", explode(sequence(lit(0), lit(num_blocks - 1))))
        .withColumn("own", pmod(xxhash64("target"), lit(num_blocks)) == col("block"))
        .repartition(num_blocks, "block")
        .groupBy("block")
        .applyInArrow(lost_purchases, "source string, sessions long, lost double")
    )
    lost_fraction = try_divide("lost", lit(total_purchases or 0))
    effects = source_losses.select(
        "source",
        "sessions",
        when(lost_fraction < _MIN_REMOVAL_EFFECT, 0.0)
        .otherwise(lost_fraction)
        .alias("removal_effect"),
    )
    share = try_divide("removal_effect", effects.agg(F.sum("removal_effect")).scalar())
    return effects.withColumn("credited_purchases", share * (total_purchases or 0))


def _count_transitions(sessions: DataFrame, slice_rows: int) -> DataFrame:
    """Count sessions and purchases per transition from ``origin`` to ``target`` within a path."""
    timeline = Timeline("visitor_id", VISIT_ORDER, slice_rows)
    state = (
        when(all_non_empty("source"), col("source")).otherwise(UNSET).alias("target")
    )
    history = deduplicate_sessions(
        visits(sessions), "visitor_id", "visit_start", state, "purchased"
    )
    lag_exprs = {"before": struct("target", "purchased")}
    with_previous = timeline.scan(timeline.cut(history), previous=lag_exprs)
    origin = when(~col("before.purchased"), col("before.target"))
    return with_previous.groupBy(origin.alias("origin"), "target").agg(
        count("*").alias("moves"), count_if("purchased").alias("purchases")
    )


def lost_purchases(moves: pa.Table) -> pa.Table:
    """Compute the purchases lost by removing each source assigned to this block (flagged ``own``).

    The system matrix is ``diag(sessions) - moves``, where ``moves`` holds the transition counts.
    Self-transitions are absorbed into the diagonal, which is then scaled to 1. All but one factor
    of the scale cancels in ``conversion_prob / expected_visits``.
    """
    sources = moves["target"].unique()
    target, origin = (
        pc.index_in(moves[name], value_set=sources).fill_null(-1).to_numpy()
        for name in ("target", "origin")
    )
    counts = moves["moves"].to_numpy()
    scale = np.sqrt(np.bincount(target, counts * (origin != target)))
    off_diagonal = (origin >= 0) & (origin != target)
    rows = origin[off_diagonal].astype(np.intp)
    columns = target[off_diagonal].astype(np.intp)
    weights = counts[off_diagonal] / (scale[rows] * scale[columns])

    def matvec(vector: np.ndarray) -> np.ndarray:
        return vector - np.bincount(rows, weights * vector[columns], len(sources))

    scaled_conversion_prob = _solve_linear_system(
        matvec, np.bincount(target, moves["purchases"].to_numpy()) / scale
    )
    block_indices = np.unique(target[moves["own"].to_numpy()])
    scaled_visits = np.array(
        [
            _solve_linear_system(matvec, np.eye(1, len(sources), s)[0])[s]
            for s in block_indices
        ]
    )
    session_counts = np.bincount(target, counts).astype(np.int64)
    lost = scale[block_indices] * scaled_conversion_prob[block_indices] / scaled_visits
    return pa.table(
        {
            "source": sources.take(block_indices),
            "sessions": session_counts[block_indices],
            "lost": lost,
        }
    )


def _solve_linear_system(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` with the restarted generalised conjugate residual (GCR) method.

    See Eisenstat, Elman and Schultz (1983). Neither the inbound nor the outbound transitions of a
    source exceed its visit count, so the symmetric part of the matrix is positive definite and every
    iteration reduces the residual. A near-infinite crawler loop needs one search direction per
    source in the loop, so each restart doubles the number of directions retained.
    """
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    directions, basis = np.empty((2, min(_MAX_SEARCH_DIRECTIONS, len(rhs)), len(rhs)))
    basis_size = 0
    while np.linalg.norm(residual) > _TOLERANCE * np.linalg.norm(rhs):
        if basis_size == len(directions):
            directions, basis = np.empty((2, min(2 * basis_size, len(rhs)), len(rhs)))
            basis_size = 0
        basis_vector = matvec(residual)
        coefficients = basis[:basis_size] @ basis_vector
        basis_vector -= coefficients @ basis[:basis_size]
        norm = np.linalg.norm(basis_vector)
        directions[basis_size] = (
            residual - coefficients @ directions[:basis_size]
        ) / norm
        basis[basis_size] = basis_vector / norm
        step_size = basis[basis_size] @ residual
        solution += step_size * directions[basis_size]
        residual -= step_size * basis[basis_size]
        basis_size += 1
    return solution
