"""Weighted PageRank, iterated to a given tolerance rather than for a fixed number of iterations.

Let M be the damped transition matrix. PageRank is the solution of x = 1 + Mx, normalized to sum to 1, so
dangling nodes (markets with no outgoing weight) need no special handling. The largest entry of the residual
1 + Mx - x bounds the relative error of every score.

Each multiplication by M costs one join and one aggregation. Fixed-point iteration needs about 130 of them.
Combining the last few iterates to minimize the residual (restarted GMRES, Saad and Schultz 1986) halves that.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.operators.links import HAS_BOTH_ENDPOINTS
from tickertone.operators.skew import SaltedRows, join_lookup
from tickertone.session import fixed_partitioning, materialize, materialize_and_measure

STEPS_PER_CHECKPOINT = 8


def page_rank(
    links: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute (market, centrality) from the links with both endpoints, weighted by absolute importance."""
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    transitions = _build_transitions(links.filter(HAS_BOTH_ENDPOINTS), damping)
    with fixed_partitioning(links.sparkSession):
        return _solve(
            materialize(transitions.repartition("market")), damping, tolerance
        )


def _solve(transitions: DataFrame, damping: float, tolerance: float) -> DataFrame:
    salted_transitions = SaltedRows(transitions, ["market"])
    state = transitions.filter("kept = 1").selectExpr(
        "market", "0D AS score", "1D AS residual"
    )

    use_gmres, prev_squared_norm = True, float("inf")
    while True:
        state, metrics = materialize_and_measure(
            state,
            worst="max(abs(residual))",
            squares="sum(residual * residual)",
            total="sum(score)",
        )
        if not metrics["worst"] or metrics["worst"] <= tolerance:
            return state.select(
                "market",
                (F.col("score") / (metrics["total"] or 1.0)).alias("centrality"),
            )
        # Restarted GMRES can stall on rare graphs. Fall back to fixed-point iteration, which always converges.
        use_gmres = (
            use_gmres
            and metrics["squares"] <= prev_squared_norm * damping**STEPS_PER_CHECKPOINT
        )
        prev_squared_norm = metrics["squares"]
        state = _update_scores(
            _propagate_residuals(state, salted_transitions), use_gmres
        )


def _build_transitions(links: DataFrame, damping: float) -> DataFrame:
    """Build each link's damped transition probability (`share`), plus self-loops (`kept`) that carry state forward."""
    weights = links.selectExpr(
        "market_a AS market", "market_b AS target", "abs(importance) AS weight"
    )
    weights = weights.filter("weight > 0")
    out_weights = weights.groupBy("market").agg(F.expr("sum(weight) AS leaving"))
    transitions = (
        join_lookup(weights, out_weights, ["market"])
        .groupBy("market", "target")
        .agg(
            F.expr(f"sum({damping}D * weight / leaving) AS share"), F.expr("0D AS kept")
        )
    )
    markets = links.selectExpr(
        "explode(array(market_a, market_b)) AS market"
    ).distinct()
    return transitions.union(markets.selectExpr("market", "market", "0D", "1D"))


def _propagate_residuals(state: DataFrame, transitions: SaltedRows) -> DataFrame:
    """Return each market's score with the Krylov vectors r, Mr, MMr, ... of residual r as `flow_0`, `flow_1`, ..."""
    n = STEPS_PER_CHECKPOINT
    flows = state.selectExpr(
        "market", "score", *(f"residual AS flow_{k}" for k in range(n + 1))
    )
    shift_sql = [f"sum(kept * flow_{k + 1}) AS flow_{k}" for k in range(n)]
    aggs = [
        F.expr(sql)
        for sql in (
            "sum(kept * score) AS score",
            *shift_sql,
            f"sum(share * flow_{n}) AS flow_{n}",
        )
    ]
    for _ in range(n):
        flows = (
            transitions.join(flows, hint="shuffle_hash")
            .groupBy(F.expr("target AS market"))
            .agg(*aggs)
        )
    return flows


def _update_scores(flows: DataFrame, use_gmres: bool) -> DataFrame:
    """Add a linear combination of the flows to the scores. Flow k reduces the residual by flow_k - flow_(k+1)."""
    n = STEPS_PER_CHECKPOINT
    residual_deltas = [f"(flow_{k} - flow_{k + 1})" for k in range(n)]
    vectors = [*residual_deltas, "flow_0"]
    upper_indices = np.triu_indices(n + 1)
    dot_products = ", ".join(
        f"sum({vectors[i]} * {vectors[j]})" for i, j in zip(*upper_indices)
    )
    flows, metrics = materialize_and_measure(
        flows, products=f"to_json(array({dot_products}))"
    )
    gram = np.zeros((n + 1, n + 1))
    gram[upper_indices] = gram.T[upper_indices] = json.loads(metrics["products"])
    weights = _least_squares(gram[:n, :n], gram[:n, n]) if use_gmres else np.ones(n)

    def weighted_sum_sql(terms: list[str]) -> str:
        return " + ".join(
            f"{weight:.17e} * {term}" for weight, term in zip(weights, terms)
        )

    return flows.selectExpr(
        "market",
        f"score + {weighted_sum_sql([f'flow_{k}' for k in range(n)])} AS score",
        f"flow_0 - ({weighted_sum_sql(residual_deltas)}) AS residual",
    )


def _least_squares(gram: np.ndarray, moments: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.where(gram.diagonal() > 0, gram.diagonal(), 1))
    return (
        np.linalg.lstsq(gram / np.outer(norms, norms), moments / norms, rcond=1e-13)[0]
        / norms
    )
