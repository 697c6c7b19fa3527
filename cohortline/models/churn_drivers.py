"""Estimate how each subscription attribute affects the odds of churn, controlling for the others.

The coefficients are the output, so the model is fitted with Newton's method run to convergence. In each
iteration Spark aggregates the loss, gradient and Hessian per pair of co-occurring factor values, and the
conjugate gradient method solves the resulting sparse system. The same approach works at any cardinality.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.functions.columns import label, literal, with_columns_evaluated_once
from cohortline.operators.churn import churn_counts, churn_rollup_aggs
from cohortline.operators.numbering import add_row_numbers
from cohortline.session import checkpoint_dataframe

FACTORS = ["plan", "channel", "device", "start_year"]

# The objective is the mean log loss plus L2_PENALTY times the sum of squared weights.
L2_PENALTY = 0.0005

# Newton's method converges quadratically, so only rounding error remains after a step this small.
_STEP_TOLERANCE = 1e-7
_ROUNDING_TOLERANCE = 1e-12


class _QuadraticApproximation(NamedTuple):
    """Second-order approximation of the regularised loss at given weights.

    ``slope`` is the gradient. ``rows``, ``columns`` and ``curvature`` hold the Hessian in sparse COO format.
    """

    loss: float
    slope: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    curvature: np.ndarray


def _approximate_loss(
    weights: np.ndarray, ridge: np.ndarray, counts_df: DataFrame
) -> _QuadraticApproximation:
    weights_lit = literal(weights.tolist(), "array<double>")
    log_odds = F.col("log_odds")
    subs = F.col("subs")
    churned = F.col("churned")
    probability = 1 / (1 + F.exp(-log_odds))
    loss = (
        subs * (F.greatest(log_odds, F.lit(0.0)) + F.log1p(F.exp(-F.abs(log_odds))))
        - churned * log_odds
    )
    pair_sums_df = (
        with_columns_evaluated_once(
            counts_df,
            log_odds=F.aggregate(
                "places", F.lit(0.0), lambda acc, index: acc + weights_lit[index]
            ),
        )
        .withColumn("row", F.explode("places"))
        .withColumn("column", F.explode("places"))
        .groupBy("row", "column")
        .agg(
            F.sum(loss),
            F.sum(subs * probability - churned),
            F.sum(subs * probability * (1 - probability)),
        )
    )
    rows, columns, losses, gradient_terms, hessian_values = (
        column.to_numpy() for column in pair_sums_df.toArrow().columns
    )
    on_diagonal = rows == columns
    total_loss = losses[on_diagonal & (rows == 0)].sum() + ridge @ weights**2 / 2
    gradient = np.bincount(rows, gradient_terms * on_diagonal) + ridge * weights
    return _QuadraticApproximation(
        total_loss, gradient, rows, columns, hessian_values + ridge[rows] * on_diagonal
    )


def _newton_step(approx: _QuadraticApproximation) -> np.ndarray:
    """Solve for the Newton step using conjugate gradients with a diagonal (Jacobi) preconditioner."""
    diagonal = np.bincount(
        approx.rows, approx.curvature * (approx.rows == approx.columns)
    )
    step = np.zeros_like(approx.slope)
    residual = -approx.slope
    direction = residual / diagonal
    error = initial_error = residual @ direction
    while error > initial_error * _ROUNDING_TOLERANCE**2:
        hessian_product = np.bincount(
            approx.rows, approx.curvature * direction[approx.columns]
        )
        step_size = error / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        error, previous_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + direction * error / previous_error
    return step


def _fitted_weight(
    counts_df: DataFrame, factor_values_df: DataFrame, penalty: float
) -> Column:
    """Fit the model and return a column that looks up each weight by ``place``; index 0 is the intercept."""
    subs, churned = counts_df.agg(*churn_rollup_aggs()).first()
    if not churned or churned == subs:
        return F.lit(None).cast("double")
    for factor in FACTORS:
        index_lookup_df = factor_values_df.filter(F.col("factor") == factor).select(
            F.col("factor_value").alias(factor), "place"
        )
        counts_df = (
            counts_df.join(index_lookup_df, factor)
            .withColumn(factor, F.col("place"))
            .drop("place")
        )
    counts_df = checkpoint_dataframe(
        counts_df.select("subs", "churned", F.array(F.lit(0), *FACTORS).alias("places"))
    )

    ridge = np.append(0, np.full(factor_values_df.count(), 2 * penalty * subs))
    weights = np.append(np.log(churned / (subs - churned)), np.zeros(len(ridge) - 1))
    approx = _approximate_loss(weights, ridge, counts_df)
    while np.abs(step := _newton_step(approx)).max() > _STEP_TOLERANCE:
        while (
            candidate := _approximate_loss(weights + step, ridge, counts_df)
        ).loss > approx.loss * (1 + _ROUNDING_TOLERANCE):
            step /= 2
        weights, approx = weights + step, candidate
    return literal((weights + step).tolist(), "array<double>")[F.col("place")]


def estimate_odds_ratios(
    subscriptions_df: DataFrame, users_df: DataFrame, penalty: float = L2_PENALTY
) -> DataFrame:
    """Return the subscription count, churn count and logistic regression odds ratio for each factor value.

    The model is fitted on counts aggregated by factor combination, so the input is scanned only once.
    The odds ratios are null if all subscriptions, or none, were cancelled.
    """
    counts_df = checkpoint_dataframe(
        churn_counts(
            subscriptions_df,
            ["plan_days", "channel", "device", "cohort_month"],
            users_df,
        )
        .withColumns(
            {"plan": F.col("plan_days"), "start_year": label(F.year("cohort_month"))}
        )
        .groupBy(*FACTORS)
        .agg(*churn_rollup_aggs())
    )
    by_factor_value = counts_df.unpivot(
        ["subs", "churned"], FACTORS, "factor", "factor_value"
    ).groupBy("factor", "factor_value")
    factor_values_df = add_row_numbers(
        by_factor_value.agg(*churn_rollup_aggs()), "place", start=1
    )
    return factor_values_df.withColumn(
        "odds_ratio", F.exp(_fitted_weight(counts_df, factor_values_df, penalty))
    ).drop("place")
