"""Evaluate predictions on a holdout period against a simple baseline."""

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

log = logging.getLogger("cohortline")

# Scores are rounded to this many decimals, which leaves at most a million distinct ranks to sort.
_SCORE_DECIMALS = 6


class BacktestResult(NamedTuple):
    """Holdout predictions with evaluation metrics for the model and its baseline."""

    predictions: DataFrame
    quality: Mapping[str, float | None]


def report_backtest(
    model_name: str, predictions_df: DataFrame, **metrics: float | None
) -> BacktestResult:
    """Log a model's evaluation metrics and return them with the predictions."""
    log.info(
        "%s: %s",
        model_name,
        ", ".join(f"{name}={value}" for name, value in metrics.items()),
    )
    return BacktestResult(predictions_df, metrics)


def compute_roc_aucs(
    scored_df: DataFrame, label_col: str, *score_cols: str
) -> list[float | None]:
    """Compute the ROC AUC of each score column, or ``None`` unless both classes are present.

    Scores should be probabilities or small counts. The AUC is the fraction of correctly ranked
    positive-negative pairs, computed from a histogram of scores.
    """
    rounded_scores = F.array(
        *[F.round(F.col(name).cast("double"), _SCORE_DECIMALS) for name in score_cols]
    )
    cumulative_negatives = F.sum("negatives").over(
        Window.partitionBy("place").orderBy("score")
    )
    auc_by_index = dict(
        scored_df.select(
            F.posexplode(rounded_scores).alias("place", "score"), label_col
        )
        .groupBy("place", "score")
        .agg(
            F.sum(F.col(label_col) * 1.0).alias("positives"),
            F.sum(1.0 - F.col(label_col)).alias("negatives"),
        )
        .withColumn(
            "pairs_won",
            F.col("positives") * (cumulative_negatives - F.col("negatives") / 2),
        )
        .groupBy("place")
        .agg(F.try_divide(F.sum("pairs_won"), F.sum("positives") * F.sum("negatives")))
        .collect()
    )
    return [auc_by_index.get(index) for index in range(len(score_cols))]
