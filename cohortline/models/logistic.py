"""Ridge logistic regression on numeric and categorical features, fitted by Spark ML and applied as a column."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.functions.columns import label, literal

# The L2 penalty is a Gaussian prior with this precision, which matters only for small training sets.
PRIOR_PRECISION = 4.0

# Each categorical column is hashed into this many slots, so model size is independent of cardinality.
NUM_HASH_SLOTS = 4_096


def _hash_slot(col_name: str) -> Column:
    return F.pmod(F.xxhash64(label(col_name)), F.lit(NUM_HASH_SLOTS)).cast("int")


@dataclass(frozen=True)
class LogisticModel:
    """Log-odds coefficients: ``slopes`` per numeric column, ``levels`` per categorical column and hash slot."""

    intercept: float
    slopes: Mapping[str, float] = field(default_factory=dict)
    levels: Mapping[str, Sequence[float]] = field(default_factory=dict)

    def chance(self) -> Column:
        """Return the predicted probability. Hash slots unseen in training have zero weight."""
        terms = [F.col(name) * slope for name, slope in self.slopes.items()]
        terms += [
            literal(weights, "array<double>")[_hash_slot(name)]
            for name, weights in self.levels.items()
        ]
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def _assemble_features(
    df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> DataFrame:
    slot_cols = [f"{name}_slot" for name in categorical_cols]
    one_hot_cols = [f"{name}_is" for name in categorical_cols]
    # Declaring the slot count saves the encoder a scan. It drops the last category, so add a spare one.
    nominal_metadata = {"ml_attr": {"type": "nominal", "num_vals": NUM_HASH_SLOTS + 1}}
    hashed_df = df.select(
        "*",
        *[
            _hash_slot(name).alias(f"{name}_slot", metadata=nominal_metadata)
            for name in categorical_cols
        ],
    )
    encoded_df = (
        OneHotEncoder(inputCols=slot_cols, outputCols=one_hot_cols)
        .fit(hashed_df)
        .transform(hashed_df)
    )
    return VectorAssembler(
        inputCols=[*numeric_cols, *one_hot_cols], outputCol="features"
    ).transform(encoded_df)


def fit_logistic(
    train_df: DataFrame,
    label_col: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> LogisticModel:
    """Fit a logistic regression on the 0/1 ``label_col`` with a Gaussian prior on the weights.

    Features are not standardised, so ``numeric_cols`` must be roughly unit scale as well as non-null.
    Unless both classes are present, return an intercept-only model that predicts the smoothed base rate.
    """
    class_counts = dict(train_df.groupBy(label_col).count().collect())
    if len(class_counts) < 2:
        return LogisticModel(
            math.log((class_counts.get(1, 0) + 1) / (class_counts.get(0, 0) + 1))
        )

    estimator = LogisticRegression(
        labelCol=label_col,
        family="binomial",
        regParam=PRIOR_PRECISION / sum(class_counts.values()),
        standardization=False,
        tol=1e-5,
        maxIter=1_000,
    )
    model = estimator.fit(_assemble_features(train_df, numeric_cols, categorical_cols))
    weights = model.coefficients.toArray()
    slot_weights = weights[len(numeric_cols) :].reshape(-1, NUM_HASH_SLOTS).tolist()
    return LogisticModel(
        model.intercept,
        dict(zip(numeric_cols, weights.tolist())),
        dict(zip(categorical_cols, slot_weights)),
    )
