"""Regressions fitted with MLlib on SQL feature expressions and returned as SQL scoring expressions.

Both fits use only sums over rows and round their coefficients, so predictions do not depend on
partitioning. Tree ensembles sample rows, so their results would vary with the partition layout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundkeel.functions import comma_list

# A small ridge penalty keeps the fit well-defined with collinear features or few training rows.
RIDGE_PENALTY = 1e-3


def _fit(
    training_df: DataFrame, features: Sequence[str], label: str, family: str
) -> str | float | None:
    """Fit a GLM and return its linear predictor as SQL, the label value if it is constant, or None for empty input."""
    feature_exprs = [f"double({feature})" for feature in features]
    vectorized_df = training_df.select(
        F.expr(f"double({label}) AS label"),
        array_to_vector(F.expr(f"array({comma_list(feature_exprs)})")).alias(
            "features"
        ),
    ).persist()
    try:
        min_label, max_label = vectorized_df.agg(F.min("label"), F.max("label")).first()
        if min_label == max_label:
            return min_label
        model = GeneralizedLinearRegression(family=family, regParam=RIDGE_PENALTY).fit(
            vectorized_df
        )
    finally:
        vectorized_df.unpersist()
    weighted_terms = (
        f"{weight:.7f}D * {expr}"
        for weight, expr in zip(model.coefficients, feature_exprs)
    )
    return f"({' + '.join([f'{model.intercept:.7f}D', *weighted_terms])})"


def fit_mean(
    training_df: DataFrame, features: Sequence[str], label: str, default: str
) -> str:
    """Fit a linear regression and return SQL for the expected ``label``, or ``default`` for empty input."""
    predictor = _fit(training_df, features, label, "gaussian")
    return f"double({default if predictor is None else predictor})"


def fit_probability(
    training_df: DataFrame, features: Sequence[str], label: str, default: str
) -> str:
    """Fit a logistic regression and return SQL for the probability of ``label``, or ``default`` for empty input."""
    predictor = _fit(training_df, features, label, "binomial")
    if isinstance(predictor, str):
        return f"(1 / (1 + exp(-{predictor})))"
    return f"double({default if predictor is None else predictor})"


def clip(value: str, low: float, high: float) -> str:
    """Clip ``value`` to ``[low, high]`` to limit the influence of outliers on a fit. Null becomes ``low``."""
    return f"least(greatest({value}, {low}), {high})"


def build_ramp_features(value: str, knots: Sequence[float]) -> list[str]:
    """Build piecewise-linear basis features with breakpoints at ``knots``, constant outside their range."""
    return [
        f"({clip(value, low, high)} - {low})" for low, high in zip(knots, knots[1:])
    ]
