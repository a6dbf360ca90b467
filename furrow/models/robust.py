"""Huber regression: residuals beyond a threshold are penalised linearly, so misreported yields cannot dominate.

MLlib's Huber loss estimates its own scale, so it does not support a fixed threshold in kg/ha.
"""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, lit

from furrow.models.linear import ENRICHED, ModelSpec, YieldModel, fit_model
from furrow.models.regression import LABEL, RANK_TOLERANCE

_MAX_ITERATIONS = 200
_RELATIVE_TOLERANCE = 1e-6
_MIN_DAMPING = 1e-6


@dataclass(frozen=True, eq=False)
class _Loss:
    """The mean loss at `weights`, its negative gradient, and the curvature matrices for inliers and outliers."""

    weights: np.ndarray
    value: float
    descent: np.ndarray
    inner_curvature: np.ndarray
    outer_curvature: np.ndarray

    def step(self, damping: float) -> np.ndarray:
        """Return the weight update: a Newton step at damping 0, or an IRLS step, which never overshoots, at 1."""
        curvature = self.inner_curvature + damping * self.outer_curvature
        return np.linalg.lstsq(curvature, self.descent, rcond=RANK_TOLERANCE)[0]

    def is_minimal(self) -> bool:
        return (
            self.descent @ self.step(_MIN_DAMPING) / 2
            <= _RELATIVE_TOLERANCE * self.value
        )


def fit_huber(
    df: DataFrame, spec: ModelSpec = ENRICHED, threshold: float = 500.0
) -> tuple[YieldModel, float] | None:
    """Minimise the mean Huber loss on valid rows and return the model and its loss.

    Starts from the least-squares fit. Each damped Newton step runs one aggregation; a few are usually enough.
    """
    initial_model = fit_model(df, spec)
    if initial_model is None:
        return None
    features = [lit(1.0), *initial_model.standardized().values()]
    design_df = initial_model.index_crops(df).select(
        LABEL, *(feature.alias(f"x{i}") for i, feature in enumerate(features))
    )
    best = _evaluate_loss(
        design_df,
        np.array([initial_model.intercept, *initial_model.coefficients]),
        threshold,
    )
    damping = 0.1
    for _ in range(_MAX_ITERATIONS):
        if best.is_minimal():
            break
        trial = _evaluate_loss(design_df, best.weights + best.step(damping), threshold)
        if trial.value < best.value:
            best = trial
            damping = max(damping / 10, _MIN_DAMPING)
        elif damping < 1:
            damping = min(damping * 10, 1.0)
        else:
            break
    else:
        raise RuntimeError(
            f"The robust fit did not converge in {_MAX_ITERATIONS} passes."
        )
    intercept, *coefficients = best.weights.tolist()
    return (
        replace(initial_model, intercept=intercept, coefficients=coefficients),
        best.value,
    )


def _evaluate_loss(
    design_df: DataFrame, weights: np.ndarray, threshold: float
) -> _Loss:
    n_weights = len(weights)
    upper_indices = np.triu_indices(n_weights)
    prediction_sql = " + ".join(
        f"x{i} * {weight!r}D" for i, weight in enumerate(weights.tolist())
    )
    residuals_df = design_df.withColumn("error", col(LABEL) - expr(prediction_sql))
    weighted_df = residuals_df.withColumn(
        "weight", threshold / greatest(F.abs("error"), lit(threshold))
    )
    descent_sql = ", ".join(f"sum(weight * error * x{i})" for i in range(n_weights))
    curvature_sql = ", ".join(
        f"sum(weight * x{i} * x{j})" for i, j in zip(*upper_indices)
    )
    aggregates = (
        weighted_df.groupBy((col("weight") < 1).alias("is_outer"))
        .agg(
            count("*").alias("row_count"),
            expr("sum(weight * error * error * (1 - weight / 2))").alias("loss"),
            expr(f"array({descent_sql})").alias("descent"),
            expr(f"array({curvature_sql})").alias("curvature"),
        )
        .collect()
    )

    n_rows = sum(row["row_count"] for row in aggregates)
    curvatures = np.zeros((2, n_weights, n_weights))
    for row in aggregates:
        matrix = curvatures[int(row["is_outer"])]
        matrix[upper_indices] = matrix.T[upper_indices] = row["curvature"]
    loss = sum(row["loss"] for row in aggregates) / n_rows
    return _Loss(
        weights,
        loss,
        np.sum([row["descent"] for row in aggregates], axis=0) / n_rows,
        *(curvatures / n_rows),
    )
