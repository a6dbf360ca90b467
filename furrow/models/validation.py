"""Linear model diagnostics and validation. Each analysis fits all its variants from moments computed in one scan."""

import itertools
import statistics
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, pmod

from furrow.functions.numbers import ZERO_TOLERANCE, sum_columns
from furrow.functions.statistics import error_metrics
from furrow.models.linear import BASE, ENRICHED, ModelSpec
from furrow.models.moments import (
    CROP_INDEX,
    CropMoments,
    Moments,
    merge_crop_moments,
    moments_by_crop,
    moments_by_group_and_crop,
    pool_crop_moments,
    rank_crops,
)
from furrow.models.regression import fit_least_squares
from furrow.small_tables import broadcast_if_small, create_local_df

RIDGE_PENALTIES = (0.0001, 0.001, 0.01, 0.1, 1.0)


def compute_correlations(df: DataFrame, spec: ModelSpec = ENRICHED) -> DataFrame:
    """Compute pairwise Pearson correlations among the features and yield."""
    moments = _pooled_moments(df, spec)

    def compute_correlation(first: str, second: str) -> float | None:
        pair_moments = moments and moments.select([first, second])
        if not pair_moments or not pair_moments.varies.all():
            return None
        value = float(
            np.clip(
                pair_moments.scatter[0, 1]
                / np.sqrt(np.diag(pair_moments.scatter)).prod(),
                -1,
                1,
            )
        )
        return 0.0 if abs(value) < ZERO_TOLERANCE else value

    n_rows = moments.count if moments else 0
    rows = [
        (*pair, n_rows, compute_correlation(*pair))
        for pair in itertools.combinations(sorted(spec.variables), 2)
    ]
    schema = (
        "first_name string, second_name string, row_count bigint, correlation double"
    )
    return create_local_df(df.sparkSession, rows, schema)


def build_coefficient_table(df: DataFrame, spec: ModelSpec = ENRICHED) -> DataFrame:
    """Return each term's scaling parameters, standardised coefficient and classical standard error."""
    moments = _pooled_moments(df, spec)
    feature_stats = (
        dict(zip(spec.features, zip(moments.mean, moments.std))) if moments else {}
    )
    estimates = _estimate_coefficients(moments, spec.features) if moments else {}
    missing = (None, None)
    terms = ["intercept", *spec.features]
    rows = [
        (term, *feature_stats.get(term, missing), *estimates.get(term, missing))
        for term in terms
    ]
    schema = "term string, feature_mean double, feature_std double, coefficient double, std_error double"
    return create_local_df(df.sparkSession, rows, schema)


def run_ablation(
    df: DataFrame, full: ModelSpec = ENRICHED, reduced: ModelSpec = BASE
) -> DataFrame:
    """Return in-sample metrics for the full model, the reduced model and each leave-one-feature-out variant."""
    moments = _pooled_moments(df, full)
    variants = {full.name: full.features, reduced.name: reduced.features}
    variants |= {
        f"without_{name}": [other for other in full.features if other != name]
        for name in full.features
    }

    def evaluate_variant(features: Sequence[str]) -> tuple[float | None, float | None]:
        if moments is None:
            return None, None
        # Keep the worse fit: a feature subset can only beat the full model through floating-point noise.
        fits = (
            fit_least_squares(moments, feature_set)
            for feature_set in (features, full.features)
        )
        fit = max(fits, key=lambda candidate: candidate.rmse(moments))
        return fit.rmse(moments), fit.r2(moments)

    rows = [
        (variant, *evaluate_variant(features)) for variant, features in variants.items()
    ]
    return create_local_df(
        df.sparkSession, rows, "variant string, rmse double, r2 double"
    )


def cross_validate(
    df: DataFrame,
    spec: ModelSpec = ENRICHED,
    penalties: Sequence[float] = RIDGE_PENALTIES,
    n_folds: int = 5,
) -> DataFrame:
    """Return the ridge regression RMSE for each penalty and fold, flagging the best penalty.

    Folds are grouped by year to avoid leakage, because all rows for a state and year share the same rainfall.
    """
    folds = dict(
        moments_by_group_and_crop(df, pmod("year", lit(n_folds)), spec.variables)
    )
    results = []
    for fold, test_by_crop in folds.items():
        train_by_crop = merge_crop_moments(
            crop_moments
            for other_fold, crop_moments in folds.items()
            if other_fold != fold
        )
        if train_by_crop:
            labels = rank_crops(train_by_crop)
            train, test = pool_crop_moments(train_by_crop, labels), pool_crop_moments(
                test_by_crop, labels
            )
            fits = {
                penalty: fit_least_squares(train, spec.features, penalty)
                for penalty in penalties
            }
            results += [
                (penalty, fold, test.count, fit.rmse(test))
                for penalty, fit in fits.items()
            ]

    def mean_rmse(penalty: float) -> float:
        return statistics.fmean(
            rmse for result_penalty, _, _, rmse in results if result_penalty == penalty
        )

    best_penalty = min(sorted(penalties), key=mean_rmse) if results else None
    schema = "penalty double, fold int, test_rows bigint, rmse double"
    return create_local_df(df.sparkSession, results, schema).withColumn(
        "is_best", col("penalty") == lit(best_penalty)
    )


def backtest(
    df: DataFrame, spec: ModelSpec = ENRICHED, min_train_rows: int = 200
) -> DataFrame:
    """Evaluate each year with a model trained on all earlier years, using one scan to fit and one to score."""
    numeric_features = [name for name in spec.features if name != CROP_INDEX]
    model_rows = []
    history: CropMoments = {}
    for year, crop_moments in moments_by_group_and_crop(
        df, col("year"), spec.variables
    ):
        n_train_rows = sum(moments.count for moments in history.values())
        if history and n_train_rows >= min_train_rows:
            model_rows += [
                (year, n_train_rows, *parameters)
                for parameters in _fit_crop_coefficients(
                    history, list(crop_moments), spec
                )
            ]
        history = merge_crop_moments([history, crop_moments])
    schema = "year int, train_rows bigint, crop string, constant double, slopes array<double>"
    terms = [col("slopes")[i] * col(name) for i, name in enumerate(numeric_features)]
    return (
        df.join(
            broadcast_if_small(create_local_df(df.sparkSession, model_rows, schema)),
            ["year", "crop"],
        )
        .withColumn("prediction", sum_columns([col("constant"), *terms]))
        .groupBy("year", "train_rows")
        .agg(count("*").alias("test_rows"), *error_metrics())
    )


def _fit_crop_coefficients(
    history: CropMoments, crops: Sequence[str], spec: ModelSpec
) -> list[tuple]:
    """Return (crop, intercept, slopes) for each crop, with the crop index term included in the intercept.

    The intercept and slopes are None if the fit is not unique.
    """
    labels = rank_crops(history)
    fit = fit_least_squares(pool_crop_moments(history, labels), spec.features)
    if not fit.unique:
        return [(crop, None, None) for crop in crops]
    slopes = dict(zip(fit.features, fit.slopes.tolist()))
    crop_slope = slopes.pop(CROP_INDEX, 0.0)
    crop_to_index = {crop: i for i, crop in enumerate(labels)}
    return [
        (
            crop,
            fit.intercept + crop_slope * crop_to_index.get(crop, len(crop_to_index)),
            list(slopes.values()),
        )
        for crop in crops
    ]


def _pooled_moments(df: DataFrame, spec: ModelSpec) -> Moments | None:
    crop_moments = moments_by_crop(df, spec.variables)
    return (
        pool_crop_moments(crop_moments, rank_crops(crop_moments)).select(spec.variables)
        if crop_moments
        else None
    )


def _estimate_coefficients(
    moments: Moments, features: Sequence[str]
) -> dict[str, tuple[float, float | None]]:
    """Return the standardised coefficient and standard error for each term.

    The result is empty if the fit is not unique or has no residual degrees of freedom.
    """
    fit = fit_least_squares(moments, features)
    feature_moments = moments.select(list(itertools.compress(features, moments.varies)))
    residual_dof = moments.count - len(feature_moments.names) - 1
    if not fit.unique or residual_dof <= 0:
        return {}
    variance = fit.mean_squared_error(moments) * moments.count / residual_dof
    gram = feature_moments.scatter / np.outer(feature_moments.std, feature_moments.std)
    std_errors = dict(
        zip(feature_moments.names, np.sqrt(variance * np.diag(np.linalg.inv(gram))))
    )
    estimates = {
        name: (slope * std, std_errors.get(name))
        for name, slope, std in zip(features, fit.slopes, moments.std)
    }
    return {
        "intercept": (moments.mean[-1], (variance / moments.count) ** 0.5),
        **estimates,
    }
