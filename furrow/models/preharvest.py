"""Pre-harvest forecast models, which exclude production and treat crop as a categorical feature.

Yield is production divided by area, so using both as features would leak the target.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asinh, coalesce, col, exp, greatest, least, lit, log

from furrow.functions.numbers import sum_columns
from furrow.models.moments import CropMoments, Moments, moments_by_crop
from furrow.models.regression import LABEL, LinearFit, fit_least_squares
from furrow.schemas import RAINFALL_TOTALS, SOIL_INDICES
from furrow.small_tables import broadcast_if_small, create_local_df

PREHARVEST_FEATURES = ["year", "area", *RAINFALL_TOTALS, *SOIL_INDICES]


@dataclass(frozen=True)
class CropInterceptModel:
    """A linear model with one intercept per crop and slopes shared across crops."""

    model_name: ClassVar[str] = "preharvest"

    intercepts: dict[str, float]
    slopes: dict[str, float]

    def score(self, df: DataFrame) -> DataFrame:
        """Add a `prediction` column, which is null for unseen crops."""
        prediction = self._linear(
            col("crop_intercept"), {name: col(name) for name in self.slopes}
        )
        return self._with_intercepts(df).select(
            *df.columns, prediction.alias("prediction")
        )

    def _with_intercepts(self, df: DataFrame) -> DataFrame:
        intercepts_df = create_local_df(
            df.sparkSession,
            self.intercepts.items(),
            "crop string, crop_intercept double",
        )
        return df.join(broadcast_if_small(intercepts_df), "crop", "left")

    def _linear(self, intercept: Column, features: dict[str, Column]) -> Column:
        return sum_columns(
            [
                intercept,
                *(slope * features[name] for name, slope in self.slopes.items()),
            ]
        )


@dataclass(frozen=True)
class LogYieldModel(CropInterceptModel):
    """A multiplicative model: a per-crop baseline scaled by nonlinear effects of year, area, rainfall and soil.

    Yields differ between crops by large factors and conditions act proportionally, which an additive model misses.
    """

    model_name: ClassVar[str] = "nonlinear"

    pooled_intercept: float
    log_yield_range: list[float]

    def score(self, df: DataFrame) -> DataFrame:
        """Add a `prediction` column clipped to the training yield range. Unseen crops use the pooled intercept."""
        intercept = coalesce("crop_intercept", lit(self.pooled_intercept))
        low, high = map(lit, self.log_yield_range)
        log_yield = least(
            greatest(self._linear(intercept, _response_terms()), low), high
        )
        return self._with_intercepts(df).select(
            *df.columns, exp(log_yield).alias("prediction")
        )


def fit_crop_intercepts(
    df: DataFrame, features: Sequence[str] = PREHARVEST_FEATURES
) -> CropInterceptModel | None:
    """Fit the model in a single scan. Return None if the input is empty or the slopes are not unique."""
    crop_moments = moments_by_crop(df, [*features, LABEL])
    if not crop_moments:
        return None
    fit = _fit_within_crops(crop_moments, features)
    return (
        CropInterceptModel(*_extract_parameters(crop_moments, fit))
        if fit.unique
        else None
    )


def fit_log_yield(df: DataFrame) -> LogYieldModel | None:
    """Fit least squares on log yield in a single scan, using rows with positive yields."""
    terms = _response_terms()
    transformed_df = df.select(
        "crop",
        *(term.alias(name) for name, term in terms.items()),
        log(LABEL).alias(LABEL),
    )
    crop_moments = moments_by_crop(transformed_df, [*terms, LABEL])
    if not crop_moments:
        return None
    fit = _fit_within_crops(crop_moments, list(terms))
    pooled = Moments.pool(crop_moments.values())
    return LogYieldModel(
        *_extract_parameters(crop_moments, fit),
        fit.intercept,
        [float(pooled.low[-1]), float(pooled.high[-1])],
    )


def _response_terms() -> dict[str, Column]:
    """Build the nonlinear feature columns.

    asinh is a log-like transform that accepts zeros and negative sentinels. Squared terms allow for a rainfall optimum.
    """
    log_terms = {
        f"log_{name}": asinh(name) for name in PREHARVEST_FEATURES if name != "year"
    }
    squared_terms = {
        f"log_{name}_squared": log_terms[f"log_{name}"] ** 2 for name in RAINFALL_TOTALS
    }
    return {"year": col("year"), **log_terms, **squared_terms}


def _fit_within_crops(crop_moments: CropMoments, features: Sequence[str]) -> LinearFit:
    """Fit fixed-effects slopes by demeaning within each crop, which is equivalent to one-hot encoding the crop."""
    pooled = Moments.pool(crop_moments.values())
    within = replace(
        pooled, scatter=sum(moments.scatter for moments in crop_moments.values())
    )
    fit = fit_least_squares(within, features)
    varies_only_between_crops = (pooled.varies & ~within.varies)[:-1].any()
    return replace(fit, unique=fit.unique and not varies_only_between_crops)


def _extract_parameters(
    crop_moments: CropMoments, fit: LinearFit
) -> tuple[dict[str, float], dict[str, float]]:
    intercepts = {
        crop: float(moments.mean[-1] - fit.slopes @ moments.mean[:-1])
        for crop, moments in crop_moments.items()
    }
    return intercepts, dict(zip(fit.features, fit.slopes.tolist()))
