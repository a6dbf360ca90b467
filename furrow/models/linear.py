"""The linear yield model: crop codes, standardised features and a weighted sum.

Scoring is a plain column expression, so it runs in generated code, in batch and on streams alike. The crop
code enters as a number; an unseen crop is thus treated as one step rarer than the rarest known crop.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    desc,
    lit,
    pmod,
    row_number,
    when,
)

from furrow.functions.numbers import all_finite, sum_columns
from furrow.models.moments import (
    CROP_INDEX,
    CropMoments,
    moments_by_crop,
    pool_crop_moments,
    rank_crops,
)
from furrow.models.regression import LABEL, fit_least_squares
from furrow.schemas import READING_MEASURES
from furrow.small_tables import broadcast_if_small, create_local_df

KEEP_UNSEEN = "keep"
REFUSE_UNSEEN = "error"

# Up to this many crop labels are searched in an array; more are joined.
MAX_SEARCHED_LABELS = 128


@dataclass(frozen=True)
class ModelSpec:
    """What to train: the features in order, the treatment of unseen crops and the rows that count."""

    name: str
    features: tuple[str, ...]
    unseen_crops: str = KEEP_UNSEEN
    positive_yields_only: bool = True

    @property
    def variables(self) -> list[str]:
        return [*self.features, LABEL]

    def is_usable(self) -> Column:
        """Whether a row may be trained on or tested with."""
        finite = all_finite(name for name in self.variables if name != CROP_INDEX)
        return finite & (col(LABEL) > 0) if self.positive_yields_only else finite


BASE = ModelSpec(
    "base",
    ("year", CROP_INDEX, "area", "production"),
    REFUSE_UNSEEN,
    positive_yields_only=False,
)
ENRICHED = ModelSpec("enriched", ("year", CROP_INDEX, *READING_MEASURES))


@dataclass(frozen=True)
class FeatureEncoder:
    """Crop codes and scaling, as learned from training rows."""

    crop_labels: list[str]
    feature_names: list[str]
    means: list[float]
    stds: list[float]

    def index_crops(self, rows: DataFrame) -> DataFrame:
        """Add `crop_index` and `seen_crop`. Unseen and null crops get the number of labels."""
        unseen = float(len(self.crop_labels))
        if len(self.crop_labels) <= MAX_SEARCHED_LABELS:
            labels = array(*map(lit, self.crop_labels)).cast("array<string>")
            # array_position counts from 1 and gives 0 for a miss, which the modulus moves to the end.
            place = pmod(
                array_position(labels, col("crop")) - 1, lit(len(self.crop_labels) + 1)
            )
            placed = rows.withColumn(CROP_INDEX, place)
        else:
            codes = create_local_df(
                rows.sparkSession,
                enumerate(self.crop_labels),
                f"{CROP_INDEX} int, label string",
            )
            is_label = col("crop") == col("label")
            placed = (
                rows.drop(CROP_INDEX)
                .join(broadcast_if_small(codes), is_label, "left")
                .drop("label")
            )
        indexed = placed.withColumn(
            CROP_INDEX, coalesce(col(CROP_INDEX).cast("double"), lit(unseen))
        )
        return indexed.withColumn("seen_crop", col(CROP_INDEX) < unseen)

    def standardized(self) -> dict[str, Column]:
        """The scaled features of indexed rows, by name and in order. One that was constant gives 0."""
        return {
            name: (col(name) - mean) / std if std else lit(0.0)
            for name, mean, std in zip(
                self.feature_names, self.means, self.stds, strict=True
            )
        }


@dataclass(frozen=True)
class YieldModel(FeatureEncoder):
    """A fitted model. Its coefficients apply to the standardised features."""

    coefficients: list[float]
    intercept: float
    model_name: str
    unseen_crops: str

    def contributions(self) -> dict[str, Column]:
        """What each feature of an indexed row adds to the intercept."""
        scaled = self.standardized().items()
        return {
            name: weight * value
            for (name, value), weight in zip(scaled, self.coefficients, strict=True)
        }

    def refusal(self) -> Column:
        """Why an indexed row cannot be scored, 'unseen_crop' or 'bad_feature', or null if it can."""
        is_refused_crop = ~col("seen_crop") & lit(self.unseen_crops == REFUSE_UNSEEN)
        is_complete = all_finite(
            name for name in self.feature_names if name != CROP_INDEX
        )
        return (
            when(is_refused_crop, "unseen_crop")
            .when(is_complete, None)
            .otherwise("bad_feature")
        )

    def score(self, rows: DataFrame) -> DataFrame:
        """Index the crops and add the unclamped `prediction`, which is null for refused rows."""
        prediction = sum_columns([lit(self.intercept), *self.contributions().values()])
        return self.index_crops(rows).withColumn(
            "prediction", when(self.refusal().isNull(), prediction)
        )


def build_crop_index(rows: DataFrame) -> DataFrame:
    """Every crop's `row_count` and the `crop_index` that training on these rows would give it."""
    counts = rows.groupBy("crop").agg(count("*").alias("row_count"))
    place = row_number().over(Window.orderBy(desc("row_count"), "crop")) - 1
    return counts.withColumn(CROP_INDEX, place.cast("double"))


def fit_encoder(rows: DataFrame, features: Sequence[str]) -> FeatureEncoder:
    """Learn crop codes, means and deviations in one scan. Without rows, every feature is constant."""
    by_crop = moments_by_crop(rows, features)
    if not by_crop:
        return FeatureEncoder(
            [], list(features), [0.0] * len(features), [0.0] * len(features)
        )
    labels = rank_crops(by_crop)
    moments = pool_crop_moments(by_crop, labels).select(features)
    return FeatureEncoder(
        labels, list(features), moments.mean.tolist(), moments.std.tolist()
    )


def fit_model(
    rows: DataFrame, spec: ModelSpec, require_unique: bool = False
) -> YieldModel | None:
    """Fit codes, scaling and least squares to usable rows in one scan. There is no model without rows."""
    return model_from_moments(
        moments_by_crop(rows, spec.variables), spec, require_unique
    )


def model_from_moments(
    by_crop: CropMoments, spec: ModelSpec, require_unique: bool = False
) -> YieldModel | None:
    """The least-squares model of the rows described. With `require_unique`, collinear features give none."""
    if not by_crop:
        return None
    labels = rank_crops(by_crop)
    moments = pool_crop_moments(by_crop, labels).select(spec.variables)
    fit = fit_least_squares(moments, spec.features)
    if require_unique and not fit.unique:
        return None
    *means, mean_yield = moments.mean.tolist()
    stds = moments.std[:-1]
    return YieldModel(
        crop_labels=labels,
        feature_names=list(spec.features),
        means=means,
        stds=stds.tolist(),
        coefficients=np.multiply(fit.slopes, stds).tolist(),
        intercept=mean_yield,
        model_name=spec.name,
        unseen_crops=spec.unseen_crops,
    )
