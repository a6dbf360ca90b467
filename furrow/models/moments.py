"""Sufficient statistics for fitting linear models on datasets of any size.

Moments are aggregated per crop in one scan. The crop index is constant within a crop, so its moments can be
added after the crops are ranked, and crop indices, scaling and coefficients all come from that same scan.
Moments merge exactly across years, folds or micro-batches, so validation and updates never rescan the data.
"""

import itertools
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from typing import Any, Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from furrow.session import temporary_setting
from furrow.small_tables import enforce_row_limit, collect_bounded

CROP_INDEX = "crop_index"


@dataclass(frozen=True, eq=False)
class Moments:
    """Row count, means, minima, maxima and scatter matrix (centred sums of products) of the named variables."""

    names: tuple[str, ...]
    count: int
    mean: np.ndarray
    low: np.ndarray
    high: np.ndarray
    scatter: np.ndarray

    @classmethod
    def from_row(cls, names: Sequence[str], row: Mapping[str, Any]) -> Self:
        """Build an instance from one row of `aggregate_moments` output."""
        count = int(row["row_count"])
        low, high, mean = (
            np.asarray(row[name], dtype=float) for name in ("low", "high", "mean")
        )
        covariance = np.zeros((len(names), len(names)))
        covariance[np.triu_indices(len(names))] = covariance.T[
            np.triu_indices(len(names))
        ] = row["covariance"]
        varies = low < high
        scatter = np.where(np.outer(varies, varies), count * covariance, 0.0)
        return cls(tuple(names), count, np.where(varies, mean, low), low, high, scatter)

    @classmethod
    def pool(cls, groups: Iterable[Self]) -> Self:
        """Combine the moments of one or more groups."""
        groups = list(groups)
        counts = np.array([group.count for group in groups])
        means = np.array([group.mean for group in groups])
        low = np.min([group.low for group in groups], axis=0)
        high = np.max([group.high for group in groups], axis=0)
        mean = np.where(low < high, np.average(means, axis=0, weights=counts), low)
        between_scatter = ((means - mean).T * counts) @ (means - mean)
        return cls(
            groups[0].names,
            int(counts.sum()),
            mean,
            low,
            high,
            between_scatter + sum(group.scatter for group in groups),
        )

    @classmethod
    def from_json(cls, data: Mapping[str, Any]) -> Self:
        arrays = (np.array(data[name]) for name in ("mean", "low", "high", "scatter"))
        return cls(tuple(data["names"]), data["count"], *arrays)

    def to_json(self) -> dict[str, Any]:
        return {name: np.asarray(value).tolist() for name, value in vars(self).items()}

    @property
    def varies(self) -> np.ndarray:
        """Boolean mask of the non-constant variables."""
        return (self.low < self.high) & ~(np.diag(self.scatter) <= 0)

    @property
    def std(self) -> np.ndarray:
        """Sample standard deviations, exactly 0 for constants."""
        return np.sqrt(
            np.where(self.varies, np.diag(self.scatter), 0.0) / max(self.count - 1, 1)
        )

    def select(self, names: Sequence[str]) -> Self:
        indices = [self.names.index(name) for name in names]
        vectors = (vector[indices] for vector in (self.mean, self.low, self.high))
        return type(self)(
            tuple(names), self.count, *vectors, self.scatter[np.ix_(indices, indices)]
        )

    def with_constant(self, name: str, value: float) -> Self:
        vectors = (
            np.append(vector, value) for vector in (self.mean, self.low, self.high)
        )
        return type(self)(
            (*self.names, name), self.count, *vectors, np.pad(self.scatter, (0, 1))
        )


CropMoments = dict[str, Moments]


def aggregate_moments(
    df: DataFrame, keys: Sequence[Column | str], variables: Sequence[str]
) -> DataFrame:
    """Return one row of moments per group, centred on that group's means. Variables must be finite."""
    value_exprs = [f"double(`{name}`)" for name in variables]

    def build_agg_array(agg_func: str, arguments: Iterable[str]) -> Column:
        return expr(
            "array("
            + ", ".join(f"{agg_func}({argument})" for argument in arguments)
            + ")"
        )

    return df.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        build_agg_array("min", value_exprs).alias("low"),
        build_agg_array("max", value_exprs).alias("high"),
        build_agg_array("avg", value_exprs).alias("mean"),
        build_agg_array(
            "covar_pop",
            map(", ".join, itertools.combinations_with_replacement(value_exprs, 2)),
        ).alias("covariance"),
    )


def enable_moments_codegen(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily raise the field limit for whole-stage codegen.

    Moment aggregations need more buffer fields than the default allows, and run three times faster with codegen.
    """
    return temporary_setting(spark, "spark.sql.codegen.maxFields", "1000")


def moments_by_crop(df: DataFrame, variables: Sequence[str]) -> CropMoments:
    """Compute moments per crop. The crop index is skipped because `pool_crop_moments` adds it later."""
    names = [name for name in variables if name != CROP_INDEX]
    with enable_moments_codegen(df.sparkSession):
        crop_rows = collect_bounded(
            aggregate_moments(df, ["crop"], names), "crops for one model"
        )
    return {
        row["crop"]: Moments.from_row(names, row)
        for row in sorted(crop_rows, key=lambda row: row["crop"])
    }


def moments_by_group_and_crop(
    df: DataFrame, group_col: Column, variables: Sequence[str]
) -> Iterator[tuple[Any, CropMoments]]:
    """Yield per-crop moments for each group (e.g. year or fold), fetching one group at a time in ascending order."""
    names = [name for name in variables if name != CROP_INDEX]
    moments_df = aggregate_moments(
        df, [group_col.alias("group"), "crop"], names
    ).orderBy("group", "crop")
    with enable_moments_codegen(df.sparkSession):
        row_iter = moments_df.toLocalIterator()
    for group_key, crop_rows in itertools.groupby(row_iter, lambda row: row["group"]):
        yield group_key, {
            row["crop"]: Moments.from_row(names, row)
            for row in enforce_row_limit(crop_rows, "crops for one model")
        }


def merge_crop_moments(partial_moments: Iterable[CropMoments]) -> CropMoments:
    """Merge several sets of moments by crop."""
    grouped: dict[str, list[Moments]] = {}
    for crop_moments in partial_moments:
        for crop, moments in crop_moments.items():
            grouped.setdefault(crop, []).append(moments)
    return {crop: Moments.pool(moments) for crop, moments in grouped.items()}


def rank_crops(crop_moments: CropMoments) -> list[str]:
    """Return the crops in descending order of frequency, breaking ties in code-point order."""
    return sorted(crop_moments, key=lambda crop: (-crop_moments[crop].count, crop))


def pool_crop_moments(crop_moments: CropMoments, crop_labels: Sequence[str]) -> Moments:
    """Pool moments across all crops, adding the crop index defined by `crop_labels` as a variable."""
    crop_to_index = {crop: i for i, crop in enumerate(crop_labels)}
    return Moments.pool(
        moments.with_constant(CROP_INDEX, crop_to_index.get(crop, len(crop_to_index)))
        for crop, moments in crop_moments.items()
    )
