"""Per-crop linear models, stored as a table with one row per crop."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from furrow.functions.numbers import sum_columns
from furrow.models.moments import Moments, enable_moments_codegen, aggregate_moments
from furrow.models.regression import LABEL, fit_least_squares
from furrow.schemas import READING_NUMBERS
from furrow.small_tables import broadcast_if_small
from furrow.workspace import materialize

CROP_MODELS_SCHEMA = "crop string, row_count bigint, intercept double, coefficients array<double>, rmse double, r2 double"


def fit_per_crop(
    df: DataFrame, features: Sequence[str] = READING_NUMBERS, min_rows: int = 30
) -> DataFrame:
    """Fit a model for each crop with at least `min_rows` rows. Coefficients are unstandardised, or null if not unique.

    Each crop is pre-aggregated to one row of moments, so skewed crop sizes do not affect the cost of solving.
    """
    variables = [*features, LABEL]
    schema = to_arrow_schema(StructType.fromDDL(CROP_MODELS_SCHEMA))

    def fit_crop(row: dict) -> dict:
        moments = Moments.from_row(variables, row)
        fit = fit_least_squares(moments, features)
        parameters = (
            {"intercept": fit.intercept, "coefficients": fit.slopes}
            if fit.unique
            else {}
        )
        return {**row, **parameters, "rmse": fit.rmse(moments), "r2": fit.r2(moments)}

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [fit_crop(row) for row in batch.to_pylist()], schema
            )

    moments_df = aggregate_moments(df, ["crop"], variables).where(
        col("row_count") >= min_rows
    )
    with enable_moments_codegen(df.sparkSession):
        return materialize(
            moments_df.mapInArrow(fit_batches, CROP_MODELS_SCHEMA), "crop-models"
        )


def score_per_crop(
    df: DataFrame, models_df: DataFrame, features: Sequence[str] = READING_NUMBERS
) -> DataFrame:
    """Add a `prediction` column using each row's crop model, or null if the crop has no model."""
    terms = [col("coefficients")[i] * col(name) for i, name in enumerate(features)]
    joined_df = df.join(
        broadcast_if_small(models_df.select("crop", "intercept", "coefficients")),
        "crop",
        "left",
    )
    return joined_df.select(
        *df.columns, sum_columns([col("intercept"), *terms]).alias("prediction")
    )
