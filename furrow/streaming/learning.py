"""Incremental training of the enriched model on a stream of labelled rows."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from furrow.models.linear import ENRICHED, model_from_moments
from furrow.models.moments import (
    CropMoments,
    Moments,
    merge_crop_moments,
    moments_by_crop,
    pool_crop_moments,
    rank_crops,
)
from furrow.models.regression import fit_least_squares
from furrow.models.store import load_notes, save_model
from furrow.schemas import TRAINING_TABLE_SCHEMA
from furrow.small_tables import create_local_df
from furrow.sources.tables import stream_table
from furrow.streaming.runner import StreamRun

_STREAM_ID_PROPERTY = "sql.streaming.queryId"


def update_model(
    spark: SparkSession, *, features: str, model: str, run: StreamRun
) -> DataFrame:
    """After each micro-batch of training files, save the exact least-squares fit over all rows seen so far.

    Earlier rows are never reread: their moments are saved atomically with the model and the last batch ID, so a
    replayed batch is skipped. Returns the coefficients in the original feature units.
    """

    def train_on_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stable across restarts. State saved by a different query is overwritten, not resumed.
        stream_id = spark.sparkContext.getLocalProperty(_STREAM_ID_PROPERTY)
        metadata = load_notes(spark, model)
        if metadata.get("stream_id") != stream_id:
            metadata = {}
        if batch_id <= metadata.get("batch_id", -1):
            return
        if crop_moments := merge_crop_moments(
            [_load_moments(metadata), moments_by_crop(batch_df, ENRICHED.variables)]
        ):
            moments_json = {
                crop: moments.to_json() for crop, moments in crop_moments.items()
            }
            fitted_model = model_from_moments(crop_moments, ENRICHED)
            save_model(
                spark,
                fitted_model,
                model,
                stream_id=stream_id,
                batch_id=batch_id,
                moments=moments_json,
            )

    training_df = stream_table(
        spark, features, TRAINING_TABLE_SCHEMA, run.batch_limit
    ).filter(ENRICHED.is_usable())
    run.execute(model=training_df.writeStream.foreachBatch(train_on_batch))
    return _build_coefficients_df(spark, _load_moments(load_notes(spark, model)))


def _load_moments(metadata: dict[str, Any]) -> CropMoments:
    return {
        crop: Moments.from_json(moments_json)
        for crop, moments_json in metadata.get("moments", {}).items()
    }


def _build_coefficients_df(spark: SparkSession, by_crop: CropMoments) -> DataFrame:
    coefficients = {}
    if (
        by_crop
        and (
            fit := fit_least_squares(
                pool_crop_moments(by_crop, rank_crops(by_crop)), ENRICHED.features
            )
        ).unique
    ):
        coefficients = {
            "intercept": fit.intercept,
            **dict(zip(fit.features, fit.slopes)),
        }
    row_count = sum(moments.count for moments in by_crop.values())
    rows = [
        (term, coefficients.get(term), row_count)
        for term in ["intercept", *ENRICHED.features]
    ]
    return create_local_df(
        spark, rows, "term string, coefficient double, row_count bigint"
    )
