"""The daily pipeline from messages to a model, and the end-to-end pipeline from a delivery to live predictions.

Stages run sequentially and pass data through stored tables. A failure stops downstream stages. Every
stage overwrites its output, so the pipeline is safe to rerun.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from furrow.functions.draws import SEED
from furrow.plans.enrichment import enrich_records
from furrow.plans.ingestion import ingest_log, publish_delivery
from furrow.plans.training import NoTrainingRowsError, TrainingResult, train_enriched
from furrow.streaming.runner import StreamRun
from furrow.streaming.scoring import score_stream


@dataclass(frozen=True)
class RefreshResult:
    """Outputs of a refresh: the long and training tables, the training result and the model path."""

    long_table: DataFrame
    training_table: DataFrame
    training: TrainingResult
    model: str


def refresh(
    spark: SparkSession,
    *,
    log: str,
    rainfall: str,
    output: str,
    drop_replays: bool = True,
    seed: int = SEED,
) -> RefreshResult:
    """Rebuild `records`, `features` and `model` under the output directory from the crop log and rainfall data."""
    records_path, features_path, model_path = (
        f"{output}/{name}" for name in ("records", "features", "model")
    )
    long_df = ingest_log(spark, log=log, output=records_path, drop_replays=drop_replays)
    training_df = enrich_records(
        spark, records=records_path, rainfall=rainfall, output=features_path, seed=seed
    )
    return RefreshResult(
        long_df,
        training_df,
        train_enriched(spark, features=features_path, model=model_path, seed=seed),
        model_path,
    )


def deliver_and_serve(
    spark: SparkSession,
    *,
    delivery: str,
    log: str,
    rainfall: str,
    readings: str,
    output: str,
    run: StreamRun,
    drop_replays: bool = True,
) -> tuple[RefreshResult, DataFrame]:
    """Publish a delivery, refresh tables and model from the log, then score live readings with that model.

    Predictions are appended to `predictions` under the output directory. Raises `NoTrainingRowsError` before
    scoring if there are no training rows, so a stale model is never served.
    """
    publish_delivery(spark, delivery=delivery, log=log)
    result = refresh(
        spark, log=log, rainfall=rainfall, output=output, drop_replays=drop_replays
    )
    if result.training.model is None:
        raise NoTrainingRowsError(
            f"The log at {log} gives no usable training rows, so there is no model to serve."
        )
    return result, score_stream(
        spark, log=readings, model=result.model, output=f"{output}/predictions", run=run
    )
