"""Saving and loading models.

Models are stored as a journal of JSON entries. Each save appends an entry atomically, so a job that loads during
a save or after an interrupted one sees either the previous model or the new one, never a partial write.
"""

import re
from collections.abc import Iterator
from dataclasses import asdict
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from furrow.models.linear import ENRICHED, YieldModel
from furrow.models.mllib import from_mllib
from furrow.models.preharvest import CropInterceptModel, LogYieldModel
from furrow.schemas import MODEL_TABLE_SCHEMA
from furrow.sources.files import Journal, Location

Model = YieldModel | CropInterceptModel | LogYieldModel

_LOCATION_PATTERN = re.compile(r"(.*?)(?:#([^/#]*))?")
_MODEL_TYPES = {
    "linear": YieldModel,
    "crop_intercepts": CropInterceptModel,
    "log_yield": LogYieldModel,
}


def save_model(spark: SparkSession, model: Model, path: str, **notes: Any) -> None:
    """Save `model` as the latest version at `path`. Metadata in `notes`, such as metrics, is committed with it."""
    type_name = next(
        name for name, model_type in _MODEL_TYPES.items() if type(model) is model_type
    )
    Journal(spark, path).append(
        {"kind": type_name, "parameters": asdict(model), "notes": notes}
    )


def load_notes(spark: SparkSession, path: str) -> dict[str, Any]:
    """Return the metadata saved with the model at `path`, or an empty dict if nothing was saved there."""
    entry = Journal(spark, path).latest()
    return entry["notes"] if entry else {}


def load_model(spark: SparkSession, model_uri: str) -> Model:
    """Load a model saved by `save_model` or MLlib, or `path#name` from a Parquet table of linear models.

    For tables, the name defaults to the enriched model.
    """
    path, name = _LOCATION_PATTERN.fullmatch(model_uri).groups()
    location = Location(spark, path)
    if not location.is_file():
        if entry := Journal(spark, path).latest():
            return _MODEL_TYPES[entry["kind"]](**entry["parameters"])
        if (location / "stages").exists():
            return from_mllib(
                PipelineModel.load(path), name or path.rstrip("/").rpartition("/")[2]
            )
    if location.exists():
        models_df = spark.read.schema(MODEL_TABLE_SCHEMA).parquet(path)
        if row := models_df.filter(
            col("model_name") == (name or ENRICHED.name)
        ).first():
            return YieldModel(**row.asDict())
    raise FileNotFoundError(f"There is no model at {model_uri}.")


def load_all_models(spark: SparkSession, path: str) -> Iterator[YieldModel]:
    """Lazily iterate over all models in a Parquet table of linear models."""
    return (
        YieldModel(**row.asDict())
        for row in spark.read.schema(MODEL_TABLE_SCHEMA).parquet(path).toLocalIterator()
    )


def load_linear_model(spark: SparkSession, model_uri: str) -> YieldModel:
    """Load a model and check that it is a `YieldModel`, for jobs that need its crop labels or scaling parameters."""
    model = load_model(spark, model_uri)
    if not isinstance(model, YieldModel):
        raise TypeError(f"The model at {model_uri} is not a linear yield model.")
    return model
