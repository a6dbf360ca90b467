"""Training jobs that fit a model on a training set, evaluate it on a test set and save it."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from furrow.functions.draws import SEED, is_held_out
from furrow.functions.statistics import error_metrics
from furrow.models.linear import BASE, ENRICHED, ModelSpec, fit_model
from furrow.models.mllib import build_mllib_pipeline
from furrow.models.per_crop import fit_per_crop
from furrow.models.preharvest import fit_crop_intercepts, fit_log_yield
from furrow.models.robust import fit_huber
from furrow.models.store import Model, load_model, save_model
from furrow.schemas import LONG_TABLE_SCHEMA, TRAINING_TABLE_SCHEMA
from furrow.small_tables import get_cutoff_year, create_local_df
from furrow.sources.files import Location, ensure_replaceable, validate_output_paths
from furrow.sources.tables import preview, read_table, write_table

_log = logging.getLogger(__name__)

Metrics = dict[str, float | None]


class NoTrainingRowsError(ValueError):
    """Raised when a job requires a newly fitted model but the training set is empty."""


@dataclass(frozen=True)
class TrainingResult:
    """A model, its scored rows (with `is_test` and `prediction`) and metrics (`test_rows`, `rmse`, `mae`, `r2`)."""

    model: Model | None
    scored: DataFrame
    metrics: Metrics


def read_labelled_rows(spark: SparkSession, features: str) -> DataFrame:
    """Read the training table rows that have a positive yield and only finite numeric values."""
    return read_table(spark, features, TRAINING_TABLE_SCHEMA).filter(
        ENRICHED.is_usable()
    )


def with_predictions(df: DataFrame, model: Model | None) -> DataFrame:
    """Add a `prediction` column, which is null if no model could be fitted."""
    scored_df = (
        model.score(df)
        if model
        else df.withColumn("prediction", lit(None).cast("double"))
    )
    return scored_df.select(*df.columns, "prediction")


def train_linear(
    df: DataFrame, spec: ModelSpec, model: str, seed: int = SEED
) -> TrainingResult:
    """Train, evaluate and save a linear model, using an 80/20 train/test split of the usable rows by key."""
    split_df = df.filter(spec.is_usable()).withColumn("is_test", is_held_out(seed=seed))
    return _evaluate_and_save(
        fit_model(_filter_training_rows(split_df), spec), split_df, model
    )


def train_base(
    spark: SparkSession, *, records: str, model: str, seed: int = SEED
) -> TrainingResult:
    """Train the four-feature model on the long table. The model rejects unseen crops."""
    return train_linear(
        read_table(spark, records, LONG_TABLE_SCHEMA), BASE, model, seed
    )


def train_enriched(
    spark: SparkSession, *, features: str, model: str, seed: int = SEED
) -> TrainingResult:
    """Train the eight-feature model that scores the live stream."""
    return train_linear(
        read_table(spark, features, TRAINING_TABLE_SCHEMA), ENRICHED, model, seed
    )


@validate_output_paths("model")
def train_mllib(
    spark: SparkSession,
    *,
    features: str,
    model: str,
    base: bool = False,
    seed: int = SEED,
) -> DataFrame:
    """Train the eight-feature model with MLlib and save it for tools that require the MLlib format.

    If `base` is set, train the four-feature model instead; `features` may then be a long table. Returns the
    train and test rows with `is_test` and a `prediction` from the reloaded model.
    """
    spec, schema = (
        (BASE, LONG_TABLE_SCHEMA) if base else (ENRICHED, TRAINING_TABLE_SCHEMA)
    )
    split_df = (
        read_table(spark, features, schema)
        .filter(spec.is_usable())
        .withColumn("is_test", is_held_out(seed=seed))
    )
    if _filter_training_rows(split_df).isEmpty():
        raise NoTrainingRowsError(
            f"The table at {features} has no usable training rows; {model} is left as it was."
        )
    ensure_replaceable(spark, model, "metadata", "stages")
    model_location = Location(spark, model)
    with model_location.draft() as staging_location:
        build_mllib_pipeline(spec).fit(_filter_training_rows(split_df)).save(
            staging_location.qualified()
        )
        model_location.replace_with(staging_location)
    scored_df = with_predictions(split_df, load_model(spark, model))
    _report_metrics(scored_df)
    return scored_df


def train_preharvest(
    spark: SparkSession, *, features: str, model: str, test_years: int = 3
) -> TrainingResult:
    """Train a linear forecast model without the production feature and evaluate it on the most recent years."""
    split_df = _hold_out_years(read_labelled_rows(spark, features), test_years)
    return _evaluate_and_save(
        fit_crop_intercepts(_filter_training_rows(split_df)), split_df, model
    )


def train_nonlinear(
    spark: SparkSession, *, features: str, model: str, seed: int = SEED
) -> TrainingResult:
    """Train a multiplicative forecast model without the production feature."""
    split_df = read_labelled_rows(spark, features).withColumn(
        "is_test", is_held_out(seed=seed)
    )
    return _evaluate_and_save(
        fit_log_yield(_filter_training_rows(split_df)), split_df, model
    )


def train_robust(
    spark: SparkSession, *, features: str, model: str, threshold: float = 500.0
) -> DataFrame:
    """Fit the eight-feature model with Huber loss, save it and return its coefficients and mean loss."""
    fitted_model, loss = fit_huber(
        read_labelled_rows(spark, features), ENRICHED, threshold
    ) or (None, None)
    weights = {}
    if fitted_model:
        save_model(spark, fitted_model, model, mean_loss=loss)
        weights = {
            "intercept": fitted_model.intercept,
            **dict(zip(fitted_model.feature_names, fitted_model.coefficients)),
        }
    coefficient_rows = [
        (term, weights.get(term), loss) for term in ["intercept", *ENRICHED.features]
    ]
    return create_local_df(
        spark, coefficient_rows, "term string, coefficient double, mean_loss double"
    )


def train_per_crop(spark: SparkSession, *, features: str, output: str) -> DataFrame:
    """Fit a linear model for every crop with enough rows, and save them as a table."""
    return write_table(fit_per_crop(read_labelled_rows(spark, features)), output)


def copy_model(spark: SparkSession, *, source: str, model: str) -> None:
    """Load a model saved in any supported format and save it to another location."""
    save_model(spark, load_model(spark, source), model, copied_from=source)


def challenge_model(
    spark: SparkSession,
    *,
    features: str,
    serving: str,
    candidate: str,
    test_years: int = 3,
) -> DataFrame:
    """Train a challenger with the latest years held out and promote it if it beats the serving model's test RMSE.

    Returns both models' error metrics, with a `serving` flag marking the model now in use.
    """
    split_df = _hold_out_years(read_labelled_rows(spark, features), test_years)
    challenger = fit_model(
        _filter_training_rows(split_df), ENRICHED, require_unique=True
    )
    old_metrics = _compute_test_metrics(
        with_predictions(split_df, load_model(spark, serving))
    )
    new_metrics = _compute_test_metrics(with_predictions(split_df, challenger))
    promote = (
        None not in (new_metrics["rmse"], old_metrics["rmse"])
        and new_metrics["rmse"] < old_metrics["rmse"]
    )
    if challenger:
        save_model(spark, challenger, candidate, metrics=new_metrics)
    if promote:
        save_model(spark, challenger, serving, metrics=new_metrics)
    results = [
        (name, metrics["test_rows"], metrics["rmse"], metrics["mae"], is_serving)
        for name, metrics, is_serving in (
            ("current", old_metrics, not promote),
            ("candidate", new_metrics, promote),
        )
    ]
    return create_local_df(
        spark,
        results,
        "model string, test_rows bigint, rmse double, mae double, serving boolean",
    )


def _hold_out_years(df: DataFrame, test_years: int) -> DataFrame:
    return df.withColumn("is_test", col("year") >= get_cutoff_year(df, test_years))


def _filter_training_rows(split_df: DataFrame) -> DataFrame:
    return split_df.filter(~col("is_test"))


def _evaluate_and_save(
    fitted_model: Model | None, split_df: DataFrame, path: str
) -> TrainingResult:
    scored_df = with_predictions(split_df, fitted_model)
    metrics = _report_metrics(scored_df)
    if fitted_model:
        save_model(split_df.sparkSession, fitted_model, path, metrics=metrics)
    else:
        _log.warning(
            "The training rows determine no model; %s is left as it was.", path
        )
    return TrainingResult(fitted_model, scored_df, metrics)


def _compute_test_metrics(scored_df: DataFrame) -> Metrics:
    return (
        scored_df.filter("is_test")
        .agg(count("*").alias("test_rows"), *error_metrics())
        .first()
        .asDict()
    )


def _report_metrics(scored_df: DataFrame) -> Metrics:
    preview(scored_df.filter("is_test").select("crop", "yield", "prediction"))
    metrics = _compute_test_metrics(scored_df)
    print(
        "Held-out rows: {test_rows}, RMSE: {rmse}, MAE: {mae}, R2: {r2}".format(
            **metrics
        )
    )
    return metrics
