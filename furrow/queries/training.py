"""Feature preparation, model training and model evaluation queries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, when

from furrow.functions.draws import is_held_out
from furrow.models import selection, validation
from furrow.models.linear import ENRICHED, build_crop_index, fit_encoder
from furrow.plans import training
from furrow.plans.refresh import deliver_and_serve, refresh
from furrow.queries import sql_fragments as sql
from furrow.queries.folder import DataFolder
from furrow.schemas import CROP_KEY, READING_COLUMNS, TRAINING_TABLE_SCHEMA
from furrow.sources.tables import read_table
from furrow.streaming.runner import StreamRun
from furrow.workspace import new_folder

_SCALING = ", ".join(
    f"avg({name}) AS mean_{name}, CASE WHEN min({name}) < max({name}) THEN stddev_samp({name}) END AS std_{name}"
    for name in sql.MODEL_FEATURES
)
_SCALED = {
    name: f"coalesce(({name} - mean_{name}) / std_{name}, 0)"
    for name in sql.MODEL_FEATURES
}


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically assign each row with a positive yield to the training or test set."""
    df = read_table(
        spark, DataFolder(spark, data_dir).crop_features, TRAINING_TABLE_SCHEMA
    )
    return df.filter(col("yield") > 0).select(
        *CROP_KEY, "yield", is_held_out().alias("is_test")
    )


def crop_index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each crop a numeric index by descending frequency in the long table."""
    return build_crop_index(DataFolder(spark, data_dir).records())


CROP_INDEX_LABELS_SQL = """
SELECT crop, count(*) AS row_count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, crop) - 1 AS DOUBLE) AS crop_index
FROM crop_records GROUP BY crop"""


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the eight features of the labelled rows to zero mean and unit variance."""
    labelled_df = DataFolder(spark, data_dir).labelled()
    encoder = fit_encoder(labelled_df, ENRICHED.features)
    scaled_columns = [
        column.alias(f"z_{name}") for name, column in encoder.standardized().items()
    ]
    return encoder.index_crops(labelled_df).select(*CROP_KEY, "yield", *scaled_columns)


STANDARDIZE_FEATURES_SQL = f"""
WITH {sql.ENCODED_CTE}, scaling AS (SELECT {_SCALING} FROM coded)
SELECT state, district, year, crop, yield, {", ".join(f"{value} AS z_{name}" for name, value in _SCALED.items())}
FROM coded, scaling"""


def encode_reading_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode readings as feature vectors, using the crop index and scaling fitted on the training table."""
    data = DataFolder(spark, data_dir)
    encoder = fit_encoder(data.labelled(), ENRICHED.features)
    features = when(
        lit(bool(encoder.crop_labels)), array(*encoder.standardized().values())
    )
    encoded_df = encoder.index_crops(data.readings())
    return encoded_df.select(
        "log_offset", "crop", "seen_crop", "crop_index", features.alias("features")
    )


ENCODE_READING_FEATURES_SQL = f"""
WITH {sql.ENCODED_CTE}, {sql.READINGS_CTE}, scaling AS (SELECT {_SCALING} FROM coded),
encoded AS (
    SELECT readings.*, codes.crop IS NOT NULL AS seen_crop,
           coalesce(crop_index, (SELECT count(*) FROM codes)) AS crop_index
    FROM readings LEFT JOIN codes ON codes.crop = readings.crop
)
SELECT log_offset, crop, seen_crop, crop_index,
       CASE WHEN mean_year IS NOT NULL THEN [{", ".join(_SCALED.values())}] END AS features
FROM encoded, scaling"""


def train_base_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the four-feature model, and return the long table with its split and predictions."""
    records_path = DataFolder(spark, data_dir).crop_records
    return training.train_base(
        spark, records=records_path, model=new_folder(spark, "model")
    ).scored


def train_enriched_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the eight-feature model, and return the scored rows with test-set metrics."""
    result = training.train_enriched(spark, **_training_job_args(spark, data_dir))
    metrics = {
        name: lit(result.metrics[name]).cast("double") for name in ("rmse", "mae", "r2")
    }
    return result.scored.withColumns(metrics)


def train_mllib_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the eight-feature model, save it in MLlib format, reload it and return its predictions."""
    return training.train_mllib(spark, **_training_job_args(spark, data_dir))


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline from the crop log, and return the training table with each row's role and prediction."""
    data = DataFolder(spark, data_dir)
    result = refresh(
        spark,
        log=data.crop_messages,
        rainfall=data.rainfall_monthly,
        output=new_folder(spark, "refresh"),
    )
    is_usable = ENRICHED.is_usable()
    training_df = result.training_table.withColumn(
        "role", when(is_usable, _split_label(is_held_out())).otherwise("unused")
    )
    scored_df = training.with_predictions(training_df, result.training.model)
    return scored_df.withColumn("prediction", when(is_usable, col("prediction")))


def refresh_and_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from CSV ingestion to stream scoring, and return training, test and live predictions."""
    data = DataFolder(spark, data_dir)
    work_dir = new_folder(spark, "serve")
    refresh_result, live_df = deliver_and_serve(
        spark,
        delivery=data.crop_csv_lines,
        log=f"{work_dir}/log",
        rainfall=data.rainfall_monthly,
        readings=data.reading_messages,
        output=work_dir,
        run=StreamRun(f"{work_dir}/checkpoint"),
        drop_replays=False,
    )
    historical_df = refresh_result.training.scored.withColumn(
        "role", _split_label(col("is_test"))
    )
    combined_df = historical_df.unionByName(
        live_df.withColumn("role", lit("live")), allowMissingColumns=True
    )
    return combined_df.select(
        "role", "log_offset", *READING_COLUMNS, "yield", "prediction"
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the features and yield to identify redundant features."""
    return validation.compute_correlations(DataFolder(spark, data_dir).labelled())


_VARIABLES = sorted([*sql.MODEL_FEATURES, "yield"])
FEATURE_CORRELATIONS_SQL = f"WITH {sql.ENCODED_CTE}" + " UNION ALL".join(f"""
    SELECT '{first}' AS first_name, '{second}' AS second_name, count(*) AS row_count,
           CASE WHEN min({first}) < max({first}) AND min({second}) < max({second})
                THEN {sql.snap_to_zero_sql(f"corr({first}, {second})")} END AS correlation
    FROM coded""" for first in _VARIABLES for second in _VARIABLES if first < second)


def model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the enriched model on all labelled rows and return its coefficients with standard errors."""
    return validation.build_coefficient_table(DataFolder(spark, data_dir).labelled())


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the gain from rainfall and soil features over the base model, and each feature's contribution."""
    return validation.run_ablation(DataFolder(spark, data_dir).labelled())


def cross_validate_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ridge penalties using cross-validation with folds grouped by year."""
    return validation.cross_validate(DataFolder(spark, data_dir).labelled())


def backtest_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest yearly retraining and return the prediction errors."""
    return validation.backtest(DataFolder(spark, data_dir).labelled())


def preharvest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the three latest years with a linear model that excludes the production feature."""
    result = training.train_preharvest(spark, **_training_job_args(spark, data_dir))
    return result.scored.filter("is_test").select(*CROP_KEY, "yield", "prediction")


def nonlinear_yield_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast yield with a multiplicative model that excludes the production feature."""
    return training.train_nonlinear(spark, **_training_job_args(spark, data_dir)).scored


def per_crop_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a separate linear model for each crop."""
    features_path = DataFolder(spark, data_dir).crop_features
    return training.train_per_crop(
        spark, features=features_path, output=new_folder(spark, "crop-models")
    )


def robust_yield_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a robust regression that limits the influence of misreported yields, and return its coefficients."""
    return training.train_robust(spark, **_training_job_args(spark, data_dir))


def compare_model_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test errors of the base, enriched, per-crop, pre-harvest and non-linear models on the same split."""
    labelled_df = DataFolder(spark, data_dir).labelled()
    return selection.compare_families(
        labelled_df.filter(~is_held_out()), labelled_df.filter(is_held_out())
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a retrained candidate against a copy of the serving model, and return the promotion decision."""
    data = DataFolder(spark, data_dir)
    work_dir = new_folder(spark, "models")
    serving_path = f"{work_dir}/serving"
    candidate_path = f"{work_dir}/candidate"
    training.copy_model(spark, source=data.model_location(), model=serving_path)
    return training.challenge_model(
        spark,
        features=data.crop_features,
        serving=serving_path,
        candidate=candidate_path,
    )


def _training_job_args(spark: SparkSession, data_dir: str) -> dict[str, str]:
    return {
        "features": DataFolder(spark, data_dir).crop_features,
        "model": new_folder(spark, "model"),
    }


def _split_label(is_test: Column) -> Column:
    return when(is_test, "test").otherwise("train")
