"""Queries for batch scoring with saved models and evaluating their predictions."""

from pyspark.sql import DataFrame, SparkSession

from furrow.models import evaluation, peers
from furrow.models.store import load_all_models
from furrow.plans.scoring import recover_readings, score_features, score_records
from furrow.queries import sql_fragments as sql
from furrow.queries.folder import DataFolder
from furrow.schemas import CROP_KEY
from furrow.workspace import new_folder


def score_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every row of the training table with the enriched model and write the predictions."""
    data = DataFolder(spark, data_dir)
    output = new_folder(spark, "scored")
    scored_df = score_features(
        spark, features=data.crop_features, model=data.model_location(), output=output
    )
    return scored_df.select(*CROP_KEY, "yield", "seen_crop", "prediction")


SCORE_FEATURE_TABLE_SQL = f"""
WITH {sql.scored("crop_features")} SELECT state, district, year, crop, yield, seen_crop, prediction FROM scored"""


def score_records_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the long table with the base model, which rejects unseen crops, and report each row's status."""
    data = DataFolder(spark, data_dir)
    output_dir = new_folder(spark, "scored")
    scored_df = score_records(
        spark,
        records=data.crop_records,
        model=data.model_location("base"),
        output=f"{output_dir}/rows",
        quarantine=f"{output_dir}/refused",
    )
    return scored_df.select(*CROP_KEY, "yield", "status", "prediction")


SCORE_RECORDS_STRICT_SQL = f"""
WITH {sql.scored("crop_records", "'base'", sql.MODEL_FEATURES[:4])}
SELECT state, district, year, crop, yield,
       CASE WHEN NOT seen_crop THEN 'unseen_crop' WHEN prediction IS NULL THEN 'bad_feature'
            ELSE 'scored' END AS status,
       CASE WHEN seen_crop THEN prediction END AS prediction
FROM scored"""


def recover_rejected_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess rejected readings, scoring those that can be repaired and quarantining the rest."""
    data = DataFolder(spark, data_dir)
    output_dir = new_folder(spark, "recovered")
    paths = {"output": f"{output_dir}/predictions", "quarantine": f"{output_dir}/lost"}
    return recover_readings(
        spark, log=data.reading_messages, model=data.model_location(), **paths
    )


def analog_harvests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yields of each reading's five nearest past harvests of the same crop, by rainfall and soil."""
    data = DataFolder(spark, data_dir)
    return peers.find_analog_harvests(data.readings(), data.labelled())


def saved_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the error metrics of all saved models on the labelled rows."""
    data = DataFolder(spark, data_dir)
    return evaluation.compare_models(
        data.labelled(), load_all_models(spark, data.yield_models)
    )


SAVED_MODEL_METRICS_SQL = f"""
WITH {sql.LABELLED_CTE}, {sql.scored("labelled", "model_name")},
misses AS (SELECT model_name, yield, yield - prediction AS miss FROM scored WHERE seen_crop OR unseen_crops <> 'error')
SELECT model_name, count(miss) AS scored_rows, (SELECT count(*) FROM labelled) - count(miss) AS refused_rows,
       sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae,
       CASE WHEN min(yield) < max(yield) THEN 1 - avg(miss * miss) / var_pop(yield) END AS r2
FROM yield_models LEFT JOIN misses USING (model_name) GROUP BY model_name"""


def errors_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the enriched model's bias, MAE and RMSE per crop, per state and per year."""
    data = DataFolder(spark, data_dir)
    return evaluation.compute_segment_errors(
        data.enriched_model().score(data.labelled())
    )


ERRORS_BY_SEGMENT_SQL = f"""
WITH {sql.LABELLED_CTE}, {sql.scored("labelled")}
SELECT dimension, segment, count(*) AS row_count, avg(miss) AS bias, avg(abs(miss)) AS mae,
       sqrt(avg(miss * miss)) AS rmse
FROM (
    SELECT unnest(['crop', 'state', 'year']) AS dimension, unnest([crop, state, CAST(year AS VARCHAR)]) AS segment,
           yield - prediction AS miss
    FROM scored
)
GROUP BY ALL"""


def calibration_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the enriched model's predictions with actual yields in each prediction decile."""
    data = DataFolder(spark, data_dir)
    return evaluation.compute_calibration(data.enriched_model().score(data.labelled()))


CALIBRATION_DECILES_SQL = f"""
WITH {sql.LABELLED_CTE}, {sql.scored("labelled")}
SELECT CAST(decile AS INTEGER) AS decile, count(*) AS row_count, min(prediction) AS min_prediction,
       max(prediction) AS max_prediction, avg(prediction) AS mean_prediction, avg(yield) AS mean_yield
FROM (
    SELECT prediction, yield,
           10 * (row_number() OVER (ORDER BY prediction, yield) - 1) // count(*) OVER () + 1 AS decile
    FROM scored
)
GROUP BY ALL"""


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each reading's prediction into feature contributions."""
    data = DataFolder(spark, data_dir)
    return evaluation.explain_features(data.readings(), data.enriched_model())


EXPLAIN_PREDICTIONS_SQL = f"""
WITH {sql.READINGS_CTE}, {sql.scored("readings")}
SELECT log_offset, feature, feature_value, contribution,
       CAST(row_number() OVER (PARTITION BY log_offset ORDER BY abs(contribution) DESC, place) AS INTEGER) AS rank
FROM (
    SELECT log_offset, unnest(feature_names) AS feature, unnest(inputs) AS feature_value,
           unnest(terms) AS contribution, generate_subscripts(terms, 1) AS place
    FROM scored
)"""


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 90% conformal prediction interval for each reading from the model's residuals for that crop."""
    data = DataFolder(spark, data_dir)
    model = data.enriched_model()
    intervals_df = evaluation.with_conformal_intervals(
        model.score(data.readings()), model.score(data.labelled())
    )
    return intervals_df.select(
        "log_offset",
        "crop",
        "pool_size",
        "prediction",
        "margin",
        "lower_bound",
        "upper_bound",
    )


PREDICTION_INTERVALS_SQL = f"""
WITH {sql.LABELLED_CTE}, {sql.READINGS_CTE},
{sql.scored("(SELECT * FROM labelled UNION ALL BY NAME SELECT * FROM readings)")},
pools AS (
    SELECT crop AS pool, count(*) AS pool_size, list(miss ORDER BY miss)[(9 * (count(*) + 1) + 9) // 10] AS margin
    FROM (SELECT crop, abs(yield - prediction) AS miss FROM scored WHERE log_offset IS NULL)
    GROUP BY ROLLUP (crop) HAVING crop IS NULL OR count(*) >= 50
),
live AS (
    SELECT log_offset, crop, prediction, CASE WHEN crop IN (SELECT pool FROM pools) THEN crop END AS own_pool
    FROM scored WHERE log_offset IS NOT NULL
)
SELECT log_offset, crop, pool_size, prediction, margin,
       prediction - margin AS lower_bound, prediction + margin AS upper_bound
FROM live JOIN pools ON pool IS NOT DISTINCT FROM own_pool"""


def rainfall_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the enriched model's predictions by state and crop under lower and higher rainfall scenarios."""
    data = DataFolder(spark, data_dir)
    return evaluation.simulate_rainfall_scenarios(
        data.labelled(), data.enriched_model()
    )


RAINFALL_SCENARIOS_SQL = f"""
WITH {sql.LABELLED_CTE},
scenarios AS (
    SELECT * REPLACE (
        annual_rainfall * factor AS annual_rainfall, kharif_rainfall * factor AS kharif_rainfall,
        soil_moisture_index + (factor - 1) * kharif_rainfall / 1000 AS soil_moisture_index,
        soil_quality_index + (factor - 1) * annual_rainfall / 3000 AS soil_quality_index
    )
    FROM (
        SELECT *, rain_percent / 100 AS factor
        FROM (SELECT *, unnest([70, 85, 100, 115]) AS rain_percent FROM labelled)
    )
),
{sql.scored("scenarios")}
SELECT state, crop, rain_percent, count(*) AS row_count, avg(prediction) AS mean_prediction,
       sum(area * prediction / 1000) AS predicted_production
FROM scored GROUP BY ALL"""
