"""Model selection across yield model families."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit

from furrow.functions.statistics import error_metrics
from furrow.models.linear import BASE, ENRICHED, model_from_moments
from furrow.models.moments import moments_by_crop
from furrow.models.per_crop import fit_per_crop, score_per_crop
from furrow.models.preharvest import fit_crop_intercepts, fit_log_yield
from furrow.workspace import materialize


def compare_families(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Fit each model family on the same training data and evaluate them all on the same test rows.

    `scored_rows` counts the rows that every family can predict, and `refused_rows` counts those that a given family
    cannot. Families with no test predictions are excluded.
    """
    crop_moments = moments_by_crop(train_df, ENRICHED.variables)
    linear_models = [
        model_from_moments(crop_moments, spec) for spec in (BASE, ENRICHED)
    ]
    models = [
        model
        for model in (
            *linear_models,
            fit_crop_intercepts(train_df),
            fit_log_yield(train_df),
        )
        if model
    ]
    scored_df = score_per_crop(test_df, fit_per_crop(train_df)).withColumnRenamed(
        "prediction", "per_crop"
    )
    for model in models:
        scored_df = model.score(scored_df).withColumnRenamed(
            "prediction", model.model_name
        )
    families = ["per_crop", *(model.model_name for model in models)]
    predictions_df = materialize(
        scored_df.select("yield", *families), "family-predictions"
    )
    n_test_rows, *prediction_counts = predictions_df.agg(
        F.count("*"), *map(F.count, families)
    ).first()
    null_counts = {
        family: n_test_rows - count
        for family, count in zip(families, prediction_counts)
        if count
    }
    null_count_map = create_map(
        *(lit(item) for entry in null_counts.items() for item in entry)
    )
    return (
        predictions_df.dropna(subset=["yield", *null_counts])
        .unpivot("yield", families, "family", "prediction")
        .dropna()
        .groupBy("family")
        .agg(F.count("*").alias("scored_rows"), *error_metrics())
        .withColumn(
            "refused_rows", null_count_map.cast("map<string,bigint>")[col("family")]
        )
    )
