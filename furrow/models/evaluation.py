"""Evaluation of saved models: accuracy metrics, error analysis, feature attribution and rainfall scenarios."""

import itertools
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    when,
)

from furrow.execution import evaluate_once
from furrow.functions.numbers import ceil_div, sum_columns
from furrow.functions.statistics import error_metrics
from furrow.models.linear import YieldModel
from furrow.operators.enrich import SOIL_PROXIES
from furrow.operators.ranking import compute_order_statistics, find_values_at_ranks
from furrow.schemas import KG_PER_TON, RAINFALL_TOTALS
from furrow.small_tables import broadcast_if_small, create_local_df
from furrow.workspace import materialize

RAIN_PERCENTS = (70, 85, 100, 115)
MODELS_PER_SCAN = 32

_ALL_CROPS = "all"


def compare_models(df: DataFrame, models: Iterable[YieldModel]) -> DataFrame:
    """Return scored and rejected row counts and error metrics per model, using one scan per batch of models."""
    model_iter, results = iter(models), []
    while batch := list(itertools.islice(model_iter, MODELS_PER_SCAN)):
        results += _evaluate_models(df, batch).collect()
    schema = "model_name string, scored_rows bigint, refused_rows bigint, rmse double, mae double, r2 double"
    return create_local_df(df.sparkSession, results, schema)


def _evaluate_models(df: DataFrame, models: Sequence[YieldModel]) -> DataFrame:
    scored_df, summaries = df, []
    for i, model in enumerate(models):
        prediction_col = f"prediction_{i}"
        scored_df = model.score(scored_df).withColumnRenamed(
            "prediction", prediction_col
        )
        summaries.append(
            struct(
                lit(model.model_name).alias("model_name"),
                count(prediction_col).alias("scored_rows"),
                (count("*") - count(prediction_col)).alias("refused_rows"),
                *error_metrics(prediction_col),
            )
        )
    return scored_df.agg(array(*summaries).alias("models")).select(inline("models"))


def compute_segment_errors(
    scored_df: DataFrame, dimensions: Sequence[str] = ("crop", "state", "year")
) -> DataFrame:
    """Compute bias, MAE and RMSE for each value of each dimension. Positive bias means the model underpredicts."""
    error = col("error")
    errors_df = scored_df.select(
        *(col(name).cast("string") for name in dimensions),
        (col("yield") - col("prediction")).alias("error"),
    )
    return (
        errors_df.unpivot("error", list(dimensions), "dimension", "segment")
        .groupBy("dimension", "segment")
        .agg(
            count("*").alias("row_count"),
            avg(error).alias("bias"),
            avg(F.abs(error)).alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
        )
    )


def compute_calibration(scored_df: DataFrame) -> DataFrame:
    """Compare predicted and actual yield by exact prediction decile, without a global sort.

    The first rows of deciles 2 to 10 are boundaries that split the data into at most 19 buckets. A bucket
    between two boundaries falls within one decile. A bucket equal to a boundary contains identical rows,
    which are allocated to deciles by count.
    """
    sort_cols = ["prediction", "yield"]
    pairs_df = (
        evaluate_once(scored_df, {"pair": struct(*sort_cols)}).select("pair.*").dropna()
    )

    def get_decile_offset(decile: Column | int, row_count: Column) -> Column:
        return ceil_div(row_count * (decile - 1), 10)

    rank_fns = {
        str(decile): lambda n, decile=decile: get_decile_offset(decile, n) + 1
        for decile in range(2, 11)
    }
    boundaries = (
        find_values_at_ranks(pairs_df, [], sort_cols, rank_fns)
        .select(*sort_cols)
        .collect()
    )
    sort_key = struct(*sort_cols)
    boundary_keys = [
        struct(*(lit(row[name]).alias(name) for name in sort_cols))
        for row in set(boundaries)
    ]
    bucket_id = sum_columns(
        [
            lit(0),
            *(
                (sort_key >= key).cast("int") + (sort_key > key).cast("int")
                for key in boundary_keys
            ),
        ]
    )
    buckets_df = pairs_df.groupBy(bucket_id.alias("stretch")).agg(
        count("*").alias("size"),
        F.min("prediction").alias("low"),
        F.max("prediction").alias("high"),
        *(avg(name).alias(name) for name in sort_cols),
    )

    running_window = Window.orderBy("stretch")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = buckets_df.withColumns(
        {
            "end": F.sum("size").over(running_window),
            "all_rows": F.sum("size").over(full_window),
        }
    )
    decile, end, total_rows, overlap = map(
        col, ("decile", "end", "all_rows", "overlap")
    )
    overlap_start = greatest(end - col("size"), get_decile_offset(decile, total_rows))
    overlap_end = least(end, get_decile_offset(decile + 1, total_rows))
    return (
        offsets_df.withColumn("decile", explode(sequence(lit(1), lit(10))))
        .withColumn("overlap", overlap_end - overlap_start)
        .filter(overlap > 0)
        .groupBy("decile")
        .agg(
            F.sum(overlap).alias("row_count"),
            F.min("low").alias("min_prediction"),
            F.max("high").alias("max_prediction"),
            *(
                (F.sum(overlap * col(name)) / F.sum(overlap)).alias(f"mean_{name}")
                for name in sort_cols
            ),
        )
    )


def explain_features(readings: DataFrame, model: YieldModel) -> DataFrame:
    """Return one row per reading and feature with its contribution to the prediction, ranked by magnitude."""
    contribution_structs = [
        struct(
            (-F.abs(contribution)).alias("precedence"),
            lit(i).alias("place"),
            lit(name).alias("feature"),
            col(name).cast("double").alias("feature_value"),
            contribution.alias("contribution"),
        )
        for i, (name, contribution) in enumerate(model.contributions().items())
    ]
    ranked_df = model.index_crops(readings).select(
        "log_offset", posexplode(sort_array(array(*contribution_structs)))
    )
    return ranked_df.select(
        "log_offset",
        "col.feature",
        "col.feature_value",
        "col.contribution",
        (col("pos") + 1).alias("rank"),
    )


def with_conformal_intervals(
    predictions_df: DataFrame,
    calibration_df: DataFrame,
    percent: int = 90,
    min_pool_size: int = 50,
) -> DataFrame:
    """Add conformal prediction intervals based on the same model's absolute errors in `calibration_df`.

    Crops with at least `min_pool_size` calibration rows use their own errors; the rest use the errors pooled
    across all crops. The margin is null if the pool is too small to guarantee the requested coverage.
    """
    crop_pool_key = concat(lit("crop:"), "crop")
    errors_df = calibration_df.select(
        F.abs(col("yield") - col("prediction")).alias("miss"),
        explode(array(crop_pool_key, lit(_ALL_CROPS))).alias("pool"),
    )

    def get_conformal_rank(pool_size: Column) -> Column:
        return ceil_div(percent * (pool_size + 1), 100)

    pool_size = col("group_size")
    quantiles_df = compute_order_statistics(
        errors_df,
        ["pool"],
        "miss",
        {"margin": lambda n: least(get_conformal_rank(n), n)},
    )
    margin = when(get_conformal_rank(pool_size) <= pool_size, col("margin"))
    pools_df = materialize(
        quantiles_df.select(
            "pool", pool_size.alias("pool_size"), margin.alias("margin")
        ),
        "error-pools",
    )
    _, global_size, global_margin = pools_df.filter(
        col("pool") == _ALL_CROPS
    ).first() or (None, 0, None)

    crop_pools_df = broadcast_if_small(
        pools_df.filter(col("pool_size") >= min_pool_size)
    )
    has_crop_pool = col("pool").isNotNull()
    joined_df = predictions_df.join(
        crop_pools_df, crop_pool_key == col("pool"), "left"
    ).select(
        *predictions_df.columns,
        when(has_crop_pool, col("pool_size")).otherwise(global_size).alias("pool_size"),
        when(has_crop_pool, col("margin")).otherwise(global_margin).alias("margin"),
    )
    prediction = col("prediction")
    margin = col("margin")
    return joined_df.withColumns(
        {"lower_bound": prediction - margin, "upper_bound": prediction + margin}
    )


def simulate_rainfall_scenarios(
    df: DataFrame, model: YieldModel, percents: Sequence[int] = RAIN_PERCENTS
) -> DataFrame:
    """Predict yield and production per state and crop under scaled rainfall, adjusting the soil indices to match."""
    factor = col("rain_percent") / 100
    adjusted_cols = {name: col(name) * factor for name in RAINFALL_TOTALS}
    for proxy in SOIL_PROXIES:
        adjusted_cols[proxy.name] = (
            col(proxy.name) + (factor - 1) * col(proxy.rainfall) / proxy.mm_per_unit
        )
    scenarios_df = df.withColumn(
        "rain_percent", explode(lit(list(percents)))
    ).withColumns(adjusted_cols)
    return (
        model.score(scenarios_df)
        .groupBy("state", "crop", "rain_percent")
        .agg(
            count("*").alias("row_count"),
            avg("prediction").alias("mean_prediction"),
            F.sum(col("area") * col("prediction") / KG_PER_TON).alias(
                "predicted_production"
            ),
        )
    )
