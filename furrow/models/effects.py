"""Additive log-yield models that separate location effects from crop or year effects."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode,
    greatest,
    inline,
    least,
    lit,
    log,
    map_from_entries,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from furrow.functions.draws import SEED, is_held_out
from furrow.schemas import DISTRICT_KEY, SERIES_KEY
from furrow.small_tables import create_local_df
from furrow.workspace import materialize

CROPS_PER_BLOCK = 1000

# Shrinkage pseudo-counts: each group is treated as having this many extra district-crop pairs with zero effect.
_DISTRICT_PRIOR = 1
_REGION_PRIOR = 5
_MAX_EXPONENT = 700.0
_RELATIVE_RESIDUAL = 1e-14
_MAX_ITERATIONS_PER_YEAR = 50


def estimate_all_crops(harvests_df: DataFrame, seed: int = SEED) -> DataFrame:
    """Compute `estimated_yield` for every district-crop pair, including unobserved pairs.

    Log yield is modelled as the crop mean plus a district effect plus a state-crop effect.
    20% of the observed pairs are held out for evaluation.
    """
    pairs_df = harvests_df.groupBy(SERIES_KEY).agg(avg("yield").alias("observed_yield"))
    pairs_df = materialize(
        pairs_df.withColumn("is_test", is_held_out(SERIES_KEY, seed=seed)),
        "district-crops",
    )
    train_log_yield = when(~col("is_test"), log("observed_yield"))

    crop_means_df = materialize(
        pairs_df.groupBy("crop").agg(avg(train_log_yield).alias("level")), "crop-levels"
    )
    crop_count, global_mean = crop_means_df.agg(count("*"), avg("level")).first()
    crop_means_df = crop_means_df.fillna({"level": global_mean or 0.0})

    observations_by_crop = map_from_entries(
        collect_list(struct("crop", struct("observed_yield", "is_test")))
    )
    districts_df = (
        pairs_df.join(crop_means_df, "crop")
        .groupBy(DISTRICT_KEY)
        .agg(
            observations_by_crop.alias("grown"),
            _shrunk_mean(train_log_yield - col("level"), _DISTRICT_PRIOR).alias(
                "district_effect"
            ),
        )
    )
    block_count = crop_count // CROPS_PER_BLOCK + 1
    block_id = pmod(F.hash("crop"), lit(block_count)).alias("block")
    blocks_df = crop_means_df.groupBy(block_id).agg(
        collect_list(struct("crop", "level")).alias("crops")
    )
    all_block_ids = explode(sequence(lit(0), lit(block_count - 1)))
    district_blocks_df = (
        materialize(districts_df, "district-effects")
        .withColumn("block", all_block_ids)
        .join(blocks_df, "block")
    )
    observation = col("grown")[col("crop")]
    grid_df = district_blocks_df.select("*", inline("crops")).select(
        *SERIES_KEY,
        observation["observed_yield"].alias("observed_yield"),
        coalesce(observation["is_test"], lit(False)).alias("is_test"),
        (col("level") + col("district_effect")).alias("expected"),
    )
    regions_df = grid_df.groupBy("state", "crop").agg(
        _shrunk_mean(train_log_yield - col("expected"), _REGION_PRIOR).alias(
            "region_effect"
        )
    )
    log_yield = col("expected") + col("region_effect")
    estimate = exp(least(greatest(log_yield, lit(-_MAX_EXPONENT)), lit(_MAX_EXPONENT)))
    effects_df = grid_df.join(regions_df, ["state", "crop"])
    return effects_df.select(
        *SERIES_KEY, "observed_yield", "is_test", estimate.alias("estimated_yield")
    )


def compute_yearly_index(harvests_df: DataFrame) -> DataFrame:
    """Compute a yearly `yield_index` from the fixed-effects model log yield = series effect + year effect.

    Demeaning each series eliminates the series effects exactly, leaving one equation per year with a term for
    each pair of years that share a series. Spark aggregates these terms in sparse form.
    The base year has the most harvests and an index of 100. Years not connected to it through any chain of
    series get a null index.
    """
    log_yield = log("yield")
    series_df = harvests_df.groupBy("district", "state", "crop").agg(
        collect_list(struct("year", log_yield.alias("log_yield"))).alias("history"),
        avg(log_yield).alias("series_mean"),
    )
    series_df = materialize(series_df.select("history", "series_mean"), "series")
    yearly_totals = (
        series_df.select("series_mean", inline("history"))
        .groupBy("year")
        .agg(count("*"), F.sum(col("log_yield") - col("series_mean")))
    )
    schema = "year int, harvest_count bigint, yield_index double"
    yearly_totals = sorted(yearly_totals.collect())
    if not yearly_totals:
        return create_local_df(harvests_df.sparkSession, [], schema)

    years, counts, deviations = map(np.array, zip(*yearly_totals))
    year_pairs = _compute_year_pair_weights(series_df)
    first_idx, second_idx = (
        np.searchsorted(years, year_pairs[name].to_numpy())
        for name in ("first", "second")
    )
    effects = _solve_year_effects(
        first_idx,
        second_idx,
        year_pairs["weight"].to_numpy(),
        deviations,
        base=int(counts.argmax()),
    )
    yield_index = [
        None if np.isnan(effect) else 100 * np.exp(effect) for effect in effects
    ]
    return create_local_df(
        harvests_df.sparkSession, zip(years, counts, yield_index), schema
    )


def _shrunk_mean(value: Column, pseudo_count: int) -> Column:
    return coalesce(F.sum(value), lit(0.0)) / (count(value) + pseudo_count)


def _compute_year_pair_weights(series_df: DataFrame) -> pa.Table:
    """For each pair of co-occurring years, sum 1 / series length over the series that contain both."""
    year_sets_df = series_df.groupBy(sort_array("history.year").alias("years")).count()
    weight = (col("count") / size("years")).alias("weight")
    weighted_df = year_sets_df.select(
        "years", weight, posexplode("years").alias("at", "first")
    )
    pairs_df = weighted_df.select(
        "first", explode(F.slice("years", 1, col("at"))).alias("second"), "weight"
    )
    return (
        pairs_df.groupBy("first", "second")
        .agg(F.sum("weight").alias("weight"))
        .toArrow()
    )


def _solve_year_effects(
    first_idx: np.ndarray,
    second_idx: np.ndarray,
    weights: np.ndarray,
    deviations: np.ndarray,
    base: int,
) -> np.ndarray:
    """Solve the sparse system by conjugate gradients, returning 0 for the base year and NaN for disconnected years."""
    year_count = len(deviations)
    sources = np.append(first_idx, second_idx)
    targets = np.append(second_idx, first_idx)
    is_connected = np.arange(year_count) == base
    while len(frontier := sources[is_connected[targets] & ~is_connected[sources]]):
        is_connected[frontier] = True
    is_free = is_connected & (np.arange(year_count) != base)
    weights = np.tile(weights, 2)
    preconditioner = np.divide(
        1.0,
        np.bincount(sources, weights, year_count),
        out=np.zeros(year_count),
        where=is_free,
    )

    effects = np.zeros(year_count)
    residual = deviations.copy()
    direction = preconditioner * residual
    error = initial_error = residual @ direction
    for _ in range(_MAX_ITERATIONS_PER_YEAR * year_count):
        if error <= _RELATIVE_RESIDUAL**2 * initial_error:
            return np.where(is_connected, effects, np.nan)
        laplacian_product = np.bincount(
            sources, weights * (direction[sources] - direction[targets]), year_count
        )
        step = error / (direction @ laplacian_product)
        effects = effects + step * direction
        residual = residual - step * laplacian_product
        previous_error = error
        error = residual @ (preconditioner * residual)
        direction = preconditioner * residual + error / previous_error * direction
    raise RuntimeError("The year effects did not converge.")
