"""Similarity search for districts by crop mix and for historical harvests by field conditions."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    lit,
    pmod,
    sequence,
    sqrt,
    stddev,
    struct,
    transform,
    when,
)

from furrow.execution import evaluate_once
from furrow.functions.statistics import varies
from furrow.models.nearest import find_k_nearest
from furrow.operators.ranking import max_row_per_key, top_n_per_group
from furrow.schemas import (
    CROP_KEY,
    DISTRICT_KEY,
    MEASURES,
    RAINFALL_TOTALS,
    SOIL_INDICES,
)
from furrow.workspace import materialize

CONDITION_FEATURES = [*RAINFALL_TOTALS, *SOIL_INDICES]

_N_DIMENSIONS = 64
_COSINE_TOLERANCE = 1e-14


def find_similar_districts(crop_mix_df: DataFrame, k: int = 5) -> DataFrame:
    """Return each district's top `k` peers, with their `rank` and crop mix cosine `similarity`. The search is exact.

    Mixes are normalised to sparse unit vectors, so the highest cosine similarity is the smallest distance. For
    indexing, crops are bucketed into a fixed number of dimensions, which never increases the distance between mixes.
    """

    def l2_norm(entries: Column) -> Column:
        return sqrt(
            aggregate(entries, lit(0.0), lambda acc, entry: acc + entry["share"] ** 2)
        )

    def project_onto_axis(axis: Column) -> Column:
        return l2_norm(
            F.filter(
                "mix", lambda entry: pmod(entry["crop"], lit(_N_DIMENSIONS)) == axis
            )
        ) / col("length")

    points_df = evaluate_once(crop_mix_df, {"length": l2_norm(col("mix"))}).select(
        lit("all").alias("group"),
        struct(*DISTRICT_KEY).alias("id"),
        transform(sequence(lit(0), lit(_N_DIMENSIONS - 1)), project_onto_axis).alias(
            "point"
        ),
        col("mix").alias("detail"),
    )
    points_df = materialize(points_df, "district-points")
    peers_df = find_k_nearest(
        points_df, points_df, k + 1, _squared_chord_distances
    ).filter(col("query") != col("candidate"))
    return top_n_per_group(
        peers_df, ["query"], ["squared_distance", "candidate"], k
    ).select(
        "query.*",
        "rank",
        *(col(f"candidate.{name}").alias(f"peer_{name}") for name in DISTRICT_KEY),
        (1 - col("squared_distance") / 2).alias("similarity"),
    )


def find_analog_harvests(
    readings_df: DataFrame, labelled_df: DataFrame, k: int = 5
) -> DataFrame:
    """Return each reading's `k` nearest harvests of the same crop by rainfall and soil. The search is exact.

    `distance` is Euclidean, with features standardised over the harvests of all crops. Harvests are deduplicated
    by keeping the maximum row per key. Readings whose crop has no harvests produce no rows.
    """
    harvests_df = max_row_per_key(
        labelled_df, CROP_KEY, [*MEASURES, *CONDITION_FEATURES]
    ).select(*CROP_KEY, "yield", *CONDITION_FEATURES)
    harvests_df = materialize(harvests_df, "past-harvests")
    feature_stats = harvests_df.agg(
        *(
            array(avg(name), when(varies(name), stddev(name)))
            for name in CONDITION_FEATURES
        )
    ).first()
    scaled_cols = [
        (col(name) - mean) / std if std else lit(0.0)
        for name, (mean, std) in zip(CONDITION_FEATURES, feature_stats)
    ]

    def to_points(df: DataFrame, id_col: Column) -> DataFrame:
        return df.select(
            col("crop").alias("group"),
            id_col.alias("id"),
            array(*scaled_cols).alias("point"),
        )

    queries_df = materialize(
        readings_df.select("log_offset", "crop", *CONDITION_FEATURES).dropna(),
        "readings",
    )
    matches_df = find_k_nearest(
        to_points(queries_df, col("log_offset")),
        to_points(harvests_df, struct(*CROP_KEY, "yield")),
        k,
    )
    distance = sqrt("squared_distance").alias("distance")
    return matches_df.select(
        col("query").alias("log_offset"), "rank", "candidate.*", distance
    )


def _squared_chord_distances(first: pa.Array, second: pa.Array) -> np.ndarray:
    """Return squared distances between two batches of L2-normalised crop mixes, densifying only shared crops."""
    shared_crops = np.intersect1d(
        *(mixes.flatten().field("crop").to_numpy() for mixes in (first, second))
    )

    def to_normalized_matrix(mixes: pa.Array) -> np.ndarray:
        crops, shares = (column.to_numpy() for column in mixes.flatten().flatten())
        row_indices = np.repeat(np.arange(len(mixes)), mixes.value_lengths().to_numpy())
        matrix = np.zeros((len(mixes), len(shared_crops)))
        is_shared = np.isin(crops, shared_crops)
        matrix[
            row_indices[is_shared], np.searchsorted(shared_crops, crops[is_shared])
        ] = shares[is_shared]
        return matrix / np.sqrt(np.bincount(row_indices, shares**2))[:, np.newaxis]

    squared_distances = (
        2 - 2 * to_normalized_matrix(first) @ to_normalized_matrix(second).T
    )
    return np.where(squared_distances < _COSINE_TOLERANCE, 0.0, squared_distances)
