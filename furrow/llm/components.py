"""Connected components of an edge list, computed by recursive graph contraction."""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by

from furrow.llm.arrays import splitmix64
from furrow.workspace import materialize

EDGES_PER_TASK = 250_000


def connected_components(
    edges_df: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` in the edge list (`left_id`, `right_id`) with `component_id`, its component's smallest id.

    Each task replaces the edges in its partition with one star per local component. Each node then merges into
    its first star centre in salted hash order, which shrinks even a long chain by a constant factor. The remaining
    edges between merged nodes are contracted recursively. Every level is materialized in the shared directory.
    Self-loops and edges with a null endpoint are ignored.
    """
    return _contract_graph(edges_df, links_per_task, level=0)


def find_component_roots(
    left: np.ndarray, right: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Return the smallest node index in each node's component, given edges between 0-based node indices."""
    parents = np.arange(n_nodes)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        roots_differ = parents[left] != parents[right]
        left = parents[left[roots_differ]]
        right = parents[right[roots_differ]]
    return parents


def _contract_graph(edges_df: DataFrame, links_per_task: int, level: int) -> DataFrame:
    edges_df = materialize(
        edges_df.filter("left_id != right_id").select("left_id", "right_id").distinct(),
        "links",
    )
    n_tasks = math.ceil(edges_df.count() / links_per_task)
    is_last = n_tasks <= 1
    partitioned_df = (
        edges_df.coalesce(1)
        if is_last
        else edges_df.repartitionByRange(n_tasks, "left_id", "right_id")
    )
    find_stars = partial(_find_star_centres, salt=None if is_last else level)
    stars_df = materialize(
        partitioned_df.mapInArrow(
            find_stars, "node long, centre long, precedence long"
        ),
        "stars",
    )
    if is_last:
        return stars_df.select("node", col("centre").alias("component_id"))

    merged_df = materialize(
        stars_df.groupBy("node").agg(min_by("centre", "precedence").alias("into")),
        "merged",
    )
    contracted_df = stars_df.join(merged_df.toDF("node", "left_id"), "node").join(
        merged_df.toDF("centre", "right_id"), "centre"
    )
    components_df = _contract_graph(contracted_df, links_per_task, level + 1).toDF(
        "into", "label"
    )
    labelled_df = merged_df.join(components_df, "into", "left").select(
        "node", coalesce("label", "into").alias("label")
    )
    min_ids_df = materialize(
        labelled_df.groupBy("label").agg(F.min("node").alias("component_id")),
        "smallest-nodes",
    )
    return materialize(
        labelled_df.join(min_ids_df, "label").select("node", "component_id"),
        "components",
    )


def _find_star_centres(
    batches: Iterable[pa.RecordBatch], salt: int | None
) -> Iterator[pa.RecordBatch]:
    """Yield each node's star centre: the reachable node with the smallest salted hash, or smallest id if unsalted."""
    endpoints = [
        np.stack([batch["left_id"].to_numpy(), batch["right_id"].to_numpy()])
        for batch in batches
    ]
    if not endpoints:
        return
    ids = np.hstack(endpoints).ravel().astype(np.int64)
    sort_keys = ids if salt is None else splitmix64(ids, salt).view(np.int64)
    precedence, first_idx, inverse_idx = np.unique(
        sort_keys, return_index=True, return_inverse=True
    )
    centres = find_component_roots(*inverse_idx.reshape(2, -1), len(first_idx))
    yield pa.record_batch(
        {
            "node": ids[first_idx],
            "centre": ids[first_idx][centres],
            "precedence": precedence[centres],
        }
    )
