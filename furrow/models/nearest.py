"""An exact k-nearest-neighbour join with disk usage proportional to its input size.

Each group's candidates are partitioned into cells of bounded size by a k-d tree. A query first searches its own cell
to get an upper bound on its match distances, then every other cell whose bounding box is within that bound.
Each task applies the same pruning to the blocks of its cell, so queries are shuffled per cell rather than per block.

In low dimensions, most queries only search their own cell. In high dimensions, bounding boxes prune little and runtime
approaches quadratic. Cross-cell probes therefore run in passes, each freeing its shuffle files before the next begins.
"""

import functools
import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from furrow.operators.ranking import top_n_per_group
from furrow.small_tables import broadcast_if_small
from furrow.workspace import materialize

BLOCK_POINTS = 256
# Number of blocks per cell.
FAN_OUT = 256
VISITS_PER_QUERY_AND_PASS = 2
MIN_VISITS_PER_PASS = 500_000

_MIN_QUERY_BATCH_SIZE = 4096
_SAMPLE_PER_CELL = 64
_MAX_SAMPLE = 100_000
_TOLERANCE_FACTOR = 1 - 1e-12

# Returns the pairwise squared distance matrix between query and candidate `detail` (or `point`) values.
DistanceFunction = Callable[[pa.Array, pa.Array], np.ndarray]
# Maps each multi-cell group to its bounding boxes, as (cell ID, lower corner, upper corner).
_BoundingBoxes = dict[int, list[tuple[int, list[float], list[float]]]]


class _Cut(NamedTuple):
    """A k-d tree node whose leaves are partition IDs. `draw` (the ID hash) breaks ties so duplicates split too."""

    axis: int
    value: float
    draw: int
    below: "_Cut | int"
    above: "_Cut | int"


def squared_euclidean(queries: pa.Array, candidates: pa.Array) -> np.ndarray:
    return sum(
        np.subtract.outer(*coords) ** 2
        for coords in zip(_to_matrix(queries).T, _to_matrix(candidates).T)
    )


def find_k_nearest(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    distance_fn: DistanceFunction = squared_euclidean,
) -> DataFrame:
    """Return each query's `k` nearest candidates in its group as `query`, `candidate`, `squared_distance` and `rank`.

    Both inputs need a `group`, a unique `id` and a `point`, plus `detail` if `distance_fn` takes other input.
    Points are equal-length arrays whose squared Euclidean distance must be a lower bound on `distance_fn`. Ties are
    broken arbitrarily. Both inputs are scanned several times, so they should be materialized.
    """
    hash_cols = {"group": xxhash64("group"), "draw": xxhash64("id")}
    trees, n_dims = _fit_kd_trees(candidates.withColumns(hash_cols))
    queries, candidates = (
        _with_cell(df.withColumns(hash_cols), trees) for df in (queries, candidates)
    )
    boxes = (
        _compute_bounding_boxes(
            candidates.where(col("group").isin(list(trees))), n_dims
        )
        if trees
        else {}
    )
    n_queries = queries.count()
    initial_df = materialize(
        _search_cells(queries, n_queries, candidates, k, distance_fn, boxes),
        "home-matches",
    )

    resolved_df = initial_df.where(size("reach") == 0).select(
        "id", posexplode(sort_array("found"))
    )
    resolved_df = resolved_df.selectExpr(
        "id AS query", "col.candidate", "col.squared_distance", "pos + 1 AS rank"
    )
    n_probes = initial_df.agg(F.sum(size("reach"))).first()[0]
    if not n_probes:
        return resolved_df

    unresolved_df = initial_df.where(size("reach") > 0)
    limit = get("found.squared_distance", k - 1).alias("limit")
    probes_df = unresolved_df.select(
        "id", "luggage.*", limit, explode("reach").alias("cell")
    )
    n_passes = math.ceil(
        n_probes / max(VISITS_PER_QUERY_AND_PASS * n_queries, MIN_VISITS_PER_PASS)
    )
    match_dfs = [unresolved_df.select("id", inline("found"))]
    for pass_index in range(n_passes):
        pass_df = probes_df.where(
            pmod(col("group") % n_passes + col("cell"), lit(n_passes)) == pass_index
        )
        pass_matches_df = _search_cells(
            pass_df, n_probes // n_passes, candidates, k, distance_fn, {}
        )
        match_dfs.append(
            materialize(
                pass_matches_df.select("id", inline("found")), "further-matches"
            )
        )
    matches_df = functools.reduce(DataFrame.union, match_dfs).selectExpr(
        "id AS query", "candidate", "squared_distance"
    )
    return resolved_df.unionByName(
        top_n_per_group(matches_df, ["query"], ["squared_distance", "candidate"], k)
    )


def _fit_kd_trees(candidates: DataFrame) -> tuple[dict[int, _Cut], int]:
    """Return a k-d tree for each group too large for one cell, and the number of dimensions.

    Trees are fitted on a sample of up to roughly `_MAX_SAMPLE` points. Sampling affects cell sizes, not distances.
    """
    cell_size = BLOCK_POINTS * FAN_OUT
    step = max(
        1, cell_size // _SAMPLE_PER_CELL, math.ceil(candidates.count() / _MAX_SAMPLE)
    )
    sample = (
        candidates.where(col("draw") % step == 0)
        .select("group", "draw", "point")
        .toArrow()
        .sort_by("draw")
    )
    if not len(sample):
        return {}, 0
    points = _to_matrix(sample["point"].combine_chunks())
    id_hashes = sample["draw"].to_numpy()
    trees = {}
    for group, indices in _group_indices_by_value(sample["group"].to_numpy()):
        if (
            n_cells := min(math.ceil(len(indices) * step / cell_size), len(indices))
        ) > 1:
            trees[group] = _build_kd_tree(
                points[indices], id_hashes[indices], range(n_cells)
            )
    return trees, points.shape[1]


def _with_cell(df: DataFrame, trees: dict[int, _Cut]) -> DataFrame:
    @arrow_udf("int")
    def assign_cell(
        groups: pa.Array, points: pa.Array, id_hashes: pa.Array
    ) -> pa.Array:
        cells = np.zeros(len(groups), np.int32)
        coords = _to_matrix(points)
        for group, group_indices in _group_indices_by_value(groups.to_numpy()):
            for cell, indices in _partition_points(
                trees.get(group, 0), coords, id_hashes.to_numpy(), group_indices
            ):
                cells[indices] = cell
        return pa.array(cells)

    # Keep the join key non-nullable, or Spark's inferred null filter would evaluate the UDF a second time.
    return df.withColumn(
        "cell",
        coalesce(assign_cell("group", "point", "draw"), lit(0)) if trees else lit(0),
    )


def _compute_bounding_boxes(candidates: DataFrame, n_dims: int) -> _BoundingBoxes:
    corners = (
        array(*(agg_fn(col("point")[axis]) for axis in range(n_dims)))
        for agg_fn in (F.min, F.max)
    )
    boxes = {}
    for group, *box in candidates.groupBy("group", "cell").agg(*corners).collect():
        boxes.setdefault(group, []).append(tuple(box))
    return boxes


def _search_cells(
    queries: DataFrame,
    n_queries: int,
    candidates: DataFrame,
    k: int,
    distance_fn: DistanceFunction,
    boxes: _BoundingBoxes,
) -> DataFrame:
    """Return each query's `id` and the top `k` matches (`found`) in its `cell`, below its optional distance `limit`.

    `reach` lists the other cells in `boxes` that could hold closer matches, and `luggage` holds the query columns
    needed to probe them. To handle skew, a cell's queries are salted into batches (`parcel`) and its candidates are
    replicated per batch. Batches are roughly cell-sized, or smaller if `n_queries` would otherwise leave cores idle.
    """
    join_keys = ["group", "cell"]
    block_size = BLOCK_POINTS
    queries_per_task = n_queries // (
        2 * queries.sparkSession.sparkContext.defaultParallelism
    )
    batch_size = min(
        max(queries_per_task, _MIN_QUERY_BATCH_SIZE), BLOCK_POINTS * FAN_OUT
    )
    n_batches = greatest(F.round(count("*") / batch_size).cast("long"), lit(1))
    batch_counts_df = broadcast_if_small(
        queries.groupBy(join_keys).agg(n_batches.alias("parcels"))
    )
    salted = queries.join(batch_counts_df, join_keys).withColumn(
        "parcel", pmod("draw", "parcels")
    )
    replicated = candidates.join(batch_counts_df, join_keys).withColumn(
        "parcel", explode(sequence(lit(0), col("parcels") - 1))
    )

    payload_cols = [
        name for name in ("group", "draw", "point", "detail") if name in queries.columns
    ]
    candidate = lit(None).cast(candidates.schema.toNullable()["id"].dataType)
    match = struct(lit(0.0).alias("squared_distance"), candidate.alias("candidate"))
    output_cols = {
        "found": array(match),
        "reach": array("cell"),
        "luggage": struct(*payload_cols),
    }
    schema = (
        queries.withColumns(output_cols).select("id", *output_cols).schema.toNullable()
    )
    arrow_schema = to_arrow_schema(schema)

    def search_cell(
        key: tuple[pa.Scalar, ...], query_table: pa.Table, candidate_table: pa.Table
    ) -> pa.Table:
        if not len(query_table) or not len(candidate_table):
            return arrow_schema.empty_table()
        query_table = query_table.sort_by("draw")
        candidate_table = candidate_table.sort_by("draw")
        distances, indices = _find_top_k_matches(
            query_table, candidate_table, k, distance_fn, block_size
        )
        matches = {
            "squared_distance": distances[indices >= 0],
            "candidate": candidate_table["id"].take(indices[indices >= 0]),
        }

        other_boxes = [
            box for box in boxes.get(key[0].as_py(), []) if box[0] != key[1].as_py()
        ]
        probe_cells = _find_cells_in_range(
            _to_matrix(query_table["point"].combine_chunks()),
            distances[:, -1],
            other_boxes,
        )
        unresolved_indices = pa.array(
            np.arange(len(query_table)),
            mask=probe_cells.value_lengths().to_numpy() == 0,
        )
        match_lists = _to_list_array(
            (indices >= 0).sum(axis=1), _to_struct_array(pa.table(matches))
        )
        columns = [
            query_table["id"],
            match_lists,
            probe_cells,
            _to_struct_array(query_table.select(payload_cols)).take(unresolved_indices),
        ]
        return pa.table(columns, arrow_schema.names).cast(arrow_schema)

    # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
    salted, replicated = (
        df.toDF(*df.columns).groupBy(*join_keys, "parcel")
        for df in (salted, replicated)
    )
    return salted.cogroup(replicated).applyInArrow(search_cell, schema)


def _find_top_k_matches(
    queries: pa.Table,
    candidates: pa.Table,
    k: int,
    distance_fn: DistanceFunction,
    block_size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the squared distances (ascending) and row indices of each query's `k` nearest candidates.

    Unfilled slots have index -1 and hold the query's limit. A missing limit is NaN, which sorts after every distance.
    """
    input_col = "detail" if "detail" in queries.column_names else "point"
    query_points, candidate_points = (
        _to_matrix(table["point"].combine_chunks()) for table in (queries, candidates)
    )
    query_values, candidate_values = (
        table[input_col].combine_chunks() for table in (queries, candidates)
    )
    limits = (
        queries["limit"].to_numpy()
        if "limit" in queries.column_names
        else np.full(len(query_points), np.nan)
    )
    best_distances = np.repeat(limits[:, np.newaxis], k, axis=1)
    best_indices = np.full((len(query_points), k), -1)

    def update_top_k(query_indices: np.ndarray, block: np.ndarray) -> None:
        for start in range(0, len(query_indices), block_size):
            batch = query_indices[start : start + block_size]
            distances = distance_fn(
                query_values.take(batch), candidate_values.take(block)
            )
            block_top_k = distances.argpartition(min(k, len(block)) - 1, axis=1)[:, :k]
            merged_distances = np.hstack(
                [
                    best_distances[batch],
                    np.take_along_axis(distances, block_top_k, axis=1),
                ]
            )
            order = merged_distances.argsort(axis=1, kind="stable")[:, :k]
            best_distances[batch] = np.take_along_axis(merged_distances, order, axis=1)
            best_indices[batch] = np.take_along_axis(
                np.hstack([best_indices[batch], block[block_top_k]]), order, axis=1
            )

    id_hashes = candidates["draw"].to_numpy()
    tree = _build_kd_tree(
        candidate_points,
        id_hashes,
        range(math.ceil(len(candidate_points) / block_size)),
    )
    blocks = dict(
        _partition_points(
            tree, candidate_points, id_hashes, np.arange(len(candidate_points))
        )
    )
    initial_block_ids = np.full(len(query_points), -1)
    for block_id, query_indices in _partition_points(
        tree, query_points, queries["draw"].to_numpy(), np.arange(len(query_points))
    ):
        if block_id in blocks:
            initial_block_ids[query_indices] = block_id
            update_top_k(query_indices, blocks[block_id])

    nonzero_axes = query_points.any(axis=0) | candidate_points.any(axis=0)
    query_points = query_points.compress(nonzero_axes, axis=1)
    candidate_points = candidate_points.compress(nonzero_axes, axis=1)
    coords_by_axis = query_points.T.copy()
    # The product of these matrices gives pairwise squared distances, slightly underestimated to allow for rounding.
    left = np.column_stack(
        [
            -2 * query_points,
            _TOLERANCE_FACTOR * np.square(query_points).sum(axis=1),
            np.ones(len(query_points)),
        ]
    )
    right = np.column_stack(
        [
            candidate_points,
            np.ones(len(candidate_points)),
            _TOLERANCE_FACTOR * np.square(candidate_points).sum(axis=1),
        ]
    )
    for block_id, block in blocks.items():
        query_indices = _find_points_in_range(
            coords_by_axis,
            best_distances[:, -1],
            candidate_points[block].min(axis=0),
            candidate_points[block].max(axis=0),
        )
        query_indices = query_indices[initial_block_ids[query_indices] != block_id]
        batches = np.array_split(query_indices, len(query_indices) // block_size + 1)
        lower_bounds = np.concatenate(
            [(right[block] @ left[batch].T).min(axis=0) for batch in batches]
        )
        update_top_k(
            query_indices[
                ~(
                    np.isfinite(lower_bounds)
                    & (lower_bounds >= best_distances[query_indices, -1])
                )
            ],
            block,
        )
    return best_distances, best_indices


def _find_cells_in_range(
    points: np.ndarray, limits: np.ndarray, boxes: list[tuple]
) -> pa.Array:
    coords_by_axis = points.T.copy()
    indices_by_cell = [
        _find_points_in_range(coords_by_axis, limits, low, high)
        for _, low, high in boxes
    ]
    cells = np.array([cell for cell, _, _ in boxes], np.int32).repeat(
        np.fromiter(map(len, indices_by_cell), int)
    )
    indices = np.concatenate([np.empty(0, int), *indices_by_cell])
    return _to_list_array(
        np.bincount(indices, minlength=len(points)), pa.array(cells[indices.argsort()])
    )


def _find_points_in_range(
    coords_by_axis: np.ndarray, limits: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return the indices of points that have no limit or whose squared distance to the box is below their limit."""
    squared_distances = sum(
        np.square(values - values.clip(*bounds))
        for values, *bounds in zip(coords_by_axis, low, high)
    )
    return np.flatnonzero(~(squared_distances >= limits * _TOLERANCE_FACTOR))


def _build_kd_tree(
    points: np.ndarray, id_hashes: np.ndarray, leaf_ids: range
) -> _Cut | int:
    """Build a k-d tree with equally sized leaves, splitting each node on its highest-variance axis."""
    if len(leaf_ids) == 1:
        return leaf_ids[0]
    axis = int(points.var(axis=0).argmax())
    mid = len(leaf_ids) // 2
    below, above = np.split(
        np.lexsort((id_hashes, points[:, axis])), [len(points) * mid // len(leaf_ids)]
    )
    subtrees = _build_kd_tree(
        points[below], id_hashes[below], leaf_ids[:mid]
    ), _build_kd_tree(points[above], id_hashes[above], leaf_ids[mid:])
    return _Cut(
        axis, float(points[above[0], axis]), int(id_hashes[above[0]]), *subtrees
    )


def _partition_points(
    node: _Cut | int, points: np.ndarray, id_hashes: np.ndarray, indices: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Partition `indices` by k-d tree leaf, yielding (leaf ID, row indices) for each non-empty leaf."""
    if not len(indices):
        return
    if isinstance(node, int):
        yield node, indices
        return
    values = points[indices, node.axis]
    is_below = np.where(
        values == node.value, id_hashes[indices] < node.draw, values < node.value
    )
    yield from _partition_points(node.below, points, id_hashes, indices[is_below])
    yield from _partition_points(node.above, points, id_hashes, indices[~is_below])


def _group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = values.argsort(kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return zip(distinct.tolist(), np.split(order, starts[1:]))


def _to_matrix(points: pa.Array) -> np.ndarray:
    return points.flatten().to_numpy().reshape(len(points), -1)


def _to_struct_array(table: pa.Table) -> pa.Array:
    return pa.StructArray.from_arrays(
        [column.combine_chunks() for column in table.columns], table.column_names
    )


def _to_list_array(lengths: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)), values)
