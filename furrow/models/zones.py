"""Growing zones: k-means clusters of districts by crop mix.

MLlib's k-means draws its seeds by partition and tries only one start, so its zones change with the cluster and can
be poor. Here several starts are seeded with keyed draws and refined side by side. Every pass covers all districts,
and only centres leave the executors. Mixes and centres are sparse, so there may be any number of crops.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, min_by
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from furrow.functions.draws import SEED, keyed_uniform
from furrow.schemas import DISTRICT_KEY
from furrow.small_tables import local_table
from furrow.workspace import materialize

_ZONES = "state string, district string, crop_count int, cluster int, squared_distance double"
_SUMS = "start int, cluster int, crop bigint, share double, districts bigint, moved bigint, cost double"
_STARTS = 8
_MAX_PASSES = 100
_SETTLED_SHARE = 0.015
# Mixes nearer than this differ by floating-point noise alone.
_SAME_MIX = 1e-26


class _Centre(NamedTuple):
    """A mix: sorted crops and their shares."""

    crops: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, entries: Iterable[tuple[int, float]]) -> "_Centre":
        return cls(*map(np.array, zip(*sorted(entries))))


@dataclass(frozen=True)
class _Zoning:
    """The clusters of the districts nearest to each of the `centres`, and the clusters' `means`."""

    centres: list[_Centre]
    means: list[_Centre]


class _Step(NamedTuple):
    """The total squared distance of a zoning, the share of districts nearer to another mean, and what follows it."""

    cost: float
    moved_share: float
    successor: _Zoning | None


def growing_zones(mixes: DataFrame, count: int = 8, seed: int = SEED) -> DataFrame:
    """Each district's `cluster` and its `squared_distance` from the cluster's mean mix.

    Clusters are never empty, so there are fewer than `count` if there are fewer distinct mixes.
    """
    mixes = materialize(mixes, "district-mixes")
    seeds = _spread_seeds(mixes, count, seed)
    if not seeds:
        return local_table(mixes.sparkSession, [], _ZONES)
    zoning = _refine(mixes, seeds)

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = _Mixes(batch["mix"])
            clusters = _nearest(block.squared_distances(zoning.centres))
            distances = block.squared_distances(zoning.means)[
                clusters, np.arange(len(batch))
            ]
            found = {
                "crop_count": batch["mix"].value_lengths(),
                "cluster": clusters,
                "squared_distance": distances,
            }
            yield pa.record_batch(
                {**{name: batch[name] for name in DISTRICT_KEY}, **found}
            )

    return mixes.mapInArrow(assign, _ZONES)


class _Mixes:
    """One batch of sparse mixes."""

    def __init__(self, mixes: pa.Array):
        crops, self.shares = (column.to_numpy() for column in mixes.flatten().flatten())
        self.crops, self.columns = np.unique(crops, return_inverse=True)
        self.owners = np.repeat(np.arange(len(mixes)), mixes.value_lengths().to_numpy())

    def squared_distances(self, centres: list[_Centre]) -> np.ndarray:
        """A centres-by-districts matrix. It is summed from differences, so nearly equal mixes can be told apart."""
        rows = []
        for centre in centres:
            places = np.searchsorted(centre.crops, self.crops).clip(
                max=len(centre.crops) - 1
            )
            is_shared = (centre.crops[places] == self.crops)[self.columns]
            theirs = np.where(is_shared, centre.shares[places][self.columns], 0.0)
            lacks_crops = np.bincount(self.owners, is_shared) < len(centre.crops)
            lacking = np.maximum(
                centre.shares @ centre.shares - np.bincount(self.owners, theirs**2), 0.0
            )
            rows.append(
                np.bincount(self.owners, (self.shares - theirs) ** 2)
                + lacks_crops * lacking
            )
        return np.array(rows)

    def totals(self, chosen: np.ndarray) -> Iterator[tuple[int, float]]:
        """Each crop's summed share over the chosen districts."""
        entries = chosen[self.owners]
        sums = np.bincount(self.columns[entries], self.shares[entries], len(self.crops))
        return zip(self.crops[sums > 0].tolist(), sums[sums > 0].tolist())


def _nearest(distances: np.ndarray) -> np.ndarray:
    """Single precision hides the noise of summing in another order, so that ties always fall alike."""
    return distances.astype(np.float32).argmin(axis=0).astype(np.int32)


def _spread_seeds(mixes: DataFrame, count: int, seed: int) -> dict[int, list[_Centre]]:
    """k-means++ for every start: each pass draws a district by its squared distance from the earlier ones."""
    seeds: dict[int, list[_Centre]] = {}

    def earliest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = _Mixes(batch["mix"])
            draws = batch["draws"].flatten().to_numpy().reshape(len(batch), -1)
            for start, own_draws in enumerate(draws.T):
                odds = (
                    block.squared_distances(seeds[start]).min(axis=0)
                    if seeds
                    else np.ones(len(batch))
                )
                if len(open_rows := np.flatnonzero(odds > _SAME_MIX)):
                    waits = -np.log1p(-own_draws[open_rows]) / odds[open_rows]
                    winner = batch["mix"].take([open_rows[waits.argmin()]])
                    yield pa.record_batch(
                        {"start": [start], "wait": [waits.min()], "mix": winner}
                    )

    schema = (
        f"start bigint, wait double, mix {mixes.schema['mix'].dataType.simpleString()}"
    )
    for number in range(count):
        draws = array(
            *(
                keyed_uniform(DISTRICT_KEY, f"zone-{start}-{number}", seed)
                for start in range(_STARTS)
            )
        )
        winners = mixes.select("mix", draws.alias("draws")).mapInArrow(earliest, schema)
        if not (drawn := winners.groupBy("start").agg(min_by("mix", "wait")).collect()):
            break
        for start, mix in drawn:
            seeds.setdefault(start, []).append(_Centre.of(mix))
    return seeds


def _refine(mixes: DataFrame, seeds: Mapping[int, list[_Centre]]) -> _Zoning:
    """Lloyd's steps for all starts, until the cheapest has settled. A start that would lose a cluster drops out."""
    steps = _step(
        mixes, {start: _Zoning(centres, centres) for start, centres in seeds.items()}
    )
    for _ in range(_MAX_PASSES):
        zonings = {
            start: step.successor for start, step in steps.items() if step.successor
        }
        steps = _step(mixes, zonings)
        best = min(steps, key=lambda start: (np.float32(steps[start].cost), start))
        if steps[best].moved_share <= _SETTLED_SHARE or not any(
            step.successor for step in steps.values()
        ):
            break
    return zonings[best]


def _step(mixes: DataFrame, zonings: Mapping[int, _Zoning]) -> dict[int, _Step]:
    """Move every district to its nearest mean. Rows of sums without a crop hold a cluster's counts and cost."""
    schema = to_arrow_schema(StructType.fromDDL(_SUMS))

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block, rows = _Mixes(batch["mix"]), []
            for start, zoning in zonings.items():
                distances = block.squared_distances(zoning.means)
                before = _nearest(block.squared_distances(zoning.centres))
                after = _nearest(distances)
                costs = distances[before, np.arange(len(batch))]
                for cluster in np.unique(after).tolist():
                    chosen = after == cluster
                    moved = np.count_nonzero(before[chosen] != cluster)
                    rows.append(
                        (
                            start,
                            cluster,
                            None,
                            0.0,
                            np.count_nonzero(chosen),
                            moved,
                            costs[chosen].sum(),
                        )
                    )
                    rows += [
                        (start, cluster, crop, share, 0, 0, 0.0)
                        for crop, share in block.totals(chosen)
                    ]
            yield pa.record_batch(list(map(list, zip(*rows))), schema)

    partial = mixes.select("mix").mapInArrow(add_up, _SUMS)
    totals = (
        F.sum(name).alias(name) for name in ("share", "districts", "moved", "cost")
    )
    sums = partial.groupBy("start", "cluster", "crop").agg(*totals).collect()
    steps = {}
    for start, zoning in zonings.items():
        clusters = {
            row.cluster: row for row in sums if row.start == start and row.crop is None
        }
        shares = {cluster: [] for cluster in sorted(clusters)}
        for row in sums:
            if row.start == start and row.crop is not None:
                shares[row.cluster].append(
                    (row.crop, row.share / clusters[row.cluster].districts)
                )
        cost, moved, districts = np.sum(
            [(row.cost, row.moved, row.districts) for row in clusters.values()], axis=0
        )
        means = list(map(_Centre.of, shares.values()))
        successor = (
            _Zoning(zoning.means, means) if len(means) == len(zoning.means) else None
        )
        steps[start] = _Step(cost, moved / districts, successor)
    return steps
