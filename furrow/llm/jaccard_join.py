"""Exact Jaccard similarity self-join on word shingles, using parity sketches.

Similar sets differ in at most d shingles, where d depends on their sizes, so their sketches differ in at most
d cells. By the pigeonhole principle, their first d + k cells, in any common order, include k matching cells.
The join applies this prefix filter twice in every size band:

1. Deduplicate documents with identical shingle sets to one representative.
2. Run a fixed-order prefix filter to prune the many documents that share too few cells with the rest of the corpus.
3. Join the remaining documents on their d + 1 rarest cells, so boilerplate does not generate candidate pairs.
4. Verify pairs whose bit sketches are close enough against their full shingle sets.

No step introduces false negatives. Shingles are represented by 64-bit hashes.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    lit,
    posexplode,
    row_number,
    size,
    struct,
    xxhash64,
)

from furrow.llm.arrays import (
    to_binary_array,
    is_run_start,
    lengths_to_offsets,
    slice_by_text_bytes,
)
from furrow.llm.components import connected_components
from furrow.llm.frames import prepare_join_side, unnest_columns, nest_columns
from furrow.llm.sketches import (
    Similarity,
    bit_sketch,
    fold_and_stack_sketches,
    build_shingle_sets,
)
from furrow.llm.tiles import BLOCK_ROWS, build_tiles
from furrow.workspace import materialize, materialize_result

_SHINGLES_PER_FILTER_PARTITION = 4_000_000
_SHINGLES_PER_TILE_ROW = 8192
# The prefix filter extends each prefix by 2**band / 16 cells, so a set must share more than that many to pass.
_SURPLUS_DIVISOR = 16
_KNOWN_SHARED = 0
# The prefix filter identifies a sketch by its set's tag plus its band, which is stored in these low bits.
_BAND_MASK = 63

_SKETCH_SCHEMA = "id long, size int, shingles array<long>, bits binary, bands array<struct<needed int, cells array<long>>>"
_BANDS_TYPE = pa.list_(pa.struct({"needed": pa.int32(), "cells": pa.list_(pa.int64())}))


class JaccardJoin:
    """Find similar documents in a DataFrame with an integer `doc_id` and a `text`. Other columns are ignored.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text with fewer words than the shingle size
    yields one shingle. A null or blank text yields none and matches nothing. Texts are never truncated. Rows with
    a null id are dropped. Rows with the same id are treated as one document, using the text with the greatest
    hash. Empty input returns empty results.
    """

    def __init__(
        self,
        documents: DataFrame,
        similarity: Similarity = Similarity(),
        block_rows: int = BLOCK_ROWS,
    ):
        self._documents = documents
        self._similarity = similarity
        self._block_rows = block_rows
        texts = documents.filter(col("doc_id").isNotNull()).select(
            col("doc_id").cast("long").alias("id"),
            xxhash64("text").alias("text_hash"),
            "text",
        )
        self._copies = _group_identical_sets(texts, similarity)
        candidate_keys = _apply_prefix_filter(
            texts, self._copies.filter("id = representative"), similarity
        )
        candidates = texts.join(
            candidate_keys, ["id", "text_hash"], "left_semi"
        ).dropDuplicates(["id"])
        self._sketched = materialize(
            candidates.mapInArrow(partial(_build_sketches, similarity), _SKETCH_SCHEMA),
            "sketches",
        )
        neighbourhoods = materialize_result(
            lambda: _neighbourhoods(self._sketched), "neighbourhoods"
        )
        self._neighbourhoods = self._thin_crowds(neighbourhoods)

    def membership(self) -> DataFrame:
        """Return each document's `doc_id`, `n_shingles` and `representative` (minimum id with the same shingles)."""
        return self._copies.selectExpr(
            "id AS doc_id", "size AS n_shingles", "representative"
        )

    def links(self) -> DataFrame:
        """Return all similar pairs of representatives: `left_id` < `right_id`, `n_shared` shingles and `jaccard`."""
        members = self._neighbourhoods.withColumn("settled", lit(False))
        return self._verified(
            self._close_pairs(members, self._sketched.withColumn("label", col("id")))
        )

    def components(self) -> DataFrame:
        """Return each document's `doc_id`, `n_shingles` and `component_id` (minimum id in its connected component).

        This avoids enumerating all links. Each document is first verified against only its most central neighbour,
        which connects most of each near-duplicate cluster. Only pairs still in different components are then compared.
        """
        leaders = self._neighbourhoods.groupBy("id").agg(
            F.max(struct("centrality", "bucket")).alias("best")
        )
        leader_pairs = leaders.selectExpr(
            "best.bucket AS left_id", "id AS right_id"
        ).filter("left_id != right_id")
        leader_links = materialize(self._verified(leader_pairs), "first-links")
        clusters = connected_components(leader_links).withColumnRenamed("node", "id")
        labelled = self._sketched.join(clusters, "id", "left").withColumn(
            "label", coalesce("component_id", "id")
        )
        labelled = materialize(labelled.select("id", "label", "size", "bits"), "labels")
        members = (
            self._neighbourhoods.join(labelled.select("id", "label"), "id")
            .join(
                labelled.selectExpr("id AS bucket", "label AS leader_label"), "bucket"
            )
            .select(
                "bucket",
                "id",
                "weight",
                (col("label") == col("leader_label")).alias("settled"),
            )
        )
        remaining_links = self._verified(
            self._close_pairs(materialize(members, "members"), labelled)
        )
        components = connected_components(leader_links.unionByName(remaining_links))
        return (
            self.membership()
            .join(
                components.withColumnRenamed("node", "representative"),
                "representative",
                "left",
            )
            .select(
                "doc_id",
                "n_shingles",
                coalesce("component_id", "representative").alias("component_id"),
            )
        )

    def survivors(self) -> DataFrame:
        """Return the deduplicated input: one row per component, the one with the minimum id, with all its columns."""
        root_ids = (
            self.components().filter("doc_id = component_id").selectExpr("doc_id AS id")
        )
        root_keys = materialize(
            self._copies.join(root_ids, "id", "left_semi").select("id", "text_hash"),
            "survivors",
        )
        df = nest_columns(
            self._documents, id=col("doc_id").cast("long"), text_hash=xxhash64("text")
        )
        return unnest_columns(
            df.join(root_keys, ["id", "text_hash"], "left_semi").dropDuplicates(
                ["id", "text_hash"]
            )
        )

    def _thin_crowds(self, neighbourhoods: DataFrame) -> DataFrame:
        """Prune members of large buckets that have too many unshared shingles to match any other member.

        This skips comparisons for texts that only share a long passage or have diverged from a duplicate cluster.
        """
        large_buckets = (
            neighbourhoods.groupBy("bucket")
            .count()
            .filter(col("count") > self._block_rows)
        )
        if large_buckets.isEmpty():
            return neighbourhoods
        bucket_rows = neighbourhoods.join(
            materialize(large_buckets, "crowds"), "bucket"
        )
        members = materialize(
            bucket_rows.join(self._sketched, "id").select("bucket", "id", "size"),
            "crowd-members",
        )
        min_sizes = materialize(
            members.groupBy("bucket").agg(F.min("size").alias("smallest")),
            "smallest-members",
        )
        shingles = self._sketched.join(members, "id", "left_semi").select(
            "id", explode("shingles").alias("shingle")
        )
        doc_freqs = shingles.groupBy("shingle").agg(
            F.count("*").alias("holders"), F.min("id").alias("id")
        )
        unshared_counts = (
            doc_freqs.filter("holders = 1")
            .groupBy("id")
            .agg(F.count("*").alias("private"))
        )
        max_intersection = expr("size - private")
        min_union = expr("smallest + private")
        member_stats = members.join(unshared_counts, "id").join(min_sizes, "bucket")
        dissimilar = member_stats.filter(
            100 * max_intersection < self._similarity.percent * min_union
        )
        return materialize(
            neighbourhoods.join(dissimilar, ["bucket", "id"], "left_anti"),
            "thinned-neighbourhoods",
        )

    def _close_pairs(self, members: DataFrame, labelled: DataFrame) -> DataFrame:
        tiles = build_tiles(
            members, labelled.select("id", "label", "size", "bits"), self._block_rows
        )
        return tiles.mapInArrow(
            partial(_filter_pairs_by_sketch, self._similarity),
            "left_id long, right_id long",
        ).distinct()

    def _verified(self, pairs: DataFrame) -> DataFrame:
        sets = self._sketched.select("id", "shingles")
        joined = pairs.join(sets.toDF("right_id", "right_set"), "right_id")
        joined = joined.join(sets.toDF("left_id", "left_set"), "left_id")
        # Wrapping the intersection in explode stops Spark from recomputing it for each reference to the column.
        overlaps = joined.select(
            "left_id",
            "right_id",
            (size("left_set") + size("right_set")).alias("both_sizes"),
            explode(
                array(size(array_intersect("left_set", "right_set")).cast("long"))
            ).alias("n_shared"),
        )
        intersection = col("n_shared")
        union = col("both_sizes") - col("n_shared")
        similar = overlaps.filter(
            100 * intersection >= self._similarity.percent * union
        )
        return similar.select(
            "left_id", "right_id", intersection, (intersection / union).alias("jaccard")
        )


def _fingerprint_shingles(shingles: np.ndarray) -> tuple[int, int]:
    """Return the (tag, checksum) fingerprint that identifies a shingle set."""
    tag, checksum = np.frombuffer(
        xxhash.xxh3_128_digest(shingles.tobytes()), np.int64
    ).tolist()
    return tag & ~_BAND_MASK, checksum


def _group_identical_sets(texts: DataFrame, similarity: Similarity) -> DataFrame:
    def compute_profiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_text_bytes(batches):
            sets = build_shingle_sets(batch["text"], similarity.words)
            signatures = np.array(
                [(len(shingles), *_fingerprint_shingles(shingles)) for shingles in sets]
            )
            yield pa.record_batch(
                [batch["id"], batch["text_hash"], *signatures.T], names
            )

    names = ["id", "text_hash", "size", "tag", "check"]
    row_profiles = texts.mapInArrow(
        compute_profiles, ", ".join(f"`{name}` long" for name in names)
    )
    deduplicated = row_profiles.groupBy("id").agg(
        F.max(struct(*names[1:])).alias("chosen")
    )
    profiles = materialize(deduplicated.select("id", "chosen.*"), "profiles")
    groups = (
        profiles.filter("size > 0")
        .groupBy("tag", "check")
        .agg(F.min("id").alias("first"), F.count("*").alias("n"))
    )
    grouped = profiles.join(
        materialize(groups.filter("n > 1"), "copied-sets"), ["tag", "check"], "left"
    )
    return materialize(
        grouped.select(*names[:-1], coalesce("first", "id").alias("representative")),
        "copies",
    )


def _apply_prefix_filter(
    texts: DataFrame, profiles: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the keys of documents whose number of shared prefix cells exceeds their prefix surplus.

    This is the only step whose shuffle scales with the word count of the whole corpus. Cells are truncated to
    32 bits and shuffled in packed arrays. Partition sizes are bounded, so truncation adds only a few false positives.
    """
    n_shingles = profiles.agg(F.sum("size")).first()[0] or 0
    n_parts = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_shingles / _SHINGLES_PER_FILTER_PARTITION),
    )
    partition_cells = partial(_partition_prefix_cells, similarity, n_parts)
    # Sort the rows so that partition assignment stays deterministic across task retries.
    sorted_texts = texts.sortWithinPartitions("text_hash").select("text")
    packed = sorted_texts.mapInArrow(
        partition_cells, "part long, cells binary, owners binary"
    )
    shared_counts = (
        packed.groupBy("part")
        .applyInArrow(_find_shared_cell_owners, "owner long")
        .groupBy("owner")
        .count()
    )
    surplus = expr(f"shiftleft(1L, int(owner & {_BAND_MASK})) div {_SURPLUS_DIVISOR}")
    tags = shared_counts.filter(col("count") > surplus).select(
        col("owner").bitwiseAND(~_BAND_MASK).alias("tag")
    )
    return prepare_join_side(
        profiles.join(tags, "tag", "left_semi").select("id", "text_hash"), "suspects"
    )


def _partition_prefix_cells(
    similarity: Similarity, n_parts: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_text_bytes(batches):
        prefixes = {}
        for shingles in filter(
            len, build_shingle_sets(batch["text"], similarity.words)
        ):
            for band, max_differences in similarity.bands(len(shingles)):
                count = max_differences + 1 + (1 << band) // _SURPLUS_DIVISOR
                prefixes[_fingerprint_shingles(shingles)[0] + band] = (
                    similarity.cell_keys(shingles, band, count)[:count]
                )
        if not prefixes:
            continue
        keys = np.concatenate(list(prefixes.values()))
        owners = np.repeat(list(prefixes), list(map(len, prefixes.values())))
        parts = (((keys >> 32) * n_parts) >> 32).view(np.int64)
        cells = keys.astype(np.uint32)
        # Two occurrences prove that a cell is shared. Partition the rest by owner to avoid skew from frequent cells.
        order = np.argsort(keys)
        extra_indices = order[2:][keys[order[2:]] == keys[order[:-2]]]
        parts[extra_indices], cells[extra_indices] = (
            owners[extra_indices] >> 32
        ) % n_parts, _KNOWN_SHARED
        order = np.argsort(parts.astype(np.min_scalar_type(n_parts)), kind="stable")
        bounds = np.append(np.flatnonzero(is_run_start(parts[order])), len(order))
        columns = [
            parts[order[bounds[:-1]]],
            to_binary_array(cells[order], bounds),
            to_binary_array(owners[order], bounds),
        ]
        yield pa.record_batch(columns, ["part", "cells", "owners"])


def _find_shared_cell_owners(part: pa.Table) -> pa.Table:
    """Return one `owner` row for each occurrence of a cell that also appears in another set."""
    cells = np.frombuffer(b"".join(part["cells"].to_pylist()), np.uint32)
    order = np.argsort(cells)
    cells = cells[order]
    owners = np.frombuffer(b"".join(part["owners"].to_pylist()), np.int64)[order]
    starts = np.flatnonzero(is_run_start(cells))
    is_shared = np.minimum.reduceat(owners, starts) < np.maximum.reduceat(
        owners, starts
    )
    is_shared |= cells[starts] == _KNOWN_SHARED
    return pa.table(
        {"owner": owners[np.repeat(is_shared, np.diff(starts, append=len(cells)))]}
    )


def _build_sketches(
    similarity: Similarity, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_bands(shingles: np.ndarray) -> list[tuple[int, np.ndarray]]:
        return [
            (
                max_differences + 1,
                similarity.cell_keys(shingles, band, max_differences + 1).view(
                    np.int64
                ),
            )
            for band, max_differences in similarity.bands(len(shingles))
        ]

    for batch in slice_by_text_bytes(batches):
        sets = build_shingle_sets(batch["text"], similarity.words)
        sizes = np.fromiter(map(len, sets), np.int32)
        yield pa.record_batch(
            {
                "id": batch["id"],
                "size": sizes,
                "shingles": pa.ListArray.from_arrays(
                    lengths_to_offsets(sizes), np.concatenate(sets).view(np.int64)
                ),
                "bits": pa.array(map(bit_sketch, sets), pa.binary()),
                "bands": pa.array(map(build_bands, sets), _BANDS_TYPE),
            }
        )


def _neighbourhoods(sketches: DataFrame) -> DataFrame:
    """Assign documents to buckets so that every similar pair shares at least one bucket.

    Documents with the same rare cell form a bucket, keyed by its leader (the most central member). Buckets with the
    same leader are merged, so two near-duplicates are compared once or twice instead of once per cell.
    """
    bands = sketches.select("id", posexplode("bands").alias("band", "sketch"))
    with_counts = bands.select("id", "band", "sketch.*").withColumn(
        "held", size("cells")
    )
    cells = with_counts.withColumn("cell", explode("cells")).drop("cells")
    shared = materialize(
        cells.groupBy("cell").agg(F.count("*").alias("holders")).filter("holders > 1"),
        "shared-cells",
    )
    window = Window.partitionBy("id", "band").orderBy(desc("holders"), "cell")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = cells.join(shared, "cell").withColumns(
        {
            "place": row_number().over(window),
            "centrality": F.sum("holders").over(full_window) / col("held"),
        }
    )
    rarest = materialize(
        ranked.filter("place > held - needed").select(
            "cell", "id", "held", "centrality"
        ),
        "cells",
    )
    leaders = rarest.groupBy("cell").agg(
        F.max(struct("centrality", "id", "held")).alias("leader")
    )
    weight = 1 + floor(col("leader.held") / _SHINGLES_PER_TILE_ROW)
    joined = rarest.select("cell", "id").join(materialize(leaders, "leaders"), "cell")
    return joined.select(
        col("leader.id").alias("bucket"),
        "leader.centrality",
        weight.alias("weight"),
        "id",
    ).distinct()


def _filter_pairs_by_sketch(
    similarity: Similarity, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the pairs in each tile that have different labels and pass the size and Hamming distance filters."""
    for batch in batches:
        for left, right in zip(batch["left"], batch["right"]):
            members = pa.concat_arrays([left.values, right.values])
            ids, labels, sizes = (
                members.field(name).to_numpy().astype(np.int64)
                for name in ("id", "label", "size")
            )
            bits = fold_and_stack_sketches(members.field("bits").to_pylist())
            mask = np.zeros((len(left), len(members)), bool)
            for i in range(len(left)):
                others = slice(len(left) if len(right) else i + 1, None)
                distances = np.bitwise_count(bits[others] ^ bits[i]).sum(
                    axis=1, dtype=np.int64
                )
                min_differences = np.maximum(distances, abs(sizes[others] - sizes[i]))
                within_threshold = min_differences <= similarity.most_differences(
                    sizes[others] + sizes[i]
                )
                mask[i, others] = within_threshold & (labels[others] != labels[i])
            if mask.any():
                yield pa.record_batch(
                    list(np.sort(ids[np.stack(mask.nonzero())], axis=0)),
                    ["left_id", "right_id"],
                )
