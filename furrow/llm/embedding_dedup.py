"""Near-duplicate embedding detection with random-hyperplane locality-sensitive hashing (LSH).

Each hash table hashes a vector to the signs of its random projections. Vectors with the same hash form a bucket,
whose leader is its minimum id. Buckets with the same leader are merged and compared by exact cosine similarity, so
near-duplicates are shuffled once or twice instead of once per table. To avoid double counting, a pair is counted
only under the leader of its first shared bucket.

Tasks emit only each vector's link count and a spanning forest, never the full list of pairs.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from furrow.llm.components import connected_components, find_component_roots
from furrow.llm.tiles import BLOCK_ROWS, build_tiles
from furrow.llm.vectors import as_matrix, group_by_dimension, normalize_rows, is_usable
from furrow.workspace import materialize, materialize_result

MIN_COSINE = 0.98
MISS_RATE = 1e-4

# Minimum per-table collision probability of a similar pair. Keeps the table count low at any size and threshold.
_MIN_COLLISION_PROBABILITY = 0.1
_MAX_HASH_BITS = 62
# Shuffle hashes for this many tables at a time, so shuffle disk usage does not grow with the table count.
_TABLES_PER_PASS = 16


@dataclass(frozen=True)
class SignHashing:
    """Random-hyperplane LSH with `n_tables` hash tables of `n_bits` sign bits each."""

    n_bits: int
    n_tables: int
    seed: int

    @classmethod
    def sized_for(
        cls, n_vectors: int, min_cosine: float, miss_rate: float, seed: int = 0
    ) -> "SignHashing":
        """Choose enough bits to separate unrelated vectors, and enough tables to meet the target miss rate."""
        bit_match_prob = 1 - max(math.acos(min_cosine), 1e-6) / math.pi
        max_bits = int(math.log(_MIN_COLLISION_PROBABILITY) / math.log(bit_match_prob))
        n_bits = min(n_vectors.bit_length() + 2, max_bits, _MAX_HASH_BITS)
        return cls(
            n_bits,
            math.ceil(math.log(miss_rate) / math.log1p(-(bit_match_prob**n_bits))),
            seed,
        )

    def add_hashes(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (rows for batch in batches for rows in group_by_dimension(batch)):
            unit_vectors, _ = normalize_rows(as_matrix(rows["embedding"]))
            planes = np.random.default_rng(self.seed).normal(
                size=(self.n_tables, unit_vectors.shape[1], self.n_bits)
            )
            hashes = np.stack(
                [
                    (unit_vectors @ table > 0) @ (1 << np.arange(self.n_bits))
                    for table in planes
                ],
                axis=1,
            )
            offsets = np.arange(len(rows) + 1) * self.n_tables
            yield rows.append_column(
                "hashes", pa.ListArray.from_arrays(offsets, hashes.ravel())
            )


def find_embedding_duplicates(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    group_col: str | None = "label",
    miss_rate: float = MISS_RATE,
    seed: int = 0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return `n_links`, `component_id` (the minimum id in the connected component) and `kept` for each `vec_id`.

    Two rows are linked if they have the same non-null value in `group_col`, and their `embedding` vectors have the
    same dimension and a double-precision cosine similarity of at least `min_cosine`. There are no false positives.
    A pair at the threshold is missed with probability `miss_rate`, closer pairs less often, exact duplicates never.

    Vectors that are null, zero, or contain a null or non-finite element have no links. Rows with a null id are
    dropped. For duplicate ids, the comparable row with the greatest hash is used. Other columns are ignored, and
    empty input returns an empty result.
    """
    if not (0 < min_cosine <= 1 and 0 < miss_rate < 1):
        raise ValueError(
            "The cosine must be above 0 and at most 1, and the miss rate between 0 and 1."
        )
    group = (col(group_col) if group_col else lit(0)).alias("group")
    inputs = embeddings.select(
        col("vec_id").cast("long").alias("id"), "embedding", group
    ).filter("id IS NOT NULL")
    digest = struct(
        *(
            xxhash64(lit(half), "group", "embedding").alias(half)
            for half in ("high", "low")
        )
    )
    is_comparable = is_usable(col("embedding")) & col("group").isNotNull()
    vectors = inputs.withColumn("digest", when(is_comparable, digest))
    digests = materialize(
        vectors.groupBy(col("id").alias("vec_id")).agg(F.max("digest").alias("digest")),
        "digests",
    )
    by_digest = digests.filter("digest IS NOT NULL").groupBy("digest")
    canonical = materialize(
        by_digest.agg(F.min("vec_id").alias("id"), count("*").alias("copies")),
        "originals",
    )

    lsh = SignHashing.sized_for(digests.count(), min_cosine, miss_rate, seed)
    deduplicated = (
        vectors.join(canonical, ["id", "digest"])
        .dropDuplicates(["id", "digest"])
        .drop("digest")
    )
    candidates = materialize_result(
        lambda: _find_candidates(deduplicated, lsh), "suspects"
    )
    members = candidates.select(
        "id", explode(array_distinct("leaders")).alias("bucket")
    )
    tiles = build_tiles(
        members.withColumns({"weight": lit(1), "settled": lit(False)}),
        candidates,
        block_rows,
    )
    matches = tiles.mapInArrow(
        partial(_compare_tiles, min_cosine), "id long, n_links long, root long"
    )
    matches = materialize(matches, "close-vectors")

    components = connected_components(
        matches.selectExpr("root AS left_id", "id AS right_id")
    )
    link_counts = canonical.join(
        matches.groupBy("id").agg(F.sum("n_links").alias("n_links")), "id", "left"
    )
    with_components = link_counts.join(
        components.withColumnRenamed("node", "id"), "id", "left"
    )
    result = digests.join(with_components, "digest", "left").selectExpr(
        "vec_id",
        "nvl(n_links, 0) + nvl(copies - 1, 0) AS n_links",
        "coalesce(component_id, id, vec_id) AS component_id",
    )
    return result.withColumn("kept", col("vec_id") == col("component_id"))


def _find_candidates(vectors: DataFrame, lsh: SignHashing) -> DataFrame:
    """Return the vectors that collide in at least one hash table, with their bucket `leaders` for all tables."""
    hashed_schema = vectors.withColumn("hashes", lit(None).cast("array<long>")).schema
    with_hashes = vectors.mapInArrow(lsh.add_hashes, hashed_schema).withColumn(
        "length", size("embedding")
    )
    hashed = materialize(with_hashes, "hashes")
    keys = ["group", "length", "table", "hash"]

    def find_collisions(first_table: int) -> DataFrame:
        hashes = posexplode(F.slice("hashes", first_table + 1, _TABLES_PER_PASS)).alias(
            "table", "hash"
        )
        entries = hashed.select("id", "group", "length", hashes)
        shared = (
            entries.groupBy(keys)
            .agg(F.min("id").alias("leader"), count("*").alias("size"))
            .filter("size > 1")
        )
        joined = entries.join(materialize(shared.drop("size"), "shared-buckets"), keys)
        return materialize(
            joined.select("id", (col("table") + first_table).alias("table"), "leader"),
            "meetings",
        )

    hits = reduce(
        DataFrame.unionByName,
        map(find_collisions, range(0, lsh.n_tables, _TABLES_PER_PASS)),
    )
    by_id = hits.groupBy("id").agg(
        map_from_entries(collect_list(struct("table", "leader"))).alias("leader_in")
    )
    tables = sequence(lit(0), lit(lsh.n_tables - 1))
    leaders = transform(
        tables, lambda table: coalesce(try_element_at("leader_in", table), "id")
    )
    return hashed.join(materialize(by_id, "leaders"), "id").select(
        "id", "copies", "embedding", leaders.alias("leaders")
    )


def _compare_tiles(
    min_cosine: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tiles = zip(batch["bucket"].to_pylist(), batch["left"], batch["right"])
        results = [
            _find_edges_in_tile(leader, left.values, right.values, min_cosine)
            for leader, left, right in tiles
        ]
        yield pa.record_batch(list(np.hstack(results)), ["id", "n_links", "root"])


def _find_edges_in_tile(
    leader: int, left: pa.Array, right: pa.Array, min_cosine: float
) -> np.ndarray:
    """Return a 3 x n array of ids, link counts and component roots for the members linked under `leader`."""
    members = pa.concat_arrays([left, right])
    unit_vectors, _ = normalize_rows(as_matrix(members.field("embedding")))
    right_offset = len(left) if len(right) else 0
    is_similar = unit_vectors[: len(left)] @ unit_vectors[right_offset:].T >= min_cosine
    pairs = np.stack(
        np.nonzero(is_similar if len(right) else np.triu(is_similar, 1))
    ) + [[0], [right_offset]]
    src, dst = _filter_by_first_shared_bucket(
        leader, pairs, as_matrix(members.field("leaders"))
    )
    if not len(src):
        return np.empty((3, 0), np.int64)
    ids = members.field("id").to_numpy()
    copies = members.field("copies").to_numpy()
    n_links = np.zeros(len(ids), np.int64)
    np.add.at(n_links, np.append(src, dst), copies[np.append(dst, src)])
    return np.stack([ids, n_links, ids[find_component_roots(src, dst, len(ids))]])[
        :, n_links > 0
    ]


def _filter_by_first_shared_bucket(
    leader: int, pairs: np.ndarray, leaders: np.ndarray
) -> np.ndarray:
    """Filter `pairs`, a 2 x n array of member indices, to those whose first shared bucket has the given leader."""
    matched_pairs = []
    for table_leaders in leaders.T:
        src_leaders, dst_leaders = table_leaders[pairs]
        matched_pairs.append(
            pairs[:, (src_leaders == leader) & (dst_leaders == leader)]
        )
        pairs = pairs[:, src_leaders != dst_leaders]
        if not pairs.size:
            break
    return np.hstack(matched_pairs)
