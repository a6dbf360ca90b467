"""Pack documents into training sequences using the minimum bin slack heuristic.

Each sequence starts with the longest remaining piece. A subset-sum search over the remaining lengths then finds the
combination that minimizes unused capacity, and those pieces are removed. Pieces of equal length are
interchangeable, so the search needs only a length histogram, and each combination is repeated as often as the counts
allow. The plan therefore covers the whole corpus, while its size is bounded by a function of the sequence length.
"""

import itertools
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    struct,
    try_mod,
    when,
    xxhash64,
)

from furrow.llm.arrays import to_binary_array, lengths_to_offsets, slice_by_text_bytes
from furrow.llm.frames import unnest_columns, with_prefix_sum, nest_columns
from furrow.llm.tokenizing import TextEncoder
from furrow.small_tables import create_local_df
from furrow.workspace import materialize

SEQUENCE_TOKENS = 1024

_PLACEMENT_SCHEMA = "length long, first_piece long, end_piece long, per_sequence long, first_sequence long, first_offset long"


def tokenize_and_split(
    documents: DataFrame, encoder: TextEncoder, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each `text` and split it into rows of `doc_id`, `piece` (0-based), `start`, `length` and `ids`.

    `ids` holds little-endian unsigned 32-bit integers. Only documents longer than `capacity` are split, and only
    their first piece may be shorter than `capacity`. A null or empty text encodes to just the end-of-text token.
    Rows with null or duplicate ids are processed too. Other columns are ignored.
    """

    def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_text_bytes(batches):
            ids, offsets = encoder.encode(batch["text"])
            piece_counts = -(-np.diff(offsets) // capacity)
            doc_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
            piece_idx = (
                np.arange(len(doc_idx)) - lengths_to_offsets(piece_counts)[doc_idx]
            )
            bounds = np.append(
                0,
                offsets[doc_idx + 1]
                - (piece_counts[doc_idx] - 1 - piece_idx) * capacity,
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": bounds[:-1] - offsets[doc_idx],
                    "length": np.diff(bounds),
                    "ids": to_binary_array(ids, bounds),
                }
            )

    texts = documents.select(col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(
        split_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign a 0-based `sequence_id` and a contiguous `offset` to each row of `doc_id`, `piece` and `length`.

    Pieces of equal length are assigned in hash order, and each combination is spread across all sequence ids, so
    a long range of sequences has the same distribution as the whole corpus.

    Existing `sequence_id` and `offset` columns are overwritten; other columns pass through. Duplicate rows are placed
    separately. Rows whose length is null, below 1 or above `capacity` get nulls. Empty input gives empty output.
    """
    length = col("length")
    nested = nest_columns(
        pieces,
        length=length.cast("long"),
        draw=xxhash64("doc_id", "piece"),
        size=lit(1),
    )
    rows = materialize(
        nested.withColumn(
            "length", when(length.between(1, capacity), length).otherwise(0)
        ),
        "pieces",
    )
    histogram = dict(rows.filter(length > 0).groupBy("length").count().collect())
    plan = plan_sequences(histogram, capacity)
    placements = create_local_df(
        pieces.sparkSession, _iter_placements(plan), _PLACEMENT_SCHEMA
    )
    numbered = with_prefix_sum(rows, "length", sum(histogram.values()))
    in_range = expr("before >= first_piece AND before < end_piece")
    assigned = numbered.join(
        broadcast(placements),
        (numbered["length"] == placements["length"]) & in_range,
        "left",
    )
    planned_sequence_id = expr(
        "first_sequence + (before - first_piece) div per_sequence"
    )
    return unnest_columns(
        assigned.drop(placements["length"]),
        sequence_id=_permute_by_stride(
            planned_sequence_id, sum(repeats for _, repeats in plan)
        ),
        offset=expr("first_offset + (before - first_piece) % per_sequence * length"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence: `sequence_id`, `ids`, `doc_ids` and `offsets`."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[Counter[int], int]]:
    """Return (length combination, sequence count) pairs that cover every piece in the histogram.

    Each combination at least halves the count of one of its lengths, and leaves fewer pieces of that length than fit
    in a sequence. The plan therefore has at most about capacity * log2(capacity) entries.
    """
    remaining = Counter(dict(sorted(histogram.items(), reverse=True)))
    plan = []
    while remaining:
        longest = next(iter(remaining))
        combination = Counter([longest])
        combination += _solve_subset_sum(remaining - combination, capacity - longest)
        repeats = min(
            remaining[length] // count for length, count in combination.items()
        )
        remaining -= Counter(
            {length: count * repeats for length, count in combination.items()}
        )
        plan.append((combination, repeats))
    return plan


def _solve_subset_sum(available: Mapping[int, int], capacity: int) -> Counter[int]:
    """Select the pieces with the largest total length that does not exceed `capacity`.

    Lengths are expected in descending order, which saves short pieces for later sequences. Bit s of `reachable` is
    set if a subset of the pieces considered so far sums to s.
    """
    reachable = 1
    mask = (2 << capacity) - 1
    steps = []
    for length, count in available.items():
        for _ in range(min(count, capacity // length)):
            steps.append((length, reachable))
            reachable |= (reachable << length) & mask
        if reachable >> capacity:
            break
    selected = Counter()
    total = reachable.bit_length() - 1
    for length, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += 1
            total -= length
    return selected


def _permute_by_stride(index: Column, count: int) -> Column:
    """Permute indices in [0, `count`) with a golden-ratio stride, which spreads consecutive indices evenly."""
    stride = next(
        step
        for step in itertools.count(int(count * (math.sqrt(5) - 1) / 2))
        if math.gcd(step, count) == 1
    )
    return try_mod(index.cast("decimal(19,0)") * stride, lit(count)).cast("long")


def _iter_placements(plan: list[tuple[Counter[int], int]]) -> Iterator[tuple[int, ...]]:
    """Yield `_PLACEMENT_SCHEMA` rows that map ranges of equal-length pieces to sequences and offsets."""
    used, first_sequence = Counter(), 0
    for combination, repeats in plan:
        offset = 0
        for length, count in combination.items():
            yield length, used[length], used[
                length
            ] + count * repeats, count, first_sequence, offset
            used[length] += count * repeats
            offset += count * length
        first_sequence += repeats
