"""Interleave sources in proportion to target weights using a proportionate-fair (Pfair) schedule.

Each source is shuffled and split into blocks. For a source with normalized weight w, block j (zero-based) is released
at slot floor(j / w) and is due before slot ceil((j + 1) / w). Each slot is assigned to the released block with the
earliest deadline. After any t slots, each source's block count therefore differs from w * t by less than one.

The schedule is periodic, so a block's slot is found by looking up its index in a single period. Weights are never
rounded to shorten the period. Instead, only the available blocks are scheduled, in a single pass that keeps one entry
per source in memory.
"""

import heapq
import itertools
import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, lit, xxhash64

from furrow.llm.frames import (
    prepare_join_side,
    unnest_columns,
    with_prefix_sum,
    nest_columns,
)
from furrow.small_tables import create_local_df
from furrow.workspace import materialize

# Key for the fallback weight shared by all unlisted sources, including the null source.
OTHER_SOURCES = None

_LARGEST_LONG = 2**63 - 1
_TURNS_PER_WRITE = 250_000
_TURN_COLUMNS = ["stream", "turn", "release", "deadline", "slot"]

Weights = Mapping[str | None, float]


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    block_size: int = 1,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Assign each row a `block` within its `source`, plus that block's `release`, `deadline` and `slot` in the mix.

    `target_share` is the source's normalized weight, however small. A block contains `block_size` documents or, if
    `size` is given (e.g. in tokens), the documents that start within that many tokens. The mix ends at the first
    slot whose source is exhausted; rows before that slot are marked `selected`. Existing columns with the same names
    as these six outputs are overwritten.

    Sources without a positive weight get nulls and are not selected, and weights for missing sources are ignored.
    Documents are shuffled by `doc_id` and `seed`; rows with duplicate or null IDs are placed consecutively. Sizes that
    are null or below 1 count as 1. Deadline ties go to the source listed first. Empty input produces empty output.
    """
    if block_size < 1 or not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError(
            "Weights must be finite and not negative, and blocks must not be empty."
        )
    spark = documents.sparkSession
    sources = list(weights)
    streams = prepare_join_side(
        create_local_df(spark, enumerate(sources), "stream long, source string"),
        "streams",
    )
    fallback_stream = sources.index(OTHER_SOURCES) if OTHER_SOURCES in weights else -1
    nested = nest_columns(
        documents,
        source=_source_key(),
        size=_clamp_size(size),
        draw=xxhash64("doc_id", lit(seed)),
    )
    df = nested.join(streams, "source", "left").fillna({"stream": fallback_stream})

    totals = df.groupBy("stream").agg(F.sum("size"), F.count("*")).collect()
    n_blocks = {
        stream: -(-total // block_size)
        for stream, total, _ in sorted(totals)
        if stream >= 0 and weights[sources[stream]]
    }
    int_weights = dict(
        zip(
            n_blocks,
            _to_integer_weights([weights[sources[stream]] for stream in n_blocks]),
        )
    )
    period = sum(int_weights.values())
    if any(
        (n_blocks[stream] + 1) * period > _LARGEST_LONG * weight
        for stream, weight in int_weights.items()
    ):
        raise ValueError(
            "The weights are too far apart for the slots to be numbered in 64 bits."
        )
    # Also schedule one block past the end of each source, since the earliest of these marks the end of the mix.
    n_turns = {
        stream: min(weight, n_blocks[stream] + 1)
        for stream, weight in int_weights.items()
    }
    schedule = _materialize_schedule(
        spark, _earliest_deadline_first(int_weights, n_turns)
    )
    rows = (
        (stream, weight / period, n_blocks[stream], n_turns[stream])
        for stream, weight in int_weights.items()
    )
    shares = prepare_join_side(
        create_local_df(
            spark, rows, "stream long, share double, n_blocks long, n_turns long"
        ),
        "shares",
    )

    def assign_slots(blocks: DataFrame) -> DataFrame:
        # Capping is safe: no source reaches the end of a period that exceeds the maximum long value.
        period_start = expr("block div n_turns") * min(period, _LARGEST_LONG)
        joined = blocks.withColumn("turn", expr("block % n_turns")).join(
            schedule, ["stream", "turn"], "left"
        )
        return joined.withColumns(
            {name: period_start + col(name) for name in ("release", "deadline", "slot")}
        )

    end_slot = (
        assign_slots(shares.withColumn("block", col("n_blocks")))
        .agg(F.min("slot"))
        .first()[0]
        or 0
    )
    with_blocks = (
        with_prefix_sum(df, "stream", sum(count for _, _, count in totals))
        .join(shares, "stream")
        .withColumn("block", expr(f"before div {block_size}"))
    )
    scheduled = assign_slots(with_blocks)
    if len(n_blocks) < len(totals):
        # Unweighted rows bypass the join to avoid skew, since they would all share one join key.
        scheduled = scheduled.unionByName(
            df.join(shares, "stream", "left_anti"), allowMissingColumns=True
        )
    return unnest_columns(
        scheduled,
        target_share=col("share"),
        block=col("block"),
        release=col("release"),
        deadline=col("deadline"),
        slot=col("slot"),
        selected=coalesce(col("slot") < end_slot, lit(False)),
    )


def compute_temperature_weights(
    documents: DataFrame,
    exponent: float = 0.5,
    coverage: float = 0.7,
    size: Column | None = None,
) -> Weights:
    """Compute weights proportional to source size raised to `exponent`, so that large sources do not dominate the mix.

    A mix ends as soon as one source is exhausted. To include roughly `coverage` of the corpus or more, each source's
    quota at that mix length is capped at its available size. Weights are the unrounded quotas, so they are always
    positive. Every source gets its own weight, regardless of count or size; the null source uses `OTHER_SOURCES`.
    """
    sizes = documents.groupBy(_source_key().alias("source")).agg(
        F.sum(_clamp_size(size)).alias("size")
    )
    size_by_source = dict(
        sorted(sizes.collect(), key=lambda row: (row.source is None, row.source))
    )

    size_counts = Counter(size_by_source.values())
    quotas = {}
    budget = Fraction(str(coverage)) * sum(size_by_source.values())
    weight_sum = sum(
        count * Fraction(total**exponent) for total, count in size_counts.items()
    )
    for total in sorted(size_counts, key=lambda total: total ** (1 - exponent)):
        weight = Fraction(total**exponent)
        quotas[total] = min(total, budget * weight / weight_sum)
        budget = budget - size_counts[total] * quotas[total]
        weight_sum = weight_sum - size_counts[total] * weight
    return {source: float(quotas[total]) for source, total in size_by_source.items()}


def preview_schedule(
    weights: Sequence[float], n_slots: int = 100_000
) -> list[list[int]]:
    """Return the slots assigned to each weight in the first `n_slots` of a period. Weights must be positive."""
    int_weights = dict(enumerate(_to_integer_weights(weights)))
    slots = [[] for _ in int_weights]
    for stream, *_, slot in itertools.islice(
        _earliest_deadline_first(int_weights, int_weights), n_slots
    ):
        slots[stream].append(slot)
    return slots


def _earliest_deadline_first(
    int_weights: Mapping[int, int], n_turns: Mapping[int, int]
) -> Iterator[tuple[int, ...]]:
    """Yield `_TURN_COLUMNS` tuples for each stream's first `n_turns` blocks in slot order, skipping idle slots."""
    period, slot = sum(int_weights.values()), 0
    waiting = sorted((0, stream, 0) for stream in int_weights)
    ready = []
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            release, stream, turn = heapq.heappop(waiting)
            heapq.heappush(
                ready,
                (-(-(turn + 1) * period // int_weights[stream]), stream, turn, release),
            )
        deadline, stream, turn, release = heapq.heappop(ready)
        yield stream, turn, release, deadline, slot
        if turn + 1 < n_turns[stream]:
            heapq.heappush(
                waiting, ((turn + 1) * period // int_weights[stream], stream, turn + 1)
            )
        slot += 1


def _materialize_schedule(
    spark: SparkSession, turns: Iterator[tuple[int, ...]]
) -> DataFrame:
    """Materialize the schedule in batches to avoid holding all of it in memory."""
    batch_dfs = []
    while True:
        batch = np.fromiter(
            itertools.islice(turns, _TURNS_PER_WRITE),
            np.dtype((np.int64, len(_TURN_COLUMNS))),
        )
        batch_dfs.append(
            materialize(
                spark.createDataFrame(pa.table(list(batch.T), names=_TURN_COLUMNS)),
                "turns",
            )
        )
        if len(batch) < _TURNS_PER_WRITE:
            return reduce(DataFrame.union, batch_dfs)


def _to_integer_weights(weights: Sequence[float]) -> list[int]:
    """Scale the weights to the smallest integers that preserve their exact ratios."""
    rational_weights = [Fraction(str(weight)) for weight in weights]
    denominator = math.lcm(*(weight.denominator for weight in rational_weights))
    divisor = math.gcd(*(weight.numerator for weight in rational_weights))
    return [weight * denominator // divisor for weight in rational_weights]


def _source_key() -> Column:
    return col("source").cast("string")


def _clamp_size(size: Column | None) -> Column:
    return lit(1) if size is None else greatest(size.cast("long"), lit(1))
