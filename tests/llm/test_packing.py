import itertools
import math
import zlib
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from furrow.llm import queries
from furrow.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    plan_sequences,
)
from furrow.small_tables import create_local_df
from tests.building import to_tuples, to_pandas, in_order, read_pandas, collect_sorted
from tests.llm.corpus import generate_text, token_ids


def split_into_chunks(text, capacity):
    """Tokenize and split the text, returning (index, start offset, token bytes) for each chunk."""
    ids = np.array(token_ids(text), "<u4")
    bounds = itertools.pairwise([0, *reversed(range(len(ids), 0, -capacity))])
    return [
        (chunk_index, start, ids[start:end].tobytes())
        for chunk_index, (start, end) in enumerate(bounds)
    ]


def assert_contiguous(packed_pdf, capacity):
    packed_pdf = packed_pdf.sort_values(["sequence_id", "offset"])
    end_offsets = packed_pdf.groupby("sequence_id")["length"].cumsum()
    assert (
        packed_pdf["offset"] + packed_pdf["length"] == end_offsets
    ).all() and end_offsets.max() <= capacity


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 30), max_size=11))
def test_each_sequence_is_best_fit_containing_longest_remaining_chunk(lengths):
    remaining = Counter(lengths)
    for combination, repeats in plan_sequences(Counter(lengths), 30):
        for _ in range(repeats):
            *others, longest = sorted(remaining.elements())
            subsets = (
                subset
                for size in range(len(others) + 1)
                for subset in itertools.combinations(others, size)
            )
            max_fill = max(
                total for subset in subsets if (total := longest + sum(subset)) <= 30
            )
            assert (
                sum(combination.elements()) == max_fill
                and longest in combination
                and combination <= remaining
            )
            remaining -= combination
    assert not remaining


def test_plan_for_trillion_chunks_is_compact_with_little_padding():
    histogram = {
        length: int(5e9 * math.exp(-length / 300)) + length**3
        for length in range(1, 1025)
    }
    plan = plan_sequences(histogram, 1024)
    assert len(plan) < 4000
    assert (
        sum(repeats for _, repeats in plan)
        <= 1.001 * sum(map(math.prod, histogram.items())) / 1024
    )


def test_assembled_sequences_preserve_all_tokens(spark, encoder, cluttered):
    rows = [(i, generate_text(i, i)) for i in range(40)]
    rows += [
        (50, None),
        (None, "no id"),
        (7, generate_text(7, 7)),
        (7, "other"),
        (60, " it" * 63),
        (61, " it" * 64),
    ]
    rows += [(62, generate_text(5000, 0))]
    documents_df = cluttered(
        create_local_df(spark, rows, "doc_id long, text string"), "length", "ids"
    )
    packed_df = pack_pieces(
        cluttered(tokenize_and_split(documents_df, encoder, 64), "offset"), 64
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id].ids[4 * row.offset :][: 4 * row.length],
        )
        for row in packed_df.collect()
    ]
    assert in_order(actual) == in_order(
        (doc_id, *chunk)
        for doc_id, text in rows
        for chunk in split_into_chunks(text, 64)
    )
    assert sorted(sequences) == list(range(len(sequences)))
    assert_contiguous(to_pandas(packed_df), 64)


def test_chunks_with_invalid_lengths_are_unassigned(spark):
    rows = [(1, 0, None), (2, 0, 0), (3, 0, 9), (4, None, 8)]
    packed_df = pack_pieces(
        create_local_df(spark, rows, "doc_id long, piece int, length int"), 8
    )
    assert collect_sorted(packed_df) == [
        *((*row, None, None) for row in rows[:3]),
        (4, None, 8, 0, 0),
    ]


def test_query_packs_all_documents_near_optimally(spark, data_dir):
    packed_pdf = to_pandas(queries.packed_documents(spark, data_dir))
    documents_pdf = read_pandas(data_dir, "documents")
    assert sorted(
        to_tuples(packed_pdf.drop(columns=["sequence_id", "offset"]))
    ) == sorted(
        (doc_id, chunk_index, start, len(token_bytes) // 4, zlib.crc32(token_bytes))
        for doc_id, text in zip(documents_pdf["doc_id"], documents_pdf["text"])
        for chunk_index, start, token_bytes in split_into_chunks(text, 1024)
    )
    assert_contiguous(packed_pdf, 1024)
    full_chunk_sequence_ids = packed_pdf.loc[
        packed_pdf["length"] == 1024, "sequence_id"
    ]
    assert (
        0.45
        < (full_chunk_sequence_ids < packed_pdf["sequence_id"].max() / 2).mean()
        < 0.55
    )
    assert (
        packed_pdf["sequence_id"].nunique() <= 1.01 * packed_pdf["length"].sum() / 1024
    )
