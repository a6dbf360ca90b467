import itertools
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from furrow.llm import queries
from furrow.llm.jaccard_join import JaccardJoin
from furrow.llm.sketches import (
    Similarity,
    bit_sketch,
    fold_and_stack_sketches,
    build_shingle_sets,
)
from furrow.small_tables import create_local_df
from tests.building import collect_sorted
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpus import apply_random_edits, generate_text, make_texts_df


def shingles(text, width=5):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width, 0) + bool(tokens))
    )


def brute_force_similar_pairs(sets, threshold_pct=75):
    return [
        (left, right)
        for left, right in itertools.combinations(sorted(sets), 2)
        if sets[left]
        and 100 * len(sets[left] & sets[right])
        >= threshold_pct * len(sets[left] | sets[right])
    ]


def make_numbered_words(prefix, start, end):
    return " ".join(f"{prefix}w{i}" for i in range(start, end))


@pytest.fixture(scope="module")
def texts():
    near_duplicates = [
        apply_random_edits(generate_text(150, 1), seed % 9, seed) for seed in range(170)
    ]
    shared_prefix = [
        f"{generate_text(60, 2)} {generate_text(4 + seed % 40, 100 + seed)}"
        for seed in range(80)
    ]
    pairs = [
        apply_random_edits(generate_text(length, length), num_edits, length)
        for length in range(3, 90)
        for num_edits in (0, 1 + length // 30)
    ]
    chain = [
        make_numbered_words("chain", start, start + 100) for start in range(0, 200, 10)
    ]
    # A 3n-shingle subset of a 4n-shingle set is exactly at the threshold. These sizes straddle band boundaries.
    at_threshold = [
        make_numbered_words(f"n{n}", 0, size + 4)
        for n in (1, 2, 16, 17, 21, 129)
        for size in (3 * n, 4 * n)
    ]
    below_threshold = [
        make_numbered_words(f"m{n}", 0, size + 4)
        for n in (1, 16, 129)
        for size in (3 * n, 4 * n + 1)
    ]
    edge_cases = [
        None,
        None,
        "",
        " \t\n",
        "a",
        "A",
        "É",
        "é",
        "a b",
        " a\x0b\x0cB\r\n",
        "a\u00a0b",
        "x " * 50,
        "x " * 9,
    ]
    long_texts = [
        apply_random_edits(generate_text(30_000, 3), num_edits, 0)
        for num_edits in (0, 99)
    ]
    return [
        *near_duplicates,
        *shared_prefix,
        *pairs,
        *chain,
        *at_threshold,
        *below_threshold,
        *edge_cases,
        *long_texts,
    ]


@pytest.fixture(scope="module")
def join(spark, texts):
    return JaccardJoin(make_texts_df(spark, texts), block_rows=16)


def test_components_match_brute_force(join, texts):
    sets = dict(enumerate(map(shingles, texts)))
    component_ids = list(sets)
    for pair in brute_force_similar_pairs(sets):
        min_label, max_label = sorted(component_ids[node] for node in pair)
        component_ids = [
            min_label if label == max_label else label for label in component_ids
        ]
    assert collect_sorted(join.components()) == [
        (doc_id, len(sets[doc_id]), component_ids[doc_id]) for doc_id in sets
    ]


def test_links_and_membership_cover_all_similar_pairs(join, texts):
    sets = list(map(shingles, texts))
    representatives = [
        sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(sets)
    ]
    assert collect_sorted(join.membership().select("doc_id", "representative")) == list(
        enumerate(representatives)
    )
    assert collect_sorted(join.links()) == [
        (
            left,
            right,
            len(sets[left] & sets[right]),
            len(sets[left] & sets[right]) / len(sets[left] | sets[right]),
        )
        for left, right in brute_force_similar_pairs(
            {doc_id: sets[doc_id] for doc_id in representatives}
        )
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.integers(1, 400), st.integers(0, 12), st.integers(1, 6), st.integers(0, 10**6)
)
def test_sketches_have_no_false_negatives(length, num_edits, width, seed):
    pair = [
        generate_text(length, seed),
        apply_random_edits(generate_text(length, seed), num_edits, seed) or "nothing",
    ]
    left, right = (shingles(text, width) for text in pair)
    hashed_sets = build_shingle_sets(pa.array(pair), width)
    assert list(map(len, hashed_sets)) == [len(left), len(right)]
    assert np.bitwise_count(
        np.bitwise_xor(*fold_and_stack_sketches(list(map(bit_sketch, hashed_sets))))
    ).sum() <= len(left ^ right)
    if jaccard_pct := 100 * len(left & right) // len(left | right):
        similarity = Similarity(width, jaccard_pct)
        band = (max(len(left), len(right)) - 1).bit_length()
        prefix_lengths = [
            dict(similarity.bands(len(hashes)))[band] + 3 for hashes in hashed_sets
        ]
        prefixes = [
            similarity.cell_keys(hashes, band, n)[:n]
            for hashes, n in zip(hashed_sets, prefix_lengths)
        ]
        assert len(np.intersect1d(*prefixes)) >= 3


def test_documents_sharing_only_a_passage_are_pruned_before_comparison(spark):
    texts = [
        f"{generate_text(150, 0)} {generate_text(40, seed)}" for seed in range(1, 400)
    ]
    assert JaccardJoin(
        make_texts_df(spark, texts), block_rows=8
    )._neighbourhoods.count() < len(texts)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark, cluttered):
    text = generate_text(80, 0)
    rows = [
        (4, text),
        (4, text),
        (9, f"{text} more"),
        (None, text),
        (-2, None),
        (-1, None),
        (7, "one"),
        (7, "two"),
    ]
    documents_df = cluttered(
        create_local_df(spark, rows, "doc_id int, text string"),
        "text_hash",
        "component_id",
    )
    deduplicated_df = JaccardJoin(documents_df).survivors()
    assert deduplicated_df.dtypes == documents_df.dtypes
    actual = collect_sorted(deduplicated_df)
    assert [row[0] for row in actual] == [-2, -1, 4, 7] and set(actual) <= set(
        collect_sorted(documents_df)
    )


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_sql(queries.NEAR_DUPLICATE_DOCUMENTS_SQL, data_dir)
    assert_same_rows(
        queries.near_duplicate_documents(spark, data_dir).toArrow(), expected
    )
