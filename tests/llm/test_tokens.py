"""Tests for tokenization and the token store."""

import itertools
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from furrow.llm import queries, token_store, tokenizing
from furrow.llm.perfect_hash import PerfectHash
from furrow.llm.token_store import TokenStore, write_token_store
from furrow.llm.tokenizing import TextEncoder
from furrow.small_tables import create_local_df
from tests.building import read_pandas, collect_sorted
from tests.llm.corpus import generate_text, make_texts_df, token_ids, tokenizer_path

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\r\n",
    "\u00a0",
    "\u2003",
    "\u0085",
    "\x1c",
    "\u180e",
    "\x00",
]
FRAGMENTS += [
    "'s",
    "'",
    "it",
    "é",
    "à",
    "12",
    "...",
    "\U0001f33e",
    "你",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
    max_size=6,
)


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
    return [ids[start:end].tolist() for start, end in itertools.pairwise(offsets)]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(TEXTS)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    assert encode_texts(encoder, texts) == list(map(token_ids, texts))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_match_reference_regardless_of_cache_state_or_tokenizer_type(
    spark, monkeypatch, name
):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 20)
    encoder = TextEncoder(spark, tokenizer_path(name))
    for seed in range(3):
        texts = [generate_text(400, seed, "bb"), None, generate_text(50, 0, "cc")]
        assert encode_texts(encoder, texts) == [token_ids(text, name) for text in texts]


@pytest.mark.parametrize("count", [0, 1, 2, 64, 20_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = np.arange(count) * 7 - 100
    serialized = PerfectHash.build(keys).to_bytes()
    perfect_hash = PerfectHash.from_bytes(serialized)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert (perfect_hash.slots(np.arange(10**9, 10**9 + 99)) < count).all()
    assert 8 * len(serialized) <= 4 * count + 1024


def test_documents_round_trip_through_raw_shards_by_key(
    spark, encoder, cluttered, tmp_path
):
    texts = {
        -(2**63): "first",
        -5: None,
        0: "",
        7: "b",
        2**63 - 1: generate_text(60_000, 0),
    }
    texts |= {10 + 3 * i: generate_text(i, i, "bb") for i in range(60)}
    rows = [*texts.items(), (7, "a"), (7, "b"), (7, None), (None, "no id")]
    documents_df = cluttered(
        create_local_df(spark, reversed(rows), "doc_id long, text string"),
        "shard",
        "first",
        "offset",
    )
    write_token_store(documents_df, f"{tmp_path}/a store", encoder, keys_per_part=4)

    tokens_by_doc = {doc_id: token_ids(texts[doc_id]) for doc_id in sorted(texts)}
    shard_bytes = b"".join(
        path.read_bytes() for path in sorted(tmp_path.glob("a store/tokens-*.bin"))
    )
    assert np.frombuffer(shard_bytes, "<u2").tolist() == list(
        itertools.chain(*tokens_by_doc.values())
    )

    store = TokenStore(spark, f"{tmp_path}/a store")
    missing_keys = range(1000, 1200)
    assert {
        doc_id: store.get(doc_id).tolist() for doc_id in tokens_by_doc
    } == tokens_by_doc
    assert all(store.get(doc_id) is None for doc_id in missing_keys)
    assert collect_sorted(store.keys()) == [(doc_id,) for doc_id in tokens_by_doc]

    offsets = dict(
        zip(
            tokens_by_doc,
            itertools.accumulate(map(len, tokens_by_doc.values()), initial=0),
        )
    )
    lookup_keys = sorted([7, *(doc_id for doc_id in tokens_by_doc if doc_id % 5)])
    fetched_df = store.fetch(
        create_local_df(
            spark,
            [(doc_id,) for doc_id in (*lookup_keys, *missing_keys, None)],
            "doc_id long",
        )
    )
    assert collect_sorted(fetched_df) == [
        (
            key,
            offsets[key],
            len(tokens_by_doc[key]),
            np.array(tokens_by_doc[key], "<u4").tobytes(),
        )
        for key in lookup_keys
    ]
    with pytest.raises(FileExistsError):
        write_token_store(documents_df, f"{tmp_path}/a store", encoder)


def test_token_ids_above_uint16_are_not_truncated(spark, tmp_path):
    store = write_token_store(
        make_texts_df(spark, ["it"]), str(tmp_path), TextEncoder(spark, end_id=70_000)
    )
    assert store.get(0).tolist() == [*token_ids("it")[:-1], 70_000]


def test_empty_input_creates_empty_store(spark, encoder, tmp_path):
    store = write_token_store(make_texts_df(spark, []), str(tmp_path), encoder)
    assert store.get(0) is None and store.fetch(spark.range(3).toDF("doc_id")).isEmpty()


@pytest.mark.parametrize(
    ("qualified", "location"),
    [
        ("file:/shared/a store", "/shared/a store"),
        ("s3a://bucket/tokens", "s3://bucket/tokens"),
        ("hdfs://names:8020/a store/50%?", "hdfs://names:8020/a%20store/50%25%3F"),
    ],
)
def test_converts_hadoop_path_to_pyarrow_uri(qualified, location):
    """The paths are placeholders and do not need to exist."""
    assert token_store._to_arrow_uri(qualified) == location


def test_shard_writes_are_atomic_and_idempotent(tmp_path):
    files = token_store._StoreFiles(f"file:{tmp_path}", "<u2", n_shards=1, n_parts=1)
    with pytest.raises(ConnectionError), files.create("shard") as stream:
        stream.write(b"ha")
        raise ConnectionError
    assert not list(tmp_path.iterdir())
    for _ in range(2):
        with files.create("shard") as stream:
            stream.write(b"whole")
    assert [(path.name, path.read_bytes()) for path in tmp_path.iterdir()] == [
        ("shard", b"whole")
    ]


def test_query_reads_back_every_document(spark, data_dir):
    documents_pdf = read_pandas(data_dir, "documents").sort_values("doc_id")
    expected = []
    start = 0
    for doc_id, ids in zip(
        documents_pdf["doc_id"], map(token_ids, documents_pdf["text"])
    ):
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert collect_sorted(queries.stored_token_ids(spark, data_dir)) == expected
