"""End-to-end CLI tests for the corpus jobs. All texts, chat turns and vectors are synthetic."""

import inspect
from collections import Counter

import numpy as np
import pytest

from furrow import commands
from furrow.llm import cli
from furrow.llm.license_texts import TEMPLATES
from furrow.llm.token_store import TokenStore
from furrow.small_tables import create_local_df
from tests.building import collect_sorted
from tests.llm.corpus import LANGUAGES, generate_text, token_ids

TEXTS = {
    doc_id: generate_text(50 + doc_id, doc_id, LANGUAGES[doc_id % 3])
    for doc_id in range(12)
}


@pytest.fixture
def store(spark, tmp_path):
    return (
        lambda name, rows, schema: create_local_df(spark, rows, schema)
        .coalesce(1)
        .write.parquet(f"{tmp_path}/{name}")
    )


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Provide a function that runs a command with paths relative to `tmp_path` and returns an output reader."""
    monkeypatch.setattr(commands, "build_session", lambda master, settings: spark)

    def run_command(*args, **paths):
        cli.main(
            [*args, *(f"--{name}={tmp_path / path}" for name, path in paths.items())]
        )
        return lambda *columns: collect_sorted(
            spark.read.parquet(str(tmp_path / paths["output"])).select(*columns)
        )

    return run_command


@pytest.fixture
def documents(store):
    rows = [
        (doc_id, text, LANGUAGES[doc_id % 3], "books" if doc_id < 3 else "web")
        for doc_id, text in TEXTS.items()
    ]
    store("documents", rows, "doc_id long, text string, lang string, source string")
    return "documents"


@pytest.mark.parametrize("job", cli.JOBS)
def test_job_help_lists_all_options(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job.__name__.replace("_", "-"), "--help"])
    help_text = capsys.readouterr().out
    assert all(
        f"--{name.replace('_', '-')}" in help_text
        for name in list(inspect.signature(job).parameters)[1:]
    )


def test_crawl_is_labelled_cleaned_and_deduplicated(run, store, documents):
    crawl = [
        (doc_id, f"{text}\nAccept all cookies")
        for doc_id, text in (TEXTS | {20: f"{TEXTS[4]} more"}).items()
    ]
    store("crawl", crawl, "doc_id long, text string")
    run("identify-languages", documents="crawl", labelled=documents, output="labelled")
    run("drop-boilerplate", documents="labelled", output="cleaned")
    read_output = run("drop-near-copies", documents="cleaned", output="unique")
    assert read_output("doc_id", "text", "lang_pred") == [
        (doc_id, text, LANGUAGES[doc_id % 3]) for doc_id, text in TEXTS.items()
    ]


def test_mix_documents_applies_weights_file(run, documents, tmp_path):
    (tmp_path / "weights.json").write_text('{"books": 1, "web": 1}')
    read_output = run(
        "mix-documents", documents=documents, weights="weights.json", output="mix"
    )
    assert read_output("slot", "source") == list(enumerate(["books", "web"] * 3))


def test_packed_sequences_and_token_store_preserve_all_tokens(
    spark, run, documents, tmp_path
):
    read_output = run(
        "pack-documents", "--capacity=128", documents=documents, output="sequences"
    )
    sequences = [np.frombuffer(ids, "<u4").tolist() for (ids,) in read_output("ids")]
    assert max(map(len, sequences)) == 128
    assert sum(map(Counter, sequences), Counter()) == sum(
        map(Counter, map(token_ids, TEXTS.values())), Counter()
    )
    run("store-tokens", documents=documents, output="tokens")
    assert TokenStore(spark, f"{tmp_path}/tokens").get(7).tolist() == token_ids(
        TEXTS[7]
    )


def test_files_inherit_license_from_parent_directory(run, store):
    files = [
        (1, "tool/LICENSE", TEMPLATES["MIT"][0]),
        (2, "tool/src/main.py", "pass"),
        (3, "notes.txt", None),
    ]
    store("files", files, "doc_id long, path string, text string")
    read_output = run("find-licenses", files="files", output="licenses")
    assert read_output("doc_id", "license", "origin") == [
        (1, "MIT", "file"),
        (2, "MIT", "inherited"),
        (3, None, "none"),
    ]


def test_format_chats_writes_one_row_per_conversation_or_turn(run, store):
    turns = [
        (1, 0, "user", "Hello"),
        (1, 1, "assistant", "Hi"),
        (2, 0, "assistant", "Unasked"),
    ]
    store("turns", turns, "conv_id long, turn int, role string, text string")
    assert run("format-chats", turns="turns", output="chats")("conv_id", "valid") == [
        (1, True),
        (2, False),
    ]
    read_turns = run("format-chats", "--by-turn", turns="turns", output="chats")
    assert read_turns("conv_id", "position", "in_order") == [
        (1, 0, True),
        (1, 1, True),
        (2, 0, False),
    ]


def test_embedding_jobs_group_index_search_and_measure_recall(run, store, capsys):
    store(
        "vectors",
        [(1, [1.0, 0.0]), (2, [3.0, 0.0]), (3, [3.0, 4.0])],
        "vec_id long, embedding array<float>",
    )
    read_groups = run(
        "group-embeddings", "--no-by-label", embeddings="vectors", output="groups"
    )
    assert read_groups("vec_id", "component_id") == [(1, 1), (2, 1), (3, 3)]
    run("index-embeddings", embeddings="vectors", output="index")
    read_neighbours = run(
        "search-index", "--k=1", index="index", queries="vectors", output="nearest"
    )
    assert read_neighbours("query_id", "vec_id", "score") == [
        (1, 2, 2),
        (2, 1, 2),
        (3, 2, 4),
    ]
    run("measure-recall", index="index", queries="vectors")
    assert "Recall at 10: 1.0000" in capsys.readouterr().out


def test_job_rejects_output_path_overlapping_input(run, documents):
    with pytest.raises(ValueError, match="overlaps"):
        run("drop-boilerplate", documents=documents, output=documents)
