import re

import numpy as np
import pytest
from numpy.testing import assert_allclose

from furrow.llm import queries
from furrow.llm.language_id import fit_language_model
from furrow.small_tables import create_local_df
from tests.building import to_pandas, read_pandas, collect_sorted
from tests.llm.corpus import LANGUAGES, generate_text, make_texts_df

LABELLED_TEXTS = [
    (generate_text(2 + 3 * seed, seed, language), language)
    for language in LANGUAGES
    for seed in range(12)
]
PENALTY = 0.05


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *LABELLED_TEXTS,
        *LABELLED_TEXTS[:5],
        (None, "aa"),
        ("123", "dd"),
        (generate_text(9, 99), None),
    ]
    return fit_language_model(
        create_local_df(spark, rows, "text string, lang string"), penalty=PENALTY
    )


def compute_kernel_matrix(texts, references):
    def extract_char_ngrams(text):
        padded = "   " + re.sub(r"[\W\d_]", " ", text.lower()) + " "
        return {
            padded[end - size : end]
            for end in range(4, len(padded) + 1)
            for size in (1, 2, 3, 4)
        }

    ngram_sets, references = list(map(extract_char_ngrams, texts)), list(
        map(extract_char_ngrams, references)
    )
    return np.array(
        [
            [len(a & b) / (len(a) * len(b)) ** 0.5 for b in references]
            for a in ngram_sets
        ]
    )


def test_scores_match_kernel_ridge_regression_when_all_texts_are_landmarks(
    spark, model
):
    train_texts, labels = zip(*LABELLED_TEXTS)
    unseen_texts = [
        f"{generate_text(3 + seed, 50 + seed, language).title()}, 42."
        for language in LANGUAGES
        for seed in range(6)
    ]
    targets = np.array(labels)[:, None] == np.array(LANGUAGES)
    expected_scores = compute_kernel_matrix(
        unseen_texts, train_texts
    ) @ np.linalg.solve(
        compute_kernel_matrix(train_texts, train_texts)
        + PENALTY * np.eye(len(train_texts)),
        targets,
    )
    result_df = to_pandas(
        model.identify(make_texts_df(spark, unseen_texts))
    ).sort_values("doc_id")
    assert result_df["lang_pred"].tolist() == np.repeat(LANGUAGES, 6).tolist()
    assert_allclose(
        result_df["score"], expected_scores.max(axis=1).clip(0, 1), atol=1e-3
    )


def test_handles_edge_cases_and_does_not_truncate_long_texts(spark, model, cluttered):
    long_prefix_text = "kata " * 100_000 + generate_text(3000, 7, "cc")
    texts = [
        None,
        "",
        "12 + 3 = 15 \U0001f600",
        "你好世界\U00020000" * 9,
        long_prefix_text,
        generate_text(30, 77, "bb"),
    ]
    documents_df = cluttered(make_texts_df(spark, texts), "score", "best", "readable")
    documents_df = documents_df.union(documents_df.where("doc_id = 5"))
    actual = collect_sorted(
        model.identify(documents_df).select("doc_id", "lang_pred", "score", "best")
    )
    assert actual[:3] == [(doc_id, "und", 0.0, "mine") for doc_id in range(3)]
    assert actual[3][1] in LANGUAGES and [row[1] for row in actual[4:]] == [
        "cc",
        "bb",
        "bb",
    ]
    assert collect_sorted(model.accepted(documents_df)) == collect_sorted(
        documents_df.where("doc_id >= 4")
    )
    assert model.identify(documents_df.limit(0)).isEmpty()


def test_predicts_undetermined_without_training_labels(spark):
    df = create_local_df(
        spark, [(generate_text(9, 0), None)], "text string, lang string"
    )
    assert collect_sorted(
        fit_language_model(df).identify(df).select("lang_pred", "score")
    ) == [("und", 0.0)]


def test_classifies_held_out_documents_without_label_leakage(spark, data_dir, tmp_path):
    documents_df = read_pandas(data_dir, "documents").sort_values(
        "doc_id", ignore_index=True
    )
    result_df = to_pandas(queries.document_languages(spark, data_dir)).sort_values(
        "doc_id", ignore_index=True
    )
    assert (
        result_df["doc_id"].equals(documents_df["doc_id"])
        and result_df["score"].between(0, 1).all()
    )
    assert 0.2 < result_df["held_out"].mean() < 0.3
    assert (result_df["lang_pred"] == documents_df["lang"])[
        result_df["held_out"]
    ].mean() >= 0.98

    documents_df.loc[result_df["held_out"], "lang"] = "xx"
    documents_df.to_parquet(tmp_path / "documents.parquet")
    rerun_df = to_pandas(queries.document_languages(spark, str(tmp_path))).sort_values(
        "doc_id", ignore_index=True
    )
    assert rerun_df["lang_pred"].equals(result_df["lang_pred"])
    assert_allclose(rerun_df["score"], result_df["score"], atol=2e-4)
