"""All names, addresses and lines in these tests are synthetic."""

import random
from collections import Counter

import pytest

from furrow.llm import line_dedup, queries
from furrow.llm.line_dedup import drop_recurring_lines
from furrow.small_tables import create_local_df
from tests.building import to_pandas, read_pandas, collect_sorted
from tests.llm.corpus import generate_text, make_texts_df, words

NAMES = words(8, 0, "bb")
NOTICE = words(20, 1, "bb")
# Maps each case to (line variants, one per document; whether they should be dropped).
LINE_CASES = {
    "exact": (["Accept all cookies"] * 5, True),
    "too rare": (["Back to the top"] * 4, False),
    "spacing": (
        ["Share this", " Share  this", "Share\tthis\r", "Share \t this ", "Share this"],
        True,
    ),
    "numbers": ([f"Page {number} of {number * 7}" for number in range(5)], True),
    "leading field": (
        [f"{name}@example.com wrote this comment" for name in NAMES],
        True,
    ),
    "words": (
        [
            f"Posted by {name} in the main forum on {day}"
            for name in NAMES
            for day in ("Monday", "Friday")
        ],
        True,
    ),
    "one usual value": (
        [
            f"Edited by {name} for the weekly digest"
            for name in ["admin"] * 30 + NAMES[:2]
        ],
        True,
    ),
    "scattered edits": (
        [" ".join([*NOTICE[:pos], "typo", *NOTICE[pos + 1 :]]) for pos in range(2, 8)],
        True,
    ),
    "long paragraph": (
        [
            f"{generate_text(6, 5)} {name} {generate_text(90, 6)} {name}"
            for name in NAMES
        ],
        True,
    ),
    **{
        f"long with field at token {pos}": (
            [
                f"{generate_text(pos - 1, pos + 70)} {name} {generate_text(50, pos)}"
                for name in NAMES
            ],
            True,
        )
        for pos in range(3, 7)
    },
    "same leaf": ([f"Posted by {generate_text(7, seed)}" for seed in range(60)], False),
    "short phrases": ([f"In the old {name}" for name in NAMES], False),
    "table rows": (
        [f"total {number} {number + 1} {number * 3}" for number in range(9)],
        False,
    ),
    "within one text": (["\n".join(["Sing it again"] * 9)], False),
    "blank": (["", " ", "\t"] * 5, False),
}


@pytest.fixture(scope="module")
def cases(spark):
    """Run line deduplication with each variant between two unique lines that make up most of its document."""
    lines = [
        (kind, line) for kind, (variants, _) in LINE_CASES.items() for line in variants
    ]
    texts = [
        f"{generate_text(130, 1000 + i)}\n{line}\n{generate_text(20, 2000 + i)}"
        for i, (_, line) in enumerate(lines)
    ]
    cleaned_rows = collect_sorted(drop_recurring_lines(make_texts_df(spark, texts)))
    return [
        (kind, text, result[1:])
        for (kind, _), text, result in zip(lines, texts, cleaned_rows, strict=True)
    ]


@pytest.mark.parametrize("kind", LINE_CASES)
def test_drops_only_lines_matching_recurring_templates(cases, kind):
    for text, result in (case[1:] for case in cases if case[0] == kind):
        lines = text.split("\n")
        assert result == (
            (f"{lines[0]}\n{lines[-1]}", 3, 1)
            if LINE_CASES[kind][1]
            else (text, len(lines), 0)
        )


def test_results_are_independent_of_large_leaf_threshold(spark, monkeypatch):
    rng = random.Random(0)
    texts = [
        " ".join(
            [
                f"Notice {NAMES[template_id % 8]}",
                *(rng.choice(NAMES) if rng.random() < 0.2 else w for w in template),
            ]
        )
        for template_id in range(20)
        for template in [words(12, template_id)] * rng.randint(2, 20)
    ]
    results = []
    for threshold in (0, 400, 10**6):
        monkeypatch.setattr(line_dedup, "_CROWDED_LEAF_TOKENS", threshold)
        results.append(
            collect_sorted(
                drop_recurring_lines(make_texts_df(spark, texts), spare_originals=False)
            )
        )
    assert results[0] == results[1] == results[2]
    assert 0 < sum(row[-1] for row in results[0]) < len(texts)


@pytest.mark.parametrize("spare_originals", [True, False])
def test_optionally_keeps_first_duplicate_and_handles_edge_cases(
    spark, cluttered, spare_originals
):
    article = f"{generate_text(40, 1)}\n{generate_text(40, 2)}"
    unique_line = generate_text(9, 3)
    long_line = generate_text(100_000, 4)
    rows = [(doc_id, f"{article}\nMenu") for doc_id in range(10, 15)]
    rows += [
        (None, f"Menu\n{unique_line}"),
        (1, None),
        (2, ""),
        (3, f"{long_line}\nMenu\n"),
        *[(4, "Only here")] * 6,
    ]
    documents_df = cluttered(
        create_local_df(spark, rows, "doc_id long, text string"),
        "document",
        "lines",
        "n_lines",
    )
    cleaned_df = drop_recurring_lines(documents_df, spare_originals=spare_originals)
    assert cleaned_df.columns == [*documents_df.columns, "n_dropped_lines"]
    assert collect_sorted(
        cleaned_df.select("doc_id", "text", "n_lines", "n_dropped_lines")
    ) == [
        (None, unique_line, 2, 1),
        (1, None, 0, 0),
        (2, "", 0, 0),
        (3, f"{long_line}\n", 3, 1),
        *[(4, "Only here", 1, 0)] * 6,
        (10, article, 3, 1) if spare_originals else (10, "", 3, 3),
        *((doc_id, "", 3, 3) for doc_id in range(11, 15)),
    ]


def test_query_drops_frequent_lines_and_keeps_lines_in_rare_leaves(spark, data_dir):
    def get_leaf_key(line):
        return len(line.split()), *line.split()[:2]

    before = (
        read_pandas(data_dir, "documents")
        .set_index("doc_id")["text"]
        .str.split("\n")
        .sort_index()
    )
    after = (
        to_pandas(queries.documents_without_boilerplate(spark, data_dir))
        .set_index("doc_id")
        .sort_index()
    )
    doc_counts = Counter(line for lines in before for line in set(lines))
    leaf_counts = Counter(get_leaf_key(line) for line in doc_counts.elements())
    remaining = Counter(
        line for text in after["text"] for line in set(text.split("\n"))
    )
    assert after.index.equals(before.index) and after["n_dropped_lines"].sum() > 0
    assert all(
        remaining[line] <= 1
        for line, count in doc_counts.items()
        if count >= 5 and line.strip()
    )
    assert all(
        remaining[line] == count
        for line, count in doc_counts.items()
        if leaf_counts[get_leaf_key(line)] < 5
    )
