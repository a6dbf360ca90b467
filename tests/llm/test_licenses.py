"""All files, copyright holders and license notices in these tests are synthetic."""

import random
import textwrap

import pytest

from furrow.llm import licenses
from furrow.llm.license_texts import TEMPLATES
from furrow.llm.licenses import scan_licenses
from furrow.session import temporary_setting
from furrow.small_tables import create_local_df
from furrow.workspace import materialize
from tests.llm.corpus import generate_text

FILES_SCHEMA = "doc_id long, path string, text string"
LICENSE_TEXTS = [(name, text) for name, texts in TEMPLATES.items() for text in texts]
CODE = "def main():\n    return 1\n"


def make_license_header(name, width=70):
    lines = textwrap.wrap(TEMPLATES[name][0], width)
    return (
        "\n".join(
            f"# {line}"
            for line in ["Copyright (c) 2019-2021 Example Holder", "", *lines]
        )
        + f"\n\n{CODE}"
    )


FILE_TREE = {
    "LICENSE": ("Released under the ISC License.", "ISC", "file"),
    "top.py": (CODE, "ISC", "inherited"),
    "app/LICENSE.txt": (
        f"MIT License\n\nCopyright 2020 Example Holder\n\n{TEMPLATES['MIT'][0]}",
        "MIT",
        "file",
    ),
    "app/src/deep/down/main.py": (CODE, "MIT", "inherited"),
    "/app//src/./empty.py": ("", "MIT", "inherited"),
    "app/src/null.py": (None, "MIT", "inherited"),
    "app/src/license.py": (CODE, "MIT", "inherited"),
    "app/src/gpl.py": (make_license_header("GPL-2.0"), "GPL-2.0", "header"),
    "app/src/lgpl.py": (make_license_header("LGPL-3.0"), "LGPL-3.0", "header"),
    "app/src/apache.py": (make_license_header("Apache-2.0"), "Apache-2.0", "header"),
    "app/src/two.c": (
        "# All rights reserved.\n" + make_license_header("BSD-2-Clause"),
        "BSD-2-Clause",
        "header",
    ),
    "app/src/three.c": (
        "# All rights reserved.\n" + make_license_header("BSD-3-Clause"),
        "BSD-3-Clause",
        "header",
    ),
    "app/vendor/COPYING": (TEMPLATES["GPL-3.0"][0], "GPL-3.0", "file"),
    "app/vendor/LICENSE-THIRD-PARTY": (None, "NOASSERTION", "file"),
    "app/vendor/lib/util.py": (CODE, "GPL-3.0", "inherited"),
    "app/lib/LICENSE-2.0.txt": (
        f"{TEMPLATES['Apache-2.0'][1]}\n\n{generate_text(900, 0)}",
        "Apache-2.0",
        "file",
    ),
    "app/vendored/util.py": (CODE, "MIT", "inherited"),
    "gem/MIT-LICENSE": (TEMPLATES["MIT"][0], "MIT", "file"),
    "gem/lib/gem.rb": (CODE, "MIT", "inherited"),
    "gem/lib/fishing-license.txt": (CODE, "MIT", "inherited"),
    "tool/LICENSE.GPL": (TEMPLATES["GPL-3.0"][0], "GPL-3.0", "file"),
    "tool/main.c": (CODE, "GPL-3.0", "inherited"),
    "app/closed/LICENCE": (
        "Ask us before you do anything with this.",
        "NOASSERTION",
        "file",
    ),
    "app/closed/secret.py": (CODE, "NOASSERTION", "inherited"),
    "essay.txt": (
        f"{generate_text(50_000, 0)}\nLicensed under CC BY-NC 4.0.",
        "CC-BY-NC-4.0",
        "header",
    ),
    "one-line.txt": (
        f"{generate_text(99, 0)}. Released under the MIT Licence. {generate_text(99, 1)}",
        "MIT",
        "header",
    ),
    "bare.txt": (
        f"{generate_text(30, 0)}\nCC BY-SA 4.0\n{generate_text(30, 1)}",
        "CC-BY-SA-4.0",
        "header",
    ),
    "bare-sentence.txt": (
        f"{generate_text(30, 0)}. CC BY-ND 4.0. {generate_text(30, 1)}",
        "CC-BY-ND-4.0",
        "header",
    ),
    "page.txt": (
        "© 2021 Example Holder. All rights reserved.",
        "LicenseRef-All-Rights-Reserved",
        "header",
    ),
    "story.txt": (
        "They lost the fishing licence under the bridge, without permission.",
        "ISC",
        "inherited",
    ),
    None: (CODE, None, "none"),
}


@pytest.fixture(scope="module")
def scanned(spark, cluttered):
    rows = [(None, path, text) for path, (text, _, _) in FILE_TREE.items()] + [
        (None, "top.py", CODE)
    ]
    rows += [
        (doc_id, None, f"{generate_text(20, 0)}\n{text}\n{generate_text(20, 1)}")
        for doc_id, (_, text) in enumerate(LICENSE_TEXTS)
    ]
    return scan_licenses(
        cluttered(
            create_local_df(spark, rows, FILES_SCHEMA), "license", "lines", "notices"
        )
    ).collect()


def test_file_uses_own_license_or_inherits_from_nearest_directory(scanned):
    files = [row for row in scanned if row.doc_id is None]
    assert len(files) == len(FILE_TREE) + 1
    assert {row.path: (row.license, row.origin) for row in files} == {
        path: entry[1:] for path, entry in FILE_TREE.items()
    }
    source_paths = {row.path: row.stated_in for row in files}
    assert (
        source_paths["app/vendor/lib/util.py"] == "app/vendor/COPYING"
        and source_paths["essay.txt"] == "essay.txt"
    )


def test_detects_every_template_embedded_in_text(scanned):
    matches = sorted(
        (row.doc_id, row.license, row.score)
        for row in scanned
        if row.doc_id is not None
    )
    assert [name for _, name, _ in matches] == [name for name, _ in LICENSE_TEXTS]
    assert all(0.9 < score <= 1 for _, _, score in matches)


def test_score_is_tfidf_cosine_similarity_with_deterministic_tie_break(spark):
    templates = {"A": ["open license"], "B": ["open license"], "C": ["shut license"]}
    result = scan_licenses(
        create_local_df(spark, [(1, "a", "open license license")], FILES_SCHEMA),
        templates,
        0.5,
    ).first()
    # IDF weights: 1 + ln(4/3) for "open" and "open license", 1 for "license" and 1 + ln 4 for the unseen bigram.
    shared_idf = 1.287682
    repeated_tf = 1.693147
    unseen_idf = 2.386294
    cosine = (2 * shared_idf**2 + repeated_tf) / (
        (2 * shared_idf**2 + 1) * (2 * shared_idf**2 + repeated_tf**2 + unseen_idf**2)
    ) ** 0.5
    assert (result.license, result.score) == ("B", pytest.approx(cosine, abs=1e-5))


def test_custom_templates_match_without_license_keywords(spark):
    templates = {
        "Tea": ["Do as you like\nand buy us some tea."],
        "Hush": ["Keep this to yourself."],
    }
    rows = [
        (doc_id, None, f"{generate_text(30, 0)}\n{texts[0]}\n{generate_text(30, 1)}")
        for doc_id, texts in enumerate(templates.values())
    ]
    results = scan_licenses(
        create_local_df(spark, rows, FILES_SCHEMA), templates
    ).collect()
    assert {row.doc_id: row.license for row in results} == {0: "Tea", 1: "Hush"}


def test_shuffle_joins_preserve_files_without_notices(spark):
    rows = [(doc_id, f"src/{doc_id}.py", CODE) for doc_id in range(300)]
    rows += [
        (300, "LICENSE", TEMPLATES["MIT"][0]),
        (301, "src/story.txt", "They fished without permission."),
    ]
    with temporary_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        results = scan_licenses(create_local_df(spark, rows, FILES_SCHEMA)).collect()
    assert sorted((row.doc_id, row.license) for row in results) == [
        (doc_id, "MIT") for doc_id in range(302)
    ]


def test_prose_sharing_only_common_words_with_templates_is_not_materialized(
    spark, monkeypatch
):
    materialized = {}

    def materialize_spy(df, purpose):
        materialized[purpose] = materialize(df, purpose)
        return materialized[purpose]

    monkeypatch.setattr(licenses, "materialize", materialize_spy)
    rng = random.Random(0)
    nouns = ["goat", "barn", "river", "plough", "meadow", "farmer", "cart", "hedge"]
    lines = [
        "The {} of this {} was with a {} under the {}".format(*rng.sample(nouns, 4))
        for _ in range(200)
    ]
    rows = [
        (1, None, "\n".join(lines)),
        (2, None, "\n".join([*lines, "\n\n\nReleased under the MIT License."])),
    ]
    results = scan_licenses(create_local_df(spark, rows, FILES_SCHEMA)).collect()
    assert {row.doc_id: row.license for row in results} == {1: None, 2: "MIT"}
    assert {row.doc_id: row.notices for row in materialized["notices"].collect()} == {
        1: [],
        2: ["released under the mit license."],
    }


def test_single_word_notices_are_case_sensitive_outside_license_files(spark):
    texts = ["Kommst du? Mit. LIMITIERT", "## Terms\n\nMIT\n", "Unlicense"]
    rows = [(doc_id, None, text) for doc_id, text in enumerate(texts)] + [
        (3, "a/LICENSE", "mit")
    ]
    results = scan_licenses(create_local_df(spark, rows, FILES_SCHEMA)).collect()
    assert {row.doc_id: row.license for row in results} == {
        0: None,
        1: "MIT",
        2: "Unlicense",
        3: "MIT",
    }


def test_empty_input_returns_empty_result(spark):
    assert scan_licenses(create_local_df(spark, [], FILES_SCHEMA)).isEmpty()
