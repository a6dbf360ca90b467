"""Detect each file's license from its header, falling back to the nearest license file up the directory tree.

Notices and templates are encoded as sparse TF-IDF vectors of unigrams and bigrams, and cosine similarity is computed
by joining on those terms. Passages that provably cannot match are pruned in the task that reads the file. The
remaining notices are deduplicated before scoring, and ancestors are looked up once per distinct folder rather than
once per file.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_union,
    broadcast,
    coalesce,
    col,
    concat,
    count_distinct,
    element_at,
    exists,
    explode,
    expr,
    flatten,
    format_string,
    from_json,
    get,
    greatest,
    lit,
    log,
    max_by,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from furrow.execution import evaluate_once
from furrow.llm.frames import literal_table
from furrow.llm.license_texts import TEMPLATES
from furrow.workspace import materialize

MIN_COSINE = 0.6
UNRECOGNISED = "NOASSERTION"

# If a text contains any of _NOTICE_WORDS, both keyword lists locate typical notices. Prefilter words catch the rest.
_NOTICE_WORDS = (
    "licen",
    "copyright",
    "rights reserved",
    "public domain",
    "released under",
    "permission",
    "warrant",
)
_FURTHER_WORDS = (
    "distribut",
    "software",
    "version",
    "conditions",
    "liab",
    "damages",
    "purpose",
)
# Flagged lines are scored as sentences, single lines, contiguous runs, and runs with gaps of up to two lines.
_LINE_DISTANCES = (0, 1, 3)
_FAMILIES = "mit|bsd|apache|[al]?gpl|mpl|isc"
_LICENSE_FILE = rf"(?i)(^|/)((un|({_FAMILIES})[-_])?licen[cs]e|copying)([-_][\w-]+)?(\.(\d+|txt|md|rst|html|lesser|{_FAMILIES}))*$"
_COPYRIGHT_STATEMENT = (
    r"(copyright|©|\(c\))[\s©(c)]*\d{4}[^.\n]*?(\.|\n|$|(?=all rights|licen|released))"
)
_WORD = r"\p{L}+|\d+(?:\.\d+)?"


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """Return `license`, cosine `score`, `origin` and `stated_in` for each row of `doc_id`, `path` and `text`.

    A notice may appear anywhere in the text. If there are several, the one matching the most template text is used,
    with ties broken by the license name that sorts last. `origin` is `header` for a file's own notice, `file` for a
    license file (LICENSE, COPYING, etc.), `inherited` for a license file in the nearest enclosing folder that has one,
    or `none`, in which case the other result columns are null. `stated_in` is the path of the file containing the
    notice. A license file that matches no template yields `NOASSERTION` and still overrides those in parent folders.
    If a folder has several license files, the best match is used. Outside license files, a single word counts as a
    notice only if it appears in uppercase or with the same casing as in a template.

    Null or empty text has no notice, and a null path inherits no license. Paths are slash-separated; leading and
    repeated slashes are ignored. All rows are returned, including duplicates and rows with a null ID. Other columns
    are ignored, and empty input produces empty output.
    """
    is_license_file = coalesce(col("path").rlike(_LICENSE_FILE), lit(False))
    flagged = files.select(
        "doc_id", "path", "text", is_license_file.alias("is_license_file")
    )
    notices_hash = when(size("notices") > 0, xxhash64("notices"))
    template_terms = _build_template_terms(files.sparkSession, templates)
    candidates = _with_notices(flagged, template_terms, min_cosine)
    pruned = _prune_notices_by_cosine_bound(
        candidates, template_terms, len(templates), min_cosine
    )
    filtered = _drop_common_word_notices(pruned, templates)
    scanned = materialize(filtered.withColumn("notices_hash", notices_hash), "notices")
    matches = materialize(
        _find_best_matches(scanned, template_terms, len(templates), min_cosine),
        "matches",
    )
    # Most files have no notice. They bypass the join to avoid skew on the null join key.
    matched = scanned.filter("notices_hash IS NOT NULL").join(
        matches, "notices_hash", "left"
    )
    combined = matched.unionByName(
        scanned.filter("notices_hash IS NULL"), allowMissingColumns=True
    )

    segments = F.filter(
        split("path", "/"), lambda segment: (segment != "") & (segment != ".")
    )
    folder = regexp_replace(concat(lit("/"), array_join(segments, "/")), "/[^/]*+$", "")
    license_name = coalesce("match.license", when(col("is_license_file"), UNRECOGNISED))
    detection = struct(
        col("match.score"),
        license_name.alias("license"),
        col("path").alias("stated_in"),
    )
    declared = when(license_name.isNotNull(), detection).alias("own")
    per_file = materialize(
        combined.select(
            "doc_id", "path", "is_license_file", folder.alias("folder"), declared
        ),
        "files",
    )

    origin = (
        when(col("is_license_file"), "file")
        .when(col("own").isNotNull(), "header")
        .when(col("inherited").isNotNull(), "inherited")
        .otherwise("none")
    )
    inherited = materialize(_resolve_inherited_licenses(per_file), "inherited-licenses")
    resolved = per_file.join(inherited, "folder", "left").withColumn(
        "found", coalesce("own", "inherited")
    )
    return resolved.select(
        "doc_id",
        "path",
        "found.license",
        "found.score",
        origin.alias("origin"),
        "found.stated_in",
    )


def _build_template_terms(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute the IDF (`rarity`) and TF-IDF `weight` of each `term` per `license` and variant (`wording`)."""
    variants = [
        (name, i, text.lower())
        for name, texts in templates.items()
        for i, text in enumerate(texts)
    ]
    variants_df = literal_table(
        spark, variants, "license string, wording int, text string"
    )
    terms = _compute_term_frequencies(variants_df, "license", "wording")
    vocabulary = terms.groupBy("term").agg(
        _idf(count_distinct("license"), len(templates)).alias("rarity")
    )
    weighted = terms.join(broadcast(vocabulary), "term").withColumn(
        "weight", col("frequency") * col("rarity")
    )
    return materialize(weighted, "template-terms")


def _idf(doc_frequency: Column, n_licenses: int) -> Column:
    return 1 + log((n_licenses + 1) / (doc_frequency + 1))


def _min_squared_cosine(min_cosine: float) -> float:
    """Return the squared cosine threshold for pruning, allowing for scores being rounded to six decimal places."""
    return max(min_cosine - 1e-6, 0) ** 2


def _select_prefilter_words(template_terms: DataFrame, min_cosine: float) -> list[str]:
    """Select words such that a text must contain at least one to reach `min_cosine` with any template.

    Cosine similarity is bounded by the fraction of the template's norm in shared terms. Words are removed from each
    template until its remaining terms fall below the threshold. The longest words are selected first because they
    are the rarest in other text.
    """
    variants = defaultdict(dict)
    for row in template_terms.collect():
        variants[row.license, row.wording][tuple(row.term.split(" "))] = row.weight**2
    prefilter_words = set()
    for squared_weights in variants.values():
        threshold = _min_squared_cosine(min_cosine) * sum(squared_weights.values())
        while squared_weights and sum(squared_weights.values()) >= threshold:
            longest_word = max(
                (word for term in squared_weights for word in term),
                key=lambda word: (len(word), word),
            )
            squared_weights = {
                term: square
                for term, square in squared_weights.items()
                if longest_word not in term
            }
            prefilter_words.add(longest_word)
    return sorted(prefilter_words)


def _max_template_coverage(text: Column, template_terms: DataFrame) -> Column:
    """Return the largest fraction of any template's squared norm covered by the terms in `text`.

    This is an upper bound on the squared cosine similarity between any part of the text and any template.
    """
    rows = template_terms.collect()
    squared_norms = defaultdict(float)
    postings = defaultdict(list)
    for row in rows:
        squared_norms[row.license, row.wording] += row.weight**2
    variant_ids = {variant: i for i, variant in enumerate(squared_norms)}
    # Map lookups are linear scans, so put the short terms, which occur in most texts, first.
    for row in sorted(rows, key=lambda row: len(row.term)):
        variant = row.license, row.wording
        postings[row.term].append(
            {
                "wording": variant_ids[variant],
                "share": row.weight**2 / squared_norms[variant],
            }
        )
    postings_map = from_json(
        lit(json.dumps(postings)), "map<string,array<struct<wording:int,share:double>>>"
    )

    def make_state(variant: Column, share: Column, max_share: Column) -> Column:
        return struct(
            variant.alias("wording"),
            share.alias("share"),
            greatest(max_share, share).alias("most"),
        )

    def add_posting(acc: Column, posting: Column) -> Column:
        previous_share = when(
            acc["wording"] == posting["wording"], acc["share"]
        ).otherwise(0.0)
        return make_state(
            posting["wording"], previous_share + posting["share"], acc["most"]
        )

    known = array_distinct(
        F.filter(
            _let(_words(text), _extract_terms), lambda term: term.isin(list(postings))
        )
    )
    sorted_postings = sort_array(
        flatten(transform(known, lambda term: postings_map[term]))
    )
    return aggregate(
        sorted_postings, make_state(lit(-1), lit(0.0), lit(0.0)), add_posting
    )["most"]


def _with_notices(
    files: DataFrame, template_terms: DataFrame, min_cosine: float
) -> DataFrame:
    """Add template coverage (`cover`) and lowercase candidate `notices`, including the full text of license files."""
    prefilter_words = _select_prefilter_words(template_terms, min_cosine)

    def contains_any(text: Column, words: Sequence[str]) -> Column:
        return greatest(*(text.contains(word) for word in words))

    def match_keywords(line: Column, i: Column) -> Column:
        return when(contains_any(line, _NOTICE_WORDS + _FURTHER_WORDS), i + 1)

    def match_prefilter(line: Column, i: Column) -> Column:
        return when(
            exists(_words(line), lambda w: w.isin(prefilter_words))
            | _has_copyright_notice(line),
            i + 1,
        )

    lower = col("lower")
    lines = col("lines")
    keyword_hits = col("usual")
    prefilter_hits = col("possible")
    df = evaluate_once(files, {"lower": F.lower("text")})
    # Stripping a copyright statement can remove a word from a text or line that is still present at sentence level.
    coverage = when(_has_copyright_notice(lower), 1.0).otherwise(
        _max_template_coverage(lower, template_terms)
    )
    df = evaluate_once(df, {"cover": coverage})
    df = evaluate_once(
        df,
        {
            "lines": when(
                col("cover") >= _min_squared_cosine(min_cosine), split(lower, "\n")
            )
        },
    )
    keyword_lines = when(
        contains_any(lower, _NOTICE_WORDS),
        array_compact(transform(lines, match_keywords)),
    )
    hit_cols = {
        "usual": keyword_lines.otherwise(array()),
        "possible": array_compact(transform(lines, match_prefilter)),
    }
    df = evaluate_once(df, hit_cols)

    def extract_passage(start: Column, end: Column) -> Column:
        return array_join(F.slice(lines, start, end - start + 1), "\n")

    def extract_runs(hits: Column, max_distance: int) -> Column:
        def is_boundary(line_number: Column, neighbor_index: Column) -> Column:
            return coalesce(
                F.abs(line_number - get(hits, neighbor_index)) > max_distance, lit(True)
            )

        starts = F.filter(hits, lambda line_number, i: is_boundary(line_number, i - 1))
        ends = F.filter(hits, lambda line_number, i: is_boundary(line_number, i + 1))
        return zip_with(starts, ends, extract_passage)

    all_hits = array_union(keyword_hits, prefilter_hits)
    sentences = flatten(
        transform(
            all_hits, lambda number: split(element_at(lines, number), r"[.!?]\s+")
        )
    )
    all_runs = (
        extract_runs(hits, distance)
        for hits in (keyword_hits, prefilter_hits)
        for distance in _LINE_DISTANCES
    )
    passages = coalesce(concat(sentences, *all_runs), array())
    notices = array_distinct(
        array_compact(array_append(passages, when(col("is_license_file"), lower)))
    )
    return df.select(*files.columns, "cover", notices.alias("notices"))


def _prune_notices_by_cosine_bound(
    files: DataFrame, template_terms: DataFrame, n_licenses: int, min_cosine: float
) -> DataFrame:
    """Drop `notices` with too much of their norm in out-of-vocabulary (OOV) terms to reach `min_cosine`.

    The squared cosine is bounded by the file's `cover` times the fraction of the notice's squared norm in known terms.
    OOV terms have the highest IDF, so their squared weight is used as the unit. A cheap first bound uses only words:
    each occurrence of a known word contributes less than 3 including its bigram, since (1 + ln n)^2 < 1.5 n, and each
    distinct OOV word contributes at least 2, or 1 if it ends the text. Prose has many known words but few known
    bigrams, so a tighter bound is applied next: it counts every term, splits the known ones into low- and high-IDF
    buckets, and weights each by its bucket's maximum IDF.
    """
    idf_by_term = {row.term: row.rarity for row in template_terms.collect()}
    idf_midpoint = (1 + max(idf_by_term.values(), default=1)) / 2
    buckets = defaultdict(list)
    for term, idf in idf_by_term.items():
        buckets[idf > idf_midpoint].append(term)

    def meets_threshold(known_sq_norm: Column, oov_sq_norm: Column) -> Column:
        return col("cover") * known_sq_norm >= _min_squared_cosine(min_cosine) * (
            known_sq_norm + oov_sq_norm
        )

    def check_word_bound(words: Column, oov: Column) -> Column:
        return meets_threshold(
            3.0 * (size(words) - size(oov)), 2.0 * size(array_distinct(oov)) - 1
        )

    def max_sq_norm(terms: Column, bucket: list[str]) -> Column:
        max_sq_weight = (
            max(map(idf_by_term.get, bucket)) / _idf(lit(0), n_licenses)
        ) ** 2
        return max_sq_weight * _sum_squared_frequencies(
            F.filter(terms, lambda term: term.isin(bucket))
        )

    def check_term_bound(terms: Column, oov: Column) -> Column:
        return meets_threshold(
            sum(max_sq_norm(terms, b) for b in buckets.values()),
            _sum_squared_frequencies(oov),
        )

    def passes(
        terms: Column, check_bound: Callable[[Column, Column], Column]
    ) -> Column:
        return _let(
            F.filter(terms, lambda term: ~term.isin(*idf_by_term)),
            lambda oov: check_bound(terms, oov),
        )

    def could_match(words: Column) -> Column:
        return passes(words, check_word_bound) & _let(
            _extract_terms(words), lambda terms: passes(terms, check_term_bound)
        )

    return _filter_notices(files, could_match).drop("cover")


def _drop_common_word_notices(
    files: DataFrame, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Drop `text` and single-word false positives in `notices`: "MIT" is a license, but the German "Mit." is not."""
    corpus = " ".join(text for texts in templates.values() for text in texts)
    spellings = array_distinct(
        regexp_extract_all(lit(f"{corpus} {corpus.upper()}"), lit(_WORD), 0)
    )

    def is_valid_notice(words: Column) -> Column:
        def matches_spelling(spelling: Column) -> Column:
            return (F.lower(spelling) == get(words, 0)) & rlike(
                "text", format_string(r"\b%s\b", spelling)
            )

        return (
            (size(words) > 1)
            | col("is_license_file")
            | exists(spellings, matches_spelling)
        )

    return _filter_notices(files, is_valid_notice).drop("text")


def _filter_notices(
    files: DataFrame, predicate: Callable[[Column], Column]
) -> DataFrame:
    filtered = F.filter("candidates", lambda notice: _let(_words(notice), predicate))
    return evaluate_once(
        files.withColumnRenamed("notices", "candidates"), {"notices": filtered}
    ).drop("candidates")


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once even if it is referenced multiple times."""
    return transform(array(value), func)[0]


def _has_copyright_notice(text: Column) -> Column:
    """Check for a copyright statement, using substring checks first so that most texts skip the slower regex."""
    return (
        text.contains("copyright") | text.contains("©") | text.contains("(c)")
    ) & text.rlike(_COPYRIGHT_STATEMENT)


def _words(text: Column) -> Column:
    stripped = when(
        _has_copyright_notice(text), regexp_replace(text, _COPYRIGHT_STATEMENT, " ")
    ).otherwise(text)
    return regexp_extract_all(
        replace(stripped, lit("licence"), lit("license")), lit(_WORD), 0
    )


def _extract_terms(words: Column) -> Column:
    bigrams = transform(
        words, lambda word, i: concat(word, lit(" "), get(words, i + 1))
    )
    return concat(words, array_compact(bigrams))


def _sum_squared_frequencies(terms: Column) -> Column:
    """Sum the squared sublinear term frequencies of an array of terms."""

    def find_run_ends(ordered: Column) -> Column:
        ends = transform(
            ordered, lambda term, i: when(~term.eqNullSafe(get(ordered, i + 1)), i + 1)
        )
        return array_compact(ends)

    def compute_run_lengths(ends: Column) -> Column:
        return transform(ends, lambda end, i: end - coalesce(get(ends, i - 1), lit(0)))

    counts = _let(_let(sort_array(terms), find_run_ends), compute_run_lengths)
    return aggregate(counts, lit(0.0), lambda acc, count: acc + (1 + log(count)) ** 2)


def _compute_term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    """Compute the sublinear `frequency` of each unigram and bigram in lowercase `text`, excluding copyright holders."""
    tokenized = evaluate_once(texts, {"words": _words(col("text"))})
    terms = tokenized.select(*keys, explode(_extract_terms(col("words"))).alias("term"))
    return terms.groupBy(*keys, "term").agg((1 + log(F.count("*"))).alias("frequency"))


def _find_best_matches(
    files: DataFrame, template_terms: DataFrame, n_licenses: int, min_cosine: float
) -> DataFrame:
    """Find the best `match`, if any, for each distinct list of notices. Only template-derived tables are broadcast."""
    vocabulary = template_terms.select("term", "rarity").distinct()

    def with_tfidf_weight(terms: DataFrame) -> DataFrame:
        weight = col("frequency") * coalesce("rarity", _idf(lit(0), n_licenses))
        return terms.join(broadcast(vocabulary), "term", "left").withColumn(
            "weight", weight
        )

    norm = sqrt(F.sum(col("weight") ** 2))
    template_norms = template_terms.groupBy("license", "wording").agg(
        norm.alias("template_norm")
    )
    postings = template_terms.selectExpr(
        "term", "license", "wording", "weight AS template_weight"
    )

    notices = files.select("notices_hash", explode("notices").alias("text")).withColumn(
        "notice", xxhash64("text")
    )
    # Partitioning by notice alone lets its terms be counted and summed within the partition, without a shuffle.
    distinct_notices = notices.select("notice", "text").dropDuplicates(["notice"])
    terms = with_tfidf_weight(_compute_term_frequencies(distinct_notices, "notice"))
    dot_products = (
        terms.join(broadcast(postings), "term")
        .groupBy("notice", "license", "wording")
        .agg(F.sum(col("weight") * col("template_weight")).alias("product"))
        .join(broadcast(template_norms), ["license", "wording"])
    )
    # A notice's scalar projection onto a template ranks templates as the cosine does, and notices by amount matched.
    projection = F.round(col("product") / col("template_norm"), 9).alias("matched")
    best_matches = dot_products.groupBy("notice").agg(
        F.max(struct(projection, "license")).alias("best")
    )
    scored = best_matches.join(
        terms.groupBy("notice").agg(norm.alias("norm")), "notice"
    ).select(
        "notice",
        col("best")
        .withField("score", F.round(col("best.matched") / col("norm"), 6))
        .alias("match"),
    )
    accepted = materialize(
        scored.filter(col("match.score") >= min_cosine), "accepted-notices"
    )
    notice_keys = notices.select("notices_hash", "notice").distinct()
    return (
        notice_keys.join(accepted, "notice")
        .groupBy("notices_hash")
        .agg(F.max("match").alias("match"))
    )


def _resolve_inherited_licenses(files: DataFrame) -> DataFrame:
    """Resolve each folder's license from the nearest license file at or above it. The root is the empty string."""
    by_folder = files.filter("is_license_file").groupBy(col("folder").alias("ancestor"))
    declared = materialize(
        by_folder.agg(F.max("own").alias("found")), "folder-licenses"
    )
    depths = explode(sequence(lit(1), size(split("folder", "/")))).alias("depth")
    folders = (
        files.filter("folder IS NOT NULL")
        .select("folder")
        .distinct()
        .select("folder", depths)
    )
    ancestors = folders.withColumn(
        "ancestor", expr("substring_index(folder, '/', depth)")
    )
    return (
        ancestors.join(declared, "ancestor")
        .groupBy("folder")
        .agg(max_by("found", "depth").alias("inherited"))
    )
