"""Remove boilerplate lines using a log-template parse tree.

The tree has a fixed depth: each line is routed to a leaf by its token count and then by its leading tokens. Obvious
variable fields, such as numbers and addresses, are masked first. Within a leaf, a position is also treated as variable
if its token is much less frequent than the line's typical tokens. The template uses the leaf's dominant token at that
position if there is one, and a wildcard otherwise. Lines whose template recurs across documents are dropped.

The tree is built from aggregate counts rather than incrementally, so it is independent of row order and an oversized
leaf is never loaded into a single task.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    pandas_udf,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from furrow.execution import evaluate_once
from furrow.llm.frames import prepare_join_side, unnest_columns, nest_columns
from furrow.workspace import materialize, materialize_result

MIN_DOCUMENTS = 5

# Leaves whose distinct lines exceed this many tokens are aggregated across tasks. Both paths give the same templates.
_CROWDED_LEAF_TOKENS = 100_000
_FEWEST_FIXED_PLACES = 4
_WILDCARD = "<*>"
# Match tokens containing a digit, at sign or slash: numbers, dates, addresses and paths.
_VARIABLE_MARK = r"[\d@/]"
_VARIABLE_TOKEN = r"(?<![^ ])[^ \d@/]*+[\d@/][^ ]*+"


@dataclass(frozen=True)
class TemplateTree:
    """Parse tree settings: a line matches its template on its leading tokens and at least `percent` of all positions.

    The tree is `depth` tokens deep regardless of line length, and any later token may be a variable field.
    """

    depth: int = 2
    percent: int = 70

    def leaf(self, masked: Column) -> Column:
        return xxhash64(_count_tokens(masked), substring_index(masked, " ", self.depth))

    def fixed_places(self, n_tokens: Column) -> Column:
        """Return how many tokens must stay literal. The minimum keeps short common phrases from becoming templates."""
        n_required = ceil(n_tokens.cast("long") * self.percent / 100)
        return least(n_tokens, greatest(n_required, lit(_FEWEST_FIXED_PLACES))).cast(
            "int"
        )


def drop_recurring_lines(
    documents: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    tree: TemplateTree = TemplateTree(),
    spare_originals: bool = True,
) -> DataFrame:
    """Remove from each `text` the lines whose template occurs in at least `min_documents` documents.

    Returns every row with the cleaned `text`, the original line count `n_lines`, and `n_dropped_lines`, overwriting
    existing columns with those names. In a heavily duplicated text, every line recurs. `spare_originals` preserves one
    copy: a document keeps the lines that first occur in it, ordered by `doc_id`, if they make up over half its text.

    Lines are split on line feeds and may have any length. Blank lines and lines repeated in too few documents are
    kept. Null text stays null and has zero lines. Rows with the same `doc_id` and `text` count as one document and
    are cleaned identically. Null IDs sort first. Empty input produces empty output.
    """
    document_key = struct("doc_id", xxhash64("text").alias("text_hash"))
    texts = documents.select(document_key.alias("document"), "text")
    recurring = materialize_result(
        lambda: _find_recurring_lines(texts, tree, min_documents), "recurring-lines"
    )

    text = col("row.text")
    is_original = lit(spare_originals) & (
        2 * col("first_held_bytes") > octet_length(text)
    )
    drop_positions = when(is_original, col("copied_places")).otherwise(col("places"))
    joined = nest_columns(documents, document=document_key).join(
        recurring, "document", "left"
    )
    return unnest_columns(
        joined,
        text=when(drop_positions.isNull(), text).otherwise(
            _remove_lines_at(text, drop_positions)
        ),
        n_lines=when(text != "", _count_occurrences(text, "\n") + 1).otherwise(0),
        n_dropped_lines=coalesce(array_size(drop_positions), lit(0)),
    )


def _remove_lines_at(text: Column, places: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        keep_positions = array_except(sequence(lit(0), size(lines) - 1), places)
        return array_join(transform(keep_positions, lambda i: lines[i]), "\n")

    # Binding the array to a function argument splits the text once rather than once per line.
    return transform(array(F.split(text, "\n")), join_remaining_lines)[0]


def _parse_lines(texts: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return one narrow row per non-blank line, with its `leaf` and the hash of its masked text (`wording`)."""
    lines = texts.select(
        "document", posexplode(F.split("text", "\n")).alias("place", "line")
    )
    masked = col("masked")
    return _with_masked_tokens(lines.where(col("line").rlike(r"\S"))).select(
        "document",
        "place",
        octet_length("line").alias("bytes"),
        tree.leaf(masked).alias("leaf"),
        xxhash64(masked).alias("wording"),
    )


def _with_masked_tokens(lines: DataFrame) -> DataFrame:
    """Add `masked`, normalizing whitespace and masking variable tokens. Mostly variable lines are data, so unmasked."""
    normalized = lines.withColumn(
        "spaced", trim(regexp_replace("line", r"\s(?:\s++|(?<! ))", " "))
    )
    unmasked = col("spaced")
    masked = col("hidden")
    candidates = normalized.withColumn(
        "hidden",
        when(
            unmasked.rlike(_VARIABLE_MARK),
            regexp_replace(unmasked, _VARIABLE_TOKEN, _WILDCARD),
        ),
    )
    is_mostly_literal = 2 * _count_occurrences(masked, _WILDCARD) <= _count_tokens(
        masked
    )
    return candidates.withColumn(
        "masked", when(is_mostly_literal, masked).otherwise(unmasked)
    )


def _extract_templates(
    lines: DataFrame, texts: DataFrame, tree: TemplateTree, min_documents: int
) -> DataFrame:
    """Map each line variant (`wording`) to its `template`, in leaves with several variants and enough lines to recur."""
    variants = lines.groupBy("leaf", "wording").agg(F.count("*").alias("n_lines"))
    leaves = variants.groupBy("leaf").agg(
        F.count("*").alias("n_wordings"), F.sum("n_lines").alias("n_lines")
    )
    candidate_leaves = leaves.where(
        (col("n_wordings") > 1) & (col("n_lines") >= min_documents)
    )
    examples = (
        lines.join(
            prepare_join_side(candidate_leaves.select("leaf"), "mixed-leaves"),
            "leaf",
            "left_semi",
        )
        .groupBy("wording")
        .agg(F.min(struct("document", "place")).alias("example"))
        .groupBy("example.document")
        .agg(collect_list("example.place").alias("places"))
    )
    example_docs = texts.join(prepare_join_side(examples, "examples"), "document")
    split = evaluate_once(example_docs, {"lines": F.split("text", "\n")})
    example_lines = _with_masked_tokens(
        split.select(
            explode(transform("places", lambda i: col("lines")[i])).alias("line")
        )
    )
    masked = col("masked")
    parsed = example_lines.select(
        masked, tree.leaf(masked).alias("leaf"), xxhash64(masked).alias("wording")
    )
    distinct_lines = materialize(parsed.distinct(), "wordings")

    sizes = distinct_lines.groupBy("leaf").agg(
        F.sum(_count_tokens(masked)).alias("n_tokens")
    )
    skewed = prepare_join_side(
        sizes.where(col("n_tokens") > _CROWDED_LEAF_TOKENS).select("leaf"),
        "crowded-leaves",
    )
    leaf_templates = _templates_by_leaf(
        distinct_lines.join(skewed, "leaf", "left_anti"), tree
    )
    if skewed.isEmpty():
        return leaf_templates
    return leaf_templates.unionByName(
        _templates_by_token(distinct_lines.join(skewed, "leaf", "left_semi"), tree)
    )


def _templates_by_leaf(variants: DataFrame, tree: TemplateTree) -> DataFrame:
    """Compute templates with one row per leaf, avoiding the shuffles needed with one row per token."""

    @pandas_udf("array<int>")
    def find_representatives(
        nodes: pd.Series, n_variants: pd.Series, n_fixed: pd.Series
    ) -> pd.Series:
        leaves = zip(nodes, n_variants, n_fixed)
        return pd.Series(
            [
                _find_template_representatives(hashes.reshape(count, -1), fixed)
                for hashes, count, fixed in leaves
            ],
            dtype=object,
        )

    def hash_nodes(masked: Column) -> Column:
        return transform(
            F.split(masked, " "), lambda token, i: xxhash64("leaf", i, token)
        )

    leaves = variants.groupBy("leaf").agg(
        sort_array(collect_list(struct("wording", "masked"))).alias("members")
    )
    texts = col("members.masked")
    indices = find_representatives(
        flatten(transform(texts, hash_nodes)),
        size(texts),
        tree.fixed_places(_count_tokens(texts[0])),
    )
    representatives = leaves.select(
        col("members.wording").alias("wordings"), indices.alias("firsts")
    )

    def assign_template(variant: Column, representative_index: Column) -> Column:
        return struct(
            variant.alias("wording"),
            col("wordings")[representative_index].alias("template"),
        )

    return representatives.select(
        inline(zip_with("wordings", "firsts", assign_template))
    )


def _find_template_representatives(nodes: np.ndarray, n_fixed: int) -> list[int]:
    """For each line variant in a leaf (a row of `nodes`), return the index of the first with the same template."""
    _, inverse, counts = np.unique(nodes, return_inverse=True, return_counts=True)
    freqs = counts[inverse].reshape(nodes.shape)
    baseline = np.sort(freqs, axis=1)[:, [-n_fixed]]
    mode_index = np.lexsort((nodes, freqs), axis=0)[-1], np.arange(nodes.shape[1])
    templates = np.where(
        2 * freqs > baseline,
        nodes,
        np.where(2 * freqs[mode_index] > baseline, nodes[mode_index], 0),
    )
    first_indices = {}
    return [
        first_indices.setdefault(template.tobytes(), i)
        for i, template in enumerate(templates)
    ]


def _templates_by_token(variants: DataFrame, tree: TemplateTree) -> DataFrame:
    """Compute templates with one row per token, so that a leaf of any size is distributed across tasks."""
    tokens = variants.select(
        "leaf", "wording", posexplode(F.split("masked", " ")).alias("place", "token")
    )
    nodes = tokens.withColumns(
        {"field": xxhash64("leaf", "place"), "node": xxhash64("leaf", "place", "token")}
    )
    node_counts = materialize(
        nodes.groupBy("field", "node").agg(F.count("*").alias("uses")), "node-uses"
    )
    modes = (
        node_counts.where("uses > 1")
        .groupBy("field")
        .agg(F.max(struct("uses", "node")).alias("commonest"))
    )
    node_stats = node_counts.join(
        materialize(modes, "commonest-nodes"), "field", "left"
    )
    by_frequency = sort_array(
        collect_list(struct("uses", "node", "commonest")), asc=False
    )
    ranked = (
        nodes.select("wording", "node")
        .join(node_stats, "node")
        .groupBy("wording")
        .agg(by_frequency.alias("nodes"))
    )
    baseline = element_at("nodes", tree.fixed_places(size("nodes")))["uses"]

    def keep_frequent(node: Column) -> Column:
        return when(2 * node["uses"] > baseline, node["node"])

    template = transform(
        "nodes",
        lambda node: coalesce(keep_frequent(node), keep_frequent(node["commonest"])),
    )
    return ranked.select("wording", xxhash64(sort_array(template)).alias("template"))


def _find_recurring_lines(
    texts: DataFrame, tree: TemplateTree, min_documents: int
) -> DataFrame:
    """Return each document's recurring line positions (`places`) and the subset also found in an earlier document."""
    parsed = materialize(_parse_lines(texts, tree), "lines")
    templates = materialize(
        _extract_templates(parsed, texts, tree, min_documents), "templates"
    )
    lines = parsed.join(templates, "wording", "left").withColumn(
        "template", coalesce("template", "wording")
    )
    postings = lines.select("template", "document").distinct()
    doc_counts = postings.groupBy("template").agg(
        F.count("*").alias("holders"), F.min("document").alias("first_holder")
    )
    is_first = col("document") == col("first_holder")
    return (
        lines.join(
            prepare_join_side(
                doc_counts.where(col("holders") >= min_documents), "recurring-templates"
            ),
            "template",
        )
        .groupBy("document")
        .agg(
            collect_list("place").alias("places"),
            collect_list(when(~is_first, col("place"))).alias("copied_places"),
            F.sum(when(is_first, col("bytes"))).alias("first_held_bytes"),
        )
    )


def _count_tokens(normalized_line: Column) -> Column:
    return _count_occurrences(normalized_line, " ") + 1


def _count_occurrences(text: Column, part: str) -> Column:
    return (
        (octet_length(text) - octet_length(replace(text, lit(part)))) / len(part)
    ).cast("int")
