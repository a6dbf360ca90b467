"""Batch jobs that run the corpus operators, reading and writing Parquet tables.

A job replaces its output only after the new output is complete, and rejects an output path that overlaps an input.
"""

import json

from pyspark.sql import DataFrame, SparkSession

from furrow.llm import embedding_dedup, licenses
from furrow.llm.chat import format_conversations, format_turns
from furrow.llm.jaccard_join import JaccardJoin
from furrow.llm.language_id import SAMPLE_ROWS, fit_language_model
from furrow.llm.line_dedup import MIN_DOCUMENTS, drop_recurring_lines
from furrow.llm.mixing import mix_sources, compute_temperature_weights
from furrow.llm.neighbours import CODE_BITS, ERROR_SIGMAS, OneBitIndex
from furrow.llm.packing import (
    SEQUENCE_TOKENS,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from furrow.llm.sketches import Similarity
from furrow.llm.token_store import write_token_store
from furrow.llm.tokenizing import END_ID, TextEncoder
from furrow.sources.files import Location, validate_output_paths
from furrow.sources.tables import write_table


@validate_output_paths("output")
def identify_languages(
    spark: SparkSession,
    *,
    documents: str,
    output: str,
    labelled: str | None = None,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Train a language classifier on labelled texts, and write the documents with `lang_pred` and `score`."""
    model = fit_language_model(spark.read.parquet(labelled or documents), sample_rows)
    return write_table(model.identify(spark.read.parquet(documents)), output)


@validate_output_paths("output")
def drop_boilerplate(
    spark: SparkSession,
    *,
    documents: str,
    output: str,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Remove lines whose templates recur across documents, and write the cleaned documents."""
    return write_table(
        drop_recurring_lines(spark.read.parquet(documents), min_documents), output
    )


@validate_output_paths("output")
def drop_near_copies(
    spark: SparkSession,
    *,
    documents: str,
    output: str,
    words: int = Similarity.words,
    percent: int = Similarity.percent,
    list_groups: bool = False,
) -> DataFrame:
    """Deduplicate documents, writing one from each group of exact and near-duplicates.

    With --list-groups, write every document's id and its group id instead.
    """
    join = JaccardJoin(spark.read.parquet(documents), Similarity(words, percent))
    return write_table(join.components() if list_groups else join.survivors(), output)


@validate_output_paths("output")
def find_licenses(
    spark: SparkSession,
    *,
    files: str,
    output: str,
    min_cosine: float = licenses.MIN_COSINE,
) -> DataFrame:
    """Write each file's licence, detected from its own notice or the nearest licence file up the directory tree."""
    return write_table(
        licenses.scan_licenses(spark.read.parquet(files), min_cosine=min_cosine), output
    )


@validate_output_paths("output")
def mix_documents(
    spark: SparkSession,
    *,
    documents: str,
    output: str,
    weights: str | None = None,
    block_size: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Write the documents selected by a weighted mix of the sources, each with its `slot` in the mix."""
    df = spark.read.parquet(documents)
    source_weights = (
        json.loads(Location(spark, weights).read_text())
        if weights
        else compute_temperature_weights(df)
    )
    return write_table(
        mix_sources(df, source_weights, block_size, seed=seed).filter("selected"),
        output,
    )


@validate_output_paths("output")
def pack_documents(
    spark: SparkSession,
    *,
    documents: str,
    output: str,
    tokenizer: str | None = None,
    end_id: int = END_ID,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize the documents and write them as packed training sequences, one per row."""
    pieces = tokenize_and_split(
        spark.read.parquet(documents), TextEncoder(spark, tokenizer, end_id), capacity
    )
    return write_table(assemble_sequences(pack_pieces(pieces, capacity)), output)


@validate_output_paths("output")
def store_tokens(
    spark: SparkSession,
    *,
    documents: str,
    output: str,
    tokenizer: str | None = None,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize the documents and write raw token shards indexed by id. The output path must be new or empty."""
    return write_token_store(
        spark.read.parquet(documents), output, TextEncoder(spark, tokenizer, end_id)
    ).keys()


@validate_output_paths("output")
def format_chats(
    spark: SparkSession, *, turns: str, output: str, by_turn: bool = False
) -> DataFrame:
    """Write conversations as text segments with loss mask flags.

    With --by-turn, write one row per turn, which supports conversations of any length.
    """
    df = spark.read.parquet(turns)
    return write_table(
        format_turns(df) if by_turn else format_conversations(df), output
    )


@validate_output_paths("output")
def group_embeddings(
    spark: SparkSession,
    *,
    embeddings: str,
    output: str,
    min_cosine: float = embedding_dedup.MIN_COSINE,
    by_label: bool = True,
) -> DataFrame:
    """Group near-duplicate vectors by cosine similarity, and write each vector's group and whether to keep it.

    With --no-by-label, vectors are compared across labels and the `label` column is not required.
    """
    group_col = "label" if by_label else None
    return write_table(
        embedding_dedup.find_embedding_duplicates(
            spark.read.parquet(embeddings), min_cosine, group_col
        ),
        output,
    )


@validate_output_paths("output")
def index_embeddings(
    spark: SparkSession, *, embeddings: str, output: str, code_bits: int = CODE_BITS
) -> DataFrame:
    """Build and write a reusable search index of one-bit quantized embeddings."""
    return write_table(
        OneBitIndex.build(spark.read.parquet(embeddings), code_bits).blocks, output
    )


@validate_output_paths("output")
def search_index(
    spark: SparkSession,
    *,
    index: str,
    queries: str,
    output: str,
    k: int = 10,
    error_sigmas: float = ERROR_SIGMAS,
) -> DataFrame:
    """Write each query's nearest neighbours in the index, with their exact distances."""
    results = OneBitIndex(spark.read.parquet(index)).search(
        spark.read.parquet(queries), k, error_sigmas
    )
    return write_table(results, output)


def measure_recall(
    spark: SparkSession,
    *,
    index: str,
    queries: str,
    k: int = 10,
    error_sigmas: float = ERROR_SIGMAS,
) -> float:
    """Print and return the index's recall@k, measured against a brute-force search."""
    recall = OneBitIndex(spark.read.parquet(index)).recall(
        spark.read.parquet(queries), k, error_sigmas
    )
    print(f"Recall at {k}: {recall:.4f}")
    return recall
