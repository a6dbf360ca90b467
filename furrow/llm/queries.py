"""Corpus operators exposed as queries that take a Spark session and a data folder.

Constants ending in `_SQL` are brute-force reference implementations in DuckDB SQL, used by the tests to check results.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from furrow.execution import evaluate_once, needs_repartition, repartition_across_cores
from furrow.llm.chat import ChatTemplate, format_conversations
from furrow.llm.embedding_dedup import find_embedding_duplicates
from furrow.llm.jaccard_join import JaccardJoin
from furrow.llm.language_id import fit_language_model
from furrow.llm.line_dedup import drop_recurring_lines
from furrow.llm.mixing import mix_sources, compute_temperature_weights
from furrow.llm.neighbours import OneBitIndex
from furrow.llm.packing import tokenize_and_split, pack_pieces
from furrow.llm.token_store import write_token_store
from furrow.llm.tokenizing import TextEncoder
from furrow.workspace import new_folder


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table, repartitioning it if there are too few files to use all cores."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return (
        repartition_across_cores(documents, "doc_id")
        if needs_repartition(documents)
        else documents
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's five-word shingle count and its connected component of near-duplicates."""
    return JaccardJoin(read_documents(spark, folder)).components()


NEAR_DUPLICATE_DOCUMENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM worded WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 75 * (a.n + b.n - shared.n)),
reached AS (
    SELECT doc_id, doc_id AS goal FROM documents UNION SELECT doc_id, other FROM reached JOIN links ON one = goal)
SELECT doc_id, n AS n_shingles, min(goal) AS component_id FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from training the language identification model."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using a model trained without the held-out documents."""
    documents = read_documents(spark, folder)
    model = fit_language_model(documents.filter(~is_held_out()))
    predictions = model.identify(documents.select("doc_id", "text"))
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and a checksum of its token ids."""
    pieces = tokenize_and_split(read_documents(spark, folder), TextEncoder(spark))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's slot in a data mix that weights each source by the square root of its size."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", "source"
    )
    return mix_sources(documents, compute_temperature_weights(documents))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's count of same-label near-duplicates by cosine similarity, and its connected component."""
    return find_embedding_duplicates(spark.read.parquet(f"{folder}/embeddings.parquet"))


NEAR_DUPLICATE_EMBEDDINGS_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0),
links AS (
    SELECT a.vec_id AS one, b.vec_id AS other FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.98),
reached AS (
    SELECT vec_id, vec_id AS goal FROM embeddings UNION SELECT vec_id, other FROM reached JOIN links ON one = goal)
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links, min(goal) AS component_id,
    vec_id = min(goal) AS kept
FROM reached GROUP BY vec_id
"""


def conversation_digests(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format and re-parse conversations, returning digests to verify that no content was lost or injected."""
    loss_texts = F.filter("segments", lambda segment: segment["loss"])["text"]
    parsed = evaluate_once(
        format_conversations(turns, template),
        {
            "turns": template.parse(col("text")),
            "learnt": array_join(
                transform(loss_texts, lambda text: template.unescape(text)), ""
            ),
        },
    )
    turn_strings = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(turn_strings, ""), 256).alias("turns_sha256"),
        length("learnt").cast("long").alias("loss_chars"),
        sha2("learnt", 256).alias("loss_sha256"),
        length("text").cast("long").alias("formatted_chars"),
        "valid",
        "complete",
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Search all vectors for the ten nearest neighbours of each vector whose id is divisible by 100."""
    embeddings = spark.read.parquet(f"{folder}/embeddings.parquet")
    return OneBitIndex.build(embeddings).search(
        embeddings.filter(col("vec_id") % 100 == 0)
    )


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Remove boilerplate lines, whose templates recur across documents, from each document's text."""
    return drop_recurring_lines(read_documents(spark, folder).select("doc_id", "text"))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token store and read each one back through the index."""
    store = write_token_store(
        read_documents(spark, folder), new_folder(spark, "tokens"), TextEncoder(spark)
    )
    return store.fetch(store.keys()).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
