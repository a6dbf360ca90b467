"""Five-stage pipeline from raw documents to packed training sequences. Each stage's output is materialized.

Every stage takes a session, the previous stage's output and the data directory. All but the last preserve the
input columns, and all return an empty DataFrame for empty input. See the operators' docstrings for how nulls,
ties and duplicate rows are handled.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit

from furrow.llm.frames import unnest_columns, nest_columns
from furrow.llm.jaccard_join import JaccardJoin
from furrow.llm.language_id import fit_language_model
from furrow.llm.line_dedup import drop_recurring_lines
from furrow.llm.mixing import mix_sources, compute_temperature_weights
from furrow.llm.packing import tokenize_and_split, pack_pieces
from furrow.llm.queries import read_documents
from furrow.llm.tokenizing import TextEncoder
from furrow.workspace import materialize_result


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labelled documents, and drop texts with no letters or no matching language."""
    return fit_language_model(docs).accepted(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines and recompute `n_chars`. Documents that contain only boilerplate are dropped."""
    nested_df = nest_columns(docs, doc_id=col("doc_id"), text=col("text"))
    cleaned_df = drop_recurring_lines(
        nested_df.withColumn("row", col("row").withField("text", lit("")))
    )
    filtered_df = cleaned_df.filter(
        (col("n_dropped_lines") == 0) | col("text").rlike(r"\S")
    )
    return unnest_columns(
        filtered_df, text=col("text"), n_chars=length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near duplicates."""
    return JaccardJoin(docs).survivors()


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents, weighting each source by the square root of its size, and return them in mix order."""
    mixed_df = mix_sources(
        nest_columns(docs, doc_id=col("doc_id"), source=col("source")),
        compute_temperature_weights(docs),
    )
    return unnest_columns(mixed_df.filter("selected").orderBy("slot"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and split the documents, then pack the pieces and their token ids into 1,024-token sequences."""
    return pack_pieces(tokenize_and_split(docs, TextEncoder(spark)))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_boilerplate),
    ("jaccard_join", remove_near_duplicates),
    ("source_mixing", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_result(partial(stage, spark, docs, sf_dir), name)
    return docs
