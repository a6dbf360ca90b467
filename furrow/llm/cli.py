"""Command-line interface for the corpus jobs: `python -m furrow.llm JOB --option ...`."""

from collections.abc import Sequence

from furrow.commands import CommandLine, Job
from furrow.llm import jobs

JOBS: list[Job] = [
    jobs.identify_languages,
    jobs.drop_boilerplate,
    jobs.drop_near_copies,
    jobs.find_licenses,
    jobs.mix_documents,
    jobs.pack_documents,
    jobs.store_tokens,
    jobs.format_chats,
    jobs.group_embeddings,
    jobs.index_embeddings,
    jobs.search_index,
    jobs.measure_recall,
]

# Option help text shared by all jobs. Boolean flags are documented in each job's docstring.
_OPTION_HELP = {
    "block_size": "how many documents of a source stay together",
    "capacity": "the most tokens in a sequence",
    "code_bits": "the fewest bits in a vector's code",
    "documents": "a table with doc_id and text, and with source for mixing",
    "embeddings": "a table with vec_id and embedding",
    "end_id": "the token that ends each document",
    "error_sigmas": "the width of the error bounds; wider ones rerank more vectors and miss fewer",
    "files": "a table with doc_id, path and text",
    "index": "the output of index-embeddings",
    "k": "the number of neighbours",
    "labelled": "a table with text and lang to learn from; without it, the documents themselves",
    "min_cosine": "the least cosine that counts as a match",
    "min_documents": "in how many documents a template must occur to be dropped",
    "output": "where to store the result",
    "percent": "the least share of their shingles that near copies have in common",
    "queries": "a table with vec_id and embedding",
    "sample_rows": "the most labelled texts that the fit uses",
    "seed": "what decides the order of the documents within a source",
    "tokenizer": "a file of the tokenizers library; without it, byte_bpe_50k.json in TOKENIZER_DIR",
    "turns": "a table with conv_id, turn, role and text",
    "weights": "a JSON file that maps sources to weights; without it, the square roots of their sizes",
    "words": "the number of words in a shingle",
}


def main(argv: Sequence[str] | None = None) -> None:
    CommandLine(
        "furrow.llm", "Preparing training corpora on Apache Spark.", JOBS, _OPTION_HELP
    ).run(argv)
