"""Helpers for building small test corpora. All texts and vectors are synthetic."""

import os
import random
from functools import cache

from tokenizers import Tokenizer

from furrow.small_tables import create_local_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = {
    "aa": ["ka", "ki", "ku", "ta", "ti", "na", "ma", "ra"],
    "bb": ["sch", "ein", "ung", "öl", "ver", "eit", "pf", "ber"],
    "cc": ["ст", "но", "ва", "ли", "пре", "ого", "ник", "да"],
}
LANGUAGES = list(_SYLLABLES)


def words(num_words: int, seed: int, language: str = "aa") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES[language], k=rng.randint(2, 5)))
        for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: int, language: str = "aa") -> str:
    return " ".join(words(num_words, seed, language))


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    rng, tokens = random.Random(seed), text.split(" ")
    for i in range(num_edits):
        position = rng.randrange(len(tokens) + 1)
        tokens[position : position + rng.randint(0, 1)] = [
            f"edit{seed}x{i}"
        ] * rng.randint(0, 1)
    return " ".join(tokens)


def make_texts_df(spark, texts):
    """Create a DataFrame of `doc_id` and `text`, with sequential IDs starting at 0."""
    return create_local_df(spark, enumerate(texts), "doc_id long, text string")


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def token_ids(text: str | None, name: str = "byte_bpe_50k.json") -> list[int]:
    """Tokenize the full text and return its token IDs followed by the EOS token ID."""
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, 2]
