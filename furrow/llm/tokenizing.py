"""Encode full texts as token IDs using a Hugging Face `tokenizers` file."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from furrow.llm.arrays import to_binary_array, lengths_to_offsets

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2

_REMEMBERED_WORDS = 400_000
_WORDS_PER_CALL = 256
_LAST_SPACE_CHARACTER = 0x3000


class TextEncoder:
    """Tokenizes Arrow text columns in Spark tasks, building the tokenizer once per worker from a broadcast definition.

    The tokenizer file is read on the driver and defaults to `$TOKENIZER_DIR/byte_bpe_50k.json`.
    """

    def __init__(
        self,
        spark: SparkSession,
        tokenizer_path: str | None = None,
        end_id: int = END_ID,
    ):
        path = Path(
            tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        definition = path.read_text(encoding="utf-8")
        self.end_id = end_id
        self.greatest_id = max(
            end_id, *Tokenizer.from_str(definition).get_vocab().values()
        )
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened uint32 token IDs and text offsets. Each text ends with `end_id`; nulls count as empty."""
        state = self._shared.value
        if "vocabulary" not in state:
            state["vocabulary"] = _WordCachingTokenizer(state["definition"])
        ids, offsets = state["vocabulary"].encode(texts.fill_null(""))
        return np.insert(
            ids.astype("<u4", copy=False), offsets[1:], self.end_id
        ), offsets + np.arange(len(offsets))


class _WordCachingTokenizer:
    """A tokenizer that caches token IDs per distinct word, which is several times faster than encoding full texts.

    A byte-level tokenizer never merges a word with its trailing whitespace, so splitting at those boundaries
    produces the same IDs as encoding the full text. Other tokenizers fall back to full-text encoding.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_at_word_boundaries(json.loads(definition))
        vocab = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocab.values()) + 1, np.int64)
        self._token_bytes[list(vocab.values())] = list(map(len, vocab))
        self._ends_word = np.ones(256, bool)
        whitespace_chars = filter(
            str.isspace, map(chr, range(_LAST_SPACE_CHARACTER + 1))
        )
        self._ends_word[[char.encode()[-1] for char in whitespace_chars]] = False
        self._words = pa.array([], pa.binary())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._by_word:
            encoded = (
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            )
            id_lists = pa.array(encoded, pa.list_(pa.uint32()))
            return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()
        words, first_word_indices = self._cut_into_words(texts)
        cache_size = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(dict_encoded.dictionary[cache_size:])]
        )
        self._words, self._word_ids = (
            dict_encoded.dictionary[:_REMEMBERED_WORDS],
            word_ids[:_REMEMBERED_WORDS],
        )
        id_lists = word_ids.take(dict_encoded.indices[cache_size:])
        return (
            id_lists.values.to_numpy(),
            id_lists.offsets.to_numpy()[first_word_indices],
        )

    def _cut_into_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        text_bytes, text_offsets = _get_bytes_and_offsets(texts)
        candidate_ends = np.flatnonzero(
            (text_bytes[1:] == ord(" ")) | (text_bytes[1:] == ord("\n"))
        )
        is_boundary = np.zeros(len(text_bytes) + 1, bool)
        is_boundary[candidate_ends[self._ends_word[text_bytes[candidate_ends]]] + 1] = (
            True
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return to_binary_array(text_bytes, word_offsets), np.searchsorted(
            word_offsets, text_offsets
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        strings = words.cast(pa.string()).to_numpy(False).tolist()
        id_list = []
        for start in range(0, len(strings), _WORDS_PER_CALL):
            batch = [strings[start : start + _WORDS_PER_CALL]]
            id_list += self._tokenizer.encode_batch_fast(
                batch, is_pretokenized=True, add_special_tokens=False
            )[0].ids
        ids = np.array(id_list, np.uint32)
        return pa.ListArray.from_arrays(
            np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids]),
                _get_bytes_and_offsets(words)[1],
            ),
            ids,
        )


def _get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets."""
    binary_array = strings.cast(pa.large_binary())
    _, offset_buffer, data_buffer = binary_array.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _splits_at_word_boundaries(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens_compatible = all(
        token["content"].isascii()
        and token["content"].split() == [token["content"]]
        and not (token["lstrip"] or token["rstrip"])
        for token in config["added_tokens"]
    )
    return (
        added_tokens_compatible
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
    )
