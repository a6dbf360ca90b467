"""Shingle sets and their parity sketches.

A parity sketch is an array of cells, each holding the XOR of the shingles that hash to it. A shingle shared by two
sets affects both sketches equally, so their Hamming distance (the number of differing cells) is a lower bound on the
size of the sets' symmetric difference. 64-bit cells are used as join keys, and one-bit cells for comparisons.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from furrow.llm.arrays import lengths_to_offsets, splitmix64, sorted_unique

_WORD_MULTIPLIER = 0x9E3779B97F4A7C15
_MIN_CELLS = 64
_BITS_PER_SHINGLE = 8


@dataclass(frozen=True)
class Similarity:
    """Two texts match if their sets of `words`-word shingles have a Jaccard similarity of at least `percent`%."""

    words: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need at least one word, and the similarity is a percentage above 0."
            )

    def most_differences(self, total_size: int | np.ndarray) -> int | np.ndarray:
        """Return the maximum symmetric difference size of two similar sets whose sizes sum to `total_size`."""
        return (100 - self.percent) * total_size // (100 + self.percent)

    def bands(self, size: int) -> list[tuple[int, int]]:
        """Return (band, maximum symmetric difference size) for each size band in which a set could have a match.

        Band b holds sizes up to 2**b, and two sets are compared in the band of the larger set.
        """
        max_size = 100 * size // self.percent
        band_range = range((size - 1).bit_length(), (max_size - 1).bit_length() + 1)
        return [
            (band, self.most_differences(size + min(max_size, 1 << band)))
            for band in band_range
        ]

    def cell_keys(self, shingles: np.ndarray, band: int, min_keys: int) -> np.ndarray:
        """Return join keys for the non-empty cells of a set's sketch, padded with empty-cell keys up to `min_keys`.

        Cells with more shingles come first, because unrelated texts are least likely to share them. The order depends
        only on cell positions and contents, so it is consistent across sets.
        """
        n_cells = max(_MIN_CELLS, 1 << band, 2 * self.most_differences(2 << band))
        cell_idx = (((shingles >> 32) * n_cells) >> 32).view(np.int64)
        counts = np.bincount(cell_idx, minlength=n_cells)
        order = np.argsort(-np.minimum(counts, 3).astype(np.int8), kind="stable")
        selected = order[: max(min_keys, np.count_nonzero(counts))]
        prefix_xor = np.zeros(len(shingles) + 1, np.uint64)
        np.bitwise_xor.accumulate(shingles, out=prefix_xor[1:])
        ends = np.cumsum(counts)[selected]
        cells = prefix_xor[ends] ^ prefix_xor[ends - counts[selected]]
        return cells + (selected * 64 + band + 1).view(np.uint64) * _WORD_MULTIPLIER


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes. A text under `shingle_size` words is one shingle."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().cast(pa.binary()).dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
    )
    hashes = vocab_hashes[encoded.indices.to_numpy()]
    windows = _window_hashes(hashes, shingle_size)
    shingle_sets = []
    for start, end in pairwise(
        lengths_to_offsets(word_lists.value_lengths().fill_null(0).to_numpy()).tolist()
    ):
        if end - start >= shingle_size:
            shingle_sets.append(sorted_unique(windows[start : end - shingle_size + 1]))
        else:
            shingle_sets.append(_window_hashes(hashes[start:end], max(end - start, 1)))
    return shingle_sets


def bit_sketch(shingles: np.ndarray) -> bytes:
    """Build a sketch with one-bit cells. The width is a power of two, so it can be folded to a narrower width."""
    n_bits = max(_MIN_CELLS, _BITS_PER_SHINGLE << (len(shingles) - 1).bit_length())
    bits = np.zeros(n_bits, np.uint8)
    np.bitwise_xor.at(bits, (shingles & (n_bits - 1)).view(np.int64), np.uint8(1))
    return np.packbits(bits).tobytes()


def fold_and_stack_sketches(sketches: list[bytes]) -> np.ndarray:
    """XOR-fold bit sketches to the width of the narrowest and stack them as rows of 64-bit words."""
    width = min(map(len, sketches)) // 8
    return np.stack(
        [
            np.bitwise_xor.reduce(np.frombuffer(bits, np.uint64).reshape(-1, width))
            for bits in sketches
        ]
    )


def _window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    count = max(len(hashes) - width + 1, 0)
    combined = hashes[:count].copy()
    for offset in range(1, width):
        combined *= _WORD_MULTIPLIER
        combined += hashes[offset : offset + count]
    return splitmix64(combined)
