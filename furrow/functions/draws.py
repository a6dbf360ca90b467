"""Deterministic sampling based on a hash of each row's key.

`rand()` and `randomSplit` depend on partitioning, so their results vary between clusters and can even
change on task retry. A seeded hash gives the same distribution and is reproducible.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from furrow.schemas import CROP_KEY

SEED = 42
TEST_SHARE = 0.2

_MANTISSA_BITS = 53


def keyed_uniform(key_cols: Sequence[str], salt: str, seed: int = SEED) -> Column:
    """Return a deterministic uniform sample from [0, 1) per key. Different salts give independent samples."""
    key_hash = xxhash64(lit(f"{salt}:{seed}"), *key_cols)
    return shiftrightunsigned(key_hash, 64 - _MANTISSA_BITS) / float(2**_MANTISSA_BITS)


def is_held_out(
    key_cols: Sequence[str] = CROP_KEY, fraction: float = TEST_SHARE, seed: int = SEED
) -> Column:
    """Flag about `fraction` of all keys as the holdout set. Duplicate rows always fall in the same split."""
    return keyed_uniform(key_cols, "split", seed) < fraction
