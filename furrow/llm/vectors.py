"""Tables of embeddings: which rows count, and their vectors as matrices."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, array_max, array_min, col, struct


def is_usable(vector: Column) -> Column:
    """True for a vector that is not zero and has only finite components; otherwise false or null."""
    smallest = array_min(vector)
    largest = array_max(vector)
    # A search that finds nothing is null if a component is, and NaN counts as larger than infinity.
    finite = ~array_contains(vector, -math.inf) & (largest < math.inf)
    return finite & ((smallest != 0) | (largest != 0))


def deduplicate_by_id(vectors: DataFrame, *columns: str) -> DataFrame:
    """`vec_id` and `columns`, without null ids. Of rows with the same id, the greatest by `columns` counts."""
    identified = vectors.filter(col("vec_id").isNotNull()).groupBy(
        col("vec_id").cast("long").alias("vec_id")
    )
    return identified.agg(F.max(struct(*columns)).alias("chosen")).select(
        "vec_id", "chosen.*"
    )


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """One or more vectors of equal length as the rows of a matrix."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def group_by_dimension(rows: pa.RecordBatch) -> list[pa.RecordBatch]:
    """The rows of a batch, separated by the length of their `embedding`."""
    lengths = rows["embedding"].value_lengths().to_numpy()
    return [rows.filter(lengths == length) for length in np.unique(lengths)]


def normalize_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows scaled to length 1 in double precision, and their former lengths. A zero row stays zero."""
    scale = abs(matrix).max(axis=1).astype(float)
    scaled = matrix / np.where(scale > 0, scale, 1)[:, None]
    norms = np.linalg.norm(scaled, axis=1)
    return scaled / np.where(norms > 0, norms, 1)[:, None], norms * scale
