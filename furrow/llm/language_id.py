"""Language identification using kernel ridge regression with a string kernel.

The kernel of two texts is the number of distinct character n-grams (n = 1 to 4) they share, divided by the
geometric mean of their distinct n-gram counts. A few landmark texts per language approximate the training set
(the Nystroem approximation), and a one-vs-rest regression is fitted for each language.
"""

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    greatest,
    length,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from furrow.llm.arrays import is_run_start, sorted_unique, slice_by_text_bytes
from furrow.llm.frames import unnest_columns, nest_columns
from furrow.small_tables import collect_bounded
from furrow.workspace import materialize

UNDETERMINED = "und"
MIN_SCORE = 0.25
SAMPLE_ROWS = 8000
N_LANDMARKS = 256

_MAX_LANDMARK_CHARS = 4000
_TEXT_BYTES_PER_BATCH = 128 << 10
_TEXTS_PER_BATCH = 256
# Each n-gram is packed into a 64-bit integer, which fits four UTF-16 code units.
_MAX_NGRAM_LENGTH = 4
_SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier in primal form, with one row of `weights` per n-gram in the sorted vocabulary `grams`."""

    languages: tuple[str, ...]
    grams: np.ndarray
    weights: np.ndarray

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add the predicted language `lang_pred` and its `score` (0 to 1), based only on the full `text`.

        Null texts and texts without letters get `und` with score 0, as do all texts if the model has no languages.
        Ties go to the language that sorts first. All rows are returned, including duplicates, and existing
        `lang_pred` and `score` columns are overwritten.
        """
        labels = np.array([*self.languages, UNDETERMINED])
        model_bc = documents.sparkSession.sparkContext.broadcast(
            (self.grams, self.weights, _build_letter_lookup())
        )

        @arrow_udf(StructType.fromDDL("language string, score double"))
        def predict(texts: pa.Array) -> pa.Array:
            vocab, weights, letters = model_bc.value
            batches = _split_batches([pa.record_batch({"text": texts})])
            products = [
                _multiply_presence_vectors(
                    _extract_ngrams(batch["text"], letters), vocab, weights
                )
                for batch in batches
            ]
            raw_scores = np.pad(
                np.vstack(products), ((0, 0), (0, 1)), constant_values=-np.inf
            )
            scores = raw_scores.max(axis=1).clip(0, 1).astype(float).round(4)
            return pa.StructArray.from_arrays(
                [labels[raw_scores.argmax(axis=1)], scores], ["language", "score"]
            )

        scored = nest_columns(documents, best=predict("text"), readable=_has_letter())
        return unnest_columns(
            scored,
            lang_pred=when(col("readable"), col("best.language")).otherwise(
                UNDETERMINED
            ),
            score=when(col("readable"), col("best.score")).otherwise(0.0),
        )

    def accepted(self, documents: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Return the unchanged input rows classified as a known language with a score of at least `min_score`."""
        scored = self.identify(nest_columns(documents, text=col("text")))
        return unnest_columns(
            scored.filter(
                (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
            )
        )


def fit_language_model(
    labelled: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    n_landmarks: int = N_LANDMARKS,
    penalty: float = 0.01,
) -> LanguageModel:
    """Fit a model on the deduplicated rows that have a non-null `lang` and a `text` containing a letter.

    Training uses a hash-based sample of at most `sample_rows` full texts, of which `n_landmarks` become landmarks.
    Both are split evenly across languages, with at least one per language. Tasks accumulate the normal equations,
    whose size depends only on the landmarks. If there are no usable rows, the model has no languages.
    """
    df = labelled.filter(col("lang").isNotNull() & _has_letter()).select(
        col("lang").cast("string"), "text"
    )
    df = df.withColumn("draw", xxhash64("lang", "text"))
    hashes = materialize(df.select("lang", "draw").distinct(), "labelled-texts")
    counts = materialize(hashes.groupBy("lang").count(), "languages")
    languages = sorted(
        row["lang"]
        for row in collect_bounded(counts.select("lang"), "languages for one model")
    )
    if not languages:
        return LanguageModel((), np.zeros(1, np.uint64), np.zeros((1, 0), np.float32))

    quota = max(1, sample_rows // len(languages))
    # Downsample by hash first, so the window ranks only a small multiple of each language's quota.
    downsampled = hashes.join(counts, "lang").filter(
        (col("draw") / 2.0**64 + 0.5) * col("count") <= 2 * quota + 20
    )
    sample_keys = materialize(
        _top_n_per_language(downsampled, quota, col("draw")).select("draw"),
        "sample-draws",
    )
    sample = materialize(
        df.join(broadcast(sample_keys), "draw").dropDuplicates(["draw"]),
        "language-sample",
    )
    length_penalty = greatest(length("text"), lit(_MAX_LANDMARK_CHARS))
    landmarks = _top_n_per_language(
        sample, max(1, n_landmarks // len(languages)), length_penalty, col("draw")
    )

    letters = _build_letter_lookup()
    landmark_ngrams = _extract_ngrams(
        landmarks.toArrow().sort_by("draw")["text"], letters
    )
    vocab = sorted_unique(np.concatenate(landmark_ngrams))
    basis = _build_presence_matrix(landmark_ngrams, vocab)
    moments = _compute_kernel_moments(sample, landmark_ngrams, languages, letters)
    normal_matrix = moments[:, : len(landmark_ngrams)] + penalty * (basis.T @ basis)
    coefficients = np.linalg.lstsq(
        normal_matrix, moments[:, len(landmark_ngrams) :], rcond=1e-9
    )[0]
    return LanguageModel(
        tuple(languages), vocab, basis @ coefficients.astype(np.float32)
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _top_n_per_language(df: DataFrame, n: int, *order_by: Column) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def _compute_kernel_moments(
    sample: DataFrame,
    landmarks: list[np.ndarray],
    languages: list[str],
    letters: np.ndarray,
) -> np.ndarray:
    """Compute K'[K Y], where K is the sample-by-landmark kernel matrix and Y holds the one-hot language labels."""
    sc = sample.sparkSession.sparkContext
    landmarks_bc = sc.broadcast(landmarks)
    shape = (len(landmarks), len(landmarks) + len(languages))

    def accumulate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = sorted_unique(np.concatenate(landmarks_bc.value))
        basis = _build_presence_matrix(landmarks_bc.value, vocab)
        moments = np.zeros(shape)
        for batch in _split_batches(batches):
            kernels = _multiply_presence_vectors(
                _extract_ngrams(batch["text"], letters), vocab, basis
            ).astype(float)
            targets = batch["lang"].to_numpy(False)[:, None] == np.array(
                languages, object
            )
            moments += kernels.T @ np.hstack([kernels, targets])
        yield pa.record_batch(
            {"cell": np.arange(moments.size), "value": moments.ravel()}
        )

    partial_sums = sample.repartition(sc.defaultParallelism).mapInArrow(
        accumulate, "cell long, value double"
    )
    sums = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    return sums.sort_by("cell")["value"].to_numpy().reshape(shape)


def _build_letter_lookup() -> np.ndarray:
    """Build a UTF-16 lookup table that keeps letters, marks and surrogates, and maps other code units to a space."""
    is_letter = [
        unicodedata.category(chr(code_unit)).startswith(("L", "M", "Cs"))
        for code_unit in range(2**16)
    ]
    return np.where(is_letter, np.arange(2**16), _SPACE).astype("<u2")


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_text_bytes(batches, _TEXT_BYTES_PER_BATCH):
        for start in range(0, len(batch), _TEXTS_PER_BATCH):
            yield batch.slice(start, _TEXTS_PER_BATCH)


def _extract_ngrams(
    texts: pa.Array | pa.ChunkedArray, letters: np.ndarray
) -> list[np.ndarray]:
    """Return the sorted distinct n-grams of each text, after lowercasing it and padding it with spaces."""
    ngram_sets = []
    for content in texts.fill_null("").cast(pa.binary()).to_pylist():
        padded = (
            " " * (_MAX_NGRAM_LENGTH - 1)
            + content.decode(errors="replace").lower()
            + " "
        )
        code_units = letters.take(np.frombuffer(padded.encode("utf-16-le"), "<u2"))
        windows = np.ndarray(
            len(code_units) - _MAX_NGRAM_LENGTH + 1,
            "<u8",
            code_units,
            strides=code_units.strides,
        )
        ngrams_by_length = [sorted_unique(windows)]
        while len(ngrams_by_length) < _MAX_NGRAM_LENGTH:
            suffixes = ngrams_by_length[-1] >> 16
            ngrams_by_length.append(suffixes[is_run_start(suffixes)])
        ngram_sets.append(np.concatenate(ngrams_by_length[::-1]))
    return ngram_sets


def _build_presence_matrix(
    ngram_sets: list[np.ndarray], vocab: np.ndarray
) -> np.ndarray:
    """Build a matrix with one L2-normalized presence column per text. Column inner products give the kernel."""
    matrix = np.zeros((len(vocab), len(ngram_sets)), np.float32)
    for column, ngrams in enumerate(ngram_sets):
        matrix[np.searchsorted(vocab, ngrams), column] = len(ngrams) ** -0.5
    return matrix


def _multiply_presence_vectors(
    ngram_sets: list[np.ndarray], vocab: np.ndarray, matrix: np.ndarray
) -> np.ndarray:
    """Multiply the texts' L2-normalized presence vectors by `matrix`, which has one row per n-gram in `vocab`."""
    sizes = np.array([len(ngrams) for ngrams in ngram_sets])
    all_ngrams = np.concatenate(ngram_sets)
    vocab_indices = np.searchsorted(vocab, all_ngrams).clip(max=len(vocab) - 1)
    in_vocab = vocab[vocab_indices] == all_ngrams
    vocab_indices = vocab_indices[in_vocab]
    text_indices = np.repeat(np.arange(len(ngram_sets)), sizes)[in_vocab]
    is_used = np.bincount(vocab_indices, minlength=len(vocab)) > 0
    presence = np.zeros((len(ngram_sets), is_used.sum()), np.float32)
    presence[text_indices, (np.cumsum(is_used) - 1)[vocab_indices]] = 1
    return presence @ matrix[is_used] / np.sqrt(sizes)[:, None]
