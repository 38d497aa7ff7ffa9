"""Language identification using a string kernel.

The blended-spectrum presence kernel counts the byte n-grams of length one to four that two texts share, normalised
so that self-similarity is 1. The Nystrom approximation represents each text by its kernel values against a few
hundred landmarks, and a one-vs-rest ridge regression is fitted on those features for each language.

A text's overlap with the landmarks saturates as it gets longer, while its norm keeps growing. Texts are therefore
scored in consecutive landmark-sized windows, and the scores are combined in a length-weighted average. Windows from
many texts are batched into one matrix multiplication.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from clientbook.llm.texts import map_texts, text_or_empty, uniform_draw
from clientbook.operators.skew import top_per_key
from clientbook.sources.folders import materialize

UNDETERMINED = "und"

SAMPLE_SIZE = 6_000
LANDMARKS = 384
RIDGE = 0.05

# Up to four bytes fit in the 32-bit integer that encodes an n-gram, so there are no collisions.
LONGEST_GRAM = 4

# Maximum length of a landmark excerpt in characters, which bounds the model size.
LANDMARK_CHARS = 400

# Each training text is augmented with excerpts of these lengths so that the model also handles short texts.
_EXCERPT_CHARS = (12, 24, 60)

_TRAINING_TASKS = 8
_CELLS_PER_PRODUCT = 1 << 22

# ASCII digits, punctuation and control characters are treated as word separators.
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


def spectrum(text: str) -> np.ndarray:
    """Return the distinct n-grams of the lower-cased text, with one space around each word, as sorted integers."""
    normalised = b" ".join(
        [b"", *text.lower().encode().translate(_LETTERS_ONLY).split(), b""]
    )
    ngrams = [np.frombuffer(normalised, np.uint8).astype(np.uint32)]
    for length in range(1, LONGEST_GRAM):
        ngrams.append(ngrams[-1][:-1] << 8 | ngrams[0][length:])
    sorted_ngrams = np.sort(np.concatenate(ngrams))
    return sorted_ngrams[np.r_[True, sorted_ngrams[1:] != sorted_ngrams[:-1]]]


def _split_windows(text: str) -> Iterator[str]:
    """Split a text's words into evenly sized windows of about `LANDMARK_CHARS`, at word boundaries where possible."""
    normalised = b" ".join(text.encode().translate(_LETTERS_ONLY).split()).decode()
    num_windows = math.ceil(len(normalised) / LANDMARK_CHARS)
    start = 0
    for i in range(1, num_windows):
        target_end = i * len(normalised) // num_windows
        end = (
            normalised.rfind(" ", (start + target_end) // 2, target_end) + 1
            or target_end
        )
        yield normalised[start:end]
        start = end
    yield normalised[start:]


def _project_features(
    spectra: Iterable[np.ndarray], vocabulary: np.ndarray, matrix: np.ndarray
) -> np.ndarray:
    """Multiply L2-normalised presence vectors, restricted to `vocabulary`, by a matrix with one row per n-gram."""
    products = [np.empty((0, matrix.shape[1]), matrix.dtype)]
    for batch in batched(spectra, max(1, _CELLS_PER_PRODUCT // len(vocabulary))):
        products.append(_presence_matrix(batch, vocabulary, matrix.dtype) @ matrix)
    return np.concatenate(products)


def _presence_matrix(
    spectra: Sequence[np.ndarray], vocabulary: np.ndarray, dtype: np.dtype
) -> np.ndarray:
    sizes = np.array([len(ngrams) for ngrams in spectra])
    col_indices = (
        pc.index_in(np.concatenate(spectra), pa.array(vocabulary))
        .fill_null(-1)
        .to_numpy()
    )
    row_indices = np.repeat(np.arange(len(spectra)), sizes)[col_indices >= 0]
    matrix = np.zeros((len(spectra), len(vocabulary)), dtype)
    matrix[row_indices, col_indices[col_indices >= 0]] = (sizes**-0.5)[row_indices]
    return matrix


@dataclass(frozen=True)
class LanguageModel:
    """A linear classifier with one weight per landmark n-gram and language.

    A prediction is presence x landmarks x coefficients. `weights` is the precomputed product of the last two.
    """

    languages: list[str]
    grams: np.ndarray
    weights: np.ndarray

    def predict(self, texts: Sequence[str]) -> tuple[list[str], np.ndarray]:
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        # Round so that floating-point summation order in the matrix product cannot affect tie-breaking.
        raw_scores = self._outputs(texts).round(9)
        clipped_scores = raw_scores.clip(0, 1)
        has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
        labels = np.array(self.languages, object)[raw_scores.argmax(axis=1)]
        scores = clipped_scores.max(axis=1) / np.maximum(1, clipped_scores.sum(axis=1))
        return np.where(has_letter, labels, UNDETERMINED).tolist(), np.where(
            has_letter, scores, 0.0
        )

    def _outputs(self, texts: Sequence[str]) -> np.ndarray:
        """Return each text's per-language scores as a length-weighted mean over its windows.

        Like n-grams, windows are deduplicated within a text.
        """
        text_indices, lengths = [], []

        def iter_spectra() -> Iterator[np.ndarray]:
            for text_idx, text in enumerate(texts):
                seen = set()
                for window in _split_windows(text):
                    ngrams = spectrum(window)
                    if (digest := xxh3_64_intdigest(ngrams)) not in seen:
                        seen.add(digest)
                        text_indices.append(text_idx)
                        lengths.append(len(window))
                        yield ngrams

        window_scores = _project_features(iter_spectra(), self.grams, self.weights)
        totals = np.column_stack(
            [np.bincount(text_indices, scores * lengths) for scores in window_scores.T]
        )
        return totals / np.maximum(1, np.bincount(text_indices, lengths))[:, None]


def _excerpt(text: str, length: int) -> str:
    """Extract about `length` characters at an offset derived from the text's hash, in whole words where possible."""
    start = zlib.crc32(text.encode(), length) % max(1, len(text) - length + 1)
    start = text.rfind(" ", max(0, start - length), start) + 1 or start
    excerpt = text[start : start + length + 1]
    return (
        excerpt
        if len(excerpt) <= length
        else excerpt.rpartition(" ")[0] or excerpt[:length]
    )


def _training_sample(
    labelled_df: DataFrame, sample_size: int, landmarks: int
) -> tuple[list[str], DataFrame]:
    """Return the languages and a stratified sample of distinct texts with an equal quota per language.

    `position` numbers each language's texts in a deterministic pseudo-random order.
    """
    with_draw_df = labelled_df.withColumn("draw", uniform_draw("text", seed=0))
    # Duplicate texts get the same draw, so they count only once towards a language's size and quota.
    lang_counts = dict(
        with_draw_df.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .take(landmarks + 1)
    )
    if len(lang_counts) > min(landmarks, sample_size):
        raise ValueError(
            "there are more languages than landmarks or sampled texts: raise both"
        )
    quota = sample_size // max(1, len(lang_counts))
    # Pre-filter to the smallest draws to reduce the shuffle. The margin covers sampling variance and count error.
    fractions = [(1.25 * quota + 50) / count for count in lang_counts.values()]
    fraction_by_lang = F.map_from_arrays(
        F.lit(list(lang_counts)).cast("array<string>"), F.lit(fractions)
    )
    candidates_df = with_draw_df.filter(
        F.col("draw") < fraction_by_lang[F.col("lang")]
    ).distinct()
    return sorted(lang_counts), materialize(
        top_per_key(candidates_df, ["lang"], ["draw"], quota)
    )


def _normal_equations(
    sample_df: DataFrame,
    languages: Sequence[str],
    vocabulary: np.ndarray,
    landmarks: np.ndarray,
) -> np.ndarray:
    """Compute [K'K | K'Y] from per-partition sums.

    K holds the kernel values of examples against landmarks, and Y holds their one-hot language labels.
    """
    landmark_bits = np.packbits(landmarks > 0, axis=1)
    scales = landmarks.max(axis=1).astype(np.float32)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        projection = (
            np.unpackbits(landmark_bits, axis=1, count=len(vocabulary)).T * scales
        )
        sums = np.zeros((len(scales), len(scales) + len(languages)))
        for batch in batches:
            texts = batch["text"].to_pylist()
            targets = np.array(batch["lang"].to_pylist(), object)[:, None] == np.array(
                languages, object
            )
            for examples in (
                texts,
                *(
                    [_excerpt(text, length) for text in texts]
                    for length in _EXCERPT_CHARS
                ),
            ):
                kernel = _project_features(
                    map(spectrum, examples), vocabulary, projection
                ).astype(np.float64)
                sums += kernel.T @ np.hstack([kernel, targets])
        yield pa.record_batch({"sums": [sums.tobytes()]})

    partitioned_df = sample_df.repartitionById(
        _TRAINING_TASKS, "position"
    ).sortWithinPartitions("position", "lang")
    partial_sums = (
        partitioned_df.select("text", "lang")
        .mapInArrow(sum_partition, "sums binary")
        .collect()
    )
    return sum(
        np.frombuffer(row.sums).reshape(len(landmarks), -1) for row in partial_sums
    )


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    sample_size: int = SAMPLE_SIZE,
    landmarks: int = LANDMARKS,
    ridge: float = RIDGE,
) -> LanguageModel:
    """Fit a model on at most `sample_size` labelled texts, sampled by hash with an equal quota per language.

    Rows with no label or no letters are ignored, and duplicates count once. If no training data remains, the
    returned model has no languages.
    """
    labelled_df = docs.select(
        text_or_empty(text_col).alias("text"),
        F.col(lang_col).cast("string").alias("lang"),
    )
    labelled_df = labelled_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    languages, sample_df = _training_sample(labelled_df, sample_size, landmarks)
    excerpt_start = F.greatest(
        F.lit(1), ((F.length("text") - LANDMARK_CHARS) / 2).cast("int")
    )
    excerpts_df = sample_df.withColumn(
        "text", F.substring("text", excerpt_start, LANDMARK_CHARS)
    )
    landmark_texts = [
        row.text for row in excerpts_df.orderBy("position", "lang").take(landmarks)
    ]
    if not landmark_texts:
        return LanguageModel([], np.empty(0, np.uint32), np.empty((0, 0)))

    spectra = list(map(spectrum, landmark_texts))
    vocabulary = np.unique(np.concatenate(spectra))
    basis = _presence_matrix(spectra, vocabulary, np.dtype(np.float64))
    gram_matrix, moments = np.hsplit(
        _normal_equations(sample_df, languages, vocabulary, basis),
        [len(landmark_texts)],
    )
    # Duplicate or near-duplicate landmarks can make the system singular, so solve it with least squares.
    coefficients = np.linalg.lstsq(
        gram_matrix + ridge * basis @ basis.T, moments, rcond=1e-9
    )[0]
    return LanguageModel(languages, vocabulary, basis.T @ coefficients)


def language_of(text: Column | str, model: LanguageModel) -> Column:
    """Return a struct column of `lang_pred` and `score` for each full text. See `identify_languages`."""
    return map_texts(text, model.predict, lang_pred=pa.string(), score=pa.float64())


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred` and `score` columns, using only each row's full text and without a shuffle.

    The score ranges from 0 to 1. It is low for mixed-language text or an unknown script, but does not penalise long
    texts. Ties go to the language whose name sorts first. A text that is null or has no letters gets `und` with score
    0, as does every text if the model has no languages. Duplicate rows are preserved, and empty input gives empty
    output. Existing `lang_pred` and `score` columns are overwritten; all others pass through, including nulls.
    """
    prediction = language_of(text_col, model)
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )
