"""Text quality scoring with logistic regression over hashed word n-grams.

Training uses FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013), whose L1 term
leaves most weights at exactly zero. Shards of the examples are trained in parallel and their states averaged
after each epoch. Scoring is a sparse dot product per text.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientbook.llm.texts import map_texts, text_or_empty, uniform_draw
from clientbook.operators.skew import first_per_key
from clientbook.sources.folders import materialize

MAX_EXAMPLES = 16_000
EXAMPLES_PER_SHARD = 2_000

# Treat punctuation runs as words and preserve case: both help distinguish low-quality text from prose.
_WORD = re.compile(rb"[\w\x80-\xff]+|[^\s\w\x80-\xff]+")

# Odd multipliers that mix word hashes across 64 bits.
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_CHAIN = np.uint64(0xC2B2AE3D27D4EB4F)

# Minimum updates per shard per epoch. Small shards take multiple passes to reach it.
_MIN_UPDATES = 3_000

_Features = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class FtrlSettings:
    """Feature hashing settings (n-grams of up to `longest_gram` words, 2**`bits` buckets) and FTRL hyperparameters."""

    bits: int = 18
    longest_gram: int = 2
    alpha: float = 10.0
    beta: float = 5.0
    l1: float = 0.03
    l2: float = 0.001
    epochs: int = 3


def features(text: str, settings: FtrlSettings) -> _Features:
    """Return sparse feature indices and values: square roots of relative n-gram frequencies, then 1 for the intercept.

    Every n-gram that repeats the preceding one maps to index 0, so the model generalises across all consecutive
    repetitions. Bigrams of identical words also hash to index 0.
    """
    word_hashes = np.fromiter(map(zlib.crc32, _WORD.findall(text.encode())), np.uint64)
    ngrams = [(word_hashes + np.uint64(1)) * _SPREAD]
    for length in range(1, settings.longest_gram):
        ngrams.append((ngrams[-1][:-1] - ngrams[0][length:]) * _CHAIN)
    for length, hashes in enumerate(ngrams, start=1):
        hashes[length:][hashes[length:] == hashes[:-length]] = 0
    buckets = (np.concatenate(ngrams) >> np.uint64(64 - settings.bits)).astype(np.int32)
    indices, counts = np.unique(buckets, return_counts=True)
    return np.append(indices, 1 << settings.bits), np.append(
        np.sqrt(counts / max(1, len(buckets))), 1.0
    )


def _sigmoid(logit: float) -> float:
    return 0.5 + 0.5 * math.tanh(logit / 2)


def _ftrl_weights(z: np.ndarray, n: np.ndarray, settings: FtrlSettings) -> np.ndarray:
    """Compute weights that minimise the regularised loss from accumulated gradients `z` and squared gradients `n`."""
    thresholded = np.sign(z) * np.maximum(np.abs(z) - settings.l1, 0)
    return -thresholded / ((settings.beta + np.sqrt(n)) / settings.alpha + settings.l2)


def update_ftrl_state(
    state: np.ndarray,
    examples: Sequence[tuple[_Features, float]],
    settings: FtrlSettings,
) -> None:
    """Update the FTRL state (rows z and n) in place, one example at a time."""
    z, n = state
    for (indices, values), label in examples:
        old_n = n[indices]
        weights = _ftrl_weights(z[indices], old_n, settings)
        gradient = (_sigmoid(weights @ values) - label) * values
        n[indices] = new_n = old_n + gradient**2
        z[indices] += (
            gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / settings.alpha * weights
        )


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression with one weight per hash bucket plus an intercept. Its size is independent of the corpus."""

    weights: np.ndarray
    settings: FtrlSettings

    def score(self, text: str) -> float:
        indices, values = features(text, self.settings)
        return _sigmoid(self.weights[indices] @ values)


def _sample_training_examples(
    texts: DataFrame, raw_labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled ids before joining their texts, so that only sampled texts are shuffled."""
    labels = (
        raw_labels.filter(F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
    )
    labels = materialize(labels.join(texts.select("id").distinct(), "id", "left_semi"))
    fraction = 1.25 * max_examples / max(1, labels.count())
    candidates = labels.withColumn("draw", uniform_draw("id", seed=0)).filter(
        F.col("draw") < fraction
    )
    sampled = F.broadcast(candidates.orderBy("draw").limit(max_examples))
    return materialize(
        first_per_key(texts.join(sampled, "id"), ["id"], ["text"]).select(
            "draw", "text", "label"
        )
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    settings: FtrlSettings = FtrlSettings(),
) -> QualityModel:
    """Train on the full texts of at most `max_examples` labelled documents, sampled by a hash of their id.

    Labels other than 0 and 1, null ids and labels without a document are ignored. An id with multiple labels uses
    their mean, and one with multiple texts uses the first in sort order. With no examples, every text scores 0.5.
    """
    texts = docs.select(
        F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    raw_labels = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).try_cast("double").alias("label")
    )
    examples = _sample_training_examples(texts, raw_labels, max_examples)
    num_shards = math.ceil(examples.count() / EXAMPLES_PER_SHARD)

    def run_epoch(initial_state: np.ndarray, seed: int) -> np.ndarray:
        def train_shard(shard: pa.Table) -> pa.Table:
            columns = shard.sort_by("draw").to_pydict()
            shard_examples = [
                (features(text, settings), label)
                for text, label in zip(columns["text"], columns["label"])
            ]
            state = initial_state.copy()
            rng = np.random.default_rng(seed)
            for _ in range(math.ceil(_MIN_UPDATES / len(shard_examples))):
                update_ftrl_state(
                    state,
                    [shard_examples[i] for i in rng.permutation(len(shard_examples))],
                    settings,
                )
            return pa.table({"shard": columns["shard"][:1], "state": [state.tobytes()]})

        sharded = examples.withColumn(
            "shard", F.pmod(F.xxhash64("draw", F.lit(seed)), F.lit(num_shards))
        )
        shard_states = sorted(
            sharded.groupBy("shard")
            .applyInArrow(train_shard, "shard bigint, state binary")
            .collect()
        )
        return sum(
            np.frombuffer(row.state).reshape(initial_state.shape)
            for row in shard_states
        ) / len(shard_states)

    state = np.zeros((2, (1 << settings.bits) + 1))
    for seed in range(settings.epochs if num_shards else 0):
        state = run_epoch(state, seed)
    return QualityModel(_ftrl_weights(*state, settings), settings)


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """Return the predicted probability of label 1, computed from the full text."""
    return map_texts(
        text, lambda texts: [list(map(model.score, texts))], score=pa.float64()
    )["score"]


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add a `score` column between 0 and 1, computed only from each row's full text and without a shuffle.

    Null or empty texts get the intercept-only score. Identical texts score the same, duplicate rows are kept and
    empty input stays empty. Other columns pass through, including nulls; an existing `score` column is replaced.
    """
    return docs.withColumn("score", quality_score(text_col, model))
