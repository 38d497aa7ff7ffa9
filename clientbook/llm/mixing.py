"""Sample a corpus to match target token shares by source, language and topic simultaneously.

Token counts are aggregated by cell, a combination of one value per margin. Iterative proportional fitting (raking)
then finds one factor per value, such that sampling each document with the product of its factors (capped at 1)
meets every marginal target. Margins may have any cardinality: a small cell table is raked in memory and broadcast
to avoid shuffling documents, while a larger one is raked with the same algorithm on the cluster.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientbook.llm.texts import uniform_draw, unpack_rows
from clientbook.operators.skew import is_broadcastable, lookup_join
from clientbook.sources.folders import RollingMaterializer, materialize

# Maximum number of raking passes over all margins, in case their targets conflict.
MAX_SWEEPS = 500

# Explicit weights are embedded in the query plan as literals, so their number must stay small.
MAX_IMPLIED_VALUES = 10_000

_TOLERANCE = 1e-7
_ERROR_WORTH_A_WARNING = 0.01

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MarginalTarget:
    """A document attribute and the target share of sampled tokens for each of its values.

    With `weights`, shares are proportional to the weights, and unlisted values, including null, are excluded.
    Otherwise, shares are proportional to each value's token count raised to `exponent`: 1 preserves the distribution
    and 0 makes it uniform. Null is then treated as a regular value.
    """

    value: Column | str
    weights: Mapping[str, float] | None = None
    exponent: float = 1.0

    def label(self) -> Column:
        """Return a non-null join key: the value prefixed with an equals sign, or an empty string for null."""
        value = F.col(self.value) if isinstance(self.value, str) else self.value
        return F.concat_ws("=", F.lit(""), value.cast("string"))

    def weight(self, label: Column, tokens: Column) -> Column:
        """Return the weight of a value, given its label and total token count."""
        if self.weights is None:
            return F.pow(F.greatest(tokens, F.lit(1)), self.exponent)
        labels = F.lit([f"={value}" for value in self.weights]).cast("array<string>")
        weights = F.lit([float(weight) for weight in self.weights.values()]).cast(
            "array<double>"
        )
        return F.coalesce(
            F.try_element_at(F.map_from_arrays(labels, weights), label), F.lit(0.0)
        )


@dataclass(frozen=True)
class Mixture:
    """A fitted mixture: `cells` with their sampling `probability`, and the maximum `error` of any expected share."""

    margins: Mapping[str, MarginalTarget]
    cells: DataFrame
    error: float

    def reading(self, **expressions: Column) -> Mixture:
        """Return a copy that computes the named margin columns from the given expressions."""
        column_margins = {
            key: margin
            for key, margin in self.margins.items()
            if isinstance(margin.value, str)
        }
        overrides = {
            key: replace(margin, value=expressions.get(margin.value, margin.value))
            for key, margin in column_margins.items()
        }
        return replace(self, margins={**self.margins, **overrides})


def derive_marginal_target(
    docs: DataFrame, value: str, base_margin: MarginalTarget, tokens: str
) -> MarginalTarget:
    """Derive targets for a low-cardinality column that preserve its distribution within each `base_margin` value.

    Topics correlate strongly with languages, so any other topic targets would conflict with the language targets.
    """
    cells = docs.groupBy(
        base_margin.label().alias("given"), F.col(value).alias("value")
    )
    cells = cells.agg(F.greatest(F.sum(tokens), F.lit(1)).alias("tokens"))
    total = F.sum("tokens").over(Window.partitionBy("given"))
    shares = cells.withColumn(
        "share", F.col("tokens") / total * base_margin.weight(F.col("given"), total)
    )
    weights = shares.groupBy("value").sum("share").take(MAX_IMPLIED_VALUES + 1)
    if len(weights) > MAX_IMPLIED_VALUES:
        raise ValueError(f"{value} has more than {MAX_IMPLIED_VALUES} values")
    return MarginalTarget(value, {str(label): weight for label, weight in weights})


def allocate_budget(
    weights: np.ndarray, available: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate a budget by weight, capping each value at its available tokens and redistributing the shortfall."""
    targets = np.zeros(len(weights))
    uncapped = weights > 0
    while uncapped.any():
        targets[uncapped] = (
            weights[uncapped]
            / weights[uncapped].sum()
            * (budget - targets[~uncapped].sum())
        )
        over_capacity = uncapped & (targets > available)
        if not over_capacity.any():
            break
        targets[over_capacity], uncapped = (
            available[over_capacity],
            uncapped & ~over_capacity,
        )
    return targets


def rake(
    codes: Sequence[np.ndarray],
    tokens: np.ndarray,
    weights: Sequence[np.ndarray],
    keep_share: float,
    max_sweeps: int = MAX_SWEEPS,
) -> tuple[list[np.ndarray], float]:
    """Return each margin's fitted log factors and the residual error. `codes` maps cells to value indices."""
    log_factors = [
        np.where(weight > 0, np.log(keep_share) / len(weights), -np.inf)
        for weight in weights
    ]

    def sum_by_value(margin: int, amounts: np.ndarray) -> np.ndarray:
        return np.bincount(codes[margin], amounts, minlength=len(weights[margin]))

    def expected_tokens() -> np.ndarray:
        return tokens * np.exp(
            np.minimum(0, sum(factor[code] for factor, code in zip(log_factors, codes)))
        )

    eligible = np.where(expected_tokens() > 0, tokens, 0)
    budget = min(keep_share * tokens.sum(), eligible.sum())
    targets = [
        allocate_budget(weight, sum_by_value(margin, eligible), budget)
        for margin, weight in enumerate(weights)
    ]
    error = 0.0
    for _ in range(max_sweeps if budget else 0):
        for margin, target in reversed(list(enumerate(targets))):
            totals = sum_by_value(margin, expected_tokens())
            nonzero = totals > 0
            log_factors[margin][nonzero] += np.log(target[nonzero] / totals[nonzero])
        amounts = expected_tokens()
        error = (
            max(
                np.abs(sum_by_value(margin, amounts) - target).max()
                for margin, target in enumerate(targets)
            )
            / budget
        )
        if error < _TOLERANCE:
            break
    return log_factors, float(error)


def _target_weights(
    margin: MarginalTarget, labels: pa.Array, tokens: np.ndarray
) -> np.ndarray:
    if margin.weights is None:
        return np.maximum(tokens, 1.0) ** margin.exponent
    weight_by_label = {f"={value}": weight for value, weight in margin.weights.items()}
    return np.array(
        [weight_by_label.get(label, 0) for label in labels.to_pylist()], float
    )


def _rake_in_memory(
    cells: DataFrame,
    margins: Mapping[str, MarginalTarget],
    keep_share: float,
    max_sweeps: int,
) -> Mixture:
    table = cells.toArrow().sort_by([(name, "ascending") for name in margins])
    values = [table[name].combine_chunks().dictionary_encode() for name in margins]
    codes = [value.indices.to_numpy() for value in values]
    tokens = table["tokens"].to_numpy().astype(float)
    weights = [
        _target_weights(margin, value.dictionary, np.bincount(code, tokens))
        for margin, value, code in zip(margins.values(), values, codes)
    ]
    log_factors, error = rake(codes, tokens, weights, keep_share, max_sweeps)
    probabilities = np.exp(
        np.minimum(0, sum(factor[code] for factor, code in zip(log_factors, codes)))
    )
    raked = table.drop_columns("tokens").append_column(
        "probability", pa.array(probabilities, pa.float64())
    )
    return Mixture(margins, cells.sparkSession.createDataFrame(raked), error)


def _allocate_budget_distributed(values: DataFrame, budget: float) -> DataFrame:
    """Add a `target` column from `weight` and `available` tokens. Distributed version of `allocate_budget`."""
    weight = F.col("weight")
    available = F.col("available")
    tokens_per_weight, prev_capped_count = 0.0, -1
    while True:
        capped = tokens_per_weight * weight > available
        totals = values.agg(
            F.count_if(capped),
            F.sum(F.when(capped, available)),
            F.sum(F.when(~capped, weight)),
        )
        capped_count, capped_tokens, remaining_weight = totals.first()
        if capped_count <= prev_capped_count or not remaining_weight:
            return values.withColumn(
                "target", F.least(tokens_per_weight * weight, available)
            )
        tokens_per_weight = (budget - (capped_tokens or 0)) / remaining_weight
        prev_capped_count = capped_count


def _rake_distributed(
    cells: DataFrame,
    margins: Mapping[str, MarginalTarget],
    keep_share: float,
    max_sweeps: int,
) -> Mixture:
    """Run the `rake` algorithm with aggregations and joins. Each cell stores the log of its product of factors."""
    tokens = F.col("tokens")
    expected = F.col("reached")
    target = F.col("target")
    eligible = (
        F.array_min(
            F.array(
                *(
                    margin.weight(F.col(name), tokens)
                    for name, margin in margins.items()
                )
            )
        )
        > 0
    )
    sums = [
        F.sum(tokens).alias("tokens"),
        F.sum(F.when(eligible, tokens).otherwise(0)).alias("available"),
    ]
    total_tokens, eligible_tokens = (total or 0 for total in cells.agg(*sums).first())
    budget = min(keep_share * total_tokens, eligible_tokens)
    targets = {}
    for name, margin in margins.items():
        values = (
            cells.groupBy(name)
            .agg(*sums)
            .withColumn("weight", margin.weight(F.col(name), tokens))
        )
        targets[name] = _allocate_budget_distributed(
            materialize(values), budget
        ).select(name, "target")

    raked = cells.withColumns(
        {
            "cell": F.xxhash64(*margins),
            "log_factor": F.when(eligible, math.log(keep_share)).otherwise(-math.inf),
        }
    )
    probability = F.exp(F.least("log_factor", F.lit(0.0)))
    error = 0.0

    def get_marginal_totals(name: str) -> DataFrame:
        return (
            raked.groupBy(name)
            .agg(F.sum(tokens * probability).alias("reached"))
            .join(targets[name], name)
        )

    def rescale_margin(name: str) -> DataFrame:
        step = F.when(expected > 0, F.log(target / expected)).otherwise(0.0)
        joined = lookup_join(
            raked,
            materialize(get_marginal_totals(name).select(name, step.alias("step"))),
            [name],
            "cell",
        )
        return joined.withColumn("log_factor", F.expr("log_factor + step")).drop("step")

    materializer = RollingMaterializer()
    for _ in range(max_sweeps if budget else 0):
        for name in reversed(margins):
            raked = materializer.store(rescale_margin, name)
        error = (
            max(
                get_marginal_totals(name)
                .agg(F.max(F.abs(expected - target)))
                .first()[0]
                for name in margins
            )
            / budget
        )
        if error < _TOLERANCE:
            break
    return Mixture(
        margins, raked.select(*margins, probability.alias("probability")), error
    )


def _labels(margins: Mapping[str, MarginalTarget]) -> list[Column]:
    return [margin.label().alias(name) for name, margin in margins.items()]


def fit_mixture(
    docs: DataFrame,
    margins: Sequence[MarginalTarget],
    tokens: Column | str,
    keep_share: float,
    max_sweeps: int = MAX_SWEEPS,
) -> Mixture:
    """Fit sampling probabilities that retain `keep_share` of all `tokens` and meet each margin's target shares.

    Sampling is without replacement, so a value with fewer tokens than its target is kept in full and the shortfall
    is redistributed. If margins conflict, the first takes precedence and the mixture's `error` reports how far the
    others deviate. Null or negative token counts are treated as 0, and duplicate rows are counted separately. If the
    input is empty or has no tokens, every value that is not excluded gets the probability `keep_share`.
    """
    if not margins or not 0 < keep_share <= 1:
        raise ValueError(
            "a mixture needs a margin, and a keep_share above 0 and at most 1"
        )
    if any(
        not 0 <= weight < np.inf
        for margin in margins
        for weight in (margin.weights or {}).values()
    ):
        raise ValueError("weights must be finite and not negative")
    named_margins = {f"margin_{index}": margin for index, margin in enumerate(margins)}
    labelled = docs.select(
        *_labels(named_margins),
        F.greatest(tokens, F.lit(0)).cast("bigint").alias("tokens"),
    )
    cells = materialize(
        labelled.groupBy(*named_margins).agg(F.sum("tokens").alias("tokens"))
    )
    mixture = (_rake_in_memory if is_broadcastable(cells) else _rake_distributed)(
        cells, named_margins, keep_share, max_sweeps
    )
    if mixture.error > _ERROR_WORTH_A_WARNING:
        _log.warning(
            "the margins conflict: a share is %.3f off its target; a lower keep_share may help",
            mixture.error,
        )
    return mixture


def _join_cell_probability(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each document as a `row` struct, joined with its cell's `probability`."""
    labelled = docs.select(F.struct("*").alias("row"), *_labels(mixture.margins))
    hashed = labelled.withColumn("row_hash", F.xxhash64(F.col("row").cast("string")))
    joined = lookup_join(
        hashed, mixture.cells, list(mixture.margins), spread_by="row_hash", how="left"
    )
    return joined.select(
        "row", F.coalesce("probability", F.lit(0.0)).alias("probability")
    )


def with_keep_probability(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Add or replace the `keep_probability` column. It is 0 for cells not seen during fitting."""
    return unpack_rows(
        _join_cell_probability(docs, mixture),
        docs.columns,
        {"keep_probability": F.col("probability")},
    )


def sampling_draw(
    id_col: Column | str = "doc_id", text_col: Column | str = "text", seed: int = 0
) -> Column:
    """Return a deterministic uniform value from id, text and seed. A row is sampled if it is below its probability."""
    return uniform_draw(id_col, text_col, seed=seed)


def draw_sample(
    docs: DataFrame,
    mixture: Mixture,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 0,
) -> DataFrame:
    """Sample rows using the mixture's probabilities, preserving values and schema regardless of column names.

    Rows with a null id or a null or empty text are sampled normally, and long texts are never split. Rows with the
    same id and text are kept or dropped together. Empty input produces empty output.
    """
    joined = _join_cell_probability(docs, mixture)
    row = F.col("row")
    sampled = joined.filter(
        sampling_draw(row[id_col], row[text_col], seed) < F.col("probability")
    )
    return unpack_rows(sampled, docs.columns, {})


def fit_and_sample(
    docs: DataFrame,
    margins: Sequence[MarginalTarget],
    tokens: Column | str,
    keep_share: float,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 0,
) -> DataFrame:
    """Fit a mixture with `fit_mixture`, then sample the documents with `draw_sample`."""
    return draw_sample(
        docs, fit_mixture(docs, margins, tokens, keep_share), id_col, text_col, seed
    )
