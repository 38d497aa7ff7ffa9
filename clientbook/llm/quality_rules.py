"""Weakly supervised quality filtering that combines votes from heuristic rules instead of requiring all to pass.

Each rule votes good or bad, or abstains. No labels are needed: expectation-maximisation estimates each rule's
accuracy from the votes on the whole corpus, as in Dawid and Skene (1979), and a text's quality is the posterior
probability that it is good. All per-document processing uses Spark's built-in functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientbook.llm.texts import text_or_empty, unpack_rows, split_words
from clientbook.sources.folders import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW_WORDS = 5

# n rules produce up to 3**n vote patterns, whose counts are collected to the driver.
MAX_RULES = 12

GOOD, ABSTAIN, BAD = 1, 0, -1

# Prior probabilities and their strength, expressed as a pseudo-count of documents.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ACCURACY_ON_GOOD = 0.95
_PRIOR_ACCURACY_ON_BAD = 0.6
_PRIOR_DOCUMENTS = 10

# Cap the estimated accuracy so that no single rule overrides all others as the corpus grows.
_MAX_ACCURACY = 0.999

_EM_STEPS = 200
_EM_TOLERANCE = 1e-9

_REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class Rule:
    """Two SQL predicates on the columns of `text_counts`. The rule abstains when neither holds."""

    name: str
    bad_if: str
    good_if: str

    def vote(self) -> Column:
        return (
            F.when(F.expr(self.bad_if), BAD)
            .when(F.expr(self.good_if), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("symbols", "n_symbols > 0.2 * n_words", "n_symbols < 0.05 * n_words"),
    Rule(
        "punctuation",
        "n_punctuation > 0.25 * word_chars",
        "n_punctuation < 0.08 * word_chars",
    ),
    Rule("plain_words", "n_odd_words > 0.25 * n_words", "n_odd_words < 0.1 * n_words"),
    Rule("capitals", "n_capitals > 0.4 * word_chars", "n_capitals < 0.1 * word_chars"),
    Rule(
        "function_words",
        "n_words >= 20 AND n_short_words < 0.08 * n_words",
        "n_short_words > 0.15 * n_words",
    ),
    Rule(
        "vocabulary",
        "n_distinct_words < pow(n_words, 0.76)",
        "n_distinct_words > pow(n_words, 0.9)",
    ),
    Rule(
        "doubled_words",
        "n_doubled_words > 0.3 * n_words",
        "n_doubled_words < 0.05 * n_words",
    ),
    Rule(
        "repeated_phrases",
        "n_repeat_words > 0.5 * n_words",
        "n_repeat_words < 0.1 * n_words",
    ),
    Rule(
        "repeated_lines",
        "n_dup_lines > 0.4 * n_lines",
        "n_lines > 3 AND n_dup_lines = 0",
    ),
)


def _count_matches(text_col: str, pattern: str) -> Column:
    return F.regexp_count(text_col, F.lit(pattern))


def _adjacent_duplicates(sorted_col: str, key: Callable[[Column], Column]) -> Column:
    """Return the elements of a sorted array whose key equals a neighbour's, once per matching neighbour."""
    shifted = F.slice(sorted_col, 2, F.array_size(sorted_col))
    pairs = F.zip_with(
        sorted_col,
        shifted,
        lambda left, right: F.when(key(left) == key(right), F.array(left, right)),
    )
    return F.flatten(F.array_compact(pairs))


def _with_repeat_starts(tokenized: DataFrame) -> DataFrame:
    """Add `repeat_starts`, the sorted start offsets of windows of `words` that occur more than once in a text.

    Each window is first packed into one integer (hash in the high 32 bits, offset in the low), since integers sort
    quickly. Only windows with matching hashes are then converted to text and compared exactly.
    """
    hashes = F.col("word_hashes")
    num_windows = F.greatest(F.array_size("words") - (WINDOW_WORDS - 1), F.lit(0))

    def pack_window(first_hash: Column, start: Column) -> Column:
        return (
            F.shiftleft(
                F.xxhash64(
                    first_hash, *(hashes[start + i] for i in range(1, WINDOW_WORDS))
                ),
                32,
            )
            + start
        )

    def unpack_window(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        text = F.concat_ws(
            " ", *(F.col("words")[start + i] for i in range(WINDOW_WORDS))
        )
        return F.struct(text.alias("text"), start.alias("start"))

    candidates = F.array_distinct(
        _adjacent_duplicates("numbers", lambda packed: F.shiftright(packed, 32))
    )
    return (
        tokenized.withColumn(
            "numbers",
            F.sort_array(F.transform(F.slice(hashes, 1, num_windows), pack_window)),
        )
        .withColumn("windows", F.sort_array(F.transform(candidates, unpack_window)))
        .withColumn(
            "repeat_starts",
            F.sort_array(
                _adjacent_duplicates("windows", lambda window: window["text"])["start"]
            ),
        )
    )


def _count_covered_words(starts_col: str) -> Column:
    """Count the words covered by the windows at the given sorted start offsets."""

    def add_window(acc: Column, start: Column) -> Column:
        new_words = F.least(F.lit(WINDOW_WORDS), start - acc["start"])
        return F.struct((acc["words"] + new_words).alias("words"), start.alias("start"))

    initial = F.struct(F.lit(0).alias("words"), F.lit(-WINDOW_WORDS).alias("start"))
    return F.aggregate(starts_col, initial, add_window)["words"]


def text_counts(
    docs: DataFrame, carry: Sequence[str], text_col: str = "text"
) -> DataFrame:
    """Compute the counts used by the rules over each full text, passing `carry` columns through in the `row` struct.

    Words are delimited by whitespace, and blank lines are ignored. `n_odd_words` counts punctuation-only words and
    runs of symbols. `n_short_words` counts words of one to three letters, a proxy for function words.
    """
    texts = docs.select(
        F.struct(*carry).alias("row"), text_or_empty(text_col).alias("text")
    )
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S"))
    # Text is mostly lowercase letters and spaces. Collapsing them speeds up the searches for rarer characters.
    collapsed = F.regexp_replace("text", "[a-z ]++", " ")
    tokenized = texts.select(
        "*",
        split_words("text").alias("words"),
        lines.alias("lines"),
        collapsed.alias("marks"),
    )
    tokenized = _with_repeat_starts(
        tokenized.withColumn(
            "word_hashes", F.transform("words", lambda word: F.xxhash64(word))
        )
    )
    counts = {
        "n_words": F.array_size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": _count_matches("marks", r"[#*$%&|<>]"),
        "n_dup_lines": F.array_size("lines") - F.array_size(F.array_distinct("lines")),
        "n_repeat_words": _count_covered_words("repeat_starts"),
        "n_lines": F.array_size("lines"),
        "n_distinct_words": F.array_size(F.array_distinct("word_hashes")),
        "n_doubled_words": _count_matches("text", r"\s(\S++)(?= \1(?!\S))"),
        "n_punctuation": _count_matches("marks", r"[\p{P}\p{S}]"),
        "n_capitals": _count_matches("marks", r"\p{Lu}"),
        "n_odd_words": _count_matches("text", r"\s\p{Punct}++(?!\S)")
        + _count_matches("marks", r"[!#$%&*+<=>?@^|~]{2,}+"),
        "n_short_words": _count_matches("text", r"\s\p{L}{1,3}+[.,]?+(?!\S)"),
    }
    return tokenized.select(
        "row", *(count.cast("bigint").alias(name) for name, count in counts.items())
    )


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents and each rule's accuracy on good and on bad documents."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def evidence(self) -> tuple[float, np.ndarray]:
        """Return the prior log odds of being good and each rule's log-likelihood ratios for bad, abstain and good."""
        on_good = self.accuracy_on_good
        on_bad = self.accuracy_on_bad
        log_ratios = [
            np.log((1 - on_good) / on_bad),
            np.zeros(len(on_good)),
            np.log(on_good / (1 - on_bad)),
        ]
        return math.log(self.good_share / (1 - self.good_share)), np.stack(
            log_ratios, axis=1
        )

    def posterior(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        prior, log_ratios = self.evidence()
        terms = (
            F.lit(rule_ratios.tolist())[votes[index] - BAD]
            for index, rule_ratios in enumerate(log_ratios)
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(prior))))


def _smoothed_rate(
    successes: np.ndarray, trials: np.ndarray, prior: float
) -> np.ndarray:
    return (successes + prior * _PRIOR_DOCUMENTS) / (trials + _PRIOR_DOCUMENTS)


def fit_label_model(patterns: np.ndarray, doc_counts: np.ndarray) -> LabelModel:
    """Fit a label model by expectation-maximisation over vote patterns (rows), weighted by document count.

    Documents with at least two bad votes are initialised as bad, which prevents label switching of the latent classes.
    """
    good_votes = (patterns == GOOD) * 1.0
    bad_votes = (patterns == BAD) * 1.0
    voted = (patterns != ABSTAIN) * 1.0
    posterior = (bad_votes.sum(axis=1) < min(2, patterns.shape[1])) * 1.0
    for _ in range(_EM_STEPS):
        n_good = doc_counts * posterior
        n_bad = doc_counts * (1 - posterior)
        accuracy_on_good = np.minimum(
            _smoothed_rate(
                n_good @ good_votes, n_good @ voted, _PRIOR_ACCURACY_ON_GOOD
            ),
            _MAX_ACCURACY,
        )
        # A rule may be uninformative, but its vote must never count as evidence for the opposite class.
        accuracy_on_bad = np.maximum(
            _smoothed_rate(n_bad @ bad_votes, n_bad @ voted, _PRIOR_ACCURACY_ON_BAD),
            1 - accuracy_on_good,
        )
        model = LabelModel(
            float(_smoothed_rate(n_good.sum(), doc_counts.sum(), _PRIOR_GOOD_SHARE)),
            accuracy_on_good,
            accuracy_on_bad,
        )
        prior, log_ratios = model.evidence()
        previous = posterior
        posterior = 1 / (
            1
            + np.exp(
                -prior - bad_votes @ log_ratios[:, 0] - good_votes @ log_ratios[:, 2]
            )
        )
        if np.abs(posterior - previous).max(initial=0) < _EM_TOLERANCE:
            break
    return model


def apply_quality_rules(
    docs: DataFrame,
    carry: Sequence[str] = ("doc_id",),
    text_col: str = "text",
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the `carry` columns, main counts, `base_failed`, `kept`, `p_good` and `bad_votes` for each input row.

    A text fails the hard filter (`base_failed`) if it has fewer than 10 words, or over 20% of them are in repeated
    five-word windows. Otherwise it is kept if its posterior `p_good` is greater than or equal to `min_probability`.
    `bad_votes` lists the rules that voted bad.

    Null or empty texts have no words and fail; long texts are not truncated. Duplicate rows are counted and returned
    separately. Empty input produces empty output. The `carry` columns may contain nulls, and any that shares a name
    with an output column is replaced. Other columns are not read.
    """
    if not carry or not 0 < len(rules) <= MAX_RULES:
        raise ValueError(
            f"name at least one column to carry, and 1 to {MAX_RULES} rules"
        )
    votes = F.array(*(rule.vote() for rule in rules))
    with_votes = materialize(text_counts(docs, carry, text_col)).withColumn(
        "votes", votes
    )
    pattern_counts = sorted(with_votes.groupBy("votes").count().collect())
    patterns = np.array([pattern for pattern, _ in pattern_counts]).reshape(
        -1, len(rules)
    )
    p_good = fit_label_model(
        patterns, np.array([count for _, count in pattern_counts])
    ).posterior(F.col("votes"))

    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    failed_rules = (
        F.when(F.col("votes")[index] == BAD, rule.name)
        for index, rule in enumerate(rules)
    )
    result_cols = {
        "base_failed": base_failed,
        "kept": ~base_failed & (p_good >= min_probability),
        "p_good": p_good,
        "bad_votes": F.concat_ws(",", *failed_rules),
    }
    return unpack_rows(
        with_votes,
        carry,
        {name: F.col(name) for name in _REPORTED_COUNTS} | result_cols,
    )
