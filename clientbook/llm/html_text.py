"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, "CETR", 2010).

A page is parsed into lines, and each line's text-to-tag ratio is weighted by its markup and smoothed with a Gaussian
kernel. Two-means clustering finds the threshold between dense and sparse lines. Each run of equally weighted lines
that contains a dense line is kept, so headings and short paragraphs are retained with the surrounding text.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clientbook.llm.html_lines import Line, parse_lines
from clientbook.llm.html_weights import line_weights
from clientbook.llm.texts import map_texts

# Standard deviation of the Gaussian kernel, in lines.
SMOOTHING_LINES = 1.0


def smooth(values: np.ndarray, sigma: float = SMOOTHING_LINES) -> np.ndarray:
    """Apply Gaussian smoothing with zero padding at both ends."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius:-radius]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the midpoint between the centroids of the optimal two-cluster split, with the lower one fixed at zero."""
    sums = np.sort(values)[::-1].cumsum()
    counts = np.arange(1, len(values) + 1)
    return (sums / counts)[np.argmax(sums**2 / counts)] / 2


def dense_line_mask(ratios: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return a mask of dense lines. Only the highest-weight lines set the threshold, so user comments can't lower it."""
    # The log scale stops one huge paragraph from forming the upper cluster on its own. Weights apply before and after
    # smoothing to limit both a line's effect on its neighbours and their effect on it.
    scores = weights * smooth(weights * np.log1p(ratios))
    return (scores >= two_means_threshold(scores[weights == weights.max()])) & (
        weights * ratios > 0
    )


def _select_content_lines(
    lines: Sequence[Line], weights: Sequence[float], dense: Sequence[bool]
) -> list[int]:
    """Return the indices of lines in equal-weight runs that contain a dense line. Menu entries split runs.

    A sparse run with full weight is also kept if it contains the headline, or prose with the same parent element as a
    dense line, such as text separated from the article by an advert or a list of links.
    """
    dense_parents = {
        line.block.parent for line, is_dense in zip(lines, dense) if is_dense
    }

    def is_content(idx: int) -> bool:
        block = lines[idx].block
        is_related = (
            block.tag == "h1" or block.is_prose and block.parent in dense_parents
        )
        return dense[idx] or weights[idx] == 1 and is_related

    candidate_indices = (idx for idx, weight in enumerate(weights) if weight)
    runs = groupby(
        candidate_indices, lambda idx: 0 if lines[idx].is_menu_entry else weights[idx]
    )
    return [
        idx
        for run in (list(run) for weight, run in runs if weight)
        if any(map(is_content, run))
        for idx in run
    ]


def main_text(html: str) -> str:
    """Return a page's article text: space-separated blocks in document order, with character references decoded."""
    lines, blocks = parse_lines(html)
    weights = line_weights(lines, blocks)
    if not any(weights):
        return ""
    dense = dense_line_mask(
        np.array([line.ratio for line in lines]), np.array(weights)
    ).tolist()
    return " ".join(
        lines[idx].text for idx in _select_content_lines(lines, weights, dense)
    )


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add a `text` column with the `main_text` of each page, without truncating long pages. Does not shuffle.

    The text is empty for null or empty pages and for pages with only landmarks and links. Malformed HTML is parsed on
    a best-effort basis, and ties between articles go to the first. Duplicate rows are preserved and empty input
    produces empty output. Other columns pass through unchanged, including nulls; an existing `text` column is replaced.
    """
    extracted = map_texts(
        html_col,
        lambda html_batch: [list(map(main_text, html_batch))],
        main=pa.string(),
    )
    return pages.withColumn("text", extracted["main"])
