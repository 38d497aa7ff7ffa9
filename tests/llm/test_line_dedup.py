"""Test line deduplication against Python and SQL references, including across range partition and batch boundaries."""

from __future__ import annotations

import random
import string
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from clientbook.llm import queries
from clientbook.llm.line_dedup import drop_repeated_lines, build_keep_bitmaps
from clientbook.llm.queries_sql import LINE_DEDUP
from tests.builders import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose, fetch_sql_rows

NOTICE = "All rights reserved, É"


def reference_line_dedup(rows: list[tuple], min_documents: int = 3) -> list[tuple]:
    def normalize_line(line: str) -> str:
        return line.strip(" \t\n\x0b\x0c\r").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )

    docs_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            docs_by_line[normalize_line(line)].add((doc_id is not None, doc_id))

    def should_keep(doc_id: int | None, key: str) -> bool:
        return (
            len(key) < 20
            or len(docs_by_line[key]) < min_documents
            or max(docs_by_line[key])[1] == doc_id
        )

    def deduplicate_lines(doc_id: int | None, text: str | None) -> tuple:
        lines = (text or "").split("\n")
        kept_lines = [
            line for line in lines if should_keep(doc_id, normalize_line(line))
        ]
        return (
            doc_id,
            text and "\n".join(kept_lines),
            len(lines),
            len(lines) - len(kept_lines),
        )

    return sorted((deduplicate_lines(*row) for row in rows), key=repr)


def run_line_dedup(docs_df, **options) -> list[tuple]:
    return sorted(
        collect_sorted_rows(
            drop_repeated_lines(docs_df, **options),
            "doc_id",
            "text",
            "n_lines",
            "n_dropped",
        ),
        key=repr,
    )


def test_query_matches_reference_sql(spark, medium_dir):
    assert collect_sorted_rows(queries.line_dedup(spark, medium_dir)) == fetch_sql_rows(
        LINE_DEDUP, medium_dir
    )


def test_handles_edge_case_texts_ids_and_dedup_keys(spark):
    short_line, long_line = "é" * 19, "👍" * 20
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, f"{NOTICE}\nown\n{NOTICE}\n{short_line}\n{long_line}"),
        (
            21,
            f" \t{NOTICE.upper()}\r\n\n{short_line}\n{long_line}\n{NOTICE.lower()}\n\u00a0{NOTICE}\n",
        ),
        (22, f"{NOTICE}\n{short_line}\n{NOTICE}\n{long_line}"),
        (20, f"another text\n{NOTICE}"),
        (None, NOTICE),
        (-3, f"{NOTICE}\nx\n" * 5000),
        *[(30, "in one document that stands three times")] * 3,
    ]
    docs_df = documents(spark, rows).withColumns(
        dict.fromkeys(["row", "doc", "keep", "n_lines", "a.b"], F.lit("mine"))
    )
    assert run_line_dedup(docs_df) == reference_line_dedup(rows)


@pytest.mark.parametrize("min_documents", [2, 3, 5])
def test_deduplicates_across_partition_and_batch_boundaries(
    spark, small_batches, many_partitions, min_documents
):
    rng = random.Random(min_documents)
    lines = [generate_prose(seed, 8) for seed in range(120)]
    rows = [
        (doc_id, "\n".join([*rng.choices(lines, k=4), *[NOTICE] * (doc_id % 3)]))
        for doc_id in range(100)
    ]
    assert run_line_dedup(
        documents(spark, rows), min_documents=min_documents
    ) == reference_line_dedup(rows, min_documents)


def test_keep_bitmaps_are_run_length_encoded(spark):
    first_text = "\n".join([NOTICE, NOTICE, *"abcde", NOTICE, "f"])
    bitmaps_df = build_keep_bitmaps(
        documents(spark, [(1, first_text), (2, f"a\n{NOTICE}"), (3, NOTICE)])
    )
    assert collect_sorted_rows(bitmaps_df, "doc.id", "keep_runs") == [
        (1, [0, 2, 5, 1]),
        (2, [1, 1]),
    ]
