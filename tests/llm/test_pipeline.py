"""Tests for each pipeline stage, and for every query on edge-case and empty tables."""

from __future__ import annotations

import random
import subprocess
import sys
from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest
from pyspark import cloudpickle

import corpus_pipeline
from clientbook.llm import queries
from clientbook.llm.html_text import main_text
from clientbook.llm.tables import read_documents
from clientbook.sources.folders import materialize
from tests.builders import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose, write_corpus

# Maps each query to its expected schema prefix and the input table whose row count it preserves, if any.
QUERIES = {
    queries.token_counts: (
        "doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
        "documents",
    ),
    queries.quality_rules: (
        "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint",
        "documents",
    ),
    queries.language_id: (
        "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
        "documents",
    ),
    queries.source_mixing: (
        "doc_id:bigint,source:string,lang:string,topic:int,n_tokens:bigint",
        "documents",
    ),
    queries.quality_classifier: (
        "doc_id:bigint,held_out:boolean,score:double,predicted:int",
        "documents",
    ),
    queries.simhash_groups: (
        "doc_id:bigint,fingerprint:string,component_id:bigint",
        "documents",
    ),
    queries.line_dedup: (
        "doc_id:bigint,n_lines:bigint,n_dropped:bigint,kept_sha256:string",
        "documents",
    ),
    queries.bpe_encoding: (
        "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
        "documents",
    ),
    queries.html_extraction: (
        "page_id:bigint,url:string,text:string,n_chars:bigint",
        "pages",
    ),
    queries.top_k_search: ("query_id:bigint,rank:int,vec_id:bigint,score:bigint", None),
    queries.embedding_dedup: (
        "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
        "embeddings",
    ),
    queries.vector_compression: (
        "vec_id:bigint,code:string,error:bigint,label_error:bigint,codebooks_sha256:",
        None,
    ),
    queries.lexical_search: (
        "item_id:bigint,rank:int,doc_id:bigint,score:bigint",
        None,
    ),
    corpus_pipeline.run: (
        "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
        None,
    ),
}

EDGE_CASE_TABLES = {
    "documents": [
        *(
            (doc_id, text, "xx" if doc_id % 2 else None)
            for doc_id, text in enumerate(EDGE_CASE_TEXTS)
        ),
        *(
            (doc_id, generate_prose(doc_id, 40), "xx", f"source {doc_id % 2}")
            for doc_id in range(20, 50)
        ),
        *[
            (None, generate_prose(1, 40), "xx"),
            (20, generate_prose(20, 40), "xx", "source 0"),
        ]
        * 2,
    ],
    "benchmark": [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "one"),
        *[(20, generate_prose(20, 10))] * 2,
    ],
    "labels": [(21, 1), (21, 1), (22, 0), (23, None), (None, 1)],
    "pages": [(None, None, None), (1, "url", "<p>text"), (1, "url", "<p>text")],
    "embeddings": [
        (0, [1.0]),
        (1, [0.5]),
        (1, [0.5]),
        (None, [1.0]),
        (20, None),
        (40, [float("nan")]),
    ],
}

# Column names that collide with the operators' output or intermediate columns.
CLASHING_NAMES = (
    "id row doc score held_out lang_pred predicted n_tokens n_lines token_ids decoded topic tokens vector text "
    "bits group keep draw label position quality fingerprint kept count key code error item rank n_links"
).split()


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run every query on both datasets in a thread pool, since one query on tiny tables leaves most cores idle."""

    def run_query(query, data_dir: str) -> tuple[str, list]:
        result = query(spark, data_dir)
        return result.schema.simpleString(), result.collect()

    data_dirs = {
        "odd": write_corpus(
            tmp_path_factory.mktemp("odd"), CLASHING_NAMES, **EDGE_CASE_TABLES
        ),
        "empty": write_corpus(tmp_path_factory.mktemp("empty")),
    }
    with ThreadPoolExecutor(4) as pool:
        cases = product(reversed(QUERIES), data_dirs)
        return {
            (query, dataset): pool.submit(run_query, query, data_dirs[dataset])
            for query, dataset in cases
        }


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_handles_edge_case_and_empty_tables(results, query):
    (schema, rows), empty_result = (
        results[query, "odd"].result(),
        results[query, "empty"].result(),
    )
    schema_prefix, source_table = QUERIES[query]
    assert schema.startswith(f"struct<{schema_prefix}") and empty_result == (schema, [])
    assert len(rows) == len(EDGE_CASE_TABLES[source_table]) if source_table else rows


def test_each_stage_applies_without_modifying_clean_documents(spark, tmp_path):
    footer = "Subscribe to our made-up newsletter"
    long_text = generate_prose(0, 4000)
    clean_texts = {doc_id: generate_prose(doc_id, 40) for doc_id in range(1, 200)}
    dirty_texts = {
        200: None,
        201: "12345",
        202: "Привет, как твои дела сегодня",
        203: long_text,
        204: f"{long_text} extra",
    }
    dirty_texts |= {
        doc_id: f"{generate_prose(doc_id, 40)}\n{footer}" for doc_id in (205, 206, 207)
    } | {208: clean_texts[1]}
    rows = [
        (
            doc_id,
            text,
            None if doc_id == 202 else "xx",
            "small" if doc_id % 10 == 0 else "large",
            len(text or ""),
        )
        for doc_id, text in (clean_texts | dirty_texts).items()
    ]
    data_dir = write_corpus(tmp_path, ["score"], documents=rows)
    stage_dfs = [read_documents(spark, data_dir)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])

    raw, lang_filtered, line_deduped, doc_deduped, sampled = (
        dict(collect_sorted_rows(df, "doc_id", "text")) for df in stage_dfs[:-1]
    )
    assert raw.keys() - lang_filtered.keys() == {200, 201, 202}
    assert line_deduped == lang_filtered | {
        205: generate_prose(205, 40),
        206: generate_prose(206, 40),
    }
    assert stage_dfs[2].filter("n_chars != length(text)").isEmpty()
    assert line_deduped.keys() - doc_deduped.keys() == {204, 208}
    assert sampled.items() < doc_deduped.items()
    small_source_count, large_source_count = (
        sum(
            doc_id in sampled
            for doc_id in clean_texts
            if (doc_id % 10 == 0) == is_small
        )
        for is_small in (True, False)
    )
    assert small_source_count == 19 and 55 < large_source_count < 115
    assert [
        doc_id
        for doc_id, n_tokens in collect_sorted_rows(stage_dfs[-1], "doc_id", "n_tokens")
        if n_tokens
    ] == sorted(sampled)


def test_language_filter_handles_multi_megabyte_texts(spark):
    # Synthetic languages. As in real ones, rare words keep introducing new n-grams.
    def generate_text_with_rare_words(seed: int, n_words: int, syllables: str) -> str:
        rng = random.Random(seed)
        letters = "abcdefghijklmnopqrstuvwxyz"
        common_words = generate_prose(seed, n_words, syllables).split()
        return " ".join(
            "".join(rng.choices(letters, k=6)) if rng.random() < 0.1 else word
            for word in common_words
        )

    syllables = {"north": "sk ør bj ul fj ng yk", "south": "ca ño ri ta zo pe mi"}
    rows = [
        (doc_id, generate_text_with_rare_words(doc_id, 80, syllables[lang]), lang)
        for doc_id, lang in enumerate([*syllables] * 40)
    ]
    north_text = generate_text_with_rare_words(100, 600_000, syllables["north"])
    south_snippet = generate_text_with_rare_words(101, 2_000, syllables["south"])
    unknown_lang_text = generate_prose(102, 100_000, "пр ив ет ка де ла")
    assert len(north_text) > 3_000_000
    rows += [
        (100, north_text, None),
        (101, f"{south_snippet} {north_text}", None),
        (102, f"{south_snippet} {unknown_lang_text}", None),
    ]
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, documents(spark, rows), ""
    )
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (doc_id,) for doc_id in (*range(80), 100, 101)
    ]


def test_language_filter_without_labels_keeps_texts_containing_letters(spark):
    docs = documents(spark, [(1, "text"), (2, "42"), (3, None)])
    assert collect_sorted_rows(
        corpus_pipeline.keep_known_languages(spark, docs, ""), "doc_id"
    ) == [(1,)]


def test_pickled_function_runs_without_package_installed(tmp_path):
    script = "import pickle, sys; print(pickle.load(sys.stdin.buffer)('<p>shipped'))"
    process = subprocess.run(
        [sys.executable, "-I", "-c", script],
        input=cloudpickle.dumps(main_text),
        cwd=tmp_path,
        capture_output=True,
    )
    assert process.stdout.strip() == b"shipped", process.stderr
