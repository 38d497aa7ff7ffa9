"""Predefined queries that each apply one corpus operator, with default settings, to a table in a data directory."""

from __future__ import annotations

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientbook.llm.bpe import BytePairTokenizer, load_tokenizer, tokenizer_path
from clientbook.llm.embedding_dedup import group_similar_embeddings
from clientbook.llm.encoding import build_lexicon, encode_and_decode
from clientbook.llm.html_text import extract_main_text
from clientbook.llm.language_id import fit_language_model, identify_languages
from clientbook.llm.lexical_search import rank_documents
from clientbook.llm.line_dedup import drop_repeated_lines
from clientbook.llm.mixing import (
    MarginalTarget,
    Mixture,
    fit_mixture,
    derive_marginal_target,
    sampling_draw,
    with_keep_probability,
)
from clientbook.llm.quality_classifier import fit_quality_model, score_quality
from clientbook.llm.quality_rules import apply_quality_rules
from clientbook.llm.simhash import near_duplicate_groups
from clientbook.llm.tables import (
    read_benchmark,
    read_documents,
    read_embeddings,
    read_labels,
    read_pages,
)
from clientbook.llm.texts import map_texts, text_or_empty
from clientbook.llm.token_counts import count_tokens, make_token_counter
from clientbook.llm.top_k import quantize, top_k_by_inner_product
from clientbook.llm.topics import (
    fit_topics,
    term_vectors,
    predict_topic,
    predict_topic_from_text,
)
from clientbook.llm.vector_codes import encode_vectors, fit_codebooks
from clientbook.operators.skew import lookup_join
from clientbook.sources.folders import materialize

COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 512

MIN_QUALITY_SCORE = 0.3

KEEP_SHARE = 0.5
TOPICS = 8

VECTOR_SCALE = 64
QUERY_SAMPLE_INTERVAL = 20
NEIGHBOURS = 20

CODE_SCALE = 4096

DOCUMENTS_PER_ITEM = 50


def _in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the document's id hashes to the given fold. Rows with a null id belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


class CorpusMixture(NamedTuple):
    """A `mixture`, the materialized document `profiles` it was fitted on, and a `topic` expression over `text`."""

    mixture: Mixture
    profiles: DataFrame
    topic: Column


def corpus_mixture(docs: DataFrame, tokenizer: BytePairTokenizer) -> CorpusMixture:
    """Fit a mixture that downweights large sources strongly and large languages mildly.

    Topic targets preserve each language's topic distribution.
    """
    token_counter = make_token_counter(tokenizer)
    # Use a single UDF: two separate ones would start two Python workers per task.
    features = map_texts(
        "text",
        lambda texts: token_counter(texts) + term_vectors(texts),
        n_tokens=pa.int64(),
        terms=pa.binary(),
    )
    feature_cols = [features[name].alias(name) for name in ("n_tokens", "terms")]
    doc_features = materialize(
        docs.select(
            "doc_id", "source", "lang", sampling_draw().alias("lot"), *feature_cols
        )
    )
    centroids = fit_topics(doc_features, "terms", TOPICS)
    profiles = materialize(
        doc_features.withColumn("topic", predict_topic("terms", centroids)).drop(
            "terms"
        )
    )
    lang_margin = MarginalTarget("lang", exponent=0.7)
    margins = [
        MarginalTarget("source", exponent=0.5),
        lang_margin,
        derive_marginal_target(profiles, "topic", lang_margin, "n_tokens"),
    ]
    mixture = fit_mixture(profiles, margins, "n_tokens", KEEP_SHARE)
    return CorpusMixture(mixture, profiles, predict_topic_from_text("text", centroids))


def encoding_digests() -> list[Column]:
    """Return columns for an encoded document's token count and checksums of its token ids and decoded text."""
    return [
        F.array_size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's size in bytes and tokens, and whether it exceeds the context window."""
    tokenizer = load_tokenizer(tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir))
    return count_tokens(read_documents(spark, data_dir), tokenizer).select(
        "doc_id",
        F.octet_length(text_or_empty("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and rule-based quality filter result."""
    return apply_quality_rules(read_documents(spark, data_dir))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out of training to measure accuracy."""
    docs = read_documents(spark, data_dir).withColumn("held_out", _in_fold(3, 1))
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def source_mixing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's source, language, topic, token count, sampling probability and sampled flag."""
    tokenizer = load_tokenizer(tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir))
    mixture, profiles, _ = corpus_mixture(read_documents(spark, data_dir), tokenizer)
    return with_keep_probability(profiles, mixture).selectExpr(
        "doc_id",
        "source",
        "lang",
        "topic",
        "n_tokens",
        "keep_probability",
        "lot < keep_probability AS sampled",
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier and score each document. A fifth are held out of training to measure accuracy."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(5, 0)
    model = fit_quality_model(docs, read_labels(spark, data_dir).filter(~held_out))
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return near_duplicate_groups(read_documents(spark, data_dir))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of duplicate lines dropped from each document and a checksum of the remaining text."""
    deduped = drop_repeated_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduped.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty("text"), 256).alias("kept_sha256"),
    )


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact nearest neighbours by inner product among all embeddings, using every twentieth as a query."""
    vectors = read_embeddings(spark, data_dir).select(
        "vec_id", quantize("embedding", VECTOR_SCALE).alias("vector")
    )
    return top_k_by_inner_product(
        vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        vectors,
        NEIGHBOURS,
    )


def bpe_encoding(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and checksums."""
    docs = read_documents(spark, data_dir)
    lexicon = build_lexicon(
        docs, load_tokenizer(tokenizer_path(ENCODING_TOKENIZER, tokenizer_dir))
    )
    return encode_and_decode(docs, lexicon).select("doc_id", *encoding_digests())


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each HTML page."""
    pages = extract_main_text(read_pages(spark, data_dir))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count, its connected component, and whether it is the representative."""
    return group_similar_embeddings(read_embeddings(spark, data_dir))


def vector_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress each embedding to an eight-byte code and report the quantization error per vector and per label."""
    # Serialize the label as JSON to get a null-safe join key.
    label = F.to_json(F.struct("label")).alias("label")
    vector = quantize("embedding", CODE_SCALE).alias("vector")
    vectors = materialize(
        read_embeddings(spark, data_dir).select("vec_id", label, vector)
    )
    codebooks = fit_codebooks(vectors)
    encoded = materialize(encode_vectors(vectors, codebooks).drop("vector"))
    label_errors = materialize(
        encoded.groupBy("label").agg(F.sum("error").alias("label_error"))
    )
    return lookup_join(encoded, label_errors, ["label"], spread_by="vec_id").select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks.checksum()).alias("codebooks_sha256"),
    )


def lexical_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top matching documents for each benchmark item, to detect evaluation set contamination."""
    return rank_documents(
        read_benchmark(spark, data_dir),
        read_documents(spark, data_dir),
        DOCUMENTS_PER_ITEM,
    )
