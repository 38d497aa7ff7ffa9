"""From raw documents to token ids: language filter, line and near-duplicate removal, mixing and encoding.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last
preserve their input columns, including any extra ones. Every stage accepts an empty DataFrame and
processes texts of any length without truncation.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientbook.llm.bpe import load_tokenizer, tokenizer_path
from clientbook.llm.encoding import build_lexicon, encode_and_decode
from clientbook.llm.language_id import fit_language_model, language_of
from clientbook.llm.line_dedup import drop_repeated_lines
from clientbook.llm.mixing import draw_sample
from clientbook.llm.queries import ENCODING_TOKENIZER, corpus_mixture, encoding_digests
from clientbook.llm.simhash import drop_near_duplicates
from clientbook.llm.tables import read_documents
from clientbook.session import build_session
from clientbook.sources.folders import RollingMaterializer

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop texts scoring below `MIN_LANGUAGE_SCORE`.

    Texts that are null, empty or have no letters are always dropped. Filtering uses the text, so a null or wrong
    label does not remove a document. If no document is labelled, every text with a letter is kept. Duplicate rows
    count once in training and are kept or dropped together.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return docs.filter(language_of("text", model)["score"] >= MIN_LANGUAGE_SCORE)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated lines and recompute `n_chars`. Every row is kept, even if its text becomes empty."""
    return drop_repeated_lines(docs, counts=False).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per SimHash cluster. Duplicate rows share a cluster, as do all texts without words."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the tokens with temperature-scaled source and language weights, keeping each language's topic mix.

    Null is a regular label value, null or empty texts have no tokens, and duplicate rows are kept or dropped together.
    """
    mixture, _, topic = corpus_mixture(
        docs, load_tokenizer(tokenizer_path(ENCODING_TOKENIZER))
    )
    return draw_sample(docs, mixture.reading(topic=topic))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, including duplicates, as token ids, with checksums of the ids and the decoded text.

    A null or empty text produces no token ids.
    """
    lexicon = build_lexicon(docs, load_tokenizer(tokenizer_path(ENCODING_TOKENIZER)))
    return encode_and_decode(docs, lexicon).select(
        "doc_id", *encoding_digests(), "token_ids", "lang", "source"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, keeping each result in shared storage until the next is written."""
    docs = read_documents(spark, sf_dir)
    materializer = RollingMaterializer()
    for _, stage in STAGES:
        docs = materializer.store(stage, spark, docs, sf_dir)
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="a folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
