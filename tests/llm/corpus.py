"""Small test corpora. All texts are synthetic, and some are intentionally malformed or repetitive."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from clientbook.sources.tables import table_path

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "two words",
    "It's 2024!!  They'LL   pay $3.50\n\n\tor\r\nwon't.  ",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext",
    "ÀÉÎ cafe\u0301 İstanbul ΟΔΟΣ ǅ ß ſ K",
    "no\u00a0break\u2003em\u0085next\u2028line\x1cfile\x00nul\ufeffmark",
    "日本語のテキスト 한국어 Привет مرحبا ١٢٣ Ⅻ ½",
    "👩\u200d👩\u200d👧 🇧🇷 𝐁𝐨𝐥𝐝 𐐀𐐨 \U000e0041 \U0010ffff",
    "x" * 30_000,
    "ab" * 5_000 + " " * 3_000 + "=" * 4_001,
    "again and " * 20_000,
]


def generate_prose(
    seed: int, num_words: int, syllables: str = "ta re mi so lu ka ne pi do va"
) -> str:
    """Generate sentences of random pseudo-words, about a third of which have a single syllable."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = [
        "".join(rng.choices(syllable_list, k=rng.choice([1, 3, 4])))
        for _ in range(num_words)
    ]
    return " ".join(word + "." * (i % 11 == 10) for i, word in enumerate(words))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from tuples, filling omitted trailing columns with null."""
    return spark.createDataFrame(table("documents", rows))


def table(name: str, rows: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name].names, row)) for row in rows], SCHEMAS[name]
    )


def write_corpus(
    data_dir: Path, extra_columns: Iterable[str] = (), **tables: Iterable[tuple]
) -> str:
    """Write all corpus tables with `extra_columns` added and return the directory. Omitted tables are written empty."""
    for name in SCHEMAS:
        arrow_table = table(name, tables.get(name, ()))
        for column in sorted(set(extra_columns) - set(arrow_table.column_names)):
            arrow_table = arrow_table.append_column(
                column, pa.array(["extra"] * len(arrow_table), pa.string())
            )
        pq.write_table(arrow_table, table_path(str(data_dir), name))
    return str(data_dir)


def read_stored_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return sorted(connection.sql(sql).fetchall())
