"""Generators for small synthetic test corpora and helpers for reading test data."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = [
    "an",
    "be",
    "co",
    "del",
    "er",
    "fi",
    "gu",
    "ho",
    "is",
    "ka",
    "lö",
    "mé",
    "nu",
    "or",
]
FUNCTION_WORDS = ["the", "of", "and", "to", "in", "is", "that", "with"]
# Column names that operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "salt",
    "label",
    "score",
    "spans",
    "words",
    "cuts",
    "row",
    "role",
    "count",
    "start",
)


def generate_words(seed: int, count: int) -> list[str]:
    """Generate random words with little overlap between seeds."""
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def prose(seed: int, count: int) -> str:
    """Generate lines of sentences that mix random words with function words."""
    rng = random.Random(seed)
    words = [
        rng.choice(FUNCTION_WORDS) if rng.random() < 0.3 else word
        for word in generate_words(seed, count)
    ]
    sentences = [
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, count, 9)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 4]) for i in range(0, len(sentences), 4)
    )


def junk(seed: int, count: int) -> str:
    """Generate low-quality text using one of four corruption patterns, selected by the seed."""
    words = prose(seed, count).split()
    return [
        " ".join(f"{word}###" for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(generate_words(seed, count)),
        " ".join(word for word in words[: count // 20 + 1] for _ in range(20)),
    ][seed % 4]


def documents(spark, texts, add_conflicting_columns: bool = True):
    """Create a documents DataFrame from texts (numbered from 0) or (id, text) pairs.

    By default, include extra columns to test for name collisions with internal columns.
    """
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
    }
    extra_columns = {
        name: pa.array(["mine"] * len(rows), pa.string())
        for name in CONFLICTING_COLUMN_NAMES
        if add_conflicting_columns
    }
    return spark.createDataFrame(pa.table(columns | extra_columns))


def collect_by_doc_id(df) -> dict:
    return {row["doc_id"]: row for row in df.collect()}


def lower_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def read_sample_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(Path(data_dir, "documents.parquet"))
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def run_sql(data_dir: str, table_names: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in table_names.split():
            connection.register(
                table_name, pq.read_table(Path(data_dir, f"{table_name}.parquet"))
            )
        return pa.table(connection.sql(sql))
