"""Small test corpora. All texts are synthetic."""

import hashlib
import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DOCUMENTS_SCHEMA = {
    "doc_id": "int64",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "int64",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "a",
    "Two WORDS",
    "twice the same text, word for word",
    "twice the same text, word for word",
    "ÉCOLE İstanbul straße 日本語 😀😀 é x y \x00 \x1c\x85",
    "it's  we'll 'd ''s  \n\n x <|endoftext|> 12345 !!!",
    "la " * 40,
    "z" * 3000,
]

_FRAGMENTS = [
    "'",
    "s",
    "t",
    "re",
    "ll",
    "d",
    " ",
    "  ",
    "\n",
    " ",
    "　",
    "a",
    "aaa",
    "é",
    "7",
    "!",
    "😀",
    "the",
]
tricky_texts = st.lists(
    st.sampled_from([*_FRAGMENTS, "<|endoftext|>"]) | st.text(max_size=3), max_size=14
).map("".join)


def make_random_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def make_table(rows: Iterable[tuple], schema: dict) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema, row)) for row in rows], pa.schema(schema)
    )


def documents(rows: Iterable[tuple]) -> pa.Table:
    """Build a documents table from ``(doc_id, text[, lang[, source]])`` tuples."""
    padded = ((*row, None, None)[:4] for row in rows)
    return make_table(
        ((*row, None if row[1] is None else len(row[1])) for row in padded),
        DOCUMENTS_SCHEMA,
    )


def make_edge_case_documents(*extra_texts: str) -> list[tuple]:
    """Return ``(doc_id, text)`` rows covering nulls, a duplicate row, a duplicate id and a multi-block text."""
    texts = [*EDGE_CASE_TEXTS, *extra_texts, make_random_text(0, 2000) * 110]
    return [
        *enumerate(texts),
        (5, texts[5]),
        (4, "another text under the same id"),
        (None, "a text without an id"),
    ]


def save_table(data_dir: Path, name: str, table: pa.Table) -> str:
    pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_stored_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def make_df_with_conflicting_columns(
    spark: SparkSession, table: pa.Table, *column_names: str
) -> DataFrame:
    """Build a DataFrame with extra columns that collide with an operator's own, plus a map column with a dotted name."""
    extra_cols = [F.lit("mine").alias(name) for name in column_names]
    return spark.createDataFrame(table).select(
        "*", *extra_cols, F.create_map(F.lit(1), F.lit(2)).alias("odd.name")
    )
