"""Corpus table reader and column expressions shared across operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of a corpus table: ``documents``, ``pages``, ``embeddings`` or ``conversations``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def extract_words(text: Column | str = "text", pattern: str = WORD_PATTERN) -> Column:
    return F.regexp_extract_all(text_or_empty(text), F.lit(pattern), 0)


def with_text(df: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars`` if that column exists."""
    updated_df = df.withColumn("text", text)
    return (
        updated_df.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in df.columns
        else updated_df
    )


def row_key(docs_df: DataFrame) -> Column:
    """Build a join key that distinguishes documents even when their IDs are duplicated or null.

    The key is never null and matches only for rows that are equal in every column. It is a string because a struct
    would be cast to match a persisted copy's nullability, and that cast would cause an extra shuffle of the text.
    """
    metadata_columns = [
        column
        for name, column in zip(docs_df.columns, all_columns(docs_df))
        if name != "text"
    ]
    content_hash = F.xxhash64(
        "text", F.col("text").isNull(), F.to_json(F.struct(*metadata_columns))
    )
    return F.concat_ws(":", F.hex(content_hash), "doc_id")


def to_keyed_rows(docs_df: DataFrame) -> DataFrame:
    """Return each document's ``key``, with its columns nested in a ``row`` struct to avoid name collisions."""
    return docs_df.select(
        row_key(docs_df).alias("key"), F.struct(*all_columns(docs_df)).alias("row")
    )


def all_columns(df: DataFrame) -> list[Column]:
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]


def with_fields(df: DataFrame, struct_col: Column, *names: str) -> DataFrame:
    """Evaluate a struct once and add the named fields as columns, replacing existing columns with those names."""
    return df.withColumn(names[0], struct_col).withColumns(
        {name: F.col(names[0])[name] for name in names}
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inlining it in a lambda would re-evaluate it per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]
