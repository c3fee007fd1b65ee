"""Corpus preprocessing pipeline: language filtering, near-deduplication, secret redaction, source mixing, tokenization.

Each stage takes the Spark session, the previous stage's output, and the dataset directory. Its output is
checkpointed to Parquet and read back, so losing an executor recomputes at most part of one stage.

Every stage processes texts without truncation, returns empty output for empty input, and passes extra columns
through regardless of name. Only the last stage overwrites columns that conflict with its output columns.
"""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.llm.bpe import RANKS_FILE, Vocabulary, encode_and_verify
from tradeloom.llm.corpus import read_corpus
from tradeloom.llm.language import filter_by_language_score, train_language_model
from tradeloom.llm.mixing import build_mixed_documents, plan_mix
from tradeloom.llm.pretokens import resolve_tokenizer_path
from tradeloom.llm.secret_scan import redact_secrets
from tradeloom.llm.simhash import drop_near_duplicates
from tradeloom.workspace import generate_temp_path


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written mostly in one of the corpus's labeled languages.

    Texts that are null, empty or contain no letters are dropped. Rows with a null ``lang`` are excluded from
    training but still scored; if no row is labeled, the result is empty. Duplicates are kept or dropped together.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Identical rows count as duplicates, and null and blank texts form one cluster. Null ids sort last, and
    ties on id are broken by a row hash.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets, keeping every row including duplicates. Null and empty texts are unchanged."""
    return redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so each source reaches its target share of the word count.

    A null source is treated as its own source, null and blank texts are never sampled, and duplicate rows
    count as separate documents. Ids may be null or non-unique.
    """
    return build_mixed_documents(docs, plan_mix(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids, plus digests of the ids and of the decoded text.

    All rows are kept, including duplicates. Null and empty texts produce no token ids.
    """
    return encode_and_verify(
        docs, Vocabulary.load(resolve_tokenizer_path(RANKS_FILE))
    ).drop("text")


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on a dataset's documents. Each writes a new directory in ``output_dir`` or a shared temp path."""
    base_dir = output_dir or generate_temp_path(spark, "corpus")
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_df.write.parquet(f"{base_dir}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{base_dir}/{name}")
    return docs
