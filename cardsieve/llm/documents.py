"""Shared operator helpers for tokenization, document IDs and materializing intermediate tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.operators.skew import (
    skew_aware_join,
    first_per_key,
    skew_aware_shuffle_join,
)
from cardsieve.session import get_shuffle_partitions
from cardsieve.sources.scratch import stage

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
# Words delimited by whitespace only, or by punctuation too. Non-ASCII characters are always word characters.
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"
WORD_CHAR_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
WORD_PATTERN = f"{WORD_CHAR_PATTERN}+"

STORE_CONF = {
    # Shuffle files are never reread once the result is materialized, so clean them up after each step.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Rows contain full document text, so send smaller Arrow batches to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.compression.codec": "zstd",
}
NARROW_PARTITIONS_PER_TASK = 8


@contextmanager
def storing(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply ``STORE_CONF``, the write settings for steps that process full document text."""
    conf = spark.conf
    original_conf = {name: conf.get(name) for name in STORE_CONF}
    try:
        for name, value in STORE_CONF.items():
            conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            conf.set(name, value)


def store(rows: DataFrame, label: str) -> DataFrame:
    """Materialize rows in the shared checkpoint directory via ``stage``, using settings tuned for full text."""
    with storing(rows.sparkSession):
        return stage(rows, label)


def store_narrow(rows: DataFrame, label: str) -> DataFrame:
    """Coalesce and ``store`` narrow rows, such as IDs and counts, to avoid writing many small files."""
    spark = rows.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        get_shuffle_partitions(spark) // NARROW_PARTITIONS_PER_TASK,
    )
    return store(rows.coalesce(num_partitions), label)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary").alias("text")


def words(text: Column, pattern: str) -> Column:
    """Tokenize text into an array of words matching ``pattern``."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def word_count(text: Column, pattern: str) -> Column:
    """Count the words matching ``pattern``."""
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it for each array element."""
    return F.transform(F.array(value), body)[0]


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id`` and drop null IDs, for operators that link documents by ID.

    Among rows with the same ID, keep the one with the lexicographically greatest text.
    """
    docs_with_id = docs.filter(F.isnotnull("doc_id"))
    if docs_with_id.groupBy("doc_id").count().filter(F.col("count") > 1).isEmpty():
        return docs_with_id
    keyed_docs = docs_with_id.select("doc_id", F.struct("*").alias("row"))
    order = [F.desc("row.text"), F.to_json("row")]
    return store(first_per_key(keyed_docs, ["doc_id"], order), "documents").select(
        "row.*"
    )


def semi_join_on_key(
    rows: DataFrame, lookup: DataFrame, key: str, salt: str
) -> DataFrame:
    """Return the rows whose ``key`` appears in ``lookup``. The join key must not be null."""
    keys = store_narrow(lookup.select(key).distinct(), "wanted-keys")
    return skew_aware_join(rows, keys, key, salt=salt, how="left_semi").select(
        *rows.columns
    )


def with_texts(
    rows: DataFrame, docs: DataFrame, key: str, salt: str, text: Column
) -> DataFrame:
    """Join document ``text`` onto materialized rows by matching ``key`` to ``doc_id``. Many rows may share a key."""
    referenced_docs = semi_join_on_key(
        docs.select(F.col("doc_id").alias(key), "text"), rows, key, salt=key
    )
    return skew_aware_shuffle_join(
        rows,
        store(referenced_docs.select(key, text.alias("text")), "texts"),
        key,
        salt=salt,
    )
