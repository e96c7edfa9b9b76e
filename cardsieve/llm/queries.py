"""Queries that run the document operators with production settings, given a SparkSession and a data directory.

The directory contains ``documents.parquet`` and ``benchmark.parquet``. ``queries_sql`` provides DuckDB
SQL reference implementations for some of the results, and the tests compare the two.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.llm.decontamination import compute_benchmark_overlap
from cardsieve.llm.documents import store, text_bytes
from cardsieve.llm.license_templates import KEY_PHRASES
from cardsieve.llm.licenses import scan_licenses
from cardsieve.llm.minhash import MinHashConfig, near_duplicate_groups
from cardsieve.llm.packing import SEQUENCE_TOKENS, pack_by_retrieval
from cardsieve.llm.quality import BASE_POLICY, apply_policy, rule_ledger
from cardsieve.llm.sharding import assign_shards, record_size
from cardsieve.llm.substring_dedup import remove_repeated_passages
from cardsieve.llm.token_counts import count_tokens
from cardsieve.llm.tokenizing import TokenizerFile
from cardsieve.sources.tables import table_path

NUM_SHARDS = 40
COUNTING_TOKENIZER = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def _concat_distinct(values: Column) -> Column:
    """Return the distinct values as a comma-separated string, sorted lexicographically."""
    return F.array_join(
        F.sort_array(F.array_distinct(values.cast("array<string>"))), ","
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses mentioned in each document. ``score`` is the fraction of words that are license text.

    The ``base`` columns, ``first_word`` and ``last_word`` only cover key phrase matches.
    """
    key_phrases = F.filter(
        "matches",
        lambda match: match["label"].isin([label for label, _ in KEY_PHRASES]),
    )
    return (
        scan_licenses(read_documents(spark, data_dir))
        .withColumn("base", key_phrases)
        .select(
            "doc_id",
            "n_words",
            F.size("base").cast("long").alias("n_base"),
            F.array_min("base.start").alias("first_word"),
            F.array_max("base.start").alias("last_word"),
            _concat_distinct(F.col("base.label")).alias("base_labels"),
            _concat_distinct(F.col("matches.label")).alias("labels"),
            (F.col("n_license_words") / F.greatest("n_words", F.lit(1))).alias("score"),
        )
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents, in ID order, to 40 shards of nearly equal byte size.

    ``law`` records that shards are balanced by bytes. Changing the shard count moves every boundary,
    so ``grown_shard`` is always null.
    """
    metric_cols = record_size().alias("size"), F.crc32(text_bytes()).alias("text_crc32")
    doc_sizes = store(
        read_documents(spark, data_dir).select("doc_id", *metric_cols), "sizes"
    )
    sharded = assign_shards(
        doc_sizes, NUM_SHARDS, F.col("size"), [F.col("doc_id"), F.col("text_crc32")]
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "row.*", strategy, "shard", "slot", grown_shard, "byte_offset"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents longer than one training sequence."""
    counts = count_tokens(
        read_documents(spark, data_dir), TokenizerFile.read(COUNTING_TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's benchmark overlap, with a count and digest of the matched benchmark items."""
    return compute_benchmark_overlap(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(_concat_distinct(F.col("item_ids")), 256).alias("items_sha256"),
        "contaminated",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in earlier documents, and report the source document IDs."""
    return remove_repeated_passages(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "document.doc_id",
        (F.col("n_removed_words") > 0).alias("has_repeats"),
        "n_removed_words",
        "source_ids",
        "text",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality ledger entry with its results under the base and standard policies."""
    ledger = store(rule_ledger(read_documents(spark, data_dir)), "ledger")
    results = apply_policy(ledger).withColumn(
        "base_failed", BASE_POLICY.objections() != 0
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return results.select(
        *leading_cols, *(name for name in results.columns if name not in leading_cols)
    )


def training_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents with the production tokenizer and add a checksum of each piece's ``ids``."""
    pieces = pack_by_retrieval(
        docs, TokenizerFile.read(PACKING_TOKENIZER), END_OF_DOCUMENT_ID
    )
    return pieces.select(
        *pieces.columns[:3], F.crc32("ids").alias("ids_crc32"), *pieces.columns[3:]
    )


def retrieval_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece within the packed 4096-token sequences."""
    return training_pieces(read_documents(spark, data_dir)).drop("ids")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using two-word shingles and a Jaccard similarity threshold of 0.8."""
    return near_duplicate_groups(
        read_documents(spark, data_dir), MinHashConfig(shingle_words=2)
    )
