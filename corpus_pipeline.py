"""Pipeline that turns raw documents into packed training sequences.

    python corpus_pipeline.py DATA_DIR OUT_DIR

The data directory contains ``documents.parquet`` and ``benchmark.parquet``. Each stage consumes the
previous stage's full output. Results are materialized in the shared checkpoint directory, so losing
an executor recomputes at most part of one stage. Every stage except the last returns documents with
the same columns as its input. The first stage drops null and empty texts; if a later stage receives
them, or null or duplicate ids, it handles them as documented by its operator.

The CLI writes each stage's result to the output directory instead, and prints its row count and path.
After a failure, rerunning the same command resumes from the failed stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.llm.decontamination import drop_contaminated
from cardsieve.llm.documents import store, storing
from cardsieve.llm.minhash import drop_near_duplicates
from cardsieve.llm.quality import keep_passing
from cardsieve.llm.queries import read_benchmark, read_documents, training_pieces
from cardsieve.llm.substring_dedup import drop_repeated_passages
from cardsieve.session import get_session
from cardsieve.sources.releases import Output
from cardsieve.sources.tables import table_version


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the default quality policy."""
    return keep_passing(docs)


def dedupe_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (5-word shingles, similarity threshold 0.8)."""
    return drop_near_duplicates(docs)


def dedupe_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that appear in earlier documents and recompute ``n_chars`` if the column exists."""
    deduped_df = drop_repeated_passages(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with the benchmark."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack related documents into 4096-token sequences, returning one row per chunk with its ids."""
    return training_pieces(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", dedupe_documents),
    ("substring_dedup", dedupe_passages),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the chunks of the packed sequences."""
    docs = read_documents(spark, sf_dir)
    for name, stage_fn in STAGES:
        docs = store(stage_fn(spark, docs, sf_dir), name)
    return docs


def publish_stages(data_dir: str, output: Output) -> DataFrame:
    """Like ``run``, but publish each stage's result under its name, with its row count in ``notes["rows"]``.

    A stage is skipped if ``output`` already has its result for the same input. Results therefore
    persist across applications and are recomputed only when the documents or the benchmark change.
    """
    spark = output.spark
    docs = read_documents(output.spark, data_dir)
    input_versions = [
        table_version(spark, data_dir, table) for table in ("documents", "benchmark")
    ]
    for name, stage_fn in STAGES:
        if not (
            output.has(name)
            and output.latest(name).notes.get("source") == input_versions
        ):
            with output.publishing(source=input_versions) as draft, storing(spark):
                draft.notes["rows"] = draft.write(
                    name, stage_fn(spark, docs, data_dir)
                ).count()
        docs = output.read(name)
        input_versions = [output.latest(name).folder]
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out_dir", help="folder for the result of each stage")
    args = parser.parse_args()
    output = Output(get_session(), args.out_dir)
    publish_stages(args.data_dir, output)
    for name, _ in STAGES:
        print(
            f"{name}: {output.latest(name).notes['rows']} rows in {output.location(name)}"
        )


if __name__ == "__main__":
    main()
