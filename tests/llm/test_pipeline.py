"""Test that each pipeline stage removes the defects it targets and leaves clean documents unchanged."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cardsieve.llm.tokenizing import TokenizerFile
from cardsieve.sources.releases import Output
from tests.llm.support import benchmark, documents, generate_words, replaced, text
from tests.support.tables import in_order

CLEAN = generate_words(1, 300)
PASSAGE = generate_words(2, 60)
ITEM = generate_words(3, 30)


def test_pipeline_removes_injected_defects_and_packs_remaining_text(spark, tmp_path):
    corpus = [
        (text(CLEAN), text(CLEAN)),
        (None, None),
        (" ### ".join(generate_words(4, 80)), None),
        (text(CLEAN), None),
        (text(replaced(CLEAN, 20, 200)), None),
        (text(generate_words(5, 100), PASSAGE), text(generate_words(5, 100), PASSAGE)),
        (text(PASSAGE, generate_words(6, 100)), text(generate_words(6, 100))),
        (text(generate_words(7, 100), ITEM), None),
    ]
    documents(spark, [raw_text for raw_text, _ in corpus]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    benchmark(spark, [text(ITEM)]).write.parquet(str(tmp_path / "benchmark.parquet"))

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    encode = TokenizerFile.read("word_bpe_49k.json").encoder()
    expected = {
        doc_id: [*encode([clean_text])[0], 2]
        for doc_id, (_, clean_text) in enumerate(corpus)
        if clean_text
    }
    assert {
        piece.doc_id: np.frombuffer(piece.ids, "<u4").tolist() for piece in pieces
    } == expected


def test_publish_resumes_from_failed_stage_and_restarts_on_new_input(
    spark, tmp_path, monkeypatch
):
    started_stages = []

    def make_drop_stage(doc_id):
        def apply(spark, docs_df, data_dir):
            started_stages.append(doc_id)
            injected_failure = F.assert_true(F.lit(started_stages != [0, 1]), "stopped")
            return docs_df.filter(
                injected_failure.isNull() & (F.col("doc_id") != doc_id)
            )

        return f"without_{doc_id}", apply

    def publish_and_collect():
        published_df = corpus_pipeline.publish_stages(
            str(tmp_path), Output(spark, str(tmp_path / "out"))
        )
        return sorted(row.text for row in published_df.collect())

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_drop_stage(0), make_drop_stage(1)]
    )
    documents(spark, "abc").write.parquet(str(tmp_path / "documents.parquet"))
    with pytest.raises(Exception, match="stopped"):
        publish_and_collect()
    assert (publish_and_collect(), publish_and_collect(), started_stages) == (
        ["c"],
        ["c"],
        [0, 1, 1],
    )

    documents(spark, "xyz").write.parquet(
        str(tmp_path / "documents.parquet"), mode="append"
    )
    assert (publish_and_collect(), started_stages[3:]) == (["c", "z"], [0, 1])


def test_passage_deduplication_recomputes_n_chars(spark):
    docs_df = documents(spark, [text(PASSAGE), text(PASSAGE, ["née"])]).withColumn(
        "n_chars", F.lit(None).cast("long")
    )
    deduplicated_df = corpus_pipeline.dedupe_passages(spark, docs_df, "unused")
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert in_order(deduplicated_df, "doc_id", "n_chars") == [len(text(PASSAGE)), 3]
