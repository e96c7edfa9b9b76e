"""Test every document operator on empty tables, null and duplicate IDs, and column name collisions."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardsieve.llm.decontamination import compute_benchmark_overlap, drop_contaminated
from cardsieve.llm.licenses import scan_licenses
from cardsieve.llm.minhash import drop_near_duplicates, near_duplicate_groups
from cardsieve.llm.quality import keep_passing, rule_ledger
from cardsieve.llm.queries import COUNTING_TOKENIZER, training_pieces
from cardsieve.llm.sharding import assign_shards, record_size
from cardsieve.llm.substring_dedup import drop_repeated_passages
from cardsieve.llm.token_counts import count_tokens
from cardsieve.llm.tokenizing import TokenizerFile
from tests.llm.support import benchmark, make_df, generate_words, text

CONFLICTING_COLUMNS = (
    "_salt _slice count document failure_bits id_hash key label n_words row shard size source_ids spans start words a.b"
).split()
FIRST, SECOND, THIRD, FOURTH = sorted(
    text(generate_words(seed, 60)) for seed in range(4)
)
ROWS = [
    (1, FIRST),
    (1, FIRST),
    (2, SECOND),
    (2, THIRD),
    (None, FOURTH),
    (None, FOURTH),
    (3, None),
    (None, None),
]
DEDUPLICATED_ROWS = [ROWS[1], *ROWS[3:]]


def make_overlapping_benchmark(df):
    return benchmark(df.sparkSession, [SECOND])


REPORTS = {
    "licenses": (scan_licenses, ROWS),
    "shards": (
        lambda df: assign_shards(df, 3, record_size(), [F.col("doc_id")]).select(
            "row.*"
        ),
        ROWS,
    ),
    "tokens": (
        lambda df: count_tokens(
            df, TokenizerFile.read(COUNTING_TOKENIZER), common_bytes=0
        ),
        ROWS,
    ),
    "overlap": (
        lambda df: compute_benchmark_overlap(df, make_overlapping_benchmark(df)),
        ROWS,
    ),
    "ledger": (rule_ledger, ROWS),
    "packing": (training_pieces, ROWS),
    "groups": (near_duplicate_groups, DEDUPLICATED_ROWS),
}
FILTERS = {
    "quality": (keep_passing, ROWS[:6]),
    "documents": (drop_near_duplicates, DEDUPLICATED_ROWS),
    "passages": (drop_repeated_passages, DEDUPLICATED_ROWS),
    "benchmark": (
        lambda df: drop_contaminated(df, make_overlapping_benchmark(df)),
        ROWS[:2] + ROWS[3:],
    ),
}


def make_edge_case_documents(spark, rows):
    return make_df(spark, "doc_id long, text string", rows).withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    )


@pytest.mark.parametrize("name", REPORTS)
def test_report_returns_one_row_per_document(spark, name):
    build_report, expected = REPORTS[name]
    rows = build_report(make_edge_case_documents(spark, ROWS)).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in expected
    )


@pytest.mark.parametrize("name", FILTERS)
def test_filter_preserves_input_columns(spark, name):
    apply_filter, expected = FILTERS[name]
    filtered_df = apply_filter(make_edge_case_documents(spark, ROWS))
    assert filtered_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert Counter(map(tuple, filtered_df.collect())) == Counter(
        (*row, *CONFLICTING_COLUMNS) for row in expected
    )


@pytest.mark.parametrize("name", REPORTS | FILTERS)
def test_empty_input_returns_empty_result(spark, name):
    operator, _ = (REPORTS | FILTERS)[name]
    assert operator(make_edge_case_documents(spark, [])).collect() == []
