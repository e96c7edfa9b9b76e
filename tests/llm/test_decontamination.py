"""Test that the decontamination set join matches a brute-force comparison of benchmark and document windows."""

from fractions import Fraction
from random import Random

import pytest

from cardsieve.llm.decontamination import (
    OverlapConfig,
    compute_benchmark_overlap,
    drop_contaminated,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    benchmark,
    documents,
    make_df,
    plain_words,
    generate_words,
    replaced,
    word_ngrams,
    text,
)
from tests.support.plans import get_physical_plan
from tests.support.tables import collect_by_key, in_order

BENCHMARK_ITEM = generate_words(1, 30)


def brute_force_contamination(doc_text, items, config):
    words = plain_words(doc_text)
    covered_positions = set()
    matched_item_ids = set()
    for item_id, item in enumerate(map(plain_words, items)):
        window_size = min(len(item), config.window_words)
        shingle_size = min(window_size, config.shingle_words)
        for item_window in word_ngrams(item, window_size) if item else []:
            for start, doc_window in enumerate(word_ngrams(words, window_size)):
                matches = [
                    left == right
                    for left, right in zip(
                        word_ngrams(doc_window, shingle_size),
                        word_ngrams(item_window, shingle_size),
                        strict=True,
                    )
                ]
                if Fraction(sum(matches), len(matches)) >= Fraction(
                    str(config.containment)
                ):
                    covered_positions.update(range(start, start + window_size))
                    matched_item_ids.add(item_id)
    return len(words), len(covered_positions), sorted(matched_item_ids)


@pytest.mark.parametrize(
    "rule",
    [
        OverlapConfig(window_words=6),
        OverlapConfig(window_words=7, shingle_words=2, containment=0.6),
    ],
)
def test_overlap_matches_brute_force_on_small_vocabulary(spark, rule, either_plan):
    rng = Random(2)
    items = [text(rng.choices("abc", k=size)) for size in (5, 9, 12, 12, 4)] + [
        "One",
        "a, TAIL",
        "?!",
        None,
    ]
    texts = [
        text(rng.choices("abc", k=rng.randrange(40))) for _ in range(40)
    ] + EDGE_CASE_TEXTS
    overlap_df = compute_benchmark_overlap(
        documents(spark, texts), benchmark(spark, items), rule
    )
    assert in_order(overlap_df, "doc_id", "n_words", "n_hit", "item_ids") == [
        brute_force_contamination(doc_text, items, rule) for doc_text in texts
    ]


def test_contamination_threshold_is_five_percent_of_words(spark):
    texts = [
        text(generate_words(2, 247), BENCHMARK_ITEM[4:17]),
        text(generate_words(3, 248), BENCHMARK_ITEM[4:17]),
        text(BENCHMARK_ITEM[:12]),
        text(replaced(BENCHMARK_ITEM, 14)).upper().replace(" ", "-\n"),
        text(generate_words(4, 60_000), BENCHMARK_ITEM),
    ]
    docs_df = documents(spark, texts)
    benchmark_df = benchmark(spark, [text(BENCHMARK_ITEM)])
    overlap_df = compute_benchmark_overlap(docs_df, benchmark_df)
    assert in_order(overlap_df, "doc_id", "contaminated", "spans") == [
        (True, [(247, 260)]),
        (False, [(248, 261)]),
        (False, []),
        (True, [(0, 14), (15, 30)]),
        (False, [(60_000, 60_030)]),
    ]
    assert not any(
        keyword in get_physical_plan(overlap_df) for keyword in ("Python", "Arrow")
    )
    assert set(collect_by_key(drop_contaminated(docs_df, benchmark_df), "doc_id")) == {
        1,
        2,
        4,
    }


def test_duplicate_items_count_once_and_null_item_ids_are_not_listed(spark):
    benchmark_df = make_df(
        spark,
        "item_id long, text string",
        [(7, "red fox"), (7, "red fox"), (None, "blue jay")],
    )
    overlap_df = compute_benchmark_overlap(
        documents(spark, ["a red fox", "a blue jay"]), benchmark_df
    )
    assert in_order(overlap_df, "doc_id", "n_hit", "item_ids") == [(2, [7]), (2, [])]


def test_empty_benchmark_drops_no_documents(spark):
    assert drop_contaminated(
        documents(spark, EDGE_CASE_TEXTS), benchmark(spark, [])
    ).count() == len(EDGE_CASE_TEXTS)
