"""Test quality metrics, policies and rule ablations. The low-quality samples are degraded intentionally."""

from collections import Counter
from random import Random

import pytest

from cardsieve.llm import quality
from cardsieve.llm.documents import store
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    word_ngrams,
    text,
)
from tests.support.plans import get_physical_plan, count_shuffles
from tests.support.tables import collect_by_key, in_order

SAMPLES = {
    text(generate_words(1, 60)) + ".": "",
    text(generate_words(2, 20)) + ".": "",
    text(generate_words(3, 19)) + ".": "too_few_words",
    text(generate_words(4, 15) * 2, generate_words(5, 70)) + ".": "",
    text(generate_words(4, 15) * 2, generate_words(5, 69)) + ".": "repeated_wording",
    " | ".join(generate_words(6, 40)) + ".": "many_symbols",
    text(*([word] * 3 for word in generate_words(7, 20))) + ".": "stuttering",
    None: "too_few_words",
}


@pytest.fixture(scope="module")
def ledger(spark):
    return store(quality.rule_ledger(documents(spark, SAMPLES)), "ledger")


def measurements(whole):
    whole = (whole or "").encode()
    words = whole.split()
    lines = [line for line in whole.split(b"\n") if line.split()]
    counts = Counter(ngrams := word_ngrams(words, 8))
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(map(whole.count, b"#*$%&|<>"))
    return (
        len(words),
        len(b"".join(words).decode()),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_metrics_match_python_reference(spark):
    fragments = ["a ", "A ", "a\n", "#", "\n"]
    random_texts = [
        "".join(Random(seed).choices(fragments, [9, 1, 3, 1, 1], k=seed))
        for seed in range(80)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a " * 8,
        "a " * 9,
        text(generate_words(0, 50_000), generate_words(0, 9)),
    ]
    metrics_df = quality.rule_ledger(documents(spark, texts))
    columns = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    assert in_order(metrics_df, "doc_id", *columns) == list(map(measurements, texts))


def test_standard_policy_reports_failed_rules(ledger):
    results = in_order(quality.apply_policy(ledger), "doc_id", "kept", "failed_rules")
    assert results == [
        (not failed_rules, failed_rules) for failed_rules in SAMPLES.values()
    ]


def test_abuse_rule_requires_multiple_whole_word_insults_and_min_ratio(spark):
    # The insults are synthetic test data and are not directed at anyone.
    expected = {
        text(generate_words(8, 40), ["You IDIOT, you pathetic clowns!"]): (3, False),
        text(["stupid"], generate_words(9, 1998), ["loser"]): (2, False),
        text(["stupid"], generate_words(9, 1999), ["loser"]): (2, True),
        text(generate_words(10, 40), ["Take out the trash."]): (1, True),
        text(
            generate_words(11, 40),
            ["A closer oxymoron: Scunthorpe, idioté, éscum, moron2"],
        ): (0, True),
    }
    metrics_df = store(quality.rule_ledger(documents(spark, expected)), "ledger")
    assert in_order(
        quality.apply_policy(metrics_df), "doc_id", "n_insults", "kept"
    ) == list(expected.values())
    assert (
        quality.apply_policy(metrics_df, quality.FORM_POLICY)
        .filter("NOT kept")
        .isEmpty()
    )


def test_policy_yields_are_computed_from_stored_metrics(ledger):
    yields = collect_by_key(
        quality.compute_policy_yields(ledger),
        "policy_version",
        "kept_documents",
        "kept_words",
    )
    assert yields == {1: (5, 319), 2: (3, 180), 3: (2, 160), 4: (3, 180), 5: (2, 160)}


def test_ablation_matches_effect_of_toggling_rule(ledger):
    report = collect_by_key(
        quality.compute_rule_ablations(ledger),
        "rule",
        "failing_documents",
        "decided_documents",
        "implies",
        "overlaps",
    )
    assert report["too_few_words"] == (2, 2, "short_text", "short_text")
    assert report["short_text"] == (3, 1, "", "too_few_words")
    standard_rules = set(quality.STANDARD_POLICY.rules)
    toggled_policies = [
        quality.QualityPolicy(rule.bit, tuple({rule.name} ^ standard_rules))
        for rule in quality.RULES
    ]
    yields = collect_by_key(
        quality.compute_policy_yields(ledger, tuple(toggled_policies)),
        "policy_version",
        "kept_documents",
    )
    assert [report[rule.name][1] for rule in quality.RULES] == [
        abs(yields[rule.bit] - 3) for rule in quality.RULES
    ]


def test_filter_computes_metrics_once_in_jvm_without_shuffle(spark):
    filtered_df = quality.keep_passing(store(documents(spark, SAMPLES), "documents"))
    plan = get_physical_plan(filtered_df)
    # Expect one regex extraction each for words, symbols and insults.
    assert (
        plan.count("regexp_extract_all"),
        count_shuffles(filtered_df),
        "Python" in plan,
    ) == (3, 0, False)
    assert set(collect_by_key(filtered_df, "doc_id")) == {0, 1, 3}


def test_policy_rejects_unknown_rule():
    with pytest.raises(ValueError, match="too_dull"):
        quality.QualityPolicy(9, ("too_dull",))
