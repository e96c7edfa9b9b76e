"""Quality rules, kept as a ledger of failure bits.

Reading texts is the costly part, so each is measured once against every rule. The ledger stores the
measurements and one bit per failed rule. A policy is then just a mask, and trying another policy or
asking what each rule contributes reads the ledger alone.

Words are divided by ASCII white space, and a null text has none. Every row is judged by its own
text, so ids, repeated rows and other columns make no difference.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.measures import explode_records, is_true, build_struct, total
from cardsieve.llm.documents import (
    NON_WHITESPACE_PATTERN,
    WORD_CHAR_PATTERN,
    let,
    text_or_empty,
    words,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
SENTENCE_END_PATTERN = r"""[.!?"'”»。！？]\s*\z"""
REPEAT_WINDOW = 8

# Common English insults. Many have an innocent sense too, so one alone never counts against a text.
INSULTS = """
    asshole bastard bitch clown cretin cunt dickhead dimwit disgusting douchebag dumbass fucker halfwit idiot idiotic
    imbecile jackass loser lowlife moron moronic motherfucker pathetic scum scumbag shithead slut stupid trash twat
    wanker whore worthless
""".split()
# A whole word between ASCII punctuation or white space, in either case, singular or plural.
INSULT_PATTERN = (
    f"(?i)(?<!{WORD_CHAR_PATTERN})(?:{'|'.join(INSULTS)})s?(?!{WORD_CHAR_PATTERN})"
)


@dataclass(frozen=True)
class QualityRule:
    """A condition on the measurements that a good text doesn't meet. Stored ledgers rely on its ``bit``."""

    bit: int
    name: str
    fails: Callable[[], Column]

    @property
    def mask(self) -> int:
        return 1 << self.bit


def _above_percent(part: str, percent: int, whole: str) -> Callable[[], Column]:
    return lambda: 100 * F.col(part) > percent * F.col(whole)


def _below_percent(part: str, percent: int, whole: str) -> Callable[[], Column]:
    return lambda: 100 * F.col(part) < percent * F.col(whole)


# A rule never changes. Another limit is a new rule with a new bit.
RULES = (
    QualityRule(0, "too_few_words", lambda: F.col("n_words") < 20),
    QualityRule(1, "repeated_wording", _above_percent("n_repeat_words", 30, "n_words")),
    QualityRule(2, "many_symbols", _above_percent("n_symbols", 10, "n_words")),
    QualityRule(
        3, "mostly_repeated_lines", _above_percent("n_dup_lines", 50, "n_lines")
    ),
    QualityRule(4, "stuttering", _above_percent("n_doubled_words", 30, "n_words")),
    QualityRule(5, "tiny_words", _below_percent("word_chars", 200, "n_words")),
    QualityRule(6, "huge_words", _above_percent("word_chars", 2000, "n_words")),
    QualityRule(7, "short_text", lambda: F.col("n_words") < 50),
    QualityRule(8, "endless_text", lambda: F.col("n_words") > 100_000),
    QualityRule(9, "many_repeated_lines", _above_percent("n_dup_lines", 30, "n_lines")),
    QualityRule(10, "few_sentences", _below_percent("n_sentence_lines", 12, "n_lines")),
    QualityRule(
        11,
        "abusive_language",
        lambda: (F.col("n_insults") >= 2)
        & (1000 * F.col("n_insults") >= F.col("n_words")),
    ),
)


@dataclass(frozen=True)
class QualityPolicy:
    """A numbered choice of the rules that a document must pass."""

    version: int
    rules: tuple[str, ...]

    def __post_init__(self) -> None:
        if unknown := set(self.rules) - {rule.name for rule in RULES}:
            raise ValueError(f"No such rules: {', '.join(sorted(unknown))}")

    @property
    def mask(self) -> int:
        return sum(rule.mask for rule in RULES if rule.name in self.rules)

    def objections(self) -> Column:
        """The bits of a ledger row that count against it."""
        return F.col("failure_bits").bitwiseAND(self.mask)


# A version of the policy never changes, so that a stored verdict can always be explained.
BASE_POLICY = QualityPolicy(1, ("too_few_words", "repeated_wording"))
FORM_POLICY = QualityPolicy(
    2,
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "mostly_repeated_lines",
        "stuttering",
        "tiny_words",
        "huge_words",
    ),
)
STRICT_FORM_POLICY = QualityPolicy(
    3,
    (
        *FORM_POLICY.rules,
        "short_text",
        "endless_text",
        "many_repeated_lines",
        "few_sentences",
    ),
)
STANDARD_POLICY = QualityPolicy(4, (*FORM_POLICY.rules, "abusive_language"))
STRICT_POLICY = QualityPolicy(5, (*STRICT_FORM_POLICY.rules, "abusive_language"))
POLICIES = (
    BASE_POLICY,
    FORM_POLICY,
    STRICT_FORM_POLICY,
    STANDARD_POLICY,
    STRICT_POLICY,
)


def _count_repeated_words(found: Column) -> Column:
    """How many words lie in windows that the text has more than once."""
    starts = F.sequence(F.lit(1), F.size(found) - REPEAT_WINDOW + 1)

    def window(start: Column) -> Column:
        return F.slice(found, start, REPEAT_WINDOW)

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, index: Column) -> Column:
            return is_true(
                entry["words"].isin(
                    F.get(ordered, index - 1)["words"],
                    F.get(ordered, index + 1)["words"],
                )
            )

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered(ordered: Column) -> Column:
        steps = F.transform(
            ordered, lambda start, index: start - F.get(ordered, index - 1)
        )
        return F.aggregate(
            steps,
            F.lit(0),
            lambda so_far, step: so_far + F.least(step, F.lit(REPEAT_WINDOW)),
        )

    # Most texts repeat no window, which hashes show cheaply. Only the others have their windows sorted.
    hashes = F.transform(starts, lambda start: F.xxhash64(window(start)))
    spelled = F.transform(
        starts,
        lambda start: build_struct(words=F.array_join(window(start), " "), start=start),
    )
    return (
        F.when(F.size(found) <= REPEAT_WINDOW, 0)
        .when(F.size(F.array_distinct(hashes)) == F.size(starts), 0)
        .otherwise(let(let(F.sort_array(spelled), repeated_starts), covered))
    )


def _build_ledger_entries(docs: DataFrame, label: Column) -> DataFrame:
    """A ledger row for each document, under a column that stands for the document."""
    lines = F.filter(
        F.split(text_or_empty(), "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN)
    )
    parts = docs.select(
        label, text_or_empty(), words(text_or_empty(), NON_WHITESPACE_PATTERN), lines
    )
    parts = parts.toDF("label", "text", "words", "lines")
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
        "n_lines": F.size("lines"),
        "n_sentence_lines": F.size(
            F.filter("lines", lambda line: line.rlike(SENTENCE_END_PATTERN))
        ),
        "n_doubled_words": F.size(
            F.filter("words", lambda word, index: word == F.get("words", index - 1))
        ),
        "n_insults": F.regexp_count("text", F.lit(INSULT_PATTERN)),
    }
    # Coming from a generator, the measurements can't be copied into each rule or filter that reads them.
    measured = parts.select(
        "label",
        explode_records(
            [
                build_struct(
                    **{name: count.cast("long") for name, count in counts.items()}
                )
            ]
        ),
    )
    bits = F.lit(0).cast("long")
    for rule in RULES:
        bits = bits.bitwiseOR(F.shiftleft(rule.fails().cast("long"), rule.bit))
    return measured.withColumn("failure_bits", bits)


def rule_ledger(docs: DataFrame) -> DataFrame:
    """Per row of the documents: ``doc_id``, the measurements and ``failure_bits``. Store it to use it."""
    return _build_ledger_entries(docs, F.col("doc_id")).withColumnRenamed(
        "label", "doc_id"
    )


def rule_names(bits: Column) -> Column:
    """The names of the rules whose bits are set, joined by commas."""
    return F.concat_ws(
        ",", *(F.when(bits.bitwiseAND(rule.mask) != 0, rule.name) for rule in RULES)
    )


def apply_policy(
    ledger: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """The ledger with ``policy_version``, the verdict as ``kept``, and the ``failed_rules`` behind it."""
    objections = policy.objections()
    verdict = {
        "policy_version": F.lit(policy.version),
        "kept": objections == 0,
        "failed_rules": rule_names(objections),
    }
    return ledger.withColumns(verdict)


def keep_passing(docs: DataFrame, policy: QualityPolicy = STANDARD_POLICY) -> DataFrame:
    """The documents that a policy keeps, with all their columns, in one pass without a shuffle."""
    return (
        _build_ledger_entries(docs, F.struct("*"))
        .filter(policy.objections() == 0)
        .select("label.*")
    )


def _aggregate_by_failure_mask(ledger: DataFrame) -> DataFrame:
    """The ledger summed up by failure bits, which is all that the reports need."""
    return ledger.groupBy("failure_bits").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )


def compute_rule_ablations(
    ledger: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """What each rule does: how many documents fail it, and how many documents and words hang on it alone.

    Those would come back if the rule left the policy, or go if it joined. ``implies`` names the
    other rules that fail wherever this one does, and ``overlaps`` those that ever fail with it.
    """
    rules = [
        build_struct(
            rule=rule.name, mask=rule.mask, in_policy=rule.name in policy.rules
        )
        for rule in RULES
    ]
    fails = F.col("failure_bits").bitwiseAND(F.col("mask")) != 0
    other_bits = F.when(fails, F.col("failure_bits").bitwiseXOR(F.col("mask")))
    decides = other_bits.bitwiseAND(policy.mask) == 0
    return (
        _aggregate_by_failure_mask(ledger)
        .select("*", explode_records(rules))
        .groupBy("rule", "in_policy")
        .agg(
            total("documents", fails).alias("failing_documents"),
            total("documents", decides).alias("decided_documents"),
            total("words", decides).alias("decided_words"),
            rule_names(F.bit_and(other_bits)).alias("implies"),
            rule_names(F.bit_or(other_bits)).alias("overlaps"),
        )
    )


def compute_policy_yields(
    ledger: DataFrame, policies: tuple[QualityPolicy, ...] = POLICIES
) -> DataFrame:
    """How many documents and words each version of the policy keeps."""
    verdicts = [
        build_struct(policy_version=policy.version, kept=policy.objections() == 0)
        for policy in policies
    ]
    kept = (
        total(name, F.col("kept")).alias(f"kept_{name}")
        for name in ("documents", "words")
    )
    return (
        _aggregate_by_failure_mask(ledger)
        .select("*", explode_records(verdicts))
        .groupBy("policy_version")
        .agg(*kept)
    )
