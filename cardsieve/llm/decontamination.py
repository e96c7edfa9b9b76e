"""Detect benchmark contamination in a corpus using a prefix-filtered set similarity join.

Each benchmark item is split into sliding windows of words, and each window is a set of word shingles
with their offsets. A document span of the same length matches a window if it contains enough of them.

1. Rank each window's shingles by corpus frequency, rarest first.
2. Prefix filter: a span allowed to miss n shingles must contain one of the n + 1 rarest. Only that
   prefix is joined to the documents, which keeps common phrases out of the join.
3. Length and position filters: the shingle's offset determines where the span starts. Drop documents
   shorter than the window and spans that would extend beyond the document.
4. Extract the remaining candidate spans from the documents and verify them word by word.

Text is tokenized on ASCII punctuation and whitespace, and only A-Z is lowercased. Null text has no
words. Each row is evaluated on its own text, even if its ID is null or duplicated.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.llm.documents import (
    WORD_PATTERN,
    ascii_lower,
    store,
    store_narrow,
    text_or_empty,
    word_count,
    words,
)
from cardsieve.operators.skew import skew_aware_join, lookup_join, filter_matching_keys

# Non-null join key that distinguishes rows whose results could differ.
ROW_KEY = ("id_hash", "text_hash")


@dataclass(frozen=True)
class OverlapConfig:
    """Benchmark matching parameters and the contamination threshold.

    An item shorter than ``window_words`` forms a single window. ``containment`` is the fraction of
    a window's shingles that a span must contain at the same offsets: 1 requires an exact match, and
    lower values allow word substitutions. A document is contaminated if matching spans cover at
    least ``hit_percent`` percent of its words.
    """

    window_words: int = 13
    shingle_words: int = 3
    containment: float = 1.0
    hit_percent: int = 5

    def __post_init__(self) -> None:
        if not (
            0 < self.containment <= 1 and 1 <= self.shingle_words <= self.window_words
        ):
            raise ValueError(
                "Containment must be above 0 and at most 1, and a window must hold a shingle"
            )

    def width(self) -> Column:
        """Return the number of words per shingle for a window of ``length`` words."""
        return F.least("length", F.lit(self.shingle_words))

    def allowed_misses(self) -> Column:
        """Return the maximum number of mismatched shingles for a window of ``length`` words."""
        numerator, denominator = (
            1 - Fraction(str(self.containment))
        ).as_integer_ratio()
        return F.floor((F.col("length") - self.width() + 1) * numerator / denominator)

    def contaminates(self) -> Column:
        """Return whether ``n_hit`` matched words out of ``n_words`` meet the contamination threshold."""
        return (F.col("n_hit") > 0) & (
            100 * F.col("n_hit") >= self.hit_percent * F.col("n_words")
        )


DEFAULT_OVERLAP_CONFIG = OverlapConfig()


def _select_with_row_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    return docs.select(
        F.xxhash64("doc_id").alias("id_hash"),
        F.xxhash64("text").alias("text_hash"),
        *columns
    )


def _normalized_words() -> Column:
    return words(ascii_lower(text_or_empty()), WORD_PATTERN).alias("words")


def _explode_shingles(words_col: str, width: Column) -> Column:
    """Explode an array of words into one row per shingle, with its ``offset`` and ``shingle`` hash."""
    starts = F.sequence(F.lit(1), F.size(words_col) - width + 1)
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(words_col, start, width))
    )
    return F.posexplode(F.when(F.size(words_col) >= width, hashes)).alias(
        "offset", "shingle"
    )


def _build_benchmark_windows(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return one row per item and distinct window, as a ``phrase`` of ``length`` words."""
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - config.window_words + 1, F.lit(1))
    )
    window_expr = F.explode(
        F.transform(starts, lambda start: F.slice("words", start, config.window_words))
    )
    windows = benchmark.select("item_id", _normalized_words()).select(
        "item_id", window_expr.alias("window")
    )
    phrases = windows.select(
        "item_id",
        F.array_join("window", " ").alias("phrase"),
        F.size("window").alias("length"),
    )
    return store_narrow(phrases.filter(F.col("length") > 0).distinct(), "item-windows")


def _find_candidates(
    docs: DataFrame, windows: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return the spans that pass the filters, each with its row key, ``start`` and candidate ``phrase``."""
    phrases = (
        windows.select("phrase", "length")
        .distinct()
        .withColumn("words", F.split("phrase", " "))
    )
    shingles = store_narrow(
        phrases.select("phrase", "length", _explode_shingles("words", config.width())),
        "window-shingles",
    )
    widths = [
        width for (width,) in shingles.select(config.width()).distinct().collect()
    ] or [config.shingle_words]

    tokenized = _select_with_row_key(docs, _normalized_words()).withColumn(
        "width", F.explode(F.lit(widths))
    )
    with_counts = tokenized.withColumn("n_words", F.size("words"))
    doc_shingles = with_counts.select(
        *ROW_KEY, "n_words", _explode_shingles("words", F.col("width"))
    ).withColumnRenamed("offset", "at")
    occurrences = store(
        filter_matching_keys(doc_shingles, shingles, "shingle", salt="id_hash"),
        "shingle-occurrences",
    )

    counts = store_narrow(occurrences.groupBy("shingle").count(), "shingle-counts")
    rarest_first = Window.partitionBy("phrase").orderBy(
        F.asc_nulls_first("count"), "shingle", "offset"
    )
    ranked = lookup_join(shingles, counts, "shingle", salt="phrase").withColumn(
        "rank", F.row_number().over(rarest_first)
    )
    prefixes = ranked.filter(
        (F.col("rank") <= config.allowed_misses() + 1) & F.isnotnull("count")
    ).drop("rank", "count")

    joined = skew_aware_join(
        occurrences, store_narrow(prefixes, "prefixes"), "shingle", salt="id_hash"
    )
    start = F.col("at") - F.col("offset")
    max_start = F.col("n_words") - F.col("length")
    in_bounds = joined.filter((max_start >= 0) & start.between(0, max_start))
    return store(
        in_bounds.select(
            *ROW_KEY, "n_words", start.alias("start"), "length", "phrase"
        ).distinct(),
        "candidates",
    )


def _verify_candidates(
    docs: DataFrame, windows: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return the candidate spans that meet the containment threshold for their window."""
    candidates = _find_candidates(docs, windows, config)
    # The collected set is bounded by the row's word count times the window length.
    spans_by_row = candidates.groupBy(*ROW_KEY).agg(
        F.collect_set(F.struct("start", "length")).alias("stretches")
    )

    def with_span_words(span: Column) -> Column:
        return span.withField(
            "found", F.slice("words", span["start"] + 1, span["length"])
        )

    candidate_docs = skew_aware_join(
        _select_with_row_key(docs, "text"),
        store_narrow(spans_by_row, "stretches"),
        *ROW_KEY,
        salt="id_hash"
    )
    tokenized = candidate_docs.select(*ROW_KEY, "stretches", _normalized_words())
    spans = tokenized.select(
        *ROW_KEY, F.inline(F.transform("stretches", with_span_words))
    ).distinct()

    def is_mismatch(start: Column) -> Column:
        return F.slice("found", start, config.width()) != F.slice(
            F.split("phrase", " "), start, config.width()
        )

    miss_count = F.size(
        F.filter(
            F.sequence(F.lit(1), F.col("length") - config.width() + 1), is_mismatch
        )
    )
    is_match = (F.array_join("found", " ") == F.col("phrase")) | (
        miss_count <= config.allowed_misses()
    )
    return store(
        candidates.join(spans, [*ROW_KEY, "start", "length"])
        .filter(is_match)
        .drop("found"),
        "hits",
    )


def _compute_coverage(hits: DataFrame) -> DataFrame:
    """Merge each row's hits into ``spans``, and return them with ``n_words`` and the covered word count ``n_hit``."""
    row_window = Window.partitionBy(*ROW_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        row_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = (
        hits.withColumn("end", F.col("start") + F.col("length"))
        .withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("span", F.count_if("opens").over(row_window))
        .groupBy(*ROW_KEY, "n_words", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    return spans.groupBy(*ROW_KEY, F.col("n_words").cast("long").alias("n_words")).agg(
        F.sum(F.col("end") - F.col("start")).alias("n_hit"),
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
    )


def compute_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = DEFAULT_OVERLAP_CONFIG,
) -> DataFrame:
    """Return ``n_words``, ``n_hit``, matched ``spans``, ``item_ids`` and ``contaminated`` for each document row.

    The benchmark needs ``item_id`` and ``text`` columns. Spans are zero-based, end-exclusive word
    ranges. Items with no words match nothing; items with a null ID are matched but not listed.
    """
    windows = _build_benchmark_windows(benchmark, config)
    hits = _verify_candidates(docs, windows, config)
    item_hits = skew_aware_join(
        hits.select(*ROW_KEY, "phrase"), windows, "phrase", salt="id_hash"
    )
    items = item_hits.groupBy(*ROW_KEY).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    findings = store_narrow(
        _compute_coverage(hits).drop("n_words").join(items, list(ROW_KEY)), "findings"
    )

    word_counts = _select_with_row_key(
        docs, "doc_id", word_count(text_or_empty(), WORD_PATTERN).alias("n_words")
    )
    defaults = {"n_hit": F.lit(0), "spans": F.array(), "item_ids": F.array()}
    joined = lookup_join(word_counts, findings, *ROW_KEY, salt="id_hash")
    report = joined.select(
        "doc_id",
        "n_words",
        *(F.coalesce(name, default).alias(name) for name, default in defaults.items())
    )
    return report.withColumn("contaminated", config.contaminates())


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = DEFAULT_OVERLAP_CONFIG,
) -> DataFrame:
    """Filter out contaminated documents, preserving all input columns."""
    coverage = _compute_coverage(
        _verify_candidates(docs, _build_benchmark_windows(benchmark, config), config)
    )
    contaminated = store_narrow(
        coverage.filter(config.contaminates()).select(*ROW_KEY), "contaminated"
    )
    keyed_docs = _select_with_row_key(docs, F.struct("*").alias("document"))
    return skew_aware_join(
        keyed_docs, contaminated, *ROW_KEY, salt="id_hash", how="left_anti"
    ).select("document.*")
