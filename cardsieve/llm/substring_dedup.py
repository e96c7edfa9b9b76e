"""Substring deduplication: find passages that are exact or near duplicates of one in an earlier (lower id) document.

1. Compute compact windows, which give the min-hashes of every passage of every document.
2. Pair each window with the first occurrence of its min-hash in the corpus. The number of pairs is
   linear, not quadratic, in the number of documents that share a passage.
3. Use an interval join to find where enough windows overlap and agree on the source position.
4. Fetch those spans from both texts and align them.

A min-hash may first occur outside the duplicated passage, e.g. in boilerplate, and so point to the
wrong source. Exact duplicates are still found: voting only fails if nearly all min-hashes of the
passage occur before its first copy, in which case every copy is marked ``FAMILIAR``. Such passages
with no exact source after step 4 are resolved exactly by grouping on their fingerprints.

Near duplicates have a fallback too. Wherever enough min-hashes are shared and one occurs more than
twice, all shingles are counted. A span that could still be a duplicate and has words not yet marked
for removal is aligned with the earlier documents that contain its rarest shingles (see ``probes``),
until it is marked or the candidates are exhausted. Similar documents are searched in blocks, so
that each candidate source is fetched once per block.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.measures import explode_records, build_struct, total
from cardsieve.llm.alignment import align, compute_window_fingerprints
from cardsieve.llm.compact_windows import WINDOW_DTYPE, compact_windows, overlaps
from cardsieve.llm.documents import (
    WHITESPACE_PATTERN,
    NON_WHITESPACE_PATTERN,
    let,
    semi_join_on_key,
    deduplicate_by_id,
    store,
    store_narrow,
    text_bytes,
    text_or_empty,
    with_texts,
    words,
)
from cardsieve.llm.holders import ENTRY, find_run_boundaries, map_shared_hashes, records
from cardsieve.llm.probes import (
    build_coverage_mask,
    in_possible_repeat,
    find_uncut_shingles,
)
from cardsieve.llm.shingles import mix64, shingle_texts
from cardsieve.llm.source_search import Holdings, SourceSearch, SourceCandidate
from cardsieve.llm.tasks import (
    Rows,
    map_groups,
    map_rows,
    map_to_columns,
    chunk_text_rows,
)
from cardsieve.operators.skew import (
    broadcast_if_small,
    hot_keys,
    lookup_join,
    skew_aware_shuffle_join,
)

# Windows agree on a source position if their offsets from the source round to the same multiple of this many words.
LANE_WORDS = 64
# Approximate number of candidate sources per probe in the first round, and the growth factor for later rounds.
TURN_GROWTH = 32
# Target size of a block of documents that are searched together.
BLOCK_BYTES = 8 * 1024**2
# Above this many candidate sources, blocks shrink proportionally, capped so that fetching doesn't dominate alignment.
HOLDERS_PER_BLOCK = 1024
MOST_SHRINKING = 32
# Size of a short word plus a space, used to estimate the number of windows.
WORD_BYTES = 5

VOTED, FAMILIAR, CONTESTED = range(3)

PASSAGE_COLUMNS = "start int, `end` int, source_id long, source_start int, source_end int, similarity double"


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Duplicate criteria and recall settings for substring deduplication.

    A duplicate passage has at least ``min_words`` words and a shingle Jaccard similarity of at least
    ``threshold`` with its source. It becomes a candidate if ``votes`` of its ``hashes`` min-hashes
    match the source's. The defaults give 99.8% recall for minimum-length passages exactly at the
    threshold, regardless of which texts contain parts of them. Exact duplicates are always found.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 6
    votes: int = 2

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.min_words and 1 <= self.votes <= self.hashes
        ):
            raise ValueError(
                "A passage must hold a shingle, and can get between one vote and one per hash"
            )

    @property
    def width(self) -> int:
        """The number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1


DEFAULT_REPETITION = SubstringDedupConfig()


def _with_first_occurrence(
    df: DataFrame, keys: list[str], position_col: str
) -> DataFrame:
    """Keep keys found in multiple documents, adding their count ``n`` and first ``source_id`` and ``source_place``."""
    occurrence = build_struct(
        source_id=F.col("doc_id"), source_place=F.col(position_col)
    )
    key_stats = df.groupBy(*keys).agg(
        F.min(occurrence).alias("first"),
        F.max("doc_id").alias("last"),
        F.count("*").alias("n"),
    )
    multi_doc_stats = key_stats.filter(F.col("first.source_id") < F.col("last"))
    shared_keys = store_narrow(multi_doc_stats.select(*keys, "first.*", "n"), "shared")
    joined = skew_aware_shuffle_join(
        df,
        shared_keys,
        *keys,
        salt="doc_id",
        hot=hot_keys(shared_keys, *keys, count="n"),
    )
    return joined.withColumn(
        "is_repeat", F.struct("source_id", "source_place") != occurrence
    )


def _find_shared_spans(docs: DataFrame, rule: SubstringDedupConfig) -> DataFrame:
    """Find spans where enough shared windows overlap. Minimum-length passages start in ``[since, until)``.

    ``kind`` is ``VOTED`` if the windows agree on one offset bucket (``lane``) of an earlier ``source_id``,
    and ``FAMILIAR`` if nearly all occurred before. It is ``CONTESTED`` if the span may be either side of
    a match that first occurrences don't reveal. A min-hash that occurs only twice is unambiguous.
    """

    def classify_spans(
        windows: np.ndarray, first_occurrences: np.ndarray
    ) -> Iterator[list[np.ndarray]]:
        doc_ids = windows["doc_id"]
        source_ids = first_occurrences["source_id"]
        offsets = first_occurrences["source_place"] - windows["place"]
        has_earlier_source = source_ids != doc_ids
        keys = [
            key[has_earlier_source]
            for key in (doc_ids, source_ids, (offsets + LANE_WORDS // 2) // LANE_WORDS)
        ]
        *keys, since, until = overlaps(
            windows.compress(has_earlier_source), keys, rule.votes
        )
        bounds = find_run_boundaries(*keys)
        first, last = bounds[:-1], bounds[1:] - 1
        yield [
            np.full(len(first), VOTED),
            *(key[first] for key in keys),
            since[first],
            until[last],
        ]

        duplicates = windows.compress(has_earlier_source | (offsets != 0))
        previously_seen = overlaps(
            duplicates, [duplicates["doc_id"]], rule.hashes - rule.votes + 1
        )
        ambiguous = overlaps(windows, [doc_ids], rule.votes, first_occurrences["n"] > 2)
        for kind, (ids, since, until) in (
            (FAMILIAR, previously_seen),
            (CONTESTED, ambiguous),
        ):
            yield [np.full(len(ids), kind), ids, ids, np.zeros_like(ids), since, until]

    compute_windows = partial(
        compact_windows,
        shingle_words=rule.shingle_words,
        width=rule.width,
        hashes=rule.hashes,
    )
    estimated_windows = (
        2
        * rule.hashes
        / rule.width
        * docs.agg(total(F.octet_length("text"))).first()[0]
        / WORD_BYTES
    )
    schema = "kind int, doc_id long, source_id long, lane int, since int, until int"
    spans = map_shared_hashes(
        docs.select("doc_id", text_bytes()),
        compute_windows,
        WINDOW_DTYPE,
        estimated_windows,
        classify_spans,
        schema,
        with_hashes=False,
    )
    return store_narrow(spans, "stretches")


def _with_excerpts(
    df: DataFrame, docs: DataFrame, since: Column, until: Column, salt: str
) -> DataFrame:
    """Add an ``excerpt`` of document ``source_id`` and its word offset ``source_since`` to a materialized DataFrame."""
    spaced = reduce(
        lambda text, char: F.replace(text, F.lit(char), F.lit(" ")),
        "\t\n\v\f\r",
        F.col("text"),
    )
    single_spaced = F.trim(F.regexp_replace(spaced, "  +", " "))
    source_since = F.greatest(since, F.lit(0))
    prefix_length = F.length(
        F.call_function("substring_index", "text", F.lit(" "), source_since)
    )
    excerpt = F.substr(
        F.call_function("substring_index", "text", F.lit(" "), until), prefix_length + 1
    ).cast("binary")
    sources = with_texts(df, docs, "source_id", salt, single_spaced)
    return sources.select(
        *df.columns, source_since.alias("source_since"), excerpt.alias("excerpt")
    )


def _build_candidates(
    voted_spans: DataFrame, docs: DataFrame, rule: SubstringDedupConfig
) -> DataFrame:
    """Build the word spans to verify, each with its source ``excerpt``. Both are padded on either side."""
    since = F.greatest(F.col("since") - rule.min_words, F.lit(0))
    until = F.col("until") + 2 * rule.min_words
    offset = F.col("lane") * LANE_WORDS
    source_bounds = (
        F.col("since") + offset - LANE_WORDS // 2,
        F.col("until") + offset + LANE_WORDS // 2,
    )
    sources = _with_excerpts(
        voted_spans.withColumns({"since": since, "until": until}),
        docs,
        *source_bounds,
        salt="doc_id",
    )
    return sources.select(
        "doc_id", "since", "until", "source_id", "source_since", "excerpt"
    )


def _verify_candidates(
    candidates: DataFrame,
    seen_spans: DataFrame,
    docs: DataFrame,
    rule: SubstringDedupConfig,
) -> DataFrame:
    """Return each document's verified ``passages`` and the starts of ``FAMILIAR`` passages with no exact source.

    ``is_copy`` is true if a single source contains the entire document word for word.
    """
    width = rule.width
    shingle_overlap = rule.shingle_words - 1

    def verify_partition(rows: Rows) -> Rows:
        for doc_id, spans, seen_bounds, text in rows:
            shingles, *excerpts = shingle_texts(
                [text, *(span.pop("excerpt") for span in spans)], rule.shingle_words
            )
            passages = set()
            is_copy = False
            unresolved_mask = build_coverage_mask(seen_bounds, len(shingles))
            for span, excerpt in zip(spans, excerpts, strict=True):
                since, until, source_id, source_since = span.values()
                matches, exact_matches = align(
                    shingles[since:until], excerpt, width, rule.threshold
                )
                for exact in exact_matches:
                    unresolved_mask[
                        since + exact.start : since + exact.end - width + 1
                    ] = False
                    is_copy |= exact.end - exact.start == len(shingles)
                for start, end, source_start, source_end, similarity in matches:
                    source = (
                        source_id,
                        source_since + source_start,
                        source_since + source_end + shingle_overlap,
                    )
                    passages.add(
                        (
                            since + start,
                            since + end + shingle_overlap,
                            *source,
                            similarity,
                        )
                    )
            starts = np.flatnonzero(unresolved_mask).astype(np.int32)
            fingerprint_halves = (
                compute_window_fingerprints(values, width)[starts].view(np.int64)
                for values in (shingles, mix64(shingles))
            )
            yield doc_id, sorted(passages), is_copy, starts, *fingerprint_halves

    is_candidate = F.isnotnull("source_id")
    # Both lists are bounded by the length of the document.
    spans_by_doc = (
        candidates.unionByName(seen_spans, allowMissingColumns=True)
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(
            F.collect_list(
                F.when(is_candidate, F.struct(*candidates.columns[1:]))
            ).alias("stretches"),
            F.collect_list(F.when(~is_candidate, F.array("since", "until"))).alias(
                "familiar"
            ),
        )
    )
    schema = f"""
        doc_id long, passages array<struct<{PASSAGE_COLUMNS}>>, is_copy boolean,
        start array<int>, high array<long>, low array<long>
    """
    return store(
        map_rows(
            spans_by_doc.join(docs.select("doc_id", text_bytes()), "doc_id"),
            verify_partition,
            schema,
        ),
        "verified",
    )


def _match_by_fingerprint(verified: DataFrame, rule: SubstringDedupConfig) -> DataFrame:
    """Find exact duplicates among the unresolved ``FAMILIAR`` passages, merging consecutive matches."""
    unresolved = verified.select(
        "doc_id", F.inline(F.arrays_zip("start", "high", "low"))
    )
    duplicates = _with_first_occurrence(unresolved, ["high", "low"], "start").filter(
        F.col("source_id") != F.col("doc_id")
    )
    keys = ["doc_id", "source_id", "shift"]
    runs = (
        duplicates.withColumn("shift", F.col("source_place") - F.col("start"))
        .withColumn(
            "run",
            F.col("start")
            - F.row_number().over(Window.partitionBy(*keys).orderBy("start")),
        )
        .groupBy(*keys, "run")
        .agg(
            F.min("start").alias("start"),
            (F.max("start") + rule.min_words).alias("end"),
        )
    )
    source_bounds = (
        (F.col(name) + F.col("shift")).alias(f"source_{name}")
        for name in ("start", "end")
    )
    return runs.select(
        "doc_id",
        "start",
        "end",
        "source_id",
        *source_bounds,
        F.lit(1.0).alias("similarity"),
    )


def _collect_candidate_spans(
    shared_spans: DataFrame, copies: DataFrame, rule: SubstringDedupConfig
) -> DataFrame:
    """Collect shingle ``spans`` per document. Full copies are skipped, as their sources have the same shingles."""
    originals = shared_spans.repartition("doc_id").join(copies, "doc_id", "left_anti")
    spans = F.collect_list(F.array("since", F.col("until") + rule.width - 1))
    return store_narrow(originals.groupBy("doc_id").agg(spans.alias("spans")), "spans")


def _find_shared_shingles(
    candidate_spans: DataFrame, docs: DataFrame, rule: SubstringDedupConfig
) -> DataFrame:
    """List, per document, each ``shingle`` shared with other documents' spans.

    Each has its position ``place``, its occurrence count ``n`` and the ``first`` document that contains it.
    """
    entry_dtype = np.dtype(ENTRY)

    def extract_shingles(rows: Rows) -> Iterator[np.ndarray]:
        for doc_ids, all_spans, texts in chunk_text_rows(rows):
            shingles = shingle_texts(texts, rule.shingle_words)
            positions = [
                np.flatnonzero(build_coverage_mask(spans, len(doc_shingles)))
                for spans, doc_shingles in zip(all_spans, shingles, strict=True)
            ]
            hashes = np.concatenate(list(map(np.take, shingles, positions))).view(
                np.int64
            )
            yield records(
                entry_dtype,
                hashes,
                np.repeat(doc_ids, list(map(len, positions))),
                np.concatenate(positions),
            )

    def group_by_document(
        shingles: np.ndarray, first_occurrences: np.ndarray
    ) -> Iterator[list]:
        starts = find_run_boundaries(shingles["doc_id"])[:-1]
        columns = (
            shingles["place"],
            shingles["hash"],
            first_occurrences["n"],
            first_occurrences["source_id"],
        )
        yield [
            shingles["doc_id"][starts],
            *(np.split(column.copy(), starts[1:]) for column in columns),
        ]

    texts = docs.join(broadcast_if_small(candidate_spans), "doc_id").select(
        "doc_id", "spans", text_bytes()
    )
    spans = candidate_spans.select(F.explode("spans").alias("span"))
    estimated_shingles = spans.agg(total(F.col("span")[1] - F.col("span")[0])).first()[
        0
    ]
    schema = "doc_id long, place array<int>, shingle array<long>, n array<long>, first array<long>"
    return store(
        map_shared_hashes(
            texts,
            extract_shingles,
            entry_dtype,
            estimated_shingles,
            group_by_document,
            schema,
        ),
        "shingles",
    )


def _with_cut_spans(df: DataFrame, passages: DataFrame) -> DataFrame:
    """Add a ``cut`` column with each document's word spans marked for removal so far."""
    removed_spans = passages.groupBy("doc_id").agg(
        F.collect_set(F.array("start", "end")).alias("cut")
    )
    return df.join(removed_spans, "doc_id", "left").withColumn(
        "cut", F.coalesce("cut", F.array())
    )


def _find_candidate_documents(
    shingles: DataFrame,
    passages: DataFrame,
    docs: DataFrame,
    rule: SubstringDedupConfig,
) -> DataFrame:
    """Find documents that may have duplicates outside ``cut``, with the previously ``seen`` shingles in those regions.

    Near duplicates usually share the blocking key ``family``: the minimum hash among shingles that are
    about as frequent as the candidate shingles.
    """
    shingle_overlap = rule.shingle_words - 1

    def filter_candidates(rows: Rows) -> Rows:
        for doc_id, *shingle_columns, cut in rows:
            positions, counts, first_doc_ids, hashes = np.array(shingle_columns)[
                :, shingle_columns[2] < doc_id
            ]
            if len(positions) < max(int(rule.threshold * rule.width), 1):
                continue
            remaining = find_uncut_shingles(
                build_coverage_mask(cut, positions[-1] + 1 + shingle_overlap),
                shingle_overlap,
            )
            (candidate_indices,) = in_possible_repeat(
                positions, remaining, rule.width, rule.threshold
            ).nonzero()
            if len(candidate_indices):
                median_count = np.sort(counts[candidate_indices])[
                    len(candidate_indices) // 2
                ]
                blocking_key = int(
                    hashes[
                        (counts <= 2 * median_count) & (median_count <= 2 * counts)
                    ].min()
                )
                yield doc_id, blocking_key, np.array(
                    [positions, counts, first_doc_ids], np.int64
                )[:, candidate_indices].tobytes(), cut

    doc_shingles = _with_cut_spans(shingles, passages).select(
        "doc_id", "place", "n", "first", "shingle", "cut"
    )
    schema = "doc_id long, family long, seen binary, cut array<array<int>>"
    candidates = store_narrow(
        map_rows(
            doc_shingles, filter_candidates, schema, arrays=doc_shingles.columns[1:-1]
        ),
        "suspects",
    )
    return candidates.join(
        semi_join_on_key(docs, candidates, "doc_id", salt="doc_id").select(
            "doc_id", text_bytes()
        ),
        "doc_id",
    )


def _create_search(
    seen: bytes, cut: list, text: bytes, rule: SubstringDedupConfig
) -> SourceSearch:
    (shingles,), unpacked = shingle_texts([text], rule.shingle_words), np.frombuffer(
        seen, np.int64
    ).reshape(3, -1)
    return SourceSearch(
        shingles, unpacked, cut, rule.shingle_words - 1, rule.width, rule.threshold
    )


def _plan_searches(
    candidates: DataFrame, rule: SubstringDedupConfig, sample_size: int
) -> DataFrame:
    """Plan searches for candidates with a probe that occurs more often than the previous round's ``sample_size``.

    Each probe is a ``shingle`` that occurs ``n`` times. ``before`` and ``after`` bound the source span
    around it, in words. ``room`` is the size of the search in bytes.
    """

    def plan_partition(rows: Rows) -> Rows:
        for doc_id, blocking_key, seen, cut, text in rows:
            search = _create_search(seen, cut, text, rule)
            if (search.counts > sample_size).any():
                probes = (
                    search.probes.view(np.int64),
                    search.counts,
                    search.before,
                    search.after,
                )
                yield doc_id, blocking_key, seen, cut, text, len(seen) + len(
                    text
                ), *probes

    schema = """
        doc_id long, family long, seen binary, cut array<array<int>>, text binary, room long,
        shingle array<long>, n array<long>, before array<long>, after array<long>
    """
    searches = map_rows(
        candidates.select("doc_id", "family", "seen", "cut", "text"),
        plan_partition,
        schema,
    )
    return store_narrow(searches, "searches")


def _assign_blocks(searches: DataFrame, sample_size: int) -> DataFrame:
    """Assign each search a ``block`` by ``family``, splitting groups that are large or have many candidate sources."""
    source_count = F.least(
        F.array_max("n"), F.lit(min(sample_size, MOST_SHRINKING * HOLDERS_PER_BLOCK))
    )
    weight = F.col("room") * F.greatest(source_count / HOLDERS_PER_BLOCK, F.lit(1))
    block_counts = searches.groupBy("family").agg(
        F.ceil(F.sum(weight) / BLOCK_BYTES).alias("blocks")
    )
    joined = lookup_join(
        searches,
        store_narrow(block_counts.filter(F.col("blocks") > 1), "families"),
        "family",
        salt="doc_id",
    )
    bucket = F.pmod(F.xxhash64("doc_id"), F.coalesce("blocks", F.lit(1)))
    return joined.withColumn("block", F.xxhash64("family", bucket))


def _find_candidate_sources(
    searches: DataFrame, shingles: DataFrame, sample_size: int
) -> DataFrame:
    """Pair each block with earlier documents containing its probes, sampling up to about ``sample_size`` per probe."""
    doc_probes = searches.select(
        "block", "doc_id", F.inline(F.arrays_zip("shingle", "n", "before", "after"))
    )
    max_exprs = (F.max(name).alias(name) for name in ("doc_id", "n", "before", "after"))
    probes = store_narrow(
        doc_probes.groupBy("block", "shingle").agg(*max_exprs), "probes"
    )
    # Sample by document rather than by shingle, so that a passage's probes select the same few sources.
    with_sample_key = shingles.withColumn(
        "lot", F.pmod(F.xxhash64("doc_id"), F.lit(2**32)) / 2**32
    )
    occurrences = with_sample_key.select(
        "doc_id", "lot", F.inline(F.arrays_zip("place", "shingle", "n", "first"))
    )
    sampled = occurrences.filter(
        (F.col("first") == F.col("doc_id")) | (F.col("lot") * F.col("n") < sample_size)
    )
    postings = sampled.select(
        F.col("doc_id").alias("source_id"), "lot", "place", "shingle"
    )
    probe_postings = semi_join_on_key(postings, probes, "shingle", salt="source_id")
    pair_counts = probes.groupBy("shingle").agg(
        F.sum(F.least("n", F.lit(sample_size))).alias("pairs")
    )
    pairs = skew_aware_shuffle_join(
        probe_postings,
        probes,
        "shingle",
        salt="source_id",
        hot=hot_keys(pair_counts, "shingle", count="pairs"),
    )
    earlier_sources = (
        pairs.filter(F.col("source_id") < F.col("doc_id"))
        .groupBy("block", "source_id", "lot")
        .agg(
            F.min(F.col("place") - F.col("before")).cast("int").alias("since"),
            F.max(F.col("place") + F.col("after")).cast("int").alias("until"),
        )
    )
    return store_narrow(earlier_sources, "pairs")


def _align_with_sources(
    searches: DataFrame,
    pairs: DataFrame,
    docs: DataFrame,
    rule: SubstringDedupConfig,
    sample_size: int,
) -> DataFrame:
    """Find duplicates that remove additional words. A task loads one block and streams its sources in id order."""

    def align_block(_: int, block_rows: Rows) -> Rows:
        row_groups = (
            rows for _, rows in groupby(block_rows, lambda row: row[0] is None)
        )
        searches_by_doc = {
            doc_id: _create_search(seen, cut, text, rule)
            for *_, doc_id, seen, cut, text in next(row_groups)
        }
        query_shingles = [
            search.shingles[search.places] for search in searches_by_doc.values()
        ]
        distinct_shingles = np.unique(np.concatenate(query_shingles))
        max_positions = max(map(len, query_shingles))
        for source_ids, sample_keys, positions, *_, texts in chunk_text_rows(
            next(row_groups, ())
        ):
            sources = list(
                map(
                    SourceCandidate,
                    source_ids,
                    sample_keys,
                    positions,
                    shingle_texts(texts, rule.shingle_words),
                )
            )
            for source_batch in Holdings.in_batches(
                sources, distinct_shingles, max_positions
            ):
                for doc_id, search in searches_by_doc.items():
                    yield from search.repeats(doc_id, source_batch, sample_size)

    sources = _with_excerpts(pairs, docs, F.col("since"), F.col("until"), salt="block")
    combined = searches.unionByName(
        sources.withColumnRenamed("excerpt", "text"), allowMissingColumns=True
    )
    alignment_input = combined.select(
        "block", "source_id", "lot", "source_since", "doc_id", "seen", "cut", "text"
    )
    aligned = map_groups(
        alignment_input,
        ["block"],
        ["source_id"],
        align_block,
        f"doc_id long, {PASSAGE_COLUMNS}",
    )
    return store_narrow(aligned, "aligned")


def _with_other_sources(
    passages: DataFrame,
    shingles: DataFrame,
    docs: DataFrame,
    rule: SubstringDedupConfig,
) -> DataFrame:
    """Add near duplicates whose source is not the first occurrence of their min-hashes.

    The sample of sources grows each round, so a text with many sources is resolved without checking them all.
    """
    sample_size = 0
    searches = _plan_searches(
        _find_candidate_documents(shingles, passages, docs, rule), rule, 0
    )
    while not searches.isEmpty():
        sample_size = TURN_GROWTH * max(sample_size, 1)
        blocks = _assign_blocks(searches, sample_size)
        passages = passages.unionByName(
            _align_with_sources(
                blocks,
                _find_candidate_sources(blocks, shingles, sample_size),
                docs,
                rule,
                sample_size,
            )
        )
        pending = searches.filter(F.array_max("n") > sample_size).drop("cut")
        if pending.isEmpty():
            break
        searches = _plan_searches(_with_cut_spans(pending, passages), rule, sample_size)
    return passages


def _compute_passages(docs: DataFrame, rule: SubstringDedupConfig) -> DataFrame:
    docs = docs.select("doc_id", "text")
    shared_spans = _find_shared_spans(docs, rule)
    voted_spans, seen_spans, ambiguous_spans = (
        shared_spans.filter(F.col("kind") == kind)
        for kind in (VOTED, FAMILIAR, CONTESTED)
    )
    candidate_docs = semi_join_on_key(
        docs, shared_spans.filter(F.col("kind") != CONTESTED), "doc_id", salt="doc_id"
    )
    verified = _verify_candidates(
        _build_candidates(voted_spans, docs, rule),
        seen_spans.select("doc_id", "since", "until"),
        candidate_docs,
        rule,
    )
    passages = verified.select("doc_id", F.inline("passages")).unionByName(
        _match_by_fingerprint(verified, rule)
    )
    candidate_spans = _collect_candidate_spans(
        ambiguous_spans, verified.filter("is_copy").select("doc_id"), rule
    )
    return _with_other_sources(
        store_narrow(passages, "passages"),
        _find_shared_shingles(candidate_spans, docs, rule),
        docs,
        rule,
    )


def find_repeated_passages(
    docs: DataFrame, rule: SubstringDedupConfig = DEFAULT_REPETITION
) -> DataFrame:
    """Return one row per duplicate passage, with its word range ``[start, end)``, source range and ``similarity``.

    Words are split on ASCII whitespace, indexed from 0 and compared after ASCII lowercasing.
    Passages may overlap. Repetition within a document is ignored, as are rows with a null text or id.
    Rows that share an id are deduplicated, keeping the greatest text.
    """
    return _compute_passages(deduplicate_by_id(docs.select("doc_id", "text")), rule)


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove sorted word spans, returning a struct of the remaining ``text`` and the number of words ``removed``."""

    def rebuild_text(tokens: Column) -> Column:
        def append_text_until(acc: Column, end: Column) -> Column:
            retained_tokens = F.slice(
                tokens, acc["reached"] + 1, F.greatest(end - acc["reached"], F.lit(0))
            )
            return F.concat(acc["text"], F.array_join(retained_tokens, ""))

        def merge_span(acc: Column, span: Column) -> Column:
            position = F.greatest(acc["reached"], span["end"])
            removed_count = (
                acc["removed"] + position - F.greatest(acc["reached"], span["start"])
            )
            return build_struct(
                text=append_text_until(acc, span["start"]),
                removed=removed_count,
                reached=position,
            )

        def finish(acc: Column) -> Column:
            return build_struct(
                text=append_text_until(acc, F.size(tokens)), removed=acc["removed"]
            )

        leading_whitespace = F.regexp_extract(text, rf"\A{WHITESPACE_PATTERN}*", 0)
        return F.aggregate(
            spans,
            build_struct(text=leading_whitespace, removed=0, reached=0),
            merge_span,
            finish,
        )

    cleaned = let(
        words(text, f"{NON_WHITESPACE_PATTERN}{WHITESPACE_PATTERN}*"), rebuild_text
    )
    return F.when(spans.isNull(), build_struct(text=text, removed=0)).otherwise(cleaned)


def remove_repeated_passages(
    docs: DataFrame, rule: SubstringDedupConfig = DEFAULT_REPETITION
) -> DataFrame:
    """Return each ``document`` as a struct, with its deduplicated ``text``, ``n_removed_words`` and ``source_ids``.

    The first occurrence of a passage is kept. Words are removed with their trailing whitespace, and
    everything else is preserved, including nulls. Rows with a null id are passed through.
    """
    unique_docs = deduplicate_by_id(docs)
    duplicates = (
        _compute_passages(unique_docs, rule)
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"),
            F.sort_array(F.collect_set("source_id")).alias("source_ids"),
        )
    )

    def wrap_in_struct(df: DataFrame) -> DataFrame:
        return df.select("doc_id", F.struct("*").alias("document"))

    docs_with_spans = wrap_in_struct(unique_docs).join(
        broadcast_if_small(store_narrow(duplicates, "repeats")), "doc_id", "left"
    )
    all_docs = docs_with_spans.unionByName(
        wrap_in_struct(docs.filter(F.isnull("doc_id"))), allowMissingColumns=True
    )
    cleaned = all_docs.select(
        "document",
        "source_ids",
        explode_records([_remove_spans(F.col("document.text"), F.col("spans"))]),
    )
    removed_count = F.col("removed").cast("long")
    source_ids = F.coalesce("source_ids", F.array())
    return cleaned.select(
        "document",
        "text",
        removed_count.alias("n_removed_words"),
        source_ids.alias("source_ids"),
    )


def drop_repeated_passages(
    docs: DataFrame, rule: SubstringDedupConfig = DEFAULT_REPETITION
) -> DataFrame:
    """Remove duplicate passages from each text, and drop documents that become blank as a result."""
    cleaned = remove_repeated_passages(docs, rule)
    retained = cleaned.filter(
        (F.col("n_removed_words") == 0) | text_or_empty().rlike(NON_WHITESPACE_PATTERN)
    )
    return retained.select(
        F.col("document").withField("text", F.col("text")).alias("document")
    ).select("document.*")
