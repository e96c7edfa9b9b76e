"""Near-duplicate detection using MinHash and locality-sensitive hashing (LSH).

Two documents share an edge if the Jaccard similarity of their word shingle sets meets a
threshold. Each connected component of the resulting graph is a duplicate group.

1. Compute a MinHash signature per document, and keep one representative per distinct shingle set.
2. Assign documents that match on a signature band to the same bucket.
3. Compare each bucket member with the bucket's first member. This connects a cluster of near
   duplicates of any size in a linear number of comparisons.
4. If a bucket still contains multiple groups, compare members across groups in tiles of bounded
   size. Buckets from different bands that are dominated by the same large group are merged first.
5. Buckets with many unconnected members would need too many tiles. Rebucket their members by
   rare shingles instead, then apply steps 3 and 4 to the new buckets.

Every pair in a bucket is therefore compared, already connected, or provably below the threshold.
Candidates are filtered by signature and then verified on the full shingle sets. There are no false
positives, and the false negative rate for pairs exactly at the threshold is a few per million.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from math import ceil, log, sqrt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from cardsieve.functions.measures import explode_records, build_struct
from cardsieve.llm.components import find_connected_components
from cardsieve.llm.documents import (
    deduplicate_by_id,
    store,
    store_narrow,
    text_bytes,
    with_texts,
)
from cardsieve.llm.rare_shingles import build_rare_shingle_buckets
from cardsieve.llm.shingles import (
    generate_hash_coefficients,
    mix64,
    shingle_hashes,
    word_hashes,
)
from cardsieve.llm.tasks import Rows, map_groups, map_rows, chunk_text_rows
from cardsieve.operators.skew import (
    skew_aware_join,
    broadcast_if_small,
    hot_keys,
    filter_matching_keys,
    skew_aware_shuffle_join,
)

# Signatures store two bytes per MinHash value.
SIGNATURE_TYPE = np.dtype(np.uint16)
# Number of standard deviations by which signature similarity may fall below the threshold.
SIGNATURE_TOLERANCE = 5
# Approximate number of documents per block. A tile compares two blocks.
BLOCK_DOCUMENTS = 256
SHINGLES_AT_A_TIME = 128
PAIRS_AT_A_TIME = 2048


@dataclass(frozen=True)
class MinHashConfig:
    """What makes two documents near duplicates, and how surely they are found.

    Words are divided by ASCII white space, with A to Z in lower case. A text with fewer than
    ``shingle_words`` is one shingle. There are as many bands of ``band_hashes`` minima as it takes
    for a pair at the ``threshold`` to share none with ``miss_probability``.

    A bucket is crowded if over ``crowded_members`` stay outside its largest group. That only
    chooses the cheaper of two ways to find their links.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_hashes: int = 6
    miss_probability: float = 1e-6
    crowded_members: int = 16 * BLOCK_DOCUMENTS

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "The threshold and the miss probability must lie between 0 and 1"
            )

    @property
    def bands(self) -> int:
        band_miss_prob = 1 - self.threshold**self.band_hashes
        return ceil(log(self.miss_probability, band_miss_prob)) if band_miss_prob else 1

    @property
    def hashes(self) -> int:
        return self.bands * self.band_hashes

    @property
    def agreeing_hashes(self) -> float:
        """Minimum number of matching MinHash values for a pair to qualify for exact verification."""
        expected = self.hashes * self.threshold
        return expected - SIGNATURE_TOLERANCE * sqrt(expected * (1 - self.threshold))

    def with_sets(self, rows: Rows) -> Rows:
        """Replace the text in each row's last field with its sorted, distinct shingle hashes."""
        for *columns, texts in chunk_text_rows(rows):
            for *fields, hashed_words in zip(*columns, word_hashes(texts), strict=True):
                shingles = np.sort(
                    shingle_hashes(
                        hashed_words, min(self.shingle_words, len(hashed_words)) or 1
                    )
                )
                yield *fields, np.concatenate(
                    [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
                )


DEFAULT_RESEMBLANCE = MinHashConfig()


def _compute_sketches(docs: DataFrame, rule: MinHashConfig) -> DataFrame:
    """Compute the size, digest and signature of each document's shingle set. Empty sets only get a size."""
    # The upper half of a * x + b, for 64-bit a and b and 32-bit x, is a strongly universal hash.
    multipliers = generate_hash_coefficients(rule.hashes, seed=1)
    offsets = generate_hash_coefficients(rule.hashes, seed=2)

    def compute_signature(shingles: np.ndarray) -> bytes:
        high_bits = (shingles >> 32)[:, None]
        min_hashes = np.full(rule.hashes, np.iinfo(np.uint64).max, np.uint64)
        for start in range(0, len(high_bits), SHINGLES_AT_A_TIME):
            hashes = high_bits[start : start + SHINGLES_AT_A_TIME] * multipliers
            hashes += offsets
            np.minimum(min_hashes, hashes.min(axis=0), out=min_hashes)
        return mix64(min_hashes >> 32).astype(SIGNATURE_TYPE).tobytes()

    def sketch_rows(rows: Rows) -> Rows:
        for doc_id, shingles in rule.with_sets(rows):
            if len(shingles):
                yield doc_id, len(shingles), xxh3_128_digest(
                    shingles
                ), compute_signature(shingles)
            else:
                yield doc_id, 0, None, None

    schema = "doc_id long, n_shingles long, digest binary, signature binary"
    return store(
        map_rows(docs.select("doc_id", text_bytes()), sketch_rows, schema), "sketches"
    )


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Map each duplicate document to its ``original``, the smallest ID with an identical shingle set."""
    digests = sketches.select("doc_id", "digest").dropna()
    digest_counts = digests.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("count")
    )
    originals = store_narrow(
        digest_counts.filter(F.col("count") > 1).drop("count"), "repeated-sets"
    )
    duplicates = skew_aware_join(digests, originals, "digest", salt="doc_id").filter(
        F.col("doc_id") != F.col("original")
    )
    return store_narrow(duplicates.select("doc_id", "original"), "copies")


def _assign_lsh_buckets(sketches: DataFrame, rule: MinHashConfig) -> DataFrame:
    """Return each LSH bucket's members, excluding its ``first``, with the bucket's ``band`` and ``size``."""
    band_bytes = rule.band_hashes * SIGNATURE_TYPE.itemsize
    bucket_key = F.xxhash64(
        "band",
        F.substring("signature", F.col("band") * band_bytes + 1, F.lit(band_bytes)),
    )
    banded = sketches.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(rule.bands - 1)))
    )
    entries = banded.select("doc_id", "band", bucket_key.alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("size")
    )
    collisions = store(buckets.filter(F.col("size") > 1), "buckets")
    members = skew_aware_shuffle_join(
        entries,
        collisions,
        "bucket",
        salt="doc_id",
        hot=hot_keys(collisions, "bucket", count="size"),
    )
    return store(members.filter(F.col("doc_id") != F.col("first")), "bucket-members")


def _build_first_member_tiles(members: DataFrame) -> DataFrame:
    """Build a two-document tile pairing each member with the first member of its bucket."""
    pairs = members.select("first", "doc_id").distinct()
    records = [
        build_struct(doc_id=F.col(name), group=F.col(name), side=F.col(name))
        for name in pairs.columns
    ]
    return pairs.select(
        F.lit(0).alias("band"),
        F.xxhash64(*pairs.columns).alias("tile"),
        explode_records(records),
    )


def _with_groups(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add each document's current component as ``group`` and materialize the result."""
    labelled = df.join(
        broadcast_if_small(components.toDF("doc_id", "group")), "doc_id", "left"
    )
    return store_narrow(
        labelled.withColumn("group", F.coalesce("group", "doc_id")), "grouped-members"
    )


def _find_unresolved_buckets(
    members: DataFrame, components: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the members labelled by group, and the block counts of buckets that contain multiple groups.

    If a bucket's largest group exceeds one block, it becomes the ``main`` group and gets dedicated blocks.
    """
    labelled_members = _with_groups(members.filter(F.col("size") > 2), components)
    group_sizes = labelled_members.groupBy("bucket", "group").count()
    main_size = F.when(F.max("count") > BLOCK_DOCUMENTS, F.max("count")).otherwise(0)
    block_counts = group_sizes.groupBy("bucket").agg(
        (F.sum("count") - F.max("count")).alias("outsiders"),
        F.when(main_size > 0, F.max(F.struct("count", "group"))["group"]).alias("main"),
        F.ceil(main_size / BLOCK_DOCUMENTS).alias("main_blocks"),
        F.ceil((F.sum("count") - main_size) / BLOCK_DOCUMENTS).alias("mixed_blocks"),
    )
    return labelled_members, store_narrow(
        block_counts.filter(F.col("outsiders") > 0), "unsettled-buckets"
    )


def _build_cross_group_tiles(
    labelled_members: DataFrame, unresolved: DataFrame
) -> DataFrame:
    """Build tiles covering every pair of bucket members that is not yet connected.

    A tile is a pair of blocks. Blocks of the main group are not paired with each other.
    """
    in_main = F.col("group") == F.col("main")
    doc_hash = F.xxhash64("doc_id")
    mixed_blocks = F.col("mixed_blocks")
    block = F.when(in_main, mixed_blocks + F.pmod(doc_hash, "main_blocks")).otherwise(
        F.pmod(doc_hash, mixed_blocks)
    )
    n_paired_blocks = F.when(in_main, mixed_blocks).otherwise(
        mixed_blocks + F.col("main_blocks")
    )
    return (
        skew_aware_join(labelled_members, unresolved, "bucket", salt="doc_id")
        .withColumns(
            {
                "block": block,
                "other": F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)),
            }
        )
        .select(
            "band",
            F.xxhash64(
                "bucket", F.least("block", "other"), F.greatest("block", "other")
            ).alias("tile"),
            "doc_id",
            "group",
            F.when(F.col("block") == F.col("other"), F.col("group"))
            .otherwise(F.col("block"))
            .alias("side"),
        )
    )


def _build_merged_tiles(
    labelled_members: DataFrame, unresolved: DataFrame
) -> DataFrame:
    """Run ``_build_cross_group_tiles``, merging buckets with the same main group if that needs fewer tiles.

    A large duplicate cluster has a bucket in every band, and would otherwise be compared with the
    same few outside documents in each.
    """
    main_buckets = unresolved.filter(F.isnotnull("main"))
    if main_buckets.isEmpty():
        return _build_cross_group_tiles(labelled_members, unresolved)
    members = skew_aware_join(
        labelled_members, main_buckets.select("bucket", "main"), "bucket", salt="doc_id"
    )
    distinct_members = store_narrow(
        members.select("main", "doc_id", "group").distinct(), "pools"
    )
    in_main = F.col("group") == F.col("main")
    block_counts = distinct_members.groupBy("main").agg(
        F.ceil(F.count_if(in_main) / BLOCK_DOCUMENTS).alias("main_blocks"),
        F.ceil(F.count_if(~in_main) / BLOCK_DOCUMENTS).alias("mixed_blocks"),
    )
    shuffle_cost = F.col("mixed_blocks") * (
        F.col("mixed_blocks") + 2 * F.col("main_blocks")
    )
    costs = block_counts.join(
        main_buckets.groupBy("main").agg(F.sum(shuffle_cost).alias("apart")), "main"
    )
    merged_buckets = store_narrow(
        costs.filter(shuffle_cost < F.col("apart")).withColumn("bucket", F.col("main")),
        "pooled",
    )
    unmerged_buckets = unresolved.join(
        broadcast_if_small(merged_buckets.select("main")), "main", "left_anti"
    )
    # Use band 0 so that no pair is skipped as already compared in an earlier band.
    merged_members = distinct_members.withColumnRenamed("main", "bucket").withColumn(
        "band", F.lit(0)
    )
    return _build_cross_group_tiles(labelled_members, unmerged_buckets).union(
        _build_cross_group_tiles(merged_members, merged_buckets)
    )


def _links(
    tiles: DataFrame, sketches: DataFrame, docs: DataFrame, rule: MinHashConfig
) -> DataFrame:
    """Compare tile members that differ in both ``group`` and ``side``, and return edges spanning the matches."""
    numerator, denominator = Fraction(str(rule.threshold)).as_integer_ratio()

    def filter_by_signature(band: int, tile: int, members: Rows) -> Rows:
        *numeric_columns, signature_bytes = zip(*members, strict=True)
        ids, groups, sides, sizes = np.array(numeric_columns)
        signatures = np.frombuffer(b"".join(signature_bytes), SIGNATURE_TYPE).reshape(
            len(ids), -1
        )
        size_mask = denominator * sizes[:, None] >= numerator * sizes
        pair_mask = (
            (groups[:, None] < groups)
            & (sides[:, None] != sides)
            & size_mask
            & size_mask.T
        )
        pairs, adjacency = np.argwhere(pair_mask), {}
        for start in range(0, len(pairs), PAIRS_AT_A_TIME):
            batch = pairs[start : start + PAIRS_AT_A_TIME]
            matches = signatures[batch[:, 0]] == signatures[batch[:, 1]]
            is_similar = np.count_nonzero(matches, axis=1) >= rule.agreeing_hashes
            # Skip pairs that match on an earlier band, since they are compared there.
            in_earlier_band = (
                matches[is_similar]
                .reshape(-1, rule.bands, rule.band_hashes)[:, :band]
                .all(axis=2)
                .any(axis=1)
            )
            for left_id, right_id in ids[batch[is_similar][~in_earlier_band]].tolist():
                adjacency.setdefault(left_id, []).append(right_id)
                adjacency.setdefault(right_id, [])
        group_by_id = dict(zip(ids.tolist(), groups.tolist(), strict=True))
        return (
            (tile, doc_id, group_by_id[doc_id], candidate_ids)
            for doc_id, candidate_ids in adjacency.items()
        )

    def verify_jaccard(_: int, members: Rows) -> Iterator[tuple[int, int]]:
        docs_by_id = {doc_id: fields for doc_id, *fields in rule.with_sets(members)}
        connected_groups = {group: {group} for group, _, _ in docs_by_id.values()}
        for doc_id, (group, candidate_ids, shingles) in docs_by_id.items():
            for candidate_id in candidate_ids:
                candidate_group, _, candidate_shingles = docs_by_id[candidate_id]
                if candidate_group in connected_groups[group]:
                    continue
                overlap = len(
                    np.intersect1d(shingles, candidate_shingles, assume_unique=True)
                )
                if denominator * overlap >= numerator * (
                    len(shingles) + len(candidate_shingles) - overlap
                ):
                    merged = connected_groups[group] | connected_groups[candidate_group]
                    connected_groups.update(dict.fromkeys(merged, merged))
                    yield doc_id, candidate_id

    tiles = store_narrow(tiles, "tiles")
    # Most documents are not in any tile, so filter first to avoid shuffling their signatures.
    tile_sketches = filter_matching_keys(
        sketches.drop("digest"), tiles, "doc_id", salt="doc_id"
    )
    tile_members = skew_aware_shuffle_join(tiles, tile_sketches, "doc_id", salt="tile")
    tile_members = tile_members.select(
        "band", "tile", "doc_id", "group", "side", "n_shingles", "signature"
    )
    schema = "tile long, doc_id long, group long, partners array<long>"
    candidates = store(
        map_groups(
            tile_members, ["band", "tile"], ["doc_id"], filter_by_signature, schema
        ),
        "alike-signatures",
    )
    candidate_texts = with_texts(
        candidates, docs, "doc_id", "tile", text_bytes()
    ).select(*candidates.columns, "text")
    return store(
        map_groups(
            candidate_texts,
            ["tile"],
            ["doc_id"],
            verify_jaccard,
            "node long, component long",
        ),
        "links",
    )


def _rebucket_by_rare_shingles(
    members: DataFrame, docs: DataFrame, rule: MinHashConfig
) -> DataFrame:
    """Assign documents to new buckets by rare shingles. ``members`` must be materialized and include ``group``."""

    def extract_shingles(rows: Rows) -> Rows:
        return (
            (*fields, len(shingles), shingles.view(np.int64))
            for *fields, shingles in rule.with_sets(rows)
        )

    texts = docs.select("doc_id", text_bytes()).join(
        broadcast_if_small(members), "doc_id"
    )
    schema = "doc_id long, group long, n_shingles long, shingles array<long>"
    shingle_sets = store(
        map_rows(texts.select("doc_id", "group", "text"), extract_shingles, schema),
        "shingle-sets",
    )
    # Use band 0 so that no pair is skipped as already compared in an earlier band.
    return build_rare_shingle_buckets(shingle_sets, rule.threshold).withColumn(
        "band", F.lit(0)
    )


def _compute_components(
    members: DataFrame, sketches: DataFrame, docs: DataFrame, rule: MinHashConfig
) -> DataFrame:
    """Compute connected components over all near-duplicate edges within buckets."""

    def update_components(current: DataFrame, tiles: DataFrame) -> DataFrame:
        new_edges = _links(tiles, sketches, docs, rule)
        return (
            current
            if new_edges.isEmpty()
            else find_connected_components(current.union(new_edges))
        )

    components = find_connected_components(
        _links(_build_first_member_tiles(members), sketches, docs, rule)
    )
    labelled_members, unresolved = _find_unresolved_buckets(members, components)
    is_oversized = F.col("outsiders") > rule.crowded_members
    components = update_components(
        components,
        _build_merged_tiles(labelled_members, unresolved.filter(~is_oversized)),
    )
    if unresolved.filter(is_oversized).isEmpty():
        return components

    ids_to_rebucket = (
        filter_matching_keys(
            labelled_members, unresolved.filter(is_oversized), "bucket", salt="doc_id"
        )
        .select("doc_id")
        .distinct()
    )
    rebucketed = _rebucket_by_rare_shingles(
        _with_groups(ids_to_rebucket, components), docs, rule
    )
    components = update_components(
        components,
        _build_first_member_tiles(rebucketed.filter(~F.col("in_group_of_first"))),
    )
    return update_components(
        components,
        _build_cross_group_tiles(*_find_unresolved_buckets(rebucketed, components)),
    )


def _find_duplicate_groups(docs: DataFrame, rule: MinHashConfig) -> DataFrame:
    sketches = _compute_sketches(docs, rule)
    exact_duplicates = broadcast_if_small(_find_exact_duplicates(sketches))
    members = _assign_lsh_buckets(
        sketches.dropna().join(exact_duplicates, "doc_id", "left_anti"), rule
    )
    components = _compute_components(members, sketches, docs, rule)

    shingle_counts = sketches.select("doc_id", "n_shingles").join(
        exact_duplicates, "doc_id", "left"
    )
    nodes = shingle_counts.withColumn("node", F.coalesce("original", "doc_id"))
    labelled = skew_aware_join(nodes, components, "node", salt="doc_id", how="left")
    return labelled.select(
        "doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id")
    )


def near_duplicate_groups(
    docs: DataFrame, rule: MinHashConfig = DEFAULT_RESEMBLANCE
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest ID in the duplicate group, and only that document is kept.
    Null texts and texts without words never match. Rows with the same ID are deduplicated to the
    one with the greatest text. Rows with a null ID are kept, with nulls in the other columns.
    """
    groups = _find_duplicate_groups(
        deduplicate_by_id(docs.select("doc_id", "text")), rule
    )
    null_id_rows = docs.filter(F.isnull("doc_id")).select(F.lit(True).alias("kept"))
    flagged = groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
    return flagged.unionByName(null_id_rows, allowMissingColumns=True)


def drop_near_duplicates(
    docs: DataFrame, rule: MinHashConfig = DEFAULT_RESEMBLANCE
) -> DataFrame:
    """Return the documents kept by ``near_duplicate_groups``, preserving all columns."""
    unique_docs = deduplicate_by_id(docs)
    duplicates = _find_duplicate_groups(unique_docs, rule).filter(
        F.col("doc_id") != F.col("component_id")
    )
    duplicate_ids = store_narrow(duplicates.select("doc_id"), "dropped")
    deduplicated = unique_docs.join(
        broadcast_if_small(duplicate_ids),
        unique_docs["doc_id"] == duplicate_ids["doc_id"],
        "left_anti",
    )
    return deduplicated.union(docs.filter(F.isnull("doc_id")))
