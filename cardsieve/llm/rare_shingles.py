"""Split large sets of overlapping documents into candidate buckets without losing any similar pair.

Pages dominated by the same boilerplate share MinHash buckets even when they are below the similarity
threshold. Their rare shingles distinguish them, so each shingle set is sorted rarest first. Consider
sets A and B and the rarest shingle they share. Their intersection is contained in the suffix of A that
starts at that shingle, and their union contains all of A plus the shingles that precede it in B:

    similarity <= suffix length of A / (size of A + offset in B)

A document is therefore added to a shingle's bucket only if this bound meets the threshold against the
document in which the shingle has the smallest offset. These are the prefix and positional filters from
Xiao et al., "Efficient similarity joins for near duplicate detection", 2008.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.llm.documents import store
from cardsieve.operators.skew import hot_keys, skew_aware_shuffle_join


def _with_shingle_stats(
    postings: DataFrame, condition: Column, **aggs: Column
) -> DataFrame:
    """Keep rows whose shingle meets the aggregate ``condition``, adding its row count (``holders``) and ``aggs``."""
    aggs |= {"holders": F.count("*"), "wanted": condition}
    per_shingle = postings.groupBy("shingle").agg(
        *(agg.alias(name) for name, agg in aggs.items())
    )
    stats = store(per_shingle.filter("wanted").drop("wanted"), "shingle-totals")
    hot_shingles = hot_keys(stats, "shingle", count="holders")
    return skew_aware_shuffle_join(
        postings, stats, "shingle", salt="doc_id", hot=hot_shingles
    )


def build_rare_shingle_buckets(shingle_sets: DataFrame, threshold: float) -> DataFrame:
    """Bucket documents so that every cross-group pair meeting the similarity threshold shares a bucket.

    ``shingle_sets`` must be materialized and have one row per ``doc_id``, with its ``group`` and its
    ``n_shingles`` distinct ``shingles``. Returns the members of each ``bucket`` except its ``first``
    document, with the bucket ``size`` and an ``in_group_of_first`` flag.
    """
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    spans_groups = F.min("group") < F.max("group")

    def can_match(other_offset: Column | int) -> Column:
        return denominator * F.col("remaining") >= numerator * (
            F.col("n_shingles") + other_offset
        )

    # Shingles that occur in only one group cannot produce a match, so they are treated as the rarest.
    postings = shingle_sets.select(
        "doc_id", "group", "n_shingles", F.explode("shingles").alias("shingle")
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        F.desc("holders"), "shingle"
    )
    suffix_length = F.row_number().over(frequency_window).cast("long")
    ranked = _with_shingle_stats(postings, spans_groups).withColumn(
        "remaining", suffix_length
    )
    prefixes = store(ranked.filter(can_match(0)).drop("holders"), "rare-shingles")

    leader = F.min(
        F.struct(
            (F.col("n_shingles") - F.col("remaining")).alias("passed"),
            "doc_id",
            "group",
        )
    )
    with_leader = _with_shingle_stats(prefixes, spans_groups, lead=leader)
    members = with_leader.filter(
        can_match(F.col("lead.passed")) & (F.col("doc_id") != F.col("lead.doc_id"))
    ).select(
        "shingle",
        "doc_id",
        F.col("lead.doc_id").alias("first"),
        (F.col("group") == F.col("lead.group")).alias("in_group_of_first"),
    )

    # Deduplicate buckets: shingles with the same member documents get the same bucket ID.
    with_stats = _with_shingle_stats(
        store(members, "followers"), F.lit(True), roll=F.bit_xor(F.xxhash64("doc_id"))
    )
    bucket = F.xxhash64("first", "roll").alias("bucket")
    size = (F.col("holders") + 1).alias("size")
    return store(
        with_stats.select(
            "doc_id", bucket, "first", size, "in_group_of_first"
        ).distinct(),
        "bucket-members",
    )
