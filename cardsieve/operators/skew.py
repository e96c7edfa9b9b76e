"""Data skew handling: hot key detection, salted joins and broadcast size checks."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.measures import total
from cardsieve.session import get_shuffle_partitions
from cardsieve.sources.files import estimate_stored_bytes
from cardsieve.sources.scratch import stage

# A key with up to this many rows is never split across tasks; one above ALWAYS_HOT_FACTOR times as many always is.
# In between, it is split if it exceeds HOT_KEY_CORE_FRACTION of the rows per core.
HOT_KEY_ROWS_SETTING = "spark.cardsieve.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 25_000
ALWAYS_HOT_FACTOR = 20
HOT_KEY_CORE_FRACTION = 0.25
# Expected sample size for the smallest hot key, which estimates its row count to within about 10%.
SAMPLES_PER_HOT_KEY = 100

# In a join, a key at the hot threshold gets this many salt buckets. Larger keys get more, up to a cap
# that gives every task enough buckets to balance the load.
SALTS_PER_HOT_KEY = 64
SALTS_PER_TASK = 16
# Maximum replication factor for a hot key table that is itself too large to broadcast.
LIST_COPIES = 1024

# Maximum measured size of a broadcast table.
BROADCAST_BYTES_SETTING = "spark.cardsieve.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024**2
HASH_ENTRY_BYTES = 48
FIELD_BYTES = 8


def _broadcast_limit(table: DataFrame) -> int:
    return int(
        table.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
    )


def exceeds_broadcast_limit(table: DataFrame, fraction: float = 1.0) -> bool:
    """Return whether ``fraction`` of a table's on-disk size exceeds the broadcast limit, without reading rows."""
    return fraction * estimate_stored_bytes(table) > _broadcast_limit(table)


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a materialized table is small enough to broadcast.

    A table that is too large on disk is rejected without a scan. A small on-disk size is not enough,
    since repeated values compress well, so a table is accepted only after its rows have been measured.
    """
    if exceeds_broadcast_limit(table):
        return False
    data_bytes = F.octet_length(
        F.concat_ws("", *(F.col(name).cast("string") for name in table.columns))
    )
    row_bytes = (
        HASH_ENTRY_BYTES + FIELD_BYTES * len(table.columns) + data_bytes.cast("long")
    )
    return table.agg(total(row_bytes)).first()[0] <= _broadcast_limit(table)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it fits the limit. For joins that cannot have hot keys."""
    return F.broadcast(table) if fits_broadcast(table) else table


def repartition_if_few_splits(
    df: DataFrame, key: str, source: DataFrame | None = None
) -> DataFrame:
    """Repartition a materialized table by ``key`` only if it has too few input splits to keep the cores busy.

    If ``df`` is the result of a join, pass the materialized table it came from as ``source``.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = (source or df).rdd.getNumPartitions()
    return df.repartition(num_cores, key) if 2 * num_splits < num_cores else df


def _salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str,
    salt: str,
    num_salts: Column,
) -> DataFrame:
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(salt), num_salts).cast("int")
    ).drop("_parts")
    replicated = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).drop("_parts")
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


@dataclass(frozen=True)
class HotKeys:
    """Key values, including null, that have too many rows for a single task. Falsy if there are none.

    Callers process hot and regular keys with different plans that give the same exact result. The
    list only selects the plan, so hashes and estimated sizes are sufficient. It is a materialized
    table of any size. ``total_rows`` is the approximate number of rows analyzed, or 0 for small inputs.
    """

    key_hash: Column | None = None
    table: DataFrame | None = None
    is_small: bool = True
    total_rows: int = 0

    def __bool__(self) -> bool:
        return self.table is not None

    def with_parts(self, df: DataFrame, salt: str) -> DataFrame:
        """Add ``_parts``, the number of salt buckets for the row's key: 1 unless the key is hot."""
        hashed = df.withColumn("_key_hash", self.key_hash)
        if self.is_small:
            joined = hashed.join(F.broadcast(self.table), "_key_hash", "left")
        else:
            num_replicas = min(
                LIST_COPIES, SALTS_PER_TASK * get_shuffle_partitions(df.sparkSession)
            )
            joined = _salted_join(
                hashed, self.table, ["_key_hash"], "left", salt, F.lit(num_replicas)
            )
        return joined.withColumn("_parts", F.coalesce("_salts", F.lit(1))).drop(
            "_key_hash", "_salts"
        )

    def split(self, df: DataFrame, key: str, salt: str) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with regular or null keys and rows with hot keys."""
        tagged = self.with_parts(df, salt)
        is_hot = (F.col("_parts") > 1) & F.isnotnull(key)
        return tagged.filter(~is_hot).drop("_parts"), tagged.filter(is_hot).drop(
            "_parts"
        )


def hot_keys(df: DataFrame, *keys: str, count: str | None = None) -> HotKeys:
    """Detect hot keys by sampling ``df``, or from the per-key row counts in the ``count`` column if given."""
    spark = df.sparkSession
    min_hot_rows = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    fraction = SAMPLES_PER_HOT_KEY / max(min_hot_rows, SAMPLES_PER_HOT_KEY)
    key_hash = F.xxhash64(*(F.col(key).cast(df.schema[key].dataType) for key in keys))
    candidates = (
        df.filter(F.col(count) > min_hot_rows)
        if count
        else df.select(*keys).sample(fraction, seed=0)
    )
    size = F.sum(count) if count else F.count("*") / fraction
    sizes = (
        candidates.withColumn("_key_hash", key_hash)
        .rollup("_key_hash")
        .agg(size.alias("size"))
    )

    # The rollup's grand total comes first, then the largest key.
    top_sizes = [
        row.size
        for row in sizes.filter(F.col("size") > min_hot_rows)
        .orderBy(F.desc("size"))
        .take(2)
    ]
    total_rows = round(max(top_sizes, default=0))
    rows_per_core = total_rows / spark.sparkContext.defaultParallelism
    threshold = max(
        min_hot_rows,
        min(HOT_KEY_CORE_FRACTION * rows_per_core, ALWAYS_HOT_FACTOR * min_hot_rows),
    )
    if len(top_sizes) < 2 or top_sizes[1] <= threshold:
        return HotKeys(total_rows=total_rows)

    uncapped_salts = F.ceil(
        SALTS_PER_HOT_KEY * F.col("size") / max(threshold, SALTS_PER_HOT_KEY / 2)
    )
    num_salts = F.least(
        uncapped_salts, F.lit(SALTS_PER_TASK * get_shuffle_partitions(spark))
    ).cast("int")
    table = stage(
        sizes.dropna()
        .filter(F.col("size") > threshold)
        .select("_key_hash", num_salts.alias("_salts")),
        "hot-keys",
    )
    return HotKeys(key_hash, table, fits_broadcast(table), total_rows)


def skew_aware_shuffle_join(
    df: DataFrame,
    table: DataFrame,
    *keys: str,
    salt: str,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a large ``table`` that has few rows per join key.

    Rows of each hot key, including null, are spread across tasks by hashing ``salt``, a column that
    distinguishes rows within a key. Hot keys are detected from ``df`` unless passed as ``hot``.
    """
    # Adaptive query execution detects skew by compressed size, so it misses hot keys whose rows compress well.
    hot = hot_keys(df, *keys) if hot is None else hot
    if not hot:
        return df.join(table, list(keys), how)
    join_inputs = hot.with_parts(df, salt), hot.with_parts(table, keys[0])
    return _salted_join(*join_inputs, list(keys), how, salt, F.col("_parts"))


def skew_aware_join(
    df: DataFrame,
    table: DataFrame,
    *keys: str,
    salt: str,
    how: str = "inner",
    source: DataFrame | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Use a broadcast join if the materialized ``table`` fits, otherwise ``skew_aware_shuffle_join``.

    If ``df`` is expensive to compute, pass the materialized table it came from as ``source`` for hot key detection.
    """
    if fits_broadcast(table):
        return df.join(F.broadcast(table), list(keys), how)
    hot = hot_keys(source or df, *keys) if hot is None else hot
    return skew_aware_shuffle_join(df, table, *keys, salt=salt, how=how, hot=hot)


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    *keys: str,
    salt: str,
    source: DataFrame | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Left join a materialized ``table`` with one row per key using ``skew_aware_join``. Unmatched keys get nulls."""
    lookup_cols = [name for name in table.columns if name not in keys]
    joined = skew_aware_join(
        df, table, *keys, salt=salt, how="left", source=source, hot=hot
    )
    return joined.select(*df.columns, *lookup_cols)


def filter_matching_keys(
    df: DataFrame, keys_df: DataFrame, *keys: str, salt: str
) -> DataFrame:
    """Keep rows whose key is non-null and occurs in ``keys_df``, using a left semi ``skew_aware_join``."""
    distinct_keys = stage(keys_df.select(*keys).distinct(), "wanted-keys")
    return skew_aware_join(df, distinct_keys, *keys, salt=salt, how="left_semi").select(
        *df.columns
    )


def sort_prefix(*keys: Column | str) -> Column:
    """Return a hash of the keys to use as the leading column in sort-based grouping.

    Spark's sorter compares the first eight bytes when it can, and IDs such as TXN0000... share that prefix.
    """
    return F.hash(*keys)


def first_per_key(
    df: DataFrame, keys: list[str], order_by: list[Column | str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row according to ``order_by``.

    Spark also applies the one-row limit before the shuffle, so each input task shuffles one row per
    key regardless of the number of duplicates.
    """
    row_number = F.row_number().over(
        Window.partitionBy("_prefix", *keys).orderBy(*order_by)
    )
    ranked = df.withColumn("_prefix", sort_prefix(*keys)).withColumn(
        "_position", row_number
    )
    return ranked.filter(F.col("_position") == 1).drop("_prefix", "_position")
