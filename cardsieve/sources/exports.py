"""The bank's CSV exports: ``<landing>/transactions/dt=YYYY-MM-DD/<name>.csv``.

An export may also be a ``file=<name>.csv`` directory of numbered part files, as produced by a
parallel Spark write. Both layouts are read the same way.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsieve.errors import CardsieveError, MissingExportError
from cardsieve.functions.measures import total
from cardsieve.functions.records import extract_partition_date
from cardsieve.operators.skew import broadcast_if_small
from cardsieve.session import run_concurrently, with_settings
from cardsieve.sources.files import StorageDirectory

EXPORT_FOLDER = "transactions"
_EXPORT_FILE_PATTERN = f"/({EXPORT_FOLDER}/dt=[^/]+/.+)"

# A row ID is the day index times this value, plus an offset into that day's files. This allows 140 TB per day.
IDS_PER_DAY = 2**47
# Each date from 1790 to 2149 has its own ID range. Dates outside that span are clamped to the first or last.
MAX_DAY_INDEX = 2**16 - 1
# Compressed files can have more lines than bytes, so they reserve multiple IDs per byte.
COMPRESSED_FILE_PATTERN = r"\.(gz|bz2|deflate|lz4|snappy|zst)\z"
LINES_PER_COMPRESSED_BYTE = 1024
# ``monotonically_increasing_id`` stores the row number within a partition in its lower 33 bits.
IDS_PER_PARTITION = 2**33


def restore_export_files(lines_df: DataFrame, landing_dir: str) -> None:
    """Rebuild the date-partitioned export files from a DataFrame of their lines."""
    keyed_df = lines_df.withColumns(
        {
            "dt": extract_partition_date(F.col("file_path")),
            "file": F.substring_index("file_path", "/", -1),
        }
    )
    sort_cols = ("dt", "file", "line_no")
    sorted_df = keyed_df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    sorted_df.select("dt", "file", "line_text").write.partitionBy("dt", "file").text(
        f"{landing_dir}/{EXPORT_FOLDER}"
    )


def _file_name() -> Column:
    return F.regexp_extract("_metadata.file_path", _EXPORT_FILE_PATTERN, 1)


def _file_path(name: Column) -> Column:
    decoded = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(decoded, "/file=([^/]+)/.*", "/$1").alias("file_path")


class LandingZone:
    """Reader for export files in a landing directory. Listings are DataFrames, so they scale to any file count."""

    def __init__(self, spark: SparkSession, landing_dir: str):
        self._spark = spark
        self._folder = StorageDirectory(spark, f"{landing_dir}/{EXPORT_FOLDER}")
        if not self._folder.exists():
            raise MissingExportError(
                f"No export has been delivered to {self._folder.path}"
            )

    def files(
        self, known_df: DataFrame | None = None, only_new: bool = False
    ) -> DataFrame:
        """List each file's ``name``, ``dt``, ``size``, modification time and row ID range ``[first_id, end_id)``.

        IDs increase by date. Within a date, files in ``known_df`` (from an earlier call) keep their
        order and new files follow, sorted by name. The order is therefore the same whether all IDs
        are reassigned or ``only_new`` assigns IDs to new files incrementally.
        """
        listing_df = self._spark.read.load(
            self._folder.path, "binaryFile", recursiveFileLookup=True
        )
        mtime_ms = F.unix_millis("modificationTime").alias("changed_ms")
        files_df = listing_df.select(
            _file_name().alias("name"), F.col("length").alias("size"), mtime_ms
        ).filter("name != ''")
        files_df = files_df.withColumn("dt", extract_partition_date(F.col("name")))
        day_index = F.greatest(
            F.lit(-MAX_DAY_INDEX), F.least(F.lit(MAX_DAY_INDEX), F.unix_date("dt"))
        )
        files_df = files_df.withColumn("day_id", day_index.cast("long") * IDS_PER_DAY)
        sort_cols = ["dt", "name"]

        # Force a sort-merge join: file names compress so well that the shuffle size would wrongly suggest a hash join.
        next_id = F.col("day_id")
        known_df = known_df and known_df.hint("merge")
        if known_df and only_new:
            next_ids_df = known_df.groupBy("day_id").agg(
                F.max("end_id").alias("free_id")
            )
            files_df = files_df.join(known_df, "name", "left_anti").join(
                next_ids_df, "day_id", "left"
            )
            next_id = F.coalesce("free_id", "day_id")
        elif known_df:
            files_df = files_df.join(
                known_df.select("name", F.col("first_id").alias("former_id")),
                "name",
                "left",
            )
            sort_cols.insert(1, F.asc_nulls_last("former_id"))

        id_count = F.col("size") * F.when(
            F.col("name").rlike(COMPRESSED_FILE_PATTERN), LINES_PER_COMPRESSED_BYTE
        ).otherwise(1)
        end_id = next_id + F.sum(id_count).over(
            Window.partitionBy("day_id").orderBy(*sort_cols)
        )
        range_cols = (end_id - id_count).alias("first_id"), end_id.alias("end_id")
        return files_df.select(
            "name", "dt", "size", "changed_ms", "day_id", *range_cols
        )

    def lines(self, files_df: DataFrame) -> DataFrame:
        """Read each non-empty ``line_text``, with ``file_path``, ``dt`` and ``row_id``, for a stored file listing.

        Row IDs follow line order without a sort: each is the file's first ID, plus the byte offset of
        the line's block, plus the line's index within that block. A block has fewer lines than bytes,
        so the ID ranges of two blocks never overlap. Files from other dates, and files older than
        every file in ``files_df``, are pruned without being opened.
        """
        sql_conf = self._spark._jsparkSession.sessionState().conf()
        partition_bytes = sql_conf.filesMaxPartitionBytes()
        open_cost = sql_conf.filesOpenCostInBytes()
        # Read one block per partition so the row counter resets for each block, then coalesce to normal-sized tasks.
        scan_conf = {
            "spark.sql.files.openCostInBytes": partition_bytes,
            "spark.sql.files.maxPartitionNum": 2**31 - 1,
        }
        bounds_aggs = (
            F.collect_set(F.unix_date("dt")),
            F.min("changed_ms"),
            F.max(F.col("end_id") - F.col("day_id")),
        )
        (
            text_df,
            file_lookup_df,
            (file_count, total_bytes, days, min_mtime_ms, max_daily_ids),
        ) = run_concurrently(
            self._spark,
            lambda: with_settings(self._spark, scan_conf).read.text(
                self._folder.path, recursiveFileLookup=True
            ),
            lambda: broadcast_if_small(
                files_df.select("name", _file_path(F.col("name")), "dt", "first_id")
            ),
            files_df.agg(F.count("*"), total("size"), *bounds_aggs).first,
        )
        if file_count and max_daily_ids > IDS_PER_DAY:
            raise CardsieveError(
                f"The exports of one day in {self._folder.path} exceed {IDS_PER_DAY} bytes"
            )
        num_tasks = max(
            self._spark.sparkContext.defaultParallelism,
            (total_bytes + file_count * open_cost) // partition_bytes,
        )

        is_recent = F.unix_millis("_metadata.file_modification_time") >= min_mtime_ms
        is_requested_date = F.unix_date(
            extract_partition_date(F.nullif(_file_name(), F.lit("")))
        ).isin(days)
        position = (
            F.col("_metadata.file_block_start")
            + F.monotonically_increasing_id() % IDS_PER_PARTITION
        )
        lines_df = text_df.filter(
            is_recent & is_requested_date & (F.col("value") != "")
        ).select(
            F.col("value").alias("line_text"),
            _file_name().alias("name"),
            position.alias("position"),
        )
        joined_df = lines_df.coalesce(num_tasks).join(file_lookup_df, "name")
        return joined_df.select(
            (F.col("first_id") + F.col("position")).alias("row_id"),
            "file_path",
            "dt",
            "line_text",
        )
