"""Point-in-time URL filtering: check each capture against the blocklists as of its fetch time.

Domains change ownership, so a current blocklist says little about a page fetched years ago.
Blocklists are stored as dated entries with these columns:

``list_name``   the blocklist name, such as 'malware'
``pattern``     a domain, which also matches its subdomains, and optionally leading path segments
``action``      'block', 'allow' for an exception, or 'remove' to delist the pattern
``listed_on``   the UTC date on which the entry takes effect
``expires_on``  the exclusive end date; null if the entry applies until the pattern's next entry

Within a list, the most specific active entry takes precedence: longest domain, then longest path.
A capture is blocked if any list blocks it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.measures import build_struct
from cardsieve.llm.as_of import as_of_join
from cardsieve.llm.documents import store
from cardsieve.llm.urls import extract_host, extract_path_segments
from cardsieve.operators.skew import skew_aware_join, lookup_join

# In ascending precedence. Ties between a pattern's entries on the same day are broken by action, then latest expiry.
ACTIONS = ("remove", "allow", "block")
ENTRY_KEY = ("pattern", "list_name")
SECONDS_PER_DAY = 86_400


def _parts(url: Column) -> list[Column]:
    segments = F.filter(extract_path_segments(url), lambda segment: segment != "")
    return [
        F.split(extract_host(url), r"\.").alias("labels"),
        segments.alias("segments"),
    ]


def _build_url_pattern(n_labels: Column, n_segments: Column) -> Column:
    """Build a pattern from the last ``n_labels`` host labels and the first ``n_segments`` path segments."""
    return F.concat_ws(
        "/",
        F.array_join(F.slice("labels", -n_labels, n_labels), "."),
        F.slice("segments", 1, n_segments),
    )


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Compute each entry's validity interval ``[valid_from, valid_to)``. ``valid_to`` is null if it is open-ended.

    Intervals for the same pattern and list never overlap. Entries without a list name, a parsable
    pattern, a known action or a listing date are ignored, and duplicates count once.
    """
    url = F.concat(
        F.lit("http://"), F.regexp_replace("pattern", r"\A\s*(?:\w+://)?(?:\*?\.)?", "")
    )
    precedence = (
        F.array_position(F.lit(list(ACTIONS)), F.lower("action"))
        .cast("int")
        .alias("precedence")
    )
    date_cols = (F.col(name).cast("date") for name in ("listed_on", "expires_on"))
    parsed_entries = entries.select(
        "list_name", *date_cols, precedence, *_parts(url)
    ).filter(F.col("precedence") > 0)
    daily_entries = (
        parsed_entries.dropna(subset=["list_name", "labels", "listed_on"])
        .withColumns({"n_labels": F.size("labels"), "n_segments": F.size("segments")})
        .withColumn(
            "pattern", _build_url_pattern(F.col("n_labels"), F.col("n_segments"))
        )
        .groupBy(
            *ENTRY_KEY, "n_labels", "n_segments", F.col("listed_on").alias("valid_from")
        )
        .agg(
            F.max(F.struct("precedence", F.isnull("expires_on"), "expires_on")).alias(
                "entry"
            )
        )
    )
    # Each key now has at most one row per day, which bounds the window partition size.
    next_valid_from = F.lead("valid_from").over(
        Window.partitionBy(*ENTRY_KEY).orderBy("valid_from")
    )
    action = F.element_at(F.lit(list(ACTIONS)), F.col("entry.precedence"))
    intervals = daily_entries.withColumns(
        {"valid_to": F.least(next_valid_from, "entry.expires_on"), "action": action}
    )
    is_nonempty = F.isnull("valid_to") | (F.col("valid_to") > F.col("valid_from"))
    return intervals.filter(is_nonempty & (F.col("action") != "remove")).drop("entry")


def _find_blocking_entries(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """For each blocked ``url`` and ``day``, return the most specific entry from every list that blocks it."""
    # Only generate candidate patterns up to the maximum domain and path depth of any entry.
    max_labels, max_segments = intervals.agg(
        F.max("n_labels"), F.max("n_segments")
    ).first()
    domain_depths = F.sequence(
        F.lit(1), F.least(F.size("labels"), F.lit(max_labels or 1))
    )
    path_depths = F.sequence(
        F.lit(0), F.least(F.size("segments"), F.lit(max_segments or 0))
    )
    patterns = F.transform(
        domain_depths,
        lambda n_labels: F.transform(
            path_depths, lambda n_segments: _build_url_pattern(n_labels, n_segments)
        ),
    )
    parsed = captures.select("url", "day", *_parts(F.col("url")))
    candidates = parsed.select(
        "url",
        "day",
        F.explode(F.when(F.isnotnull("labels"), F.flatten(patterns))).alias("pattern"),
    )

    listed_patterns = store(intervals.select(*ENTRY_KEY).distinct(), "listed-patterns")
    matches = skew_aware_join(
        candidates, listed_patterns, "pattern", salt="url"
    ).distinct()
    versioned_matches = as_of_join(
        matches,
        intervals.withColumn("day", F.unix_date("valid_from")),
        ENTRY_KEY,
        "day",
    )
    is_open_ended = F.isnotnull("version") & F.isnull("version.valid_to")
    active_matches = versioned_matches.filter(
        is_open_ended | (F.col("day") < F.unix_date("version.valid_to"))
    )

    specificity = F.struct("version.n_labels", "version.n_segments")
    best_matches = active_matches.groupBy("url", "day", "list_name").agg(
        F.max_by("version", specificity).alias("entry")
    )
    reason = build_struct(
        **{
            name: F.col("entry")[name]
            for name in ("list_name", "pattern", "valid_from", "valid_to")
        }
    )
    blocking_entries = best_matches.filter(F.col("entry.action") == "block").groupBy(
        "url", "day"
    )
    return blocking_entries.agg(
        F.sort_array(F.collect_list(reason)).alias("blocked_by")
    )


def flag_blocked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each ``capture`` as a struct, with a ``blocked`` flag and one ``blocked_by`` entry per blocking list.

    Captures need a ``url`` and a ``fetched_at`` timestamp. Those with an unparsable URL or a null
    timestamp match no entry and are not blocked. All rows are returned, including duplicates.
    """
    day = F.floor(F.unix_seconds("fetched_at") / SECONDS_PER_DAY).cast("int")
    keyed_captures = captures.select(
        F.struct("*").alias("capture"), "url", day.alias("day"), "fetched_at"
    )
    blocking_entries = _find_blocking_entries(
        keyed_captures, store(validity_intervals(entries), "validity-intervals")
    )
    joined = lookup_join(
        keyed_captures,
        store(blocking_entries, "blocking-entries"),
        "url",
        "day",
        salt="fetched_at",
    )
    reasons = F.coalesce("blocked_by", F.array()).alias("blocked_by")
    return joined.select("capture", F.isnotnull("blocked_by").alias("blocked"), reasons)


def drop_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Drop captures that were blocked at fetch time, preserving all columns."""
    return (
        flag_blocked_captures(captures, entries)
        .filter(~F.col("blocked"))
        .select("capture.*")
    )
