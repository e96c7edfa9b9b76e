"""Reconstruct full responses from a web archive's "not modified" revisit records.

When a server returns 304, the crawler stores a revisit record without a body. The body comes from
the latest earlier full response for the same URL. Validating that match and updating its headers
from the 304 follow the HTTP caching rules: see RFC 9111, sections 4.3.4 and 3.2.

Input records use the schema produced by ``warc.parse_archives``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.measures import explode_records, is_true, build_struct
from cardsieve.llm.as_of import as_of_join
from cardsieve.llm.documents import let, store
from cardsieve.llm.urls import canonical_url
from cardsieve.operators.skew import (
    first_per_key,
    filter_matching_keys,
    skew_aware_shuffle_join,
)

NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"

# Connection-specific headers and headers that describe the stored body. A 304 updates neither.
CONNECTION_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)
BODY_HEADERS = (
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)

RESOLVED = "resolved"


def _parse_headers(raw_headers: Column) -> Column:
    """Parse headers into an array of structs with the lowercase ``name``, the ``value`` and the full ``line``."""
    unfolded = F.split(
        F.regexp_replace(F.coalesce(raw_headers, F.lit("")), r"\r?\n[ \t]+", " "),
        r"\r?\n",
    )

    def parse_line(line: Column) -> Column:
        value = F.btrim(F.substr(line, F.instr(line, ":") + 1), F.lit(" \t"))
        return build_struct(
            name=F.lower(F.trim(F.substring_index(line, ":", 1))),
            value=value,
            line=line,
        )

    return F.transform(F.filter(unfolded, lambda line: line.contains(":")), parse_line)


def _get_header_values(headers_col: str, name: str) -> Column:
    return F.filter(headers_col, lambda header: header["name"] == name)["value"]


def _resolution_status() -> Column:
    """Classify a revisit by comparing its ``fresh`` headers with the ``stored`` headers of the latest ``version``."""
    (new_etag, old_etag), (new_date, old_date) = (
        [F.get(_get_header_values(column, name), 0) for column in ("fresh", "stored")]
        for name in ("etag", "last-modified")
    )
    # A strong ETag matches only the same strong ETag; a weak ETag matches either form.
    etags_match = (new_etag == old_etag) | (new_etag == F.concat(F.lit("W/"), old_etag))
    validators_match = F.when(new_etag.isNotNull(), etags_match).otherwise(
        new_date == old_date
    )
    return (
        F.when(F.isnull("version"), "no_original")
        .when(
            validators_match
            | F.coalesce(new_etag, new_date, old_etag, old_date).isNull(),
            RESOLVED,
        )
        .when(F.coalesce(new_etag, new_date).isNull(), "unverified")
        .otherwise("validator_mismatch")
    )


def _merge_headers() -> Column:
    """Append the allowed ``fresh`` headers to the ``stored`` ones, replacing any with the same name."""
    connection_options = F.split(
        F.lower(F.array_join(_get_header_values("fresh", "connection"), ",")),
        r"\s*,\s*",
    )
    excluded = F.concat(F.lit([*CONNECTION_HEADERS, *BODY_HEADERS]), connection_options)
    allowed = let(
        excluded,
        lambda names: F.filter(
            "fresh", lambda header: ~F.array_contains(names, header["name"])
        ),
    )

    def apply_updates(updates: Column) -> Column:
        unchanged = F.filter(
            "stored", lambda header: ~F.array_contains(updates["name"], header["name"])
        )
        return F.array_join(F.concat(unchanged, updates)["line"], "\r\n")

    return let(allowed, apply_updates)


def _is_full_response() -> Column:
    is_complete = F.isnotnull("payload") & ~is_true(F.col("truncated"))
    return (
        (F.col("warc_type") == "response") & (F.col("http_status") == 200) & is_complete
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit, including duplicates, with its ``resolution``:

    ``resolved``            the validators match, or neither side has any
    ``validator_mismatch``  the server validated a version other than the latest stored one
    ``unverified``          the original has a validator, but the revisit has none
    ``no_original``         there is no earlier full response, or the revisit lacks a parsable URL or a date

    A full response has status 200 and is not truncated. Timestamp ties are broken by the highest
    record ID. Resolved rows include the merged ``http_headers`` and the ``payload_sha256`` of their
    body. Payloads are not shuffled; use ``with_payloads`` to join them.
    """
    is_revisit = (F.col("warc_type") == "revisit") & F.col("profile").endswith(
        NOT_MODIFIED_PROFILE
    )
    index = records.filter(is_revisit | _is_full_response()).select(
        "record_id",
        "target_uri",
        canonical_url(F.col("target_uri")).alias("canonical_url"),
        "warc_date",
        "http_headers",
        F.when(_is_full_response(), F.sha2("payload", 256)).alias("payload_sha256"),
    )
    index = store(index, "record-index")
    has_payload = F.isnotnull("payload_sha256")
    revisits = index.filter(~has_payload).drop("payload_sha256")
    responses = index.filter(has_payload).drop("target_uri")
    joined = as_of_join(
        revisits, responses, ["canonical_url"], "warc_date", strict=True
    )

    headers = build_struct(
        fresh=_parse_headers(F.col("http_headers")),
        stored=_parse_headers(F.col("version.http_headers")),
    )
    classified = joined.select("*", explode_records([headers])).withColumn(
        "resolution", _resolution_status()
    )
    is_resolved = F.col("resolution") == RESOLVED
    return classified.select(
        "record_id",
        "target_uri",
        "canonical_url",
        "warc_date",
        "resolution",
        F.col("version.record_id").alias("original_record_id"),
        F.col("version.warc_date").alias("original_date"),
        F.when(is_resolved, _merge_headers()).alias("http_headers"),
        F.when(is_resolved, F.col("version.payload_sha256")).alias("payload_sha256"),
    )


def with_payloads(revisits: DataFrame, records: DataFrame) -> DataFrame:
    """Join each resolved revisit's body onto the output of ``resolve_revisits`` as ``payload``."""
    revisits = store(revisits, "resolved-revisits")
    payloads = records.filter(_is_full_response()).select(
        "record_id", F.sha2("payload", 256).alias("payload_sha256"), "payload"
    )
    matched = filter_matching_keys(
        payloads,
        revisits.dropna(subset=["payload_sha256"]),
        "payload_sha256",
        salt="record_id",
    )
    deduplicated = store(
        first_per_key(matched, ["payload_sha256"], ["record_id"]).drop("record_id"),
        "payloads",
    )
    joined = skew_aware_shuffle_join(
        revisits, deduplicated, "payload_sha256", salt="record_id", how="left"
    )
    return joined.select(*revisits.columns, "payload")
