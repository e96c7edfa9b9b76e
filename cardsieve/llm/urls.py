"""Column expressions for URL normalization. Values that are not absolute URLs normalize to null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

URL_PATTERN = r"(?s)\A\s*([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?(\[[^\]/?#]*\]|[^:/?#\s]+)(?::0*(\d*))?([^?#]*)(?:\?([^#]*))?"
SCHEME, HOST, PORT, PATH, QUERY = range(1, 6)

DEFAULT_PORTS = ("http:80", "https:443")
# Tracking parameters identify the traffic source, not the page.
TRACKING_PARAM_PATTERN = r"(?i)\A(?:utm_[a-z]+|gclid|fbclid)(?:=|\z)"
# Percent-encoded unreserved characters (letters, digits, hyphen, period, underscore, tilde) are safe to decode.
UNRESERVED_ESCAPE_PATTERN = r"(?i)\A%(?:2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"


def _extract_url_part(url: Column, group: int) -> Column:
    return F.btrim(F.regexp_extract(url, URL_PATTERN, group), F.lit(" \t\r\n"))


def _normalize_percent_encoding(text: Column) -> Column:
    def normalize_escape(token: Column) -> Column:
        hex_digits = F.substring(token, 2, 2)
        suffix = F.substr(token, F.lit(4))
        return (
            F.when(
                token.rlike(UNRESERVED_ESCAPE_PATTERN),
                F.concat(F.unhex(hex_digits).cast("string"), suffix),
            )
            .when(
                token.rlike(r"\A%\p{XDigit}{2}"),
                F.concat(F.lit("%"), F.upper(hex_digits), suffix),
            )
            .otherwise(token)
        )

    return F.when(
        text.contains("%"),
        F.array_join(F.transform(F.split(text, "(?=%)"), normalize_escape), ""),
    ).otherwise(text)


def extract_host(url: Column) -> Column:
    """Return the lowercase host without a trailing dot."""
    return F.nullif(
        F.rtrim(F.lower(_extract_url_part(url, HOST)), F.lit(".")), F.lit("")
    )


def extract_path_segments(url: Column) -> Column:
    """Return the path segments, with ``.`` and ``..`` resolved."""

    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        return (
            F.when(segment == ".", acc)
            .when(segment == "..", parent)
            .otherwise(F.array_append(acc, segment))
        )

    path = F.regexp_replace(
        _normalize_percent_encoding(_extract_url_part(url, PATH)), r"/\.\.?\z", "$0/"
    )
    return F.aggregate(
        F.split(F.substr(path, F.lit(2)), "/"),
        F.array().cast("array<string>"),
        resolve_segment,
    )


def canonical_url(url: Column) -> Column:
    """Normalize a URL per RFC 3986, drop its userinfo, fragment and tracking parameters, and sort its query."""
    scheme = F.lower(_extract_url_part(url, SCHEME))
    port = F.concat(F.lit(":"), _extract_url_part(url, PORT))
    non_default_port = F.when(
        (port != ":") & ~F.concat(scheme, port).isin(*DEFAULT_PORTS), port
    ).otherwise("")
    parameters = F.split(
        _normalize_percent_encoding(_extract_url_part(url, QUERY)), "&"
    )
    query = F.array_join(
        F.sort_array(
            F.filter(
                parameters,
                lambda param: (param != "") & ~param.rlike(TRACKING_PARAM_PATTERN),
            )
        ),
        "&",
    )
    base_url = F.concat(
        scheme,
        F.lit("://"),
        extract_host(url),
        non_default_port,
        F.lit("/"),
        F.array_join(extract_path_segments(url), "/"),
    )
    return F.concat(base_url, F.regexp_replace(query, r"\A(?=.)", "?"))
