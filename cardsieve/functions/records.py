"""Validation and parsing of CSV export records.

Ingestion and the file audit share these expressions, so they always agree on what is malformed.
Validation is separate from parsing because Spark's CSV parser is more lenient: it accepts
'NaN' or '1e5' as an amount, and tolerates unclosed quotes.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsieve.schemas import EXPORT_SCHEMA, TEXT

# Standard CSV: quotes are escaped by doubling, and whitespace is preserved.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

WRONG_FIELD_COUNT = "wrong_field_count"
BAD_NUMBER = "bad_number"

# Possessive quantifiers keep matching linear and avoid stack overflows on fields of any length.
_ANY_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'
_DECIMAL = r"(?:[-+]?(?:\d++(?:\.\d*+)?|\.\d++))?"
_NUMBER_FIELD = f'(?:"{_DECIMAL}"|{_DECIMAL})'


def _build_line_pattern(field_patterns: list[str]) -> str:
    return r"\A" + ",".join(field_patterns) + r"\z"


_ALL_FIELDS_PATTERN = _build_line_pattern([_ANY_FIELD] * len(EXPORT_SCHEMA))
_WELL_FORMED_PATTERN = _build_line_pattern(
    [_ANY_FIELD if field.dataType == TEXT else _NUMBER_FIELD for field in EXPORT_SCHEMA]
)
_HEADER_PATTERN = _build_line_pattern([f'"?{name}"?' for name in EXPORT_SCHEMA.names])


def is_header(line: Column) -> Column:
    """Check whether the line is the export's header row."""
    return line.rlike(_HEADER_PATTERN)


def is_well_formed(line: Column) -> Column:
    """Check that the line has the expected field count and each numeric field is empty or a plain decimal."""
    return line.rlike(_WELL_FORMED_PATTERN)


def fault(line: Column) -> Column:
    """Return the reason code for a malformed line, or null if it is well formed."""
    return (
        F.when(is_well_formed(line), None)
        .when(line.rlike(_ALL_FIELDS_PATTERN), BAD_NUMBER)
        .otherwise(WRONG_FIELD_COUNT)
    )


def parse_record(line: Column) -> Column:
    """Parse a well-formed line into a struct with the export schema. Empty fields become null."""
    return F.from_csv(line, EXPORT_SCHEMA.simpleString(), CSV_DIALECT)


def extract_partition_date(file_path: Column) -> Column:
    """Extract the ``dt=`` partition date from a file path."""
    return F.regexp_extract(file_path, r"/dt=([^/]+)/", 1).cast("date")
