"""Normalization of categorical values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsieve.schemas import DOMAINS, UNKNOWN

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Case-insensitive placeholders that exports use for missing categorical values.
MISSING_TOKENS = ("", "nan")

# Values that remain uppercase, by column.
ACRONYMS = {
    "transaction_country": ("UK", "USA"),
    "customer_home_country": ("UK", "USA"),
    "channel": ("POS", "ATM"),
}


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's ``trim`` removes only plain spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def conformed(column_name: str, text: Column | None = None) -> Column:
    """Normalize a categorical column to its canonical form: trimmed, title-cased, and null if missing.

    Pass ``text`` to read the values from a different column. Nearly all values match the column's
    domain case-insensitively, so a map lookup resolves them without the slower Unicode handling.
    Values that are already canonical are returned without copying.
    """
    text = F.col(column_name) if text is None else text
    domain_lookup = F.str_to_map(
        F.lit(",".join(f"{value.lower()}:{value}" for value in DOMAINS[column_name]))
    )
    title_case = F.initcap(strip(text))
    fallback = (
        F.when(title_case.isin([token.title() for token in MISSING_TOKENS]), None)
        .when(
            title_case.isin(
                [acronym.title() for acronym in ACRONYMS.get(column_name, ())]
            ),
            F.upper(title_case),
        )
        .otherwise(title_case)
    )
    normalized = F.coalesce(domain_lookup[F.lower(F.trim(text))], fallback)
    return F.when(text.isin(*DOMAINS[column_name]), text).otherwise(normalized)


def fill_unknown(value: Column | str) -> Column:
    """Replace null with 'Unknown'."""
    return F.coalesce(value, F.lit(UNKNOWN))
