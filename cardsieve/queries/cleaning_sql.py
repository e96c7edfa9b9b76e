"""DuckDB SQL equivalents of the cleaning queries, with the rules applied sequentially."""

from cardsieve.schemas import CATEGORICALS, EXPORT_SCHEMA, FLAT_SCHEMA

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def mode_per_key_sql(table: str, key: str, value: str, where: str = "true") -> str:
    """Return a subquery selecting the most frequent non-null value per key, aliased as ``value``."""
    return f"""(
        SELECT {key}, {value} AS value FROM {table} WHERE {value} IS NOT NULL AND {where}
        GROUP BY {key}, {value}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY count(*) DESC, {value}) = 1
    )"""


def _conform_column_sql(name: str) -> str:
    normalized = f"lower({trim_sql(name)})"
    acronyms = (
        "'uk', 'usa'"
        if name.endswith("country")
        else "'pos', 'atm'" if name == "channel" else "NULL"
    )
    capitalized_words = f"list_transform(string_split({normalized}, ' '), lambda word: upper(word[1]) || word[2:])"
    return f"""CASE WHEN {normalized} IN ('', 'nan') THEN NULL WHEN {normalized} IN ({acronyms}) THEN upper({normalized})
        ELSE array_to_string({capitalized_words}, ' ') END AS {name}"""


def conformed_rows_sql(source: str = "raw_transactions") -> str:
    """Return a subquery of raw rows with standardized categoricals and a parsed ``transaction_ts``."""
    trimmed = trim_sql("transaction_datetime")
    hour_pattern = r"([01]?\d|2[0-3])"
    min_sec_pattern = r"[0-5]?\d"
    return rf"""(
        SELECT * REPLACE ({", ".join(map(_conform_column_sql, CATEGORICALS))}),
            CASE WHEN contains({trimmed}, '0000') THEN NULL
                WHEN regexp_full_match({trimmed}, '\d\d\d\d-\d\d?-\d\d? {hour_pattern}:{min_sec_pattern}:{min_sec_pattern}')
                    THEN try_strptime({trimmed}, '%Y-%m-%d %H:%M:%S')
                WHEN regexp_full_match({trimmed}, '\d\d?/\d\d?/\d\d\d\d {hour_pattern}:{min_sec_pattern}')
                    THEN try_strptime({trimmed}, '%d/%m/%Y %H:%M')
            END AS transaction_ts
        FROM {source}
    )"""


def cleaning_ctes(source: str = "raw_transactions", factor: int = 50) -> str:
    """Return the cleaning CTEs, including ``repaired``, ``kept`` (deduplicated) and ``cleaned``."""
    return f"""
    conformed AS MATERIALIZED (SELECT *, round(amount * 100)::BIGINT AS cents FROM {conformed_rows_sql(source)}),
    filled AS (
        SELECT conformed.*,
            coalesce(cents, (SELECT round(median(cents))::BIGINT FROM conformed)) AS filled_cents,
            coalesce(transaction_country, usual.value) AS filled_country,
            coalesce(customer_tenure_months, earliest.value) AS filled_tenure
        FROM conformed
        LEFT JOIN {mode_per_key_sql("conformed", "merchant_id", "transaction_country")} usual USING (merchant_id)
        LEFT JOIN (
            SELECT customer_id, arg_min(customer_tenure_months, row_id) AS value FROM conformed GROUP BY ALL
        ) earliest USING (customer_id)
    ),
    repaired AS (
        SELECT *, coalesce(abs(filled_cents) > {factor} * median_cents, false) AS was_scaled,
            (if(was_scaled, (abs(filled_cents) + 50) // 100, abs(filled_cents)) * 0.01)::DECIMAL(12, 2) AS final_amount
        FROM filled
        LEFT JOIN (SELECT customer_id, median(abs(filled_cents)) AS median_cents FROM filled GROUP BY ALL)
            USING (customer_id)
    ),
    kept AS (FROM repaired QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY row_id) = 1),
    cleaned ({", ".join(FLAT_SCHEMA.names)}) AS (
        SELECT transaction_id, customer_id, merchant_id, coalesce(category.value, 'Unknown'), tier.value,
            filled_country, channel, transaction_ts, final_amount, account_type, customer_home_country,
            filled_tenure, segment.value
        FROM kept
        LEFT JOIN {mode_per_key_sql("kept", "merchant_id", "merchant_category", "merchant_category <> 'Unknown'")} category
            USING (merchant_id)
        LEFT JOIN {mode_per_key_sql("kept", "merchant_id", "merchant_risk_tier")} tier USING (merchant_id)
        LEFT JOIN {mode_per_key_sql("kept", "customer_id", "customer_risk_segment")} segment USING (customer_id)
    )"""


def missing_values_sql(source_query: str, columns: list[str]) -> str:
    null_counts_sql = " UNION ALL ".join(
        f"SELECT '{name}' AS column_name, count(*) AS total_rows, count(*) - count({name}) AS missing_rows FROM given"
        for name in columns
    )
    return f"""
        WITH given AS MATERIALIZED ({source_query})
        SELECT *,
            ((20000 * missing_rows + total_rows) // nullif(2 * total_rows, 0) * 0.01)::DECIMAL(5, 2) AS missing_pct
        FROM ({null_counts_sql})"""


EXPORT_RECORDS_CTES = r"""
    pieces AS (
        SELECT file_path, line_text,
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS written
        FROM export_lines WHERE line_no > 1 AND line_text <> ''
    ),
    unquoted AS (
        SELECT *, list_transform(written, lambda f: if(f[1] = '"', replace(f[2:-2], '""', '"'), f)) AS fields
        FROM pieces
    ),
    records AS (
        SELECT *, CASE
            WHEN len(fields) <> 13 OR array_to_string(written, ',') <> line_text THEN 'wrong_field_count'
            WHEN NOT regexp_full_match(fields[9], '([-+]?(\d+\.?\d*|\.\d+))?')
                OR NOT regexp_full_match(fields[12], '([-+]?(\d+\.?\d*|\.\d+))?') THEN 'bad_number'
        END AS fault
        FROM unquoted
    )"""

_EXPORT_FIELDS = ", ".join(
    f"nullif(fields[{position}], '')::{field.dataType.simpleString()} AS {field.name}"
    for position, field in enumerate(EXPORT_SCHEMA, start=1)
)

INGEST_EXPORT_FILES_SQL = f"""
    WITH {EXPORT_RECORDS_CTES}
    SELECT file_path, split_part(file_path, '/', 2)[4:]::DATE AS dt, {_EXPORT_FIELDS} FROM records WHERE fault IS NULL
"""

QUARANTINED_RECORDS_SQL = f"""
    WITH {EXPORT_RECORDS_CTES}
    SELECT file_path, split_part(file_path, '/', 2)[4:]::DATE AS dt, line_text, fault, count(*) AS copies
    FROM records WHERE fault IS NOT NULL GROUP BY ALL
"""

EXTRACT_DAILY_EXPORT_SQL = (
    "SELECT * FROM raw_transactions WHERE dt = (SELECT max(dt) FROM raw_transactions)"
)

CLEAN_TRANSACTIONS_SQL = f"WITH {cleaning_ctes()} SELECT * FROM cleaned"

CONFORM_CATEGORICALS_SQL = (
    f"SELECT row_id, {', '.join(CATEGORICALS)} FROM {conformed_rows_sql()}"
)

PARSE_TIMESTAMPS_SQL = f"""
    SELECT row_id, transaction_ts,
        CASE WHEN transaction_ts IS NULL THEN NULL WHEN transaction_datetime LIKE '%-%' THEN 'iso' ELSE 'day_first' END
            AS matched_format
    FROM {conformed_rows_sql()}
"""

FILL_MISSING_COUNTRIES_SQL = f"""
    WITH {cleaning_ctes()}
    SELECT row_id, merchant_id, filled_country AS transaction_country,
        repaired.transaction_country IS DISTINCT FROM filled_country AS was_filled
    FROM repaired
"""

FILL_MISSING_TENURE_SQL = f"""
    WITH {cleaning_ctes()}
    SELECT row_id, customer_id, filled_tenure AS customer_tenure_months,
        repaired.customer_tenure_months IS DISTINCT FROM filled_tenure AS was_filled
    FROM repaired
"""

REPAIR_AMOUNTS_SQL = f"""
    WITH {cleaning_ctes()}
    SELECT row_id, final_amount AS amount, (median_cents / 100)::DECIMAL(13, 3) AS customer_median,
        cents IS DISTINCT FROM filled_cents AS was_filled, coalesce(filled_cents < 0, false) AS was_negative, was_scaled
    FROM repaired
"""

DEDUPE_TRANSACTIONS_SQL = f"""
    WITH versions AS (
        SELECT {", ".join(EXPORT_SCHEMA.names)}, count(*) AS n, min(row_id) AS first_row FROM raw_transactions GROUP BY ALL
    )
    SELECT raw_transactions.*, copies, copies_differ
    FROM raw_transactions
    JOIN (
        SELECT min(first_row) AS row_id, sum(n)::BIGINT AS copies, count(*) > 1 AS copies_differ
        FROM versions GROUP BY transaction_id
    ) USING (row_id)
"""


def _reconcile_attribute_sql(attribute: str, key: str, fallback: str = "NULL") -> str:
    return f"""
        SELECT '{attribute}' AS attribute, {key} AS entity_id, coalesce(value, {fallback}) AS chosen,
            count(*) AS transactions,
            count(*) FILTER ({attribute} IS DISTINCT FROM coalesce(value, {fallback})) AS overwritten
        FROM kept
        LEFT JOIN {mode_per_key_sql("kept", key, attribute, f"{attribute} IS DISTINCT FROM {fallback}")} USING ({key})
        WHERE {key} IS NOT NULL GROUP BY {key}, value"""


RECONCILE_ENTITY_ATTRIBUTES_SQL = f"""
    WITH {cleaning_ctes()}
    {_reconcile_attribute_sql("merchant_category", "merchant_id", "'Unknown'")}
    UNION ALL {_reconcile_attribute_sql("merchant_risk_tier", "merchant_id")}
    UNION ALL {_reconcile_attribute_sql("customer_risk_segment", "customer_id")}
"""

CLEANING_AUDIT_SQL = f"""
    WITH {cleaning_ctes()}
    SELECT 'rows_in' AS metric, count(*) AS row_count FROM repaired
    UNION ALL SELECT 'amounts_filled', count(filled_cents) - count(cents) FROM repaired
    UNION ALL SELECT 'countries_filled', count(filled_country) - count(transaction_country) FROM repaired
    UNION ALL SELECT 'tenures_filled', count(filled_tenure) - count(customer_tenure_months) FROM repaired
    UNION ALL SELECT 'signs_fixed', count(*) FROM repaired WHERE filled_cents < 0
    UNION ALL SELECT 'amounts_scaled', count(*) FROM repaired WHERE was_scaled
    UNION ALL SELECT 'repeats_removed', count(*) - count(DISTINCT transaction_id) FROM repaired
    UNION ALL SELECT 'rows_out', count(*) FROM cleaned
    UNION ALL SELECT 'times_missing', count(*) FROM cleaned WHERE transaction_ts IS NULL
    UNION ALL SELECT 'countries_missing', count(*) FROM cleaned WHERE transaction_country IS NULL
    UNION ALL SELECT 'tenures_missing', count(*) FROM cleaned WHERE customer_tenure_months IS NULL
    UNION ALL SELECT 'categories_unknown', count(*) FROM cleaned WHERE merchant_category = 'Unknown'
"""

CLEANED_MISSING_VALUES_SQL = missing_values_sql(
    CLEAN_TRANSACTIONS_SQL, FLAT_SCHEMA.names
)

_PRIOR_DAYS_SQL = (
    "(FROM raw_transactions WHERE dt < (SELECT max(dt) FROM raw_transactions))"
)
_COLUMN_DIFFS_SQL = " UNION ALL ".join(
    f"""
    SELECT transaction_id, '{name}' AS column_name, was.{name}::VARCHAR AS old_value, now.{name}::VARCHAR AS new_value
    FROM was JOIN now USING (transaction_id) WHERE was.{name} IS DISTINCT FROM now.{name}"""
    for name in FLAT_SCHEMA.names
)

RESTATEMENTS_AFTER_NEW_DAY_SQL = f"""
    WITH was AS MATERIALIZED (WITH {cleaning_ctes(_PRIOR_DAYS_SQL)} FROM cleaned),
        now AS MATERIALIZED ({CLEAN_TRANSACTIONS_SQL})
    {_COLUMN_DIFFS_SQL}
"""

REPROCESS_WITH_CHANGED_RULE_SQL = f"""
    SELECT transaction_id, was.customer_id, was.amount AS old_amount, now.amount AS new_amount
    FROM ({CLEAN_TRANSACTIONS_SQL}) was JOIN (WITH {cleaning_ctes(factor=20)} FROM cleaned) now USING (transaction_id)
    WHERE was.amount IS DISTINCT FROM now.amount
"""
