"""DuckDB SQL reference implementations of the profiling queries and data quality checks."""

from cardsieve.queries.checks import KEYS
from cardsieve.queries.cleaning_sql import (
    EXPORT_RECORDS_CTES,
    conformed_rows_sql,
    missing_values_sql,
    trim_sql,
)
from cardsieve.schemas import (
    CATEGORICALS,
    DIMENSION_SCHEMAS,
    DOMAINS,
    EXPORT_SCHEMA,
    primary_key,
)

_UNPIVOT_CATEGORICALS_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, raw.dt, raw.amount, raw.{name} AS spelling, conformed.{name} AS value,
        conformed.{name} IN {DOMAINS[name]} AS expected
    FROM raw_transactions raw JOIN conformed USING (row_id)""" for name in CATEGORICALS)
_CELLS_CTES = f"conformed AS MATERIALIZED {conformed_rows_sql()}, cells AS MATERIALIZED ({_UNPIVOT_CATEGORICALS_SQL})"

EXPORT_FILE_AUDIT_SQL = f"""
    WITH {EXPORT_RECORDS_CTES}
    SELECT file_path, split_part(file_path, '/', 2)[4:]::DATE AS dt, count(line_text) AS records,
        count(*) FILTER (fault = 'wrong_field_count') AS wrong_field_count,
        count(*) FILTER (fault = 'bad_number') AS bad_numbers,
        CASE WHEN count(line_text) = 0 THEN 'empty' WHEN count(fault) > 0 THEN 'damaged' ELSE 'ok' END AS status
    FROM (SELECT DISTINCT file_path FROM export_lines) LEFT JOIN records USING (file_path)
    GROUP BY file_path
"""

DAILY_VOLUME_CHECK_SQL = """
    WITH delivered AS (SELECT dt, count(*) AS n FROM raw_transactions GROUP BY dt),
        calendar AS (SELECT unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY))::DATE AS dt FROM delivered)
    SELECT *, CASE WHEN row_count = 0 THEN 'missing' WHEN 2 * row_count < median_count THEN 'low'
        WHEN row_count > 2 * median_count THEN 'high' ELSE 'ok' END AS status
    FROM (
        SELECT dt, coalesce(n, 0) AS row_count, (SELECT median(n) FROM delivered) AS median_count
        FROM calendar LEFT JOIN delivered USING (dt)
    )
"""

PROFILE_MISSING_VALUES_SQL = missing_values_sql(
    conformed_rows_sql(), EXPORT_SCHEMA.names
)

PROFILE_CATEGORY_VALUES_SQL = f"""
    WITH {_CELLS_CTES}
    SELECT column_name, value AS canonical, count(*) AS row_count, count(DISTINCT spelling) AS spellings,
        min(dt) AS first_dt, expected
    FROM cells WHERE value IS NOT NULL GROUP BY ALL
"""

UNPARSED_TIMESTAMP_SHAPES_SQL = f"""
    SELECT dt, translate({trim_sql("transaction_datetime")}, '012345678', '999999999') AS shape,
        count(*) AS row_count, arg_min(transaction_datetime, row_id) AS example
    FROM {conformed_rows_sql()} WHERE transaction_datetime IS NOT NULL AND transaction_ts IS NULL GROUP BY ALL
"""

DAILY_PROFILE_DRIFT_SQL = f"""
    WITH {_CELLS_CTES},
    counts AS (SELECT column_name, value, dt, count(*) AS n FROM cells GROUP BY ALL),
    paired AS (
        SELECT days.dt, column_name, value, sum(if(counts.dt = days.dt, n, 0)) AS today,
            sum(if(counts.dt < days.dt, n, 0)) AS earlier
        FROM (SELECT DISTINCT dt FROM counts WHERE dt > (SELECT min(dt) FROM counts)) days
        JOIN counts ON counts.dt <= days.dt
        GROUP BY ALL
    ),
    shares AS (
        SELECT *, today / sum(today) OVER w AS p, earlier / sum(earlier) OVER w AS q
        FROM paired WINDOW w AS (PARTITION BY dt, column_name)
    )
    SELECT dt, column_name, sum(abs(p - q)) / 2 AS distance, count(value) FILTER (earlier = 0) AS new_values,
        100 * sum(if(value IS NULL, p, 0)) AS missing_pct, 100 * sum(if(value IS NULL, q, 0)) AS earlier_missing_pct
    FROM shares GROUP BY ALL
"""

AMOUNT_MISSINGNESS_TEST_SQL = f"""
    WITH {_CELLS_CTES},
    observed AS (
        SELECT column_name, count(*) AS n, count(amount) AS known, count(*) - count(amount) AS absent
        FROM cells GROUP BY column_name, value
    ),
    compared AS (
        SELECT *, nullif(n * sum(known) OVER w / sum(n) OVER w, 0) AS expected_known,
            nullif(n * sum(absent) OVER w / sum(n) OVER w, 0) AS expected_absent
        FROM observed WINDOW w AS (PARTITION BY column_name)
    )
    SELECT column_name, count(n) AS distinct_values,
        sum((known - expected_known) ^ 2 / expected_known + (absent - expected_absent) ^ 2 / expected_absent)
            AS chi_square,
        count(n) - 1 AS degrees_of_freedom
    FROM (SELECT unnest({list(CATEGORICALS)}) AS column_name) LEFT JOIN compared USING (column_name) GROUP BY ALL
"""

WAREHOUSE_QUALITY_CHECK_SQL = """
    WITH days AS (
        SELECT count(*) AS n, median(count(*)) OVER () AS usual FROM wh_fact WHERE date_id IS NOT NULL GROUP BY date_id
    )
    SELECT 'min_amount' AS check_name, min(amount)::DECIMAL(22, 2) AS check_value,
        coalesce(min(amount) >= 0, false) AS passed
    FROM wh_fact
    UNION ALL SELECT 'null_customer_id', count(*), count(*) = 0 FROM wh_fact WHERE customer_id IS NULL
    UNION ALL SELECT 'daily_row_count', count(*), count(*) = 0 FROM days WHERE n NOT BETWEEN usual / 2 AND usual * 2
"""

DUPLICATE_KEY_REPORT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, coalesce(sum(n), 0)::BIGINT AS row_count, count(*) AS distinct_keys,
        count(*) FILTER (n > 1) AS repeated_keys, coalesce(max(n), 0) AS max_copies, repeated_keys = 0 AS passed
    FROM (SELECT count(*) AS n FROM {table} GROUP BY {", ".join(key)})"""
    for table, key in KEYS.items()
)


def _orphan_keys_sql(fact: str, dimension: str) -> str:
    key = primary_key(dimension)
    return f"""
        SELECT '{fact}' AS table_name, '{key}' AS foreign_key, count(*) - count({key}) AS null_rows,
            count({key}) AS orphan_rows, count(DISTINCT {key}) AS orphan_keys, orphan_rows = 0 AS passed
        FROM {fact} ANTI JOIN {dimension} USING ({key})"""


ORPHAN_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    _orphan_keys_sql(fact, dimension)
    for fact in ("wh_fact", "staged_fact")
    for dimension in DIMENSION_SCHEMAS
)

NEW_DIMENSION_MEMBERS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{entity}' AS dimension, {entity}_id AS member_id, count(*) AS transactions, min(transaction_ts) AS first_seen,
        sum(amount)::DECIMAL(22, 2) AS amount_total
    FROM flat_transactions ANTI JOIN wh_{entity} USING ({entity}_id) WHERE {entity}_id IS NOT NULL GROUP BY {entity}_id"""
    for entity in ("customer", "merchant")
)

CUSTOMER_ATTRIBUTE_CONFLICTS_SQL = " UNION ALL ".join(
    f"""
    SELECT customer_id, '{name}' AS attribute, count(DISTINCT {name}) AS distinct_values, count({name}) AS known_rows,
        known_rows - list_max(map_values(histogram({name})))::BIGINT AS minority_rows
    FROM flat_transactions WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING distinct_values > 1"""
    for name in (
        "account_type",
        "customer_home_country",
        "customer_tenure_months",
        "customer_risk_segment",
    )
)

CONFLICTING_LABELS_SQL = """
    SELECT transaction_id, count(*) FILTER (is_fraud) AS confirmed, count(*) FILTER (NOT is_fraud) AS cleared,
        count(DISTINCT fraud_type) FILTER (is_fraud) AS fraud_types
    FROM fraud_labels GROUP BY transaction_id HAVING count(DISTINCT is_fraud) > 1 OR fraud_types > 1
"""
