"""DuckDB SQL for the expected result of each streaming job after all input has been processed."""

from cardsieve.queries.cleaning_sql import conformed_rows_sql
from cardsieve.queries.loading_sql import UPSERT_FACT_BATCHES_SQL
from cardsieve.queries.scoring_sql import fact_details_sql
from cardsieve.schemas import FLAT_SCHEMA

_FIRST_DELIVERIES_SQL = """(
    FROM raw_transactions QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY dt, row_id) = 1
)"""

STREAM_LAND_EXPORTS_SQL = f"""
    SELECT row_id, dt, {", ".join(FLAT_SCHEMA.names)}
    FROM (SELECT * REPLACE (amount::DECIMAL(12, 2) AS amount) FROM {conformed_rows_sql()})
"""

STREAM_DEDUPE_TRANSACTIONS_SQL = f"""
    SELECT transaction_id, row_id, dt, customer_id, merchant_id, transaction_datetime, amount FROM {_FIRST_DELIVERIES_SQL}
"""

STREAM_QUALITY_MONITOR_SQL = f"""
    SELECT dt, count(*) AS row_count, count(*) - count(customer_id) AS null_customers,
        count(*) - count(amount) AS null_amounts, count(*) FILTER (amount < 0) AS negative_amounts,
        count(*) - count(transaction_ts) AS unreadable_times, count(*) FILTER (transaction_ts < dt) AS late_rows,
        null_customers + negative_amounts = 0 AS passed
    FROM {conformed_rows_sql()} GROUP BY dt
"""

STREAM_FACT_UPSERT_SQL = f"""
    SELECT coalesce(date_id, 'Unknown') AS date_id, count(*) AS transactions,
        coalesce(sum(amount), 0)::DECIMAL(22, 2) AS amount_total
    FROM ({UPSERT_FACT_BATCHES_SQL}) GROUP BY 1
"""

STREAM_BASELINE_SIGNALS_SQL = f"""
    SELECT stage_id, transaction_id, coalesce(amount > 5 * usual, false)::INT AS amount_anomaly,
        coalesce(amount > 3 * usual AND merchant_id IS NOT NULL AND visits IS NULL, false)::INT
            AS new_merchant_high_value,
        coalesce(hour(ts) <= 4, false)::INT AS odd_hour, coalesce(channel_type ILIKE 'online', false)::INT AS cnp,
        amount_anomaly + new_merchant_high_value + odd_hour + cnp AS provisional_score
    FROM {fact_details_sql("staged_fact")}
    LEFT JOIN (SELECT customer_id, median(amount::DECIMAL(13, 3)) AS usual FROM wh_fact GROUP BY ALL)
        USING (customer_id)
    LEFT JOIN (SELECT customer_id, merchant_id, count(*) AS visits FROM wh_fact GROUP BY ALL)
        USING (customer_id, merchant_id)
"""

STREAM_VELOCITY_ALERTS_SQL = f"""
    SELECT transaction_id, customer_id, transaction_ts FROM {conformed_rows_sql(_FIRST_DELIVERIES_SQL)}
    WHERE customer_id IS NOT NULL AND transaction_ts IS NOT NULL
    QUALIFY 4 <= count(*) OVER (
        PARTITION BY customer_id ORDER BY transaction_ts RANGE BETWEEN INTERVAL 60 MINUTES PRECEDING AND CURRENT ROW
    )
"""

STREAM_GEO_ALERTS_SQL = f"""
    SELECT transaction_id, customer_id, lag(transaction_id) OVER in_order AS previous_transaction_id, country,
        lag(country) OVER in_order AS previous_country, date_diff('second', lag(ts) OVER in_order, ts) AS gap_seconds
    FROM {fact_details_sql()} WHERE customer_id IS NOT NULL AND ts IS NOT NULL
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY ts, transaction_id)
    QUALIFY country <> previous_country AND gap_seconds <= 10800
"""
