"""DuckDB SQL for the fraud signals and review queues, using one window over each customer's full history."""

from cardsieve.operators.signals import SIGNALS
from cardsieve.queries.cleaning_sql import mode_per_key_sql
from cardsieve.queries.loading_sql import UPSERT_FACT_BATCHES_SQL


def fact_details_sql(fact_table: str = "wh_fact") -> str:
    """Build a subquery that enriches fact rows with ``ts``, ``full_date``, ``country`` and ``channel_type``."""
    return f"""(
        SELECT *, strptime(date_id || ' ' || transaction_time, '%Y%m%d %H:%M:%S') AS ts,
            strptime(date_id, '%Y%m%d')::DATE AS full_date
        FROM {fact_table} LEFT JOIN wh_location USING (location_id) LEFT JOIN wh_channel USING (channel_id)
    )"""


def scored(source_sql: str) -> str:
    """Build a subquery that adds history features, signals and ``risk_score`` to enriched fact rows."""
    return f"""(
        SELECT *,
            coalesce(country <> previous_country AND gap_seconds <= 10800, false)::INT AS geo_mismatch,
            coalesce(amount > 5 * customer_median, false)::INT AS amount_anomaly,
            coalesce(hour(ts) <= 4, false)::INT AS odd_hour,
            coalesce(window_count >= 4, false)::INT AS velocity,
            coalesce(is_first AND amount > 3 * customer_median, false)::INT AS new_merchant_high_value,
            coalesce(channel_type ILIKE 'online', false)::INT AS cnp,
            {" + ".join(SIGNALS)} AS risk_score
        FROM (
            SELECT *, lag(country) OVER in_order AS previous_country,
                date_diff('second', lag(ts) OVER in_order, ts) AS gap_seconds,
                median(amount::DECIMAL(13, 3)) OVER (PARTITION BY customer_id) AS customer_median,
                if(ts IS NULL, NULL, count(*) OVER (
                    PARTITION BY customer_id ORDER BY ts RANGE BETWEEN INTERVAL 60 MINUTES PRECEDING AND CURRENT ROW
                )) AS window_count,
                merchant_id IS NOT NULL AND 1 = row_number() OVER (
                    PARTITION BY customer_id, merchant_id ORDER BY ts NULLS LAST, transaction_id
                ) AS is_first
            FROM {source_sql} WHERE customer_id IS NOT NULL
            WINDOW in_order AS (PARTITION BY customer_id ORDER BY ts NULLS LAST, transaction_id)
            UNION ALL BY NAME SELECT *, false AS is_first FROM {source_sql} WHERE customer_id IS NULL
        )
    )"""


SCORED_CTE = f"scored AS MATERIALIZED {scored(fact_details_sql())}"
REASONS_EXPR = (
    "concat_ws(',', "
    + ", ".join(f"if({name} = 1, '{name}', NULL)" for name in SIGNALS)
    + ")"
)

_HOME_MISMATCH_SQL = """(
    SELECT *, coalesce(country <> home_country, false)::INT AS home_mismatch
    FROM scored LEFT JOIN wh_customer USING (customer_id)
)"""

RISK_SCORES_SQL = f"WITH {SCORED_CTE} SELECT transaction_id, {', '.join(SIGNALS)}, risk_score FROM scored"

SIGNAL_GEO_MISMATCH_SQL = f"""
    WITH {SCORED_CTE} SELECT transaction_id, country, previous_country, gap_seconds, geo_mismatch FROM scored
"""

SIGNAL_AMOUNT_ANOMALY_SQL = f"WITH {SCORED_CTE} SELECT transaction_id, amount, customer_median, amount_anomaly FROM scored"

SIGNAL_VELOCITY_SQL = (
    f"WITH {SCORED_CTE} SELECT transaction_id, window_count, velocity FROM scored"
)

SIGNAL_NEW_MERCHANT_HIGH_VALUE_SQL = f"""
    WITH {SCORED_CTE} SELECT transaction_id, is_first, new_merchant_high_value FROM scored
"""

SINGLE_ROW_SIGNALS_SQL = f"WITH {SCORED_CTE} SELECT transaction_id, odd_hour, cnp, home_mismatch FROM {_HOME_MISMATCH_SQL}"

SIGNAL_USUAL_COUNTRY_SQL = f"""
    WITH located AS {fact_details_sql()},
    history AS (
        SELECT days.customer_id, days.full_date, past.country AS past_country
        FROM (SELECT DISTINCT customer_id, full_date FROM located) days
        JOIN located past ON past.customer_id = days.customer_id AND days.full_date - past.full_date BETWEEN 1 AND 30
    )
    SELECT transaction_id, country, value AS usual_country, coalesce(n, 0) AS history_rows,
        coalesce(country <> value, false)::INT AS away
    FROM located
    LEFT JOIN {mode_per_key_sql("history", "customer_id, full_date", "past_country")} USING (customer_id, full_date)
    LEFT JOIN (SELECT customer_id, full_date, count(past_country) AS n FROM history GROUP BY ALL)
        USING (customer_id, full_date)
"""

POINT_IN_TIME_AMOUNT_ANOMALY_SQL = """
    WITH history AS (
        SELECT days.customer_id, days.date_id, count(amount) AS n, median(amount::DECIMAL(13, 3)) AS prior_median
        FROM (SELECT DISTINCT customer_id, date_id FROM wh_fact) days
        JOIN wh_fact past ON past.customer_id = days.customer_id AND past.date_id < days.date_id
        GROUP BY ALL
    )
    SELECT transaction_id, coalesce(n, 0) AS history_rows, prior_median,
        coalesce(amount > 5 * prior_median, false)::INT AS amount_anomaly
    FROM wh_fact LEFT JOIN history USING (customer_id, date_id)
"""

SIGNAL_TRIGGER_RATES_SQL = f"WITH {SCORED_CTE} " + " UNION ALL ".join(f"""
    SELECT '{name}' AS signal_name, count(*) AS transactions, count(*) FILTER ({name} = 1) AS fired,
        100 * avg({name}) AS trigger_pct
    FROM {_HOME_MISMATCH_SQL}""" for name in (*SIGNALS, "home_mismatch"))

FLAGGED_TRANSACTIONS_SQL = f"""
    WITH {SCORED_CTE}
    SELECT transaction_id, customer_id, merchant_id, ts AS transaction_ts, amount, risk_score, {REASONS_EXPR} AS reasons
    FROM scored WHERE risk_score >= 2
"""

RESCORE_AFTER_LOAD_SQL = f"""
    WITH {SCORED_CTE}, loaded AS ({UPSERT_FACT_BATCHES_SQL})
    SELECT transaction_id, scored.risk_score AS old_score, rescored.risk_score AS new_score,
        new_score >= 2 AND coalesce(old_score, 0) < 2 AS newly_flagged
    FROM {scored(fact_details_sql("loaded"))} rescored LEFT JOIN scored USING (transaction_id)
    WHERE old_score IS DISTINCT FROM new_score
"""

ALERT_CASES_SQL = f"""
    WITH {SCORED_CTE},
    marked AS (
        SELECT *, customer_id IS NULL OR coalesce(ts - lag(ts) OVER in_order > INTERVAL 60 MINUTES, true) AS opens
        FROM scored WHERE risk_score >= 2
        WINDOW in_order AS (PARTITION BY customer_id ORDER BY ts, transaction_id)
    ),
    numbered AS (
        SELECT *, sum(opens::INT) OVER (PARTITION BY customer_id ORDER BY ts, transaction_id) AS case_no FROM marked
    )
    SELECT max(transaction_id) FILTER (opens) AS case_id, customer_id, min(ts) AS started, max(ts) AS ended,
        count(*) AS alerts, max(risk_score) AS max_score, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS amount_total
    FROM numbered GROUP BY customer_id, case_no
"""

MERCHANT_REVIEW_PRIORITIES_SQL = f"""
    WITH {SCORED_CTE},
    merchants AS (
        SELECT merchant_id, coalesce(category, 'Unknown') AS category, count(*) AS transactions,
            count(*) FILTER (risk_score >= 2) AS flagged,
            coalesce(sum(amount) FILTER (risk_score >= 2), 0)::DECIMAL(22, 2) AS flagged_amount
        FROM scored LEFT JOIN wh_merchant USING (merchant_id) WHERE merchant_id IS NOT NULL GROUP BY ALL
    )
    SELECT merchant_id, category,
        (row_number() OVER (PARTITION BY category ORDER BY flagged_amount DESC, merchant_id))::INT AS review_rank,
        transactions, flagged, flagged_amount
    FROM merchants WHERE flagged > 0 QUALIFY review_rank <= 10
"""

CUSTOMER_RISK_PROFILES_SQL = f"""
    WITH {SCORED_CTE}
    SELECT customer_id, risk_segment, count(*) AS transactions, count(DISTINCT merchant_id) AS merchants,
        customer_median AS median_amount, value AS usual_country, count(*) FILTER (risk_score >= 2) AS flagged,
        max(risk_score) AS max_score, max(ts) FILTER (risk_score >= 2) AS last_flagged
    FROM scored
    LEFT JOIN wh_customer USING (customer_id)
    LEFT JOIN {mode_per_key_sql("scored", "customer_id", "country")} USING (customer_id)
    WHERE customer_id IS NOT NULL GROUP BY ALL
"""
