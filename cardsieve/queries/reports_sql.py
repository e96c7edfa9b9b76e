"""DuckDB SQL equivalents of the rule evaluation and fraud exposure reports."""

from cardsieve.operators.signals import SIGNALS
from cardsieve.queries.cleaning_sql import CLEAN_TRANSACTIONS_SQL, cleaning_ctes
from cardsieve.queries.scoring_sql import (
    REASONS_EXPR,
    SIGNAL_USUAL_COUNTRY_SQL,
    fact_details_sql,
    scored,
)

_IS_FRAUD = "transaction_id IN (SELECT transaction_id FROM fraud_labels WHERE is_fraud) AS fraud"
_THRESHOLDS = "(SELECT unnest([1, 2, 3, 4]) AS threshold)"
_FRAUD_RATE_METRICS = "count(*) AS transactions, count(*) FILTER (fraud) AS frauds, 100 * avg(fraud::INT) AS fraud_rate"
_FRAUD_AMOUNT = (
    "coalesce(sum(amount) FILTER (fraud), 0)::DECIMAL(22, 2) AS fraud_amount"
)
_DETECTION_METRICS = """
    count(*) FILTER (alert) AS flagged, count(*) FILTER (alert AND fraud) AS caught,
    100 * avg(alert::INT) FILTER (fraud) AS detection_rate,
    100 * avg(alert::INT) FILTER (NOT fraud) AS false_positive_rate"""

LABELED_SCORES_CTE = (
    f"graded AS MATERIALIZED (SELECT *, {_IS_FRAUD} FROM {scored(fact_details_sql())})"
)
OUTCOMES_CTE = f"outcomes AS (SELECT *, {_IS_FRAUD} FROM {fact_details_sql()})"

EXPORTS_TO_DETECTION_REPORT_SQL = f"""
    WITH flat AS MATERIALIZED (
        SELECT *, transaction_ts AS ts, transaction_country AS country, channel AS channel_type
        FROM ({CLEAN_TRANSACTIONS_SQL})
    ),
    graded AS (SELECT *, {_IS_FRAUD} FROM {scored("flat")})
    SELECT threshold, count(transaction_id) AS transactions, {_DETECTION_METRICS}
    FROM (SELECT *, risk_score >= threshold AS alert FROM {_THRESHOLDS} LEFT JOIN graded ON true)
    GROUP BY threshold
"""

THRESHOLD_SWEEP_SQL = f"""
    WITH {LABELED_SCORES_CTE}
    SELECT threshold, count(*) FILTER (alert) AS flagged,
        count(*) FILTER (alert AND fraud) AS tp, count(*) FILTER (alert AND NOT fraud) AS fp,
        count(*) FILTER (NOT alert AND fraud) AS fn, count(*) FILTER (NOT alert AND NOT fraud) AS tn,
        100 * tp / nullif(tp + fn, 0) AS detection_rate, 100 * fp / nullif(fp + tn, 0) AS false_positive_rate,
        100 * tp / nullif(flagged, 0) AS precision_pct
    FROM (SELECT *, risk_score >= threshold AS alert FROM {_THRESHOLDS} LEFT JOIN graded ON true)
    GROUP BY threshold
"""

DETECTION_BY_FRAUD_TYPE_SQL = f"""
    WITH {LABELED_SCORES_CTE}
    SELECT coalesce(fraud_type, 'Unknown') AS fraud_type,
        count(DISTINCT transaction_id) FILTER (risk_score >= 2) AS caught, count(DISTINCT transaction_id) AS total,
        100 * caught / total AS detection_rate
    FROM graded JOIN fraud_labels USING (transaction_id) WHERE is_fraud GROUP BY 1
"""

SIGNAL_RELIABILITY_SQL = f"WITH {LABELED_SCORES_CTE} " + " UNION ALL ".join(f"""
    SELECT '{name}' AS signal_name, count(*) FILTER (fires) AS fired, count(*) FILTER (fires AND fraud) AS fired_frauds,
        100 * avg(fraud::INT) FILTER (fires) AS precision_pct, 100 * avg({name}) FILTER (fraud) AS recall_pct,
        avg(fraud::INT) FILTER (fires) / nullif(avg(fraud::INT), 0) AS lift,
        count(*) FILTER (fires AND risk_score = 2 AND fraud) AS frauds_lost,
        count(*) FILTER (fires AND risk_score = 2 AND NOT fraud) AS false_alarms_saved
    FROM (SELECT *, {name} = 1 AS fires FROM graded)""" for name in SIGNALS)

SIGNAL_COMBINATION_RATES_SQL = f"""
    WITH {LABELED_SCORES_CTE}
    SELECT *, 100 * frauds / nullif((SELECT count(*) FROM graded WHERE fraud), 0) AS share_of_fraud
    FROM (SELECT {", ".join(SIGNALS)}, {_FRAUD_RATE_METRICS} FROM graded GROUP BY ALL)
"""

MISSED_FRAUD_CASES_SQL = f"""
    WITH {LABELED_SCORES_CTE}
    SELECT transaction_id, customer_id, amount, min(fraud_type) AS fraud_type, risk_score,
        nullif({REASONS_EXPR}, '') AS only_signal
    FROM graded JOIN fraud_labels USING (transaction_id) WHERE is_fraud AND risk_score < 2 GROUP BY ALL
"""

CUSTOMER_FALSE_ALARM_RATES_SQL = f"""
    WITH {LABELED_SCORES_CTE},
    genuine AS (
        SELECT list(risk_score) AS scores FROM graded WHERE customer_id IS NOT NULL
        GROUP BY customer_id HAVING NOT bool_or(fraud)
    )
    SELECT threshold, count(n) AS genuine_customers, count(*) FILTER (n > 0) AS bothered_customers,
        coalesce(sum(n), 0)::BIGINT AS alerts, coalesce(max(n), 0) AS max_alerts,
        100 * avg((n > 0)::INT) AS bothered_pct
    FROM (
        SELECT threshold, len(list_filter(scores, lambda score: score >= threshold)) AS n
        FROM {_THRESHOLDS} LEFT JOIN genuine ON true
    )
    GROUP BY threshold
"""

SIGNAL_PARAMETER_SWEEP_SQL = f"""
    WITH {LABELED_SCORES_CTE},
    grid AS (
        SELECT *, unnest([1, 3, 6]) AS geo_hours
        FROM (SELECT *, unnest([3, 4, 5]) AS velocity_count FROM (SELECT unnest([3, 5, 8]) AS amount_factor))
    )
    SELECT amount_factor, velocity_count, geo_hours, {_DETECTION_METRICS}
    FROM (
        SELECT *, odd_hour + new_merchant_high_value + cnp
            + coalesce(amount > amount_factor * customer_median, false)::INT
            + coalesce(window_count >= velocity_count, false)::INT
            + coalesce(country <> previous_country AND gap_seconds <= 3600 * geo_hours, false)::INT >= 2 AS alert
        FROM grid LEFT JOIN graded ON true
    )
    GROUP BY ALL
"""

LOCATION_SIGNAL_COMPARISON_SQL = f"""
    WITH {LABELED_SCORES_CTE},
    located AS MATERIALIZED (
        FROM graded LEFT JOIN wh_customer USING (customer_id)
        JOIN (SELECT transaction_id, away FROM ({SIGNAL_USUAL_COUNTRY_SQL})) USING (transaction_id)
    )
""" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS definition, {_DETECTION_METRICS}
    FROM (SELECT fraud, risk_score - geo_mismatch + {signal_expr} >= 2 AS alert FROM located)"""
    for name, signal_expr in (
        ("none", "0"),
        ("previous_transaction", "geo_mismatch"),
        ("usual_country", "away"),
        ("home_country", "coalesce(country <> home_country, false)::INT"),
    )
)

FRAUDS_ALTERED_BY_CLEANING_SQL = f"""
    WITH {cleaning_ctes()}
    SELECT transaction_id, customer_id, (cents * 0.01)::DECIMAL(12, 2) AS raw_amount, final_amount AS amount,
        cents IS NULL AS was_filled, filled_cents < 0 AS was_negative, was_scaled, min(fraud_type) AS fraud_type
    FROM kept JOIN fraud_labels USING (transaction_id)
    WHERE is_fraud AND cents IS DISTINCT FROM final_amount * 100 GROUP BY ALL
"""

DAILY_RISK_TREND_SQL = f"""
    WITH {LABELED_SCORES_CTE},
    days AS (
        SELECT full_date, count(*) AS transactions, count(*) FILTER (risk_score >= 2) AS flagged,
            count(*) FILTER (fraud) AS frauds, count(*) FILTER (fraud AND risk_score >= 2) AS caught
        FROM graded WHERE full_date IS NOT NULL GROUP BY full_date
    )
    SELECT days.*, 100 * sum(past.flagged) / sum(past.transactions) AS flag_rate_7d,
        100 * sum(past.caught) / nullif(sum(past.frauds), 0) AS detection_rate_7d
    FROM days JOIN days past ON days.full_date - past.full_date BETWEEN 0 AND 6 GROUP BY ALL
"""

FRAUD_RATE_BY_CHANNEL_SQL = f"""
    WITH {OUTCOMES_CTE}
    SELECT coalesce(channel_type, 'Unknown') AS channel_type, {_FRAUD_RATE_METRICS}, {_FRAUD_AMOUNT} FROM outcomes GROUP BY 1
"""

CHANNEL_EXPOSURE_RATIOS_SQL = f"""
    WITH {OUTCOMES_CTE}, rates AS (SELECT channel_type, {_FRAUD_RATE_METRICS} FROM outcomes GROUP BY 1)
    SELECT one.channel_type, other.channel_type AS other_channel, one.fraud_rate, other.fraud_rate AS other_rate,
        one.fraud_rate / nullif(other.fraud_rate, 0) AS ratio
    FROM rates one JOIN rates other ON one.channel_type <> other.channel_type
"""

FRAUD_RATE_BY_CATEGORY_SQL = f"""
    WITH {OUTCOMES_CTE}
    SELECT *, (row_number() OVER (ORDER BY frauds / transactions DESC, category))::INT AS rate_rank
    FROM (
        SELECT coalesce(category, 'Unknown') AS category, {_FRAUD_RATE_METRICS}, {_FRAUD_AMOUNT}
        FROM outcomes LEFT JOIN wh_merchant USING (merchant_id) GROUP BY 1
    )
"""

FRAUD_RATE_BY_TIME_SQL = f"""
    WITH {OUTCOMES_CTE}
    SELECT breakdown, coalesce(bucket, 'Unknown') AS bucket, {_FRAUD_RATE_METRICS}
    FROM (
        SELECT 'hour' AS breakdown, strftime(ts, '%H') AS bucket, fraud FROM outcomes
        UNION ALL SELECT 'day_of_week', dayname(ts), fraud FROM outcomes
        UNION ALL SELECT 'weekend', CASE isodow(ts) > 5 WHEN true THEN 'weekend' WHEN false THEN 'weekday' END, fraud
            FROM outcomes
    )
    GROUP BY 1, 2
"""

FRAUD_RATE_BY_COUNTRY_SQL = f"""
    WITH {OUTCOMES_CTE} SELECT coalesce(country, 'Unknown') AS country, {_FRAUD_RATE_METRICS}, {_FRAUD_AMOUNT} FROM outcomes GROUP BY 1
"""

FRAUD_RATE_BY_AMOUNT_BAND_SQL = f"""
    WITH {OUTCOMES_CTE}
    SELECT CASE WHEN amount IS NULL THEN 'Unknown' WHEN amount >= 250 THEN '250_up' WHEN amount >= 100 THEN '100_to_250'
            WHEN amount >= 50 THEN '50_to_100' WHEN amount >= 20 THEN '20_to_50' ELSE 'under_20' END AS amount_band,
        {_FRAUD_RATE_METRICS}, {_FRAUD_AMOUNT}
    FROM outcomes GROUP BY 1
"""

RISK_EXPOSURE_ROLLUP_SQL = f"""
    WITH {OUTCOMES_CTE},
    classed AS (
        SELECT coalesce(risk_segment, 'Unknown') AS segment, coalesce(risk_tier, 'Unknown') AS tier, fraud, amount
        FROM outcomes LEFT JOIN wh_customer USING (customer_id) LEFT JOIN wh_merchant USING (merchant_id)
    )
    SELECT breakdown, segment AS risk_segment, tier AS risk_tier, {_FRAUD_RATE_METRICS},
        coalesce(sum(amount), 0)::DECIMAL(22, 2) AS amount_total, {_FRAUD_AMOUNT}
    FROM (
        SELECT 'both' AS breakdown, * FROM classed
        UNION ALL SELECT 'segment', segment, 'All', fraud, amount FROM classed
        UNION ALL SELECT 'tier', 'All', tier, fraud, amount FROM classed
        UNION ALL SELECT 'total', 'All', 'All', fraud, amount FROM classed
    )
    GROUP BY 1, 2, 3
"""
