"""DuckDB SQL equivalents of the star schema queries."""

from cardsieve.queries.cleaning_sql import mode_per_key_sql


def _surrogate_keys_sql(
    flat_table: str,
    source_col: str,
    dim_table: str,
    key_col: str,
    member_col: str,
    key_format: str,
    keep_keys: bool,
) -> str:
    existing_sql = f"(FROM {dim_table} WHERE {keep_keys})"
    max_key_sql = f"(SELECT coalesce(max(regexp_extract({key_col}, '[0-9]+')::BIGINT), 0) FROM {existing_sql})"
    return f"""(
        SELECT {key_col} AS member_id, {member_col} AS member_name, false AS is_new FROM {existing_sql}
        UNION ALL
        SELECT printf('{key_format}', {max_key_sql} + row_number() OVER (ORDER BY {source_col})), {source_col}, true
        FROM (SELECT {source_col} FROM {flat_table} WHERE {source_col} IS NOT NULL EXCEPT SELECT {member_col} FROM {existing_sql})
    )"""


def locations_sql(flat_table: str, keep_keys: bool) -> str:
    return _surrogate_keys_sql(
        flat_table,
        "transaction_country",
        "wh_location",
        "location_id",
        "country",
        "LOC%03d",
        keep_keys,
    )


def channels(flat_table: str, keep_keys: bool) -> str:
    return _surrogate_keys_sql(
        flat_table,
        "channel",
        "wh_channel",
        "channel_id",
        "channel_type",
        "CH%02d",
        keep_keys,
    )


def surrogate_key_members_sql(keep_keys: bool) -> str:
    return f"""
        SELECT 'location' AS dimension, * FROM {locations_sql("flat_transactions", keep_keys)}
        UNION ALL SELECT 'channel', * FROM {channels("flat_transactions", keep_keys)}"""


def fact_table_sql(flat_table: str, keep_keys: bool) -> str:
    return f"""
        SELECT transaction_id, customer_id, merchant_id, places.member_id AS location_id,
            ways.member_id AS channel_id, strftime(transaction_ts, '%Y%m%d') AS date_id,
            strftime(transaction_ts, '%H:%M:%S') AS transaction_time, amount
        FROM {flat_table}
        LEFT JOIN {locations_sql(flat_table, keep_keys)} places ON places.member_name = transaction_country
        LEFT JOIN {channels(flat_table, keep_keys)} ways ON ways.member_name = channel"""


BUILD_STAR_SCHEMA_SQL = fact_table_sql("flat_transactions", keep_keys=False)

BUILD_DIM_CUSTOMER_SQL = f"""
    SELECT customer_id, account.value AS account_type, home.value AS home_country, tenure_months,
        segment.value AS risk_segment
    FROM (
        SELECT customer_id,
            first(customer_tenure_months ORDER BY transaction_ts NULLS LAST, transaction_id)
                FILTER (customer_tenure_months IS NOT NULL) AS tenure_months
        FROM flat_transactions WHERE customer_id IS NOT NULL GROUP BY customer_id
    )
    LEFT JOIN {mode_per_key_sql("flat_transactions", "customer_id", "account_type")} account USING (customer_id)
    LEFT JOIN {mode_per_key_sql("flat_transactions", "customer_id", "customer_home_country")} home USING (customer_id)
    LEFT JOIN {mode_per_key_sql("flat_transactions", "customer_id", "customer_risk_segment")} segment USING (customer_id)
"""

BUILD_DIM_MERCHANT_SQL = f"""
    SELECT merchant_id, coalesce(trade.value, 'Unknown') AS category, tier.value AS risk_tier, place.value AS country
    FROM (SELECT DISTINCT merchant_id FROM flat_transactions WHERE merchant_id IS NOT NULL)
    LEFT JOIN {mode_per_key_sql("flat_transactions", "merchant_id", "merchant_category", "merchant_category <> 'Unknown'")}
        trade USING (merchant_id)
    LEFT JOIN {mode_per_key_sql("flat_transactions", "merchant_id", "merchant_risk_tier")} tier USING (merchant_id)
    LEFT JOIN {mode_per_key_sql("flat_transactions", "merchant_id", "transaction_country")} place USING (merchant_id)
"""

BUILD_LOCATION_CHANNEL_KEYS_SQL = (
    f"SELECT * EXCLUDE (is_new) FROM ({surrogate_key_members_sql(keep_keys=False)})"
)

BUILD_DIM_DATE_SQL = """
    SELECT strftime(full_date, '%Y%m%d') AS date_id, full_date, month(full_date)::INT AS month,
        quarter(full_date)::INT AS quarter, dayname(full_date) AS day_of_week, isodow(full_date) > 5 AS is_weekend
    FROM (SELECT DISTINCT transaction_ts::DATE AS full_date FROM flat_transactions WHERE transaction_ts IS NOT NULL)
"""

TRANSACTION_DETAIL_VIEW_SQL = """
    SELECT transaction_id, customer_id, merchant_id,
        strptime(date_id || ' ' || transaction_time, '%Y%m%d %H:%M:%S') AS transaction_ts, amount,
        account_type, home_country, tenure_months, risk_segment, category, risk_tier,
        wh_merchant.country AS merchant_country, wh_location.country, channel_type,
        month, quarter, day_of_week, is_weekend
    FROM wh_fact
    LEFT JOIN wh_customer USING (customer_id)
    LEFT JOIN wh_merchant USING (merchant_id)
    LEFT JOIN wh_location USING (location_id)
    LEFT JOIN wh_channel USING (channel_id)
    LEFT JOIN wh_date USING (date_id)
"""
