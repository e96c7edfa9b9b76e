"""DuckDB SQL for the expected results of the warehouse loads."""

from cardsieve.queries.cleaning_sql import CLEAN_TRANSACTIONS_SQL
from cardsieve.queries.modelling_sql import (
    BUILD_DIM_CUSTOMER_SQL,
    BUILD_DIM_MERCHANT_SQL,
    surrogate_key_members_sql,
    fact_table_sql,
)
from cardsieve.schemas import FACT_TABLE, STAR_TABLE_SCHEMAS, primary_key


def _control_totals_sql(table: str) -> str:
    null_count_expr = " + ".join(
        f"count(*) - count(nullif({name}::VARCHAR, ''))"
        for name in STAR_TABLE_SCHEMAS[table].names
    )
    return f"""
        SELECT '{table}' AS table_name, count(*) AS row_count, count(DISTINCT {primary_key(table)}) AS distinct_keys,
            {null_count_expr} AS null_cells,
            {"sum(amount)" if table == FACT_TABLE else "NULL"}::DECIMAL(22, 2) AS amount_total
        FROM {table}"""


def _merge_dimension_sql(table: str, source_query: str) -> str:
    key = primary_key(table)
    return f"""
        WITH incoming AS ({source_query}), changed AS (FROM incoming EXCEPT FROM {table})
        SELECT *, if({key} IN (SELECT {key} FROM {table}), 'updated', 'inserted') AS change_kind FROM changed
        UNION ALL SELECT *, 'unchanged' FROM {table} ANTI JOIN changed USING ({key})"""


LOAD_WAREHOUSE_FULL_SQL = " UNION ALL ".join(
    map(_control_totals_sql, STAR_TABLE_SCHEMAS)
)

DAILY_WAREHOUSE_RUN_SQL = f"""
    WITH flat AS MATERIALIZED ({CLEAN_TRANSACTIONS_SQL}), incoming AS ({fact_table_sql("flat", keep_keys=True)})
    SELECT * FROM incoming UNION ALL SELECT * FROM wh_fact ANTI JOIN incoming USING (transaction_id)
"""

UPSERT_FACT_BATCHES_SQL = """
    SELECT * EXCLUDE (stage_id, load_date) REPLACE (round(amount, 2)::DECIMAL(12, 2) AS amount) FROM staged_fact
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_date DESC, stage_id DESC) = 1
    UNION ALL SELECT * FROM wh_fact ANTI JOIN staged_fact USING (transaction_id)
"""

RESUME_BATCH_LOADS_SQL = """
    WITH marked AS (
        SELECT *, transaction_id IN (SELECT transaction_id FROM wh_fact)
            OR load_date > min(load_date) OVER (PARTITION BY transaction_id) AS known
        FROM staged_fact
    ),
    batches AS (
        SELECT load_date, count(*) AS staged_rows, count(DISTINCT transaction_id) FILTER (known) AS replaced,
            count(DISTINCT transaction_id) FILTER (NOT known) AS inserted
        FROM marked GROUP BY load_date
    )
    SELECT *, ((SELECT count(*) FROM wh_fact) + sum(inserted) OVER (ORDER BY load_date))::BIGINT AS rows_after
    FROM batches
"""

GATED_FACT_LOAD_SQL = """
    WITH batches AS (
        SELECT load_date, count(*) AS staged_rows, count(*) FILTER (amount < 0) AS negative_amounts,
            count(*) - count(customer_id) AS null_customers, count(*) - count(DISTINCT transaction_id) AS repeated_ids,
            count(amount) AS amounts
        FROM staged_fact GROUP BY load_date
    ),
    verdicts AS (
        SELECT * EXCLUDE (amounts, usual), staged_rows BETWEEN usual / 2 AND usual * 2 AS volume_ok,
            volume_ok AND amounts > 0 AND negative_amounts + null_customers + repeated_ids = 0 AS loaded
        FROM (SELECT *, median(staged_rows) OVER () AS usual FROM batches)
    )
    SELECT *, (SELECT count(*) FROM wh_fact) + (
        SELECT count(DISTINCT transaction_id)
        FROM staged_fact ANTI JOIN wh_fact USING (transaction_id) JOIN verdicts earlier USING (load_date)
        WHERE earlier.loaded AND earlier.load_date <= this.load_date
    ) AS rows_after
    FROM verdicts this
"""

MERGE_CUSTOMER_DIMENSION_SQL = _merge_dimension_sql(
    "wh_customer", BUILD_DIM_CUSTOMER_SQL
)

MERGE_MERCHANT_DIMENSION_SQL = _merge_dimension_sql(
    "wh_merchant", BUILD_DIM_MERCHANT_SQL
)

EXTEND_DIMENSION_KEYS_SQL = surrogate_key_members_sql(keep_keys=True)
