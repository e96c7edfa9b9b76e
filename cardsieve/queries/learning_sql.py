"""DuckDB SQL equivalent of greedy rule selection. The fitted models have no SQL equivalent."""

from cardsieve.queries.reports_sql import LABELED_SCORES_CTE

GREEDY_RULE_SELECTION_SQL = f"""
    WITH RECURSIVE {LABELED_SCORES_CTE},
    patterns AS MATERIALIZED (
        SELECT geo_mismatch + 2 * amount_anomaly + 4 * odd_hour + 8 * velocity + 16 * new_merchant_high_value
                + 32 * cnp AS mask,
            count(*) FILTER (fraud) AS frauds, count(*) FILTER (NOT fraud) AS genuine
        FROM graded GROUP BY 1
    ),
    matches AS MATERIALIZED (
        FROM patterns JOIN (SELECT range::INT AS candidate FROM range(1, 64)) ON mask & candidate = candidate
    ),
    chosen (round_no, rule_mask, new_frauds, new_false_alarms, total_frauds, total_false_alarms, covered) AS (
        SELECT 0, 0, 0::BIGINT, 0::BIGINT, 0::BIGINT, 0::BIGINT, []::INT[]
        UNION ALL
        SELECT round_no + 1, candidate, caught, alarms, total_frauds + caught, total_false_alarms + alarms,
            covered || masks
        FROM (
            SELECT round_no, candidate, total_frauds, total_false_alarms, covered, list(mask) AS masks,
                sum(frauds)::BIGINT AS caught, sum(genuine)::BIGINT AS alarms
            FROM chosen JOIN matches ON NOT list_contains(covered, mask) GROUP BY ALL
        )
        WHERE caught > 0 AND 50 * (total_false_alarms + alarms) <= (SELECT sum(genuine) FROM patterns)
        QUALIFY row_number() OVER (ORDER BY caught / (caught + alarms) DESC, caught DESC, candidate) = 1
    )
    SELECT * EXCLUDE (covered) FROM chosen WHERE round_no > 0
"""
