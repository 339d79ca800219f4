SELECT
    operator_id,
    (period_start + INTERVAL 3 MONTH)::DATE AS gap_start,
    (lead(period_start) OVER timeline - INTERVAL 3 MONTH)::DATE AS gap_end,
    lead(quarter_no) OVER timeline - quarter_no - 1 AS missing_quarters
FROM served_quarters
WINDOW timeline AS (PARTITION BY operator_id ORDER BY quarter_no)
QUALIFY missing_quarters > 0
