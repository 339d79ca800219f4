WITH RECURSIVE above AS (
    SELECT operator_id, period_start
    FROM served_quarters
    WINDOW market AS (PARTITION BY period_start)
    QUALIFY amount * count(*) OVER market > sum(amount) OVER market
), runs AS (
    SELECT operator_id, 1 AS quarters, period_start AS first_start, period_start AS last_start FROM above
    UNION ALL
    SELECT runs.operator_id, quarters + 1, first_start, period_start
    FROM runs
    JOIN above ON above.operator_id = runs.operator_id AND period_start = last_start + INTERVAL 3 MONTH
)
SELECT *
FROM runs
WHERE quarters >= 2
QUALIFY row_number() OVER (PARTITION BY operator_id ORDER BY quarters DESC, first_start) = 1
