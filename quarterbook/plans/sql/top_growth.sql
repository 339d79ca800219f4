-- Growth is compared and rounded in whole numbers.
WITH pairs AS (
    SELECT
        operator_id, s.amount AS start_amount, e.amount AS end_amount,
        (s.amount * 100)::HUGEINT AS base,
        (e.amount * 100)::HUGEINT - base AS rise
    FROM load_expense_fact s
    JOIN load_expense_fact e USING (operator_id)
    WHERE s.period_start = DATE '2025-01-01' AND e.period_start = DATE '2025-07-01' AND s.amount > 0
)
SELECT
    (row_number() OVER (
        ORDER BY rise * 10_000_000_000_000_000_000_000 // base DESC, operator_id, start_amount, end_amount
    ))::INTEGER AS position,
    operator_id, legal_name, start_amount, end_amount,
    try_cast((rise * 20_000 + sign(rise) * base) // (2 * base) * 0.01 AS DECIMAL(10, 2)) AS growth_pct
FROM pairs
JOIN load_operator_dim USING (operator_id)
QUALIFY position <= 5
