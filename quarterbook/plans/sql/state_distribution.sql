SELECT
    (row_number() OVER (ORDER BY total DESC, state NULLS FIRST))::INTEGER AS position,
    *,
    try_cast(
        ((total * 200)::HUGEINT + sign(total) * operators) // (2 * operators) * 0.01 AS DECIMAL(15, 2)
    ) AS mean_per_operator
FROM (
    SELECT state, sum(amount) AS total, count(DISTINCT operator_id) AS operators
    FROM load_expense_fact
    JOIN load_operator_dim USING (operator_id)
    GROUP BY state
)
QUALIFY position <= 5
