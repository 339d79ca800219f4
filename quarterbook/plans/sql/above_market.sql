WITH above AS (
    SELECT operator_id
    FROM load_expense_fact
    WINDOW market AS (PARTITION BY year, quarter)
    QUALIFY amount::DECIMAL(38, 2) * count(*) OVER market > sum(amount) OVER market
)
SELECT operator_id, legal_name, count(*) AS times_above
FROM above
JOIN load_operator_dim USING (operator_id)
GROUP BY ALL
HAVING count(*) >= 2
