WITH ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY quarter_no ORDER BY amount DESC) AS market_rank,
        sum(amount) OVER (PARTITION BY quarter_no) AS market_total
    FROM served_quarters
)
SELECT
    q.operator_id, q.period_start, q.amount, q.market_rank,
    if(q.market_total > 0, q.amount / q.market_total, NULL) AS market_share,
    before.market_rank - q.market_rank AS places_gained
FROM ranked q
LEFT JOIN ranked before ON before.operator_id = q.operator_id AND before.quarter_no = q.quarter_no - 1
