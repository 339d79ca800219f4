-- Without agg_id, whose values are arbitrary. The mean is rounded in whole cents.
SELECT
    legal_name, state,
    try_cast(sum(amount) AS DECIMAL(18, 2)) AS total,
    try_cast(
        ((sum(amount) * 200)::HUGEINT + sign(sum(amount)) * count(*)) // (2 * count(*)) * 0.01 AS DECIMAL(18, 2)
    ) AS mean,
    try_cast(coalesce(stddev_samp(amount), 0) AS DECIMAL(18, 2)) AS stddev,
    row_number() OVER (PARTITION BY state ORDER BY sum(amount) DESC, legal_name) AS state_rank
FROM consolidate_expenses
GROUP BY legal_name, state
