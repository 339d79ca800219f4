WITH ranked AS (
    SELECT
        *,
        sum(amount) OVER (PARTITION BY state, year, quarter) AS market_total,
        row_number() OVER largest_first AS place,
        sum(amount) OVER largest_first AS reached
    FROM publish_serving_tables
    WHERE amount > 0
    WINDOW largest_first AS (PARTITION BY state, year, quarter ORDER BY amount DESC, operator_id)
)
SELECT
    state, year, quarter,
    count(*) AS operators,
    sum(amount) AS total,
    sum(pow(amount / market_total, 2)) AS concentration,
    sum(amount) FILTER (place <= 5) / sum(amount) AS top_five_share,
    min(place) FILTER (reached * 5 >= market_total * 4) AS operators_for_80
FROM ranked
GROUP BY state, year, quarter
