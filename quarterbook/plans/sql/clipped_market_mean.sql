-- Each step keeps the rows within three deviations, and goes on only for periods that lost a row.
WITH RECURSIVE steps AS (
    SELECT year, quarter, amount, count(*) OVER (PARTITION BY year, quarter) AS operators, 0 AS rounds
    FROM publish_serving_tables
    UNION ALL
    SELECT year, quarter, amount, operators, rounds + 1
    FROM (
        SELECT *, coalesce(abs(amount - avg(amount) OVER market) > 3 * nullif(stddev(amount) OVER market, 0), false) far
        FROM steps
        WINDOW market AS (PARTITION BY year, quarter)
    )
    QUALIFY NOT far AND bool_or(far) OVER (PARTITION BY year, quarter)
)
SELECT
    year, quarter, operators, count(*) AS kept_operators, rounds,
    avg(amount) AS mean,
    coalesce(stddev_samp(amount), 0) AS stddev
FROM steps
GROUP BY year, quarter, operators, rounds
QUALIFY rounds = max(rounds) OVER (PARTITION BY year, quarter)
