SELECT
    operator_id,
    count(*)::INTEGER AS quarters,
    regr_slope(amount, distance) AS slope,
    (max(period_start) + INTERVAL 3 MONTH)::DATE AS next_start,
    regr_intercept(amount, distance) AS forecast
FROM (SELECT *, quarter_no - max(quarter_no) OVER (PARTITION BY operator_id) - 1 AS distance FROM served_quarters)
GROUP BY operator_id
HAVING count(*) >= 3
