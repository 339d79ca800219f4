SELECT
    legal_name, state,
    sum(amount) AS total,
    avg(amount) AS mean,
    coalesce(stddev_samp(amount), 0) AS stddev,
    row_number() OVER (ORDER BY sum(amount) DESC, legal_name, state) AS position
FROM consolidate_expenses
GROUP BY legal_name, state
