SELECT
    legal_name, state,
    count(*) AS row_count,
    count(*) FILTER (is_new) AS new_rows,
    sum(amount) AS total,
    avg(amount) AS mean,
    coalesce(stddev_samp(amount), 0) AS stddev
FROM landed_detail
GROUP BY ALL
