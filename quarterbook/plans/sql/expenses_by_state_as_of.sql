SELECT
    period_start,
    coalesce(v.state, 'BR') AS state,
    count(*) AS operators,
    sum(amount) AS total,
    count(*) FILTER (q.state <> coalesce(v.state, 'BR')) AS moved_operators
FROM served_quarters q
LEFT JOIN operator_attribute_history v
    ON v.operator_id = q.operator_id
    AND coalesce(valid_from, '-infinity') <= period_start
    AND coalesce(valid_to, 'infinity') > period_start
GROUP BY ALL
