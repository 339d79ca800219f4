SELECT
    tax_id,
    (row_number() OVER (PARTITION BY tax_id ORDER BY s.year, quarter))::INTEGER AS position,
    CASE WHEN regexp_full_match(s.year, '[0-9]{1,9}') THEN s.year::INTEGER END AS year,
    quarter, period_label,
    sum(amount) AS amount
FROM publish_serving_tables s
GROUP BY tax_id, s.year, quarter, period_label
