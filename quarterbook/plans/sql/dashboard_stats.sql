SELECT
    'overall' AS section, 1 AS position, NULL::VARCHAR AS name, NULL::VARCHAR AS tax_id,
    coalesce(sum(amount), 0) AS total, coalesce(avg(amount), 0) AS mean
FROM publish_serving_tables
UNION ALL
SELECT 'operator', (row_number() OVER (ORDER BY total DESC, tax_id))::INTEGER AS place, legal_name, tax_id, total, NULL
FROM operator_totals
QUALIFY place <= 5
UNION ALL
SELECT 'state', (row_number() OVER (ORDER BY total DESC, state))::INTEGER AS place, state, NULL, total, NULL
FROM (SELECT state, sum(amount) AS total FROM publish_serving_tables GROUP BY state)
QUALIFY place <= 5
