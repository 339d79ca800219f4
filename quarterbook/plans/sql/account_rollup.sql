WITH prefixed AS (
    SELECT
        year, quarter, operator_id, a.amount,
        unnest(list_distinct([account[:1], account[:2], account[:3]])) AS account_prefix
    FROM filed_accounts a
    JOIN publish_serving_tables USING (source_file, operator_id)
    WHERE NOT is_subtotal
)
SELECT year, quarter, account_prefix, sum(amount) AS total, count(DISTINCT operator_id) AS operators
FROM prefixed
GROUP BY ALL
