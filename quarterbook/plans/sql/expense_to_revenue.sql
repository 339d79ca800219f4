SELECT operator_id, year, quarter, amount AS expenses, revenue, if(revenue > 0, amount / revenue, NULL) AS ratio
FROM publish_serving_tables
LEFT JOIN (
    SELECT source_file, operator_id, sum(coalesce(readable_amount, 0)) AS revenue
    FROM labelled_lines
    WHERE starts_with(account, '3')
    GROUP BY ALL
) USING (source_file, operator_id)
