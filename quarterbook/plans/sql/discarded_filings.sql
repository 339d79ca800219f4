SELECT
    d.source_file, operator_id, year, quarter, d.amount,
    s.source_file AS kept_file, s.amount AS kept_amount, d.amount - s.amount AS difference
FROM consolidate_expenses d
JOIN publish_serving_tables s USING (operator_id, year, quarter)
WHERE d.source_file <> s.source_file
