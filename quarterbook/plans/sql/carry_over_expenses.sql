SELECT
    coalesce(final_id, s.operator_id) AS present_id, year, quarter,
    sum(amount) AS amount,
    count(final_id) AS former_ids,
    coalesce(sum(amount) FILTER (final_id IS NOT NULL), 0) AS carried_amount
FROM publish_serving_tables s
LEFT JOIN resolve_successor_ids USING (operator_id)
GROUP BY ALL
