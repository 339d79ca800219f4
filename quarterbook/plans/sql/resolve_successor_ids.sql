WITH RECURSIVE successors AS (
    SELECT operator_id, new_operator_id AS successor
    FROM cleaned_changes
    WHERE change_kind = 'renumber' AND operator_id <> '' AND new_operator_id <> ''
    QUALIFY row_number() OVER (PARTITION BY operator_id ORDER BY changed_at DESC, change_id DESC) = 1
), walks AS (
    SELECT operator_id, successor AS reached, [operator_id] AS passed FROM successors
    UNION ALL
    SELECT walks.operator_id, successor, list_append(passed, reached)
    FROM walks
    JOIN successors ON successors.operator_id = reached
    WHERE NOT list_contains(passed, reached)
)
SELECT operator_id, reached AS final_id, len(passed)::INTEGER AS hops, coalesce(total, 0) AS total
FROM successors
LEFT JOIN (SELECT * FROM walks WHERE reached NOT IN (SELECT operator_id FROM successors)) USING (operator_id)
LEFT JOIN (SELECT operator_id, sum(amount) AS total FROM publish_serving_tables GROUP BY ALL) USING (operator_id)
