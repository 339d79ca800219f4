SELECT *, validated_rows - serving_rows AS duplicates_removed,
    (SELECT legal_name FROM operator_state_report WHERE position = 1) AS leader_name,
    (SELECT total FROM operator_state_report WHERE position = 1) AS leader_total
FROM (
    SELECT
        (SELECT count(*) FROM dedup_registry) AS registry_operators,
        (SELECT count(*) FROM file_totals) AS summed_rows,
        (SELECT count(*) FROM consolidate_expenses) AS validated_rows,
        (SELECT count(*) FROM publish_serving_tables) AS serving_rows
)
