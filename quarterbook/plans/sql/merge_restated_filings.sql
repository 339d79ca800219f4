SELECT
    operator_id, year, quarter, source_file, amount,
    CASE
        WHEN NOT is_new THEN 'kept'
        WHEN bool_and(is_new) OVER (PARTITION BY operator_id, year, quarter) THEN 'inserted'
        ELSE 'updated'
    END AS outcome
FROM landed_detail
QUALIFY row_number() OVER (PARTITION BY operator_id, year, quarter ORDER BY landed_at DESC, source_file DESC) = 1
