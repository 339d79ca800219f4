WITH RECURSIVE holders AS (
    SELECT DISTINCT operator_id, tax_id_digits FROM judged_registry_rows WHERE verdict = 'valid' AND operator_id <> ''
), reach AS (
    SELECT operator_id, operator_id AS reached FROM dedup_registry WHERE operator_id <> ''
    UNION
    SELECT reach.operator_id, other.operator_id
    FROM reach
    JOIN holders own ON own.operator_id = reached
    JOIN holders other ON other.tax_id_digits = own.tax_id_digits
)
SELECT
    operator_id, group_id,
    count(*) OVER (PARTITION BY group_id) AS group_size,
    coalesce(sum(total) OVER (PARTITION BY group_id), 0) AS group_total
FROM (SELECT operator_id, min(reached) AS group_id FROM reach GROUP BY ALL)
LEFT JOIN (SELECT operator_id, sum(amount) AS total FROM publish_serving_tables GROUP BY ALL) USING (operator_id)
