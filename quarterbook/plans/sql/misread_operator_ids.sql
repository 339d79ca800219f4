WITH spellings AS (
    SELECT raw_operator_id, operator_id, count(*) AS expense_lines, coalesce(sum(readable_amount), 0) AS amount
    FROM labelled_lines
    WHERE in_period_file AND starts_with(account, '4') AND operator_id NOT IN (SELECT operator_id FROM dedup_registry)
    GROUP BY ALL
), readings AS (
    SELECT *, unnest([raw_operator_id, regexp_replace(raw_operator_id, '\.0+\s*$', '')]) AS reading FROM spellings
)
SELECT raw_operator_id, s.operator_id, min(r.operator_id) AS likely_operator_id, expense_lines, amount
FROM readings s
JOIN dedup_registry r ON ltrim(r.operator_id, '0') = ltrim(regexp_replace(reading, '[^0-9]', '', 'g'), '0')
WHERE ltrim(r.operator_id, '0') <> ''
    AND regexp_full_match(reading, '[^.]*|[^0-9.]*[0-9]{1,3}(\.[0-9]{3})+([^0-9.][^.]*)?')
GROUP BY ALL
HAVING count(DISTINCT r.operator_id) = 1
