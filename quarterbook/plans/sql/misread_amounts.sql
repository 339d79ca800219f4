WITH judged AS (
    SELECT
        *,
        regexp_full_match(amount_raw, '\s*[+-]?[0-9]*\.[0-9]+([eE][+-]?[0-9]+)?\s*')
            AND NOT regexp_full_match(amount_raw, '\s*[+-]?[1-9][0-9]{0,2}\.[0-9]{3}\s*') AS misread
    FROM labelled_lines
)
SELECT
    source_file, operator_id, year, quarter,
    count(*) FILTER (misread) AS misread_lines,
    coalesce(sum(readable_amount), 0) AS amount,
    coalesce(sum(if(misread, try_cast(amount_raw AS DECIMAL(18, 2)), readable_amount)), 0) AS likely_amount
FROM judged
WHERE in_period_file AND starts_with(account, '4')
GROUP BY ALL
HAVING misread_lines > 0
