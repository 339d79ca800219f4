SELECT
    source_file,
    CASE
        WHEN right(source_file, 4) NOT IN ('.csv', '.CSV') THEN 'not_csv'
        WHEN NOT in_period_file THEN 'no_period_folder'
        ELSE 'irregular_period'
    END AS reason,
    regexp_extract(mention, '[1-9][0-9]{3}') AS likely_year,
    regexp_extract(mention, '[1-4]T') AS likely_quarter,
    count(*) AS expense_lines,
    coalesce(sum(readable_amount), 0) AS amount
FROM (
    SELECT
        *,
        '/' || upper(regexp_replace(source_file, '[^/]*$', '')) AS folders,
        regexp_extract(
            folders, '(?s).*[^0-9]([1-4]T[-_ /]?[1-9][0-9]{3}|[1-9][0-9]{3}[-_ /]?[1-4]T)[^0-9]', 1
        ) AS mention
    FROM labelled_lines
    WHERE starts_with(account, '4') AND (NOT in_period_file OR period_start IS NULL)
)
WHERE mention <> ''
GROUP BY ALL
