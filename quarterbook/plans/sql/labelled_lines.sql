-- Every ledger line with its cleaned id, its amount (null if unreadable) and the period that its folder names.
SELECT
    source_file, line_no, account, amount_raw, date_raw, landed_at,
    operator_id AS raw_operator_id,
    regexp_replace(split_part(coalesce(operator_id, ''), '.', 1), '[^0-9]', '', 'g') AS operator_id,
    CASE WHEN regexp_full_match(number, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        THEN try_cast(number AS DECIMAL(18, 2)) END AS readable_amount,
    right(source_file, 4) IN ('.csv', '.CSV') AND contains(folder, 'T') AS in_period_file,
    split_part(folder, 'T', 2) AS year,
    split_part(folder, 'T', 1) || 'T' AS quarter,
    CASE WHEN regexp_full_match(quarter || year, '[1-4]T[1-9][0-9]{3}')
        THEN make_date(year::INTEGER, quarter[1]::INTEGER * 3 - 2, 1) END AS period_start
FROM (
    SELECT
        *,
        upper(split_part(source_file, '/', -2)) AS folder,
        trim(replace(replace(amount_raw, '.', ''), ',', '.'), E' \t\n\f\r' || chr(11)) AS number
    FROM ledger_lines
)
