SELECT
    source_file,
    split_part(source_file, '/', -2) AS folder,
    split_part(upper(folder), 'T', 1) || 'T' AS quarter,
    split_part(upper(folder), 'T', 2) AS year,
    CASE WHEN regexp_full_match(quarter || year, '[1-4]T[1-9][0-9]{3}')
        THEN make_date(year::INTEGER, quarter[1]::INTEGER * 3 - 2, 1) END AS period_start
FROM landed_files
WHERE regexp_matches(source_file, '[Tt][^/]*/[^/]*\.(csv|CSV)$')
