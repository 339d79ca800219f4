-- The serving rows of regular periods, with the quarter's first day and a running quarter number.
SELECT
    *,
    make_date(year::INTEGER, quarter[1]::INTEGER * 3 - 2, 1) AS period_start,
    year::INTEGER * 4 + quarter[1]::INTEGER AS quarter_no
FROM publish_serving_tables
WHERE regexp_full_match(period_label, '[1-4]T/[1-9][0-9]{3}')
