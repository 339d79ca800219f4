WITH dated AS (
    SELECT
        source_file, period_start, date_raw,
        CASE
            WHEN regexp_full_match(date_raw, '[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_raw, '%Y-%m-%d')
            WHEN regexp_full_match(date_raw, '[1-9][0-9]{3}/[0-9]{2}/[0-9]{2}') THEN try_strptime(date_raw, '%Y/%m/%d')
            WHEN regexp_full_match(date_raw, '[0-9]{2}/[0-9]{2}/[1-9][0-9]{3}') THEN try_strptime(date_raw, '%d/%m/%Y')
        END AS filed_on
    FROM labelled_lines
    WHERE in_period_file AND period_start IS NOT NULL
)
SELECT
    source_file, period_start,
    count(*) - count(date_raw) AS missing_dates,
    count(date_raw) - count(filed_on) AS unreadable_dates,
    count(*) FILTER (filed_on >= period_start AND filed_on < period_start + INTERVAL 3 MONTH) AS inside_dates,
    count(filed_on) - inside_dates AS outside_dates
FROM dated
GROUP BY source_file, period_start
