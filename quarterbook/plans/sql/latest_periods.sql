WITH candidates AS (
    SELECT
        root.page_url AS root_url, entry.page_url, entry.href,
        replace(root.href, '/', '') AS year,
        replace(replace(entry.href, '/', ''), '.zip', '') AS period
    FROM extract_links root
    JOIN extract_links entry ON entry.page_url = root.page_url || replace(root.href, '/', '') || '/'
    WHERE root.page_url LIKE '%/balancos/' AND regexp_full_match(year, '[0-9]+')
        AND contains(entry.href, year) AND regexp_matches(entry.href, '[Tt]')
), periods AS (
    SELECT *
    FROM candidates
    QUALIFY row_number() OVER (PARTITION BY root_url, period ORDER BY year DESC, href DESC) = 1
)
SELECT
    root_url, period,
    (row_number() OVER (PARTITION BY root_url ORDER BY year DESC, href DESC))::INTEGER AS pick_no,
    page_url || href AS url,
    lower(href) LIKE '%.zip' AS is_zip
FROM periods
QUALIFY pick_no <= 3
