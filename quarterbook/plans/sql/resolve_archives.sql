SELECT root_url, period, url AS archive_url FROM latest_periods WHERE is_zip
UNION ALL
SELECT root_url, period, url || arg_min(href, pos)
FROM latest_periods
JOIN extract_links ON page_url = url
WHERE NOT is_zip AND href LIKE '%.zip'
GROUP BY root_url, period, url
