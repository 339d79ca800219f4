SELECT root_url, period, url, landing_folder
FROM (SELECT *, regexp_replace(root_url, '^https://', '') || period || '/' AS landing_folder FROM latest_periods)
WHERE NOT EXISTS (
    SELECT 1 FROM landed_files WHERE starts_with(source_file, landing_folder) AND source_file <> landing_folder
)
