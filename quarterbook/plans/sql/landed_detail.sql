-- The detail rows with their file's landing time, and whether that was on or after the backfill's cutoff.
SELECT *, landed_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00' AS is_new
FROM consolidate_expenses
JOIN (SELECT source_file, max(landed_at) AS landed_at FROM ledger_lines GROUP BY ALL) USING (source_file)
