WITH parts AS (
    SELECT year, quarter, 'expense' AS part, amount FROM clean_expense_lines
    UNION ALL SELECT year, quarter, 'rejected', amount FROM rejected_expenses
    UNION ALL SELECT year, quarter, 'discarded', amount FROM discarded_filings
    UNION ALL SELECT year, quarter, 'served', amount FROM publish_serving_tables
), periods AS (
    SELECT year, quarter, count(DISTINCT source_file) AS files, count(*) AS line_count
    FROM labelled_lines
    WHERE in_period_file
    GROUP BY ALL
)
SELECT
    year, quarter, files, line_count,
    count(*) FILTER (part = 'expense') AS expense_lines,
    coalesce(sum(amount) FILTER (part = 'expense'), 0) AS expense_total,
    coalesce(sum(amount) FILTER (part = 'rejected'), 0) AS rejected_total,
    coalesce(sum(amount) FILTER (part = 'discarded'), 0) AS discarded_total,
    coalesce(sum(amount) FILTER (part = 'served'), 0) AS served_total
FROM periods
LEFT JOIN parts USING (year, quarter)
GROUP BY ALL
