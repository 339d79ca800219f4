SELECT
    modality, year, quarter, operators,
    amounts[(operators * 25 + 99) // 100] AS p25,
    amounts[(operators * 50 + 99) // 100] AS p50,
    amounts[(operators * 75 + 99) // 100] AS p75,
    amounts[(operators * 95 + 99) // 100] AS p95
FROM (
    SELECT modality, year, quarter, count(*) AS operators, list(amount ORDER BY amount) AS amounts
    FROM publish_serving_tables
    GROUP BY ALL
)
