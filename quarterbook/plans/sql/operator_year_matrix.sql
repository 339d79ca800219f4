SELECT
    operator_id, year::INTEGER AS year, legal_name,
    sum(amount) FILTER (quarter = '1T') AS q1,
    sum(amount) FILTER (quarter = '2T') AS q2,
    sum(amount) FILTER (quarter = '3T') AS q3,
    sum(amount) FILTER (quarter = '4T') AS q4,
    sum(amount) AS total
FROM served_quarters
GROUP BY ALL
