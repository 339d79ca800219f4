-- Without expense_id, whose values are arbitrary.
SELECT
    number AS operator_id,
    o.year::INTEGER AS year,
    quarter,
    make_date(o.year::INTEGER, quarter[1]::INTEGER * 3 - 2, 1) AS period_start,
    amount::DECIMAL(15, 2) AS amount
FROM offered_expenses o
WHERE len(rules) = 0
