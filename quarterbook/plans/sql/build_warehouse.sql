SELECT
    'dim_operator' AS table_name, count(*) AS offered_rows, count(*) - count(reason) AS stored_rows,
    count(reason) AS rejected_rows, NULL::DECIMAL(38, 2) AS total
FROM offered_operators
UNION ALL
SELECT
    'fact_expense', count(*), count(*) FILTER (len(rules) = 0), count(*) FILTER (len(rules) > 0),
    coalesce(sum(amount) FILTER (len(rules) = 0), 0)
FROM offered_expenses
UNION ALL
SELECT 'agg_operator_state', count(*), count(*), 0, coalesce(sum(total), 0)
FROM store_state_ranking
