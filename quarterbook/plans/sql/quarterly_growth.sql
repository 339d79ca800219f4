SELECT
    q.operator_id, q.period_start, q.amount,
    if(before.amount > 0, (q.amount - before.amount) / before.amount * 100, NULL) AS quarter_growth_pct,
    if(last_year.amount > 0, (q.amount - last_year.amount) / last_year.amount * 100, NULL) AS year_growth_pct,
    sum(q.amount) OVER four_quarters AS trailing_total,
    (count(*) OVER four_quarters)::INTEGER AS trailing_quarters
FROM served_quarters q
LEFT JOIN served_quarters before ON before.operator_id = q.operator_id AND before.quarter_no = q.quarter_no - 1
LEFT JOIN served_quarters last_year ON last_year.operator_id = q.operator_id AND last_year.quarter_no = q.quarter_no - 4
WINDOW four_quarters AS (PARTITION BY q.operator_id ORDER BY q.quarter_no RANGE 3 PRECEDING)
