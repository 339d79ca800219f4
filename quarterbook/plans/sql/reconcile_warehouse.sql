WITH owners AS (
    SELECT number, operator_id AS owner, tax_id FROM offered_operators WHERE reason IS NULL
), followed AS (
    SELECT
        d.operator_id, d.amount, owner,
        owner IS NULL OR abs(d.amount) >= 10000000000000
            OR NOT regexp_full_match(d.quarter || '/' || d.year, '[1-4]T/[1-9][0-9]{3}') AS is_rejected,
        s.source_file IS NOT NULL AS is_served
    FROM consolidate_expenses d
    LEFT JOIN publish_serving_tables s USING (source_file, operator_id)
    LEFT JOIN (SELECT tax_id, min_by(owner, number) AS owner FROM owners GROUP BY tax_id) o
        ON o.tax_id = d.tax_id_digits
), bookings AS (
    SELECT operator_id, if(is_served, 'served', 'discarded') AS kind, amount FROM followed
    UNION ALL SELECT operator_id, 'rejected', amount FROM followed WHERE is_rejected
    UNION ALL SELECT operator_id, 'out', amount FROM followed WHERE NOT is_rejected AND owner <> operator_id
    UNION ALL SELECT owner, 'in', amount FROM followed WHERE NOT is_rejected AND owner <> operator_id
    UNION ALL SELECT owner, 'stored', amount FROM load_expense_fact JOIN owners ON number = operator_id
)
SELECT
    operator_id,
    sum(if(kind = 'served', amount, 0)) AS served_total,
    sum(if(kind = 'discarded', amount, 0)) AS discarded_total,
    sum(if(kind = 'rejected', amount, 0)) AS rejected_total,
    sum(if(kind = 'out', amount, 0)) AS moved_out,
    sum(if(kind = 'in', amount, 0)) AS moved_in,
    sum(if(kind = 'stored', amount, 0)) AS warehouse_total
FROM bookings
GROUP BY ALL
