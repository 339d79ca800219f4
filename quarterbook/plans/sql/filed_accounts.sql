-- Each filing's amount per account, and whether another account of the filing lies below it.
WITH accounts AS (
    SELECT source_file, operator_id, regexp_replace(account, '[^0-9]', '', 'g') AS account, sum(amount) AS amount
    FROM clean_expense_lines
    GROUP BY ALL
)
SELECT
    *,
    EXISTS (
        SELECT 1
        FROM accounts below
        WHERE below.source_file = own.source_file AND below.operator_id = own.operator_id
            AND below.account LIKE own.account || '_%'
    ) AS is_subtotal
FROM accounts own
