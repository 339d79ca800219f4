-- Each served operator's total, once per search field, with the text that the field looks at.
WITH operators AS (
    SELECT operator_id, tax_id, legal_name, state, sum(amount) AS amount
    FROM publish_serving_tables
    GROUP BY ALL
), texts AS (
    SELECT
        *,
        unnest(['razao', 'cnpj', 'uf', 'registro', 'geral']) AS search_field,
        unnest([legal_name, translate(tax_id, './-', ''), state, operator_id, legal_name]) AS text
    FROM operators
)
SELECT * REPLACE (translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text)
FROM texts
