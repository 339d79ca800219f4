WITH operator_rules AS (
    SELECT
        operator_id,
        unnest([
            reason,
            if(tax_id IS NULL, 'null_tax_id', NULL),
            if(legal_name IS NULL, 'null_legal_name', NULL),
            if(length(tax_id) > 14, 'long_tax_id', NULL),
            if(length(legal_name) > 255, 'long_legal_name', NULL),
            if(length(modality) > 100, 'long_modality', NULL),
            if(length(state) > 2, 'long_state', NULL)
        ]) AS rule
    FROM offered_operators
)
SELECT 'dim_operator' AS table_name, rule, '' AS source_file, operator_id FROM operator_rules WHERE rule IS NOT NULL
UNION ALL
SELECT 'fact_expense', unnest(rules), source_file, operator_id FROM offered_expenses
