-- Every registry row with its cleaned id and the verdict on its tax id.
WITH cleaned AS (
    SELECT
        * REPLACE (regexp_replace(split_part(coalesce(operator_id, ''), '.', 1), '[^0-9]', '', 'g') AS operator_id),
        regexp_replace(tax_id, '[^0-9]', '', 'g') AS tax_id_digits,
        [coalesce(try_cast(tax_id_digits[place] AS INTEGER), 0) FOR place IN range(1, 15)] AS digits
    FROM registry_rows
), weighted AS (
    SELECT
        *,
        list_dot_product(digits[:12], [5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2])::INTEGER % 11 AS first_rest,
        list_dot_product(digits[:13], [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2])::INTEGER % 11 AS second_rest
    FROM cleaned
)
SELECT
    * EXCLUDE (digits, first_rest, second_rest),
    CASE
        WHEN tax_id IS NULL THEN 'missing'
        WHEN length(tax_id_digits) <> 14 THEN 'length'
        WHEN list_min(digits) = list_max(digits) THEN 'same_digits'
        WHEN digits[13] <> if(first_rest < 2, 0, 11 - first_rest) THEN 'check_digit'
        WHEN digits[14] <> if(second_rest < 2, 0, 11 - second_rest) THEN 'check_digit'
        ELSE 'valid'
    END AS verdict
FROM weighted
