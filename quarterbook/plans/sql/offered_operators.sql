-- The registry as offered to the warehouse, with the reason that keeps a row out, if any.
SELECT
    * REPLACE (regexp_replace(tax_id, '[^0-9]', '', 'g') AS tax_id),
    CASE
        WHEN number IS NULL THEN 'bad_key'
        WHEN row_no > min(row_no) OVER (PARTITION BY number) THEN 'duplicate_key'
    END AS reason
FROM (SELECT *, try_cast(operator_id AS INTEGER) AS number FROM dedup_registry)
