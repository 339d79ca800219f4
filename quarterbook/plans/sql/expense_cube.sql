SELECT
    concat_ws(
        ',',
        if(grouping(s.state) = 0, 'state', NULL),
        if(grouping(s.modality) = 0, 'modality', NULL),
        if(grouping(s.period_label) = 0, 'period_label', NULL)
    ) AS grouped_by,
    coalesce(s.state, '*') AS state,
    coalesce(s.modality, '*') AS modality,
    coalesce(s.period_label, '*') AS period_label,
    count(*) AS row_count,
    count(DISTINCT tax_id) AS companies,
    sum(amount) AS total,
    avg(amount) AS mean
FROM publish_serving_tables s
GROUP BY CUBE (s.state, s.modality, s.period_label)
HAVING count(*) > 0
