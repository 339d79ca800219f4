WITH statements AS (
    SELECT operator_id, legal_name, modality, state, changed_at
    FROM cleaned_changes
    WHERE change_kind = 'upsert'
    QUALIFY change_id = max(change_id) OVER (PARTITION BY operator_id, changed_at)
    UNION ALL
    SELECT operator_id, legal_name, modality, state, NULL FROM dedup_registry
), versions AS (
    SELECT *, make_timestamp(epoch_us(changed_at)) AS valid_from
    FROM statements
    WHERE operator_id <> ''
    QUALIFY [legal_name, modality, state] IS DISTINCT FROM
        (lag([legal_name, modality, state]) OVER (PARTITION BY operator_id ORDER BY changed_at NULLS FIRST))
)
SELECT
    operator_id, (row_number() OVER timeline)::INTEGER AS version_no, legal_name, modality, state,
    valid_from, lead(valid_from) OVER timeline AS valid_to
FROM versions
WINDOW timeline AS (PARTITION BY operator_id ORDER BY valid_from NULLS FIRST)
