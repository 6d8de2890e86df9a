-- The newest row of each roof among the loaded roofs and the archive.
WITH candidates AS (
    SELECT roof_id, source_file_name, installation_id, version, date_created, false AS is_change
    FROM loaded_roofs
    UNION ALL
    SELECT roof_id, source_file_name, installation_id, version, date_created, true
    FROM site_models
), dated AS (
    SELECT *, CASE
        WHEN regexp_full_match(date_created, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ')
            AND date_created >= '0001'
        THEN try_cast(date_created AS TIMESTAMPTZ)
    END AS created_at
    FROM candidates
)
SELECT roof_id, source_file_name, installation_id, version, date_created, CASE
    WHEN bool_and(is_change) OVER (PARTITION BY roof_id) THEN 'inserted'
    WHEN is_change THEN 'updated'
    ELSE 'kept'
END AS action
FROM dated
WHERE roof_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY roof_id
    ORDER BY created_at DESC NULLS LAST, is_change DESC, source_file_name DESC
) = 1
