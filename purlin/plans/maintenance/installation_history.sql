-- The periods in which one roof and version was in force for an installation.
WITH dated AS (
    SELECT *, CASE
        WHEN regexp_full_match(date_created, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ')
            AND date_created >= '0001'
        THEN try_cast(date_created AS TIMESTAMPTZ)
    END AS created_at
    FROM site_models
), kept AS (
    SELECT * FROM dated
    WHERE installation_id IS NOT NULL AND created_at IS NOT NULL
    QUALIFY source_file_name = max(source_file_name) OVER (PARTITION BY installation_id, created_at)
), flagged AS (
    SELECT *, row_number() OVER in_order = 1
        OR roof_id IS DISTINCT FROM lag(roof_id) OVER in_order
        OR version IS DISTINCT FROM lag(version) OVER in_order AS starts
    FROM kept
    WINDOW in_order AS (PARTITION BY installation_id ORDER BY created_at)
), numbered AS (
    SELECT *, sum(starts::INTEGER) OVER (PARTITION BY installation_id ORDER BY created_at) AS period
    FROM flagged
), periods AS (
    SELECT installation_id, roof_id, version, min(created_at) AS valid_from,
        arg_min(source_file_name, created_at) AS source_file_name, count(*) AS model_count
    FROM numbered
    GROUP BY installation_id, period, roof_id, version
)
SELECT installation_id, valid_from,
    lead(valid_from) OVER (PARTITION BY installation_id ORDER BY valid_from) AS valid_to,
    roof_id, version, source_file_name, model_count, valid_to IS NULL AS is_current
FROM periods
