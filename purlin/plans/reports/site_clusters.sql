-- The roofs that each roof reaches over shared installations.
WITH RECURSIVE pairs AS (
    SELECT roof_id, installation_id FROM site_models WHERE roof_id IS NOT NULL
    UNION
    SELECT roof_id, installation_id FROM loaded_roofs WHERE roof_id IS NOT NULL
), reach(origin, roof_id) AS (
    SELECT roof_id, roof_id FROM pairs
    UNION
    SELECT origin, other.roof_id
    FROM reach JOIN pairs USING (roof_id) JOIN pairs AS other USING (installation_id)
)
SELECT origin AS roof_id, min(reach.roof_id) AS site_id,
    count(DISTINCT reach.roof_id) AS roof_count,
    count(DISTINCT installation_id) AS installation_count
FROM reach JOIN pairs USING (roof_id)
GROUP BY origin
