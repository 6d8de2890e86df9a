-- The site models whose set of outline corners also occurs under another roof id.
WITH corners AS (
    SELECT DISTINCT source_file_name, roof_id, date_created,
        [edge.startPoint.x + 0, edge.startPoint.y + 0, edge.startPoint.z + 0] AS corner
    FROM site_models,
        unnest(site_model.buildings) AS bs(building),
        unnest(building.mountingPlanes) AS ps(plane),
        unnest(plane.polygon.exteriorRing.edges) AS es(edge)
    WHERE roof_id IS NOT NULL AND len(list_filter(corner, lambda c: isfinite(c))) = 3
), models AS (
    SELECT source_file_name, roof_id, list_sort(list(corner)) AS geometry,
        any_value(CASE
            WHEN regexp_full_match(date_created, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\dZ')
                AND date_created >= '0001'
            THEN try_cast(date_created AS TIMESTAMPTZ)
        END) AS created_at
    FROM corners
    GROUP BY source_file_name, roof_id
)
SELECT source_file_name, roof_id, len(geometry)::INTEGER AS corner_count,
    count(DISTINCT roof_id) OVER (PARTITION BY geometry) AS roof_count,
    first_value(source_file_name) OVER (
        PARTITION BY geometry ORDER BY created_at NULLS LAST, source_file_name
    ) AS first_file
FROM models
QUALIFY roof_count > 1
