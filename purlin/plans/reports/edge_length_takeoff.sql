-- The metres of each kind of edge per model, with every segment counted once.
WITH lengths(unit, metres) AS (VALUES ('inch', 0.0254::DOUBLE), ('foot', 0.3048), ('meter', 1)),
used AS (
    SELECT *,
        [start_point_x + 0, start_point_y + 0, start_point_z + 0] AS s,
        [end_point_x + 0, end_point_y + 0, end_point_z + 0] AS e
    FROM loaded_edges
    WHERE len(list_filter(s || e, lambda c: isfinite(c))) = 6 AND s <> e
), segments AS (
    SELECT DISTINCT source_file_name, least(s, e) AS low, greatest(s, e) AS high,
        CASE WHEN lower(edge_condition) NOT IN ('none', 'null') THEN edge_condition END
            AS edge_condition
    FROM used
), scales AS (
    SELECT DISTINCT source_file_name, metres
    FROM loaded_roofs JOIN lengths ON unit = lower(site_model_unit_length)
)
SELECT source_file_name, edge_condition, count(*) AS segment_count,
    sum(sqrt((low[1] - high[1]) ^ 2 + (low[2] - high[2]) ^ 2 + (low[3] - high[3]) ^ 2) * metres)
        AS length_m
FROM segments LEFT JOIN scales USING (source_file_name)
GROUP BY ALL
