-- How often each kind of list is null or empty.
WITH buildings AS (SELECT unnest(site_model.buildings) AS item FROM site_models),
    obstructions AS (SELECT unnest(site_model.obstructions) AS item FROM site_models),
    planes AS (SELECT unnest(item.mountingPlanes) AS item FROM buildings),
    holes AS (SELECT unnest(item.polygon.interiorRings) AS item FROM planes),
    penetrations AS (SELECT unnest(item.penetrations) AS item FROM planes),
lists(list_name, size, filled) AS (
    SELECT 'buildings', len(site_model.buildings),
        list_count(site_model.buildings)
    FROM site_models
    UNION ALL
    SELECT 'obstructions', len(site_model.obstructions),
        list_count(site_model.obstructions)
    FROM site_models
    UNION ALL
    SELECT 'planes', len(item.mountingPlanes),
        list_count(item.mountingPlanes)
    FROM buildings WHERE item IS NOT NULL
    UNION ALL
    SELECT 'penetrations', len(item.penetrations),
        list_count(item.penetrations)
    FROM planes WHERE item IS NOT NULL
    UNION ALL
    SELECT 'interior_rings', len(item.polygon.interiorRings),
        list_count(item.polygon.interiorRings)
    FROM planes WHERE item IS NOT NULL
    UNION ALL
    SELECT 'exterior_edges', len(item.polygon.exteriorRing.edges),
        list_count(item.polygon.exteriorRing.edges)
    FROM planes WHERE item IS NOT NULL
    UNION ALL
    SELECT 'interior_edges', len(item.edges),
        list_count(item.edges)
    FROM holes WHERE item IS NOT NULL
    UNION ALL
    SELECT 'penetration_edges', len(item.ring.edges),
        list_count(item.ring.edges)
    FROM penetrations WHERE item IS NOT NULL
    UNION ALL
    SELECT 'obstruction_edges', len(item.ring.edges),
        list_count(item.ring.edges)
    FROM obstructions WHERE item IS NOT NULL
), names AS (
    SELECT unnest([
        'buildings', 'obstructions', 'planes', 'penetrations', 'interior_rings',
        'exterior_edges', 'interior_edges', 'penetration_edges', 'obstruction_edges'
    ]) AS list_name
)
SELECT
    names.list_name,
    count(lists.list_name) AS parent_count,
    count(lists.list_name) - count(size) AS null_lists,
    count(*) FILTER (size = 0) AS empty_lists,
    coalesce(sum(size), 0)::BIGINT AS element_count,
    coalesce(sum(size - filled), 0)::BIGINT AS null_elements,
    coalesce(max(size), 0) AS max_length
FROM names LEFT JOIN lists USING (list_name)
GROUP BY ALL
