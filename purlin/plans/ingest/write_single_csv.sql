-- The roof table of the archive, which must survive a round trip through one CSV file.
SELECT
    roof_id,
    external_site_model_source_id AS externalSiteModelSourceId,
    installation_id AS installationId,
    version,
    date_created AS dateCreated,
    site_model.headingVector.x AS site_model_heading_vector_x,
    site_model.headingVector.y AS site_model_heading_vector_y,
    site_model.headingVector.z AS site_model_heading_vector_z,
    site_model.northVector.x AS site_model_north_vector_x,
    site_model.northVector.y AS site_model_north_vector_y,
    site_model.northVector.z AS site_model_north_vector_z,
    site_model.units.angle AS site_model_unit_angle,
    site_model.units.area AS site_model_unit_area,
    site_model.units.length AS site_model_unit_length
FROM site_models
