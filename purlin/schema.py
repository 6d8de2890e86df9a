"""Schema definitions for a site model, a JSON document describing a single roof."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _struct_type(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


ID = LongType()
NUMBER = DoubleType()
TEXT = StringType()

VECTOR_SCHEMA = _struct_type(x=NUMBER, y=NUMBER, z=NUMBER)
EDGE_SCHEMA = _struct_type(
    id=ID,
    startPoint=VECTOR_SCHEMA,
    endPoint=VECTOR_SCHEMA,
    bearingVector=TEXT,
    angleBetweenBearingVectorAndRightVector=NUMBER,
    angleBetweenBearingVectorAndUpVector=NUMBER,
    edgeCondition=TEXT,
    sidingMaterial=TEXT,
)
RING_SCHEMA = _struct_type(windingDirection=TEXT, edges=ArrayType(EDGE_SCHEMA))
PENETRATION_SCHEMA = _struct_type(id=ID, obstructionId=ID, ring=RING_SCHEMA)
PLANE_SCHEMA = _struct_type(
    id=ID,
    area=NUMBER,
    azimuthAngle=NUMBER,
    pitchAngle=NUMBER,
    roofMaterialType=TEXT,
    azimuthVector=VECTOR_SCHEMA,
    centroid=VECTOR_SCHEMA,
    coordinateSystem=_struct_type(
        xAxis=VECTOR_SCHEMA, yAxis=VECTOR_SCHEMA, zAxis=VECTOR_SCHEMA
    ),
    polygon=_struct_type(
        exteriorRing=RING_SCHEMA, interiorRings=ArrayType(RING_SCHEMA)
    ),
    penetrations=ArrayType(PENETRATION_SCHEMA),
)
BUILDING_SCHEMA = _struct_type(mountingPlanes=ArrayType(PLANE_SCHEMA))
OBSTRUCTION_SCHEMA = _struct_type(
    id=ID,
    featureName=TEXT,
    shapeType=TEXT,
    center=VECTOR_SCHEMA,
    radius=NUMBER,
    ring=RING_SCHEMA,
)
SITE_SCHEMA = _struct_type(
    buildings=ArrayType(BUILDING_SCHEMA),
    obstructions=ArrayType(OBSTRUCTION_SCHEMA),
    headingVector=VECTOR_SCHEMA,
    northVector=VECTOR_SCHEMA,
    units=_struct_type(angle=TEXT, area=TEXT, length=TEXT),
)
DOCUMENT_SCHEMA = _struct_type(
    id=ID,
    externalSiteModelSourceId=ID,
    installationId=ID,
    version=TEXT,
    dateCreated=TEXT,
    siteModel=SITE_SCHEMA,
)

# Maps each top-level JSON key to its column name in a table of typed documents.
ROOT_COLUMNS = {
    "id": "roof_id",
    "externalSiteModelSourceId": "external_site_model_source_id",
    "installationId": "installation_id",
    "version": "version",
    "dateCreated": "date_created",
    "siteModel": "site_model",
}
TYPED_DOCUMENT_SCHEMA = _struct_type(
    source_file_name=TEXT,
    **{ROOT_COLUMNS[field.name]: field.dataType for field in DOCUMENT_SCHEMA},
)
