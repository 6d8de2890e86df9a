"""Merge newer site models into stored roof and plane tables. Each merge is atomic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from purlin.functions.values import parse_utc_timestamp
from purlin.operators.current import current_models
from purlin.operators.flatten import Documents, identity_mapping, unnest
from purlin.operators.keyed import max_row_per_key
from purlin.schema import ROOT_COLUMNS
from purlin.sources.change_log import ChangeLog
from purlin.sources.datasets import archive, table
from purlin.tables import PLANE_TABLE, PLANES, ROOF_TABLE
from purlin.workspace import new_temp_path

KEPT = "kept"
INSERTED = "inserted"
UPDATED = "updated"

_LINEAGE_COLUMNS = identity_mapping("source_file_name", "roof_id")
_ROOF_COLUMNS = _LINEAGE_COLUMNS | {
    ROOT_COLUMNS.get(c, c): field for c, field in ROOF_TABLE.columns.items()
}
_PLANE_COLUMNS = _LINEAGE_COLUMNS | dict(PLANE_TABLE.columns)


class RoofTable:
    """One current row per roof. ``action`` records whether it was kept, inserted or updated."""

    def __init__(self, spark: SparkSession, root: str):
        self.log = ChangeLog(spark, root, key="roof_id", index="roofs")

    def create(self, roofs: DataFrame) -> None:
        """Overwrite the table from flat rows, which may have duplicates or many models per roof."""
        initial_rows = roofs.withColumn("action", F.lit(KEPT))
        with self.log.commit(snapshot=True) as commit:
            commit.write_all(
                {
                    "roofs": _best(initial_rows),
                    "rejected": roofs.filter("roof_id IS NULL"),
                }
            )

    def merge(self, documents: Documents) -> None:
        """Upsert each roof's top-ranked document, updating only if it outranks the stored row."""
        changes = unnest(documents, None, _ROOF_COLUMNS)
        stored_ranks = self.read().select("roof_id", _rank().alias("stored_rank"))
        is_new = F.isnull("stored_rank")
        upserts = (
            _best(changes.withColumn("action", F.lit(UPDATED)))
            .join(stored_ranks, "roof_id", "left")
            .filter(is_new | (_rank() > F.col("stored_rank")))
            .withColumn("action", F.when(is_new, INSERTED).otherwise(UPDATED))
            .drop("stored_rank")
        )
        with self.log.commit() as commit:
            commit.write_all(
                {"roofs": upserts, "rejected": changes.filter("roof_id IS NULL")}
            )

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self.log.read("roofs")

    def rejected(self) -> DataFrame:
        """Return the rows rejected for having a null roof id."""
        return self.log.read("rejected").distinct()


def _rank() -> Column:
    """Build the precedence key: creation time, then merged over initial rows, then file name."""
    return F.struct(
        parse_utc_timestamp().alias("created_at"),
        (F.col("action") != KEPT).alias("was_merged"),
        "source_file_name",
    )


def _best(df: DataFrame) -> DataFrame:
    return max_row_per_key(df.filter("roof_id IS NOT NULL"), ["roof_id"], [_rank()])


class PlaneTable:
    """A flat plane table in which all planes of a roof are replaced together."""

    def __init__(self, spark: SparkSession, root: str):
        self.log = ChangeLog(spark, root, key="roof_id", index="remodelled_roofs")

    def create(self, planes: DataFrame) -> None:
        """Overwrite the table with the given flat plane rows, unmodified."""
        with self.log.commit(snapshot=True) as commit:
            commit.write("planes", planes)

    def replace_roofs(self, documents: Documents) -> None:
        """Replace each incoming roof's planes with its latest document's, even if that has none."""
        with self.log.commit() as commit:
            latest_models = commit.write("remodelled_roofs", current_models(documents))
            planes = unnest(documents, PLANES, _PLANE_COLUMNS)
            commit.write(
                "planes", planes.join(latest_models, "source_file_name", "left_semi")
            )

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self.log.read("planes")


def upsert_roofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the archive into the loaded roofs, leaving exactly one current row per roof."""
    roofs = RoofTable(spark, new_temp_path(spark, "roofs"))
    roofs.create(table(spark, data_dir, "loaded_roofs"))
    roofs.merge(archive(spark, data_dir))
    return roofs.read().select(
        "roof_id",
        "source_file_name",
        "installation_id",
        "version",
        "date_created",
        "action",
    )


def replace_roof_planes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the loaded planes of every roof that has a model in the archive."""
    planes = PlaneTable(spark, new_temp_path(spark, "planes"))
    planes.create(table(spark, data_dir, "loaded_planes"))
    planes.replace_roofs(archive(spark, data_dir))
    return planes.read()
