"""Select the current model for each roof."""

from __future__ import annotations

from pyspark.sql import DataFrame

from purlin.functions.values import parse_utc_timestamp
from purlin.operators.flatten import Documents, identity_mapping, unnest
from purlin.operators.keyed import max_row_per_key


def current_models(documents: Documents) -> DataFrame:
    """Return each non-null ``roof_id`` with the ``source_file_name`` of its latest document.

    Documents are ordered by creation time, and one without a valid time sorts oldest. Ties go to
    the greatest file name. Only these three fields are read and shuffled, never the site models.
    """
    models = unnest(
        documents, None, identity_mapping("roof_id", "source_file_name", "date_created")
    )
    latest = max_row_per_key(
        models.filter("roof_id IS NOT NULL"),
        ["roof_id"],
        [parse_utc_timestamp(), "source_file_name"],
    )
    return latest.drop("date_created")
