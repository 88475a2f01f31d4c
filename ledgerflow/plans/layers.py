"""Where the layer tables of a session live when the catalog does not say.

On a cluster with a metastore the layers (``refine``, ``dmart``) exist with
their own locations and nothing here is used. A bare session gets one
folder per application under the shared checkpoint root, so that layers of
different applications never share files.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from ledgerflow.session import shared_root


def layer_location(spark: SparkSession, layer: str) -> str | None:
    """Folder for a new layer database, or None when the layer already exists."""
    if spark.catalog.databaseExists(layer):
        return None
    app = spark.sparkContext.applicationId
    return f"{shared_root(spark)}/layers-{app}/{layer}.db"
