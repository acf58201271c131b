"""Check that the catalog persists published tables across sessions."""

from __future__ import annotations

from pyspark.sql import SparkSession

CATALOG_SETTING = "spark.sql.catalogImplementation"


class TemporaryCatalogError(RuntimeError):
    """The catalog is in-memory, so published tables would be lost when the session ends."""


def require_persistent_catalog(spark: SparkSession, database: str) -> None:
    """Raise unless ``database`` is backed by a Hive metastore or a catalog plugin."""
    catalog = (
        database.rpartition(".")[0].partition(".")[0] or spark.catalog.currentCatalog()
    )
    is_plugin = spark.conf.get(f"spark.sql.catalog.{catalog}", "builtin") != "builtin"
    if spark.conf.get(CATALOG_SETTING) == "in-memory" and not is_plugin:
        raise TemporaryCatalogError(
            f"This session's catalog is only in memory; start it with {CATALOG_SETTING}=hive"
        )
