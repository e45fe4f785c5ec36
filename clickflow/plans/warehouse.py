"""Catalog jobs over the stored warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow.sources import catalog


def scan_catalog_table(spark: SparkSession, folder: str) -> DataFrame:
    """Register the warehouse tables of ``folder``, find their database and scan the visit table."""
    database = catalog.register_warehouse(spark, folder)
    return catalog.scan_catalog_table(spark, database, "user_visit_action")


SCAN_CATALOG_TABLE_SQL = "SELECT * FROM visit_actions"
