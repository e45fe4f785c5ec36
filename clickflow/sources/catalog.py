"""Catalog tables: declare delimited tables over folders, append files, scan by name.

Tables are data-source tables (``USING csv``) with tab separators, no header and ``\\N`` for
NULL, the conventional warehouse text layout; a field is quoted only when it is empty or
holds a quote, separator or line break (see
:func:`clickflow.sources.text_files.format_delimited`).  They need no Hive support.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickflow.schemas import CITY_INFO, PRODUCT_INFO, VISIT_ACTION
from clickflow.sources.tables import table_path

NULL_TEXT = "\\N"

# Warehouse table name -> (stored table it is loaded from, schema).
WAREHOUSE_TABLES = {
    "user_visit_action": ("visit_actions", VISIT_ACTION),
    "product_info": ("product_info", PRODUCT_INFO),
    "city_info": ("city_info", CITY_INFO),
}


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def delimited_options(sep: str = "\t") -> dict[str, str]:
    """Reader options of the warehouse text layout (no header, ``\\N`` is NULL)."""
    return {"sep": sep, "header": "false", "quote": '"', "escape": '"', "nullValue": NULL_TEXT,
            "lineSep": "\n",
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false", "mode": "FAILFAST"}


def create_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def create_external_table(spark: SparkSession, name: str, schema: StructType, location: str,
                          sep: str = "\t") -> bool:
    """Declare a delimited table over ``location`` unless a table ``name`` already exists.

    Returns True when the table was created.  An existing table is left exactly as it is.
    """
    if spark.catalog.tableExists(name.replace("`", "")):
        return False
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    opts = ", ".join(f"{_quote(k)} {_quote(v)}" for k, v in delimited_options(sep).items())
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING csv OPTIONS ({opts}) "
              f"LOCATION {_quote(location)}")
    return True


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = "\t") -> DataFrame:
    """Read delimited text files with a declared schema (never inferred)."""
    return spark.read.schema(schema).options(**delimited_options(sep)).csv(path)


def load_into_table(spark: SparkSession, path: str, table: str, sep: str = "\t") -> None:
    """Append the delimited file(s) at ``path`` to ``table``; loading twice duplicates rows."""
    schema = spark.table(table).schema
    read_delimited(spark, path, schema, sep).write.insertInto(table, overwrite=False)


def scan_catalog_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Find ``database`` in the catalog, make it current and scan ``database.table``."""
    names = {db.name for db in spark.catalog.listDatabases()}
    if database not in names:
        raise ValueError(f"database {database!r} not found in the catalog")
    spark.catalog.setCurrentDatabase(database)
    return spark.table(f"`{database}`.`{table}`")


def folder_database(folder: str, prefix: str = "warehouse") -> str:
    """A database name tied to one data folder, so two folders never share tables."""
    return f"{prefix}_{hashlib.sha1(folder.rstrip('/').encode()).hexdigest()[:10]}"


def register_warehouse(spark: SparkSession, folder: str, database: str | None = None) -> str:
    """Expose the stored visit, product and city tables as catalog tables.

    The tables are external Parquet tables over the stored files, created only if absent,
    in ``database`` (by default one named for the folder).  Tables that exist are refreshed, so
    files added since their last use are seen.  Returns the database name.
    """
    database = database or folder_database(folder)
    create_database(spark, database)
    for name, (source, schema) in WAREHOUSE_TABLES.items():
        qualified = f"`{database}`.`{name}`"
        if spark.catalog.tableExists(f"{database}.{name}"):
            spark.catalog.refreshTable(f"{database}.{name}")
        else:
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} ({cols}) USING parquet "
                      f"LOCATION {_quote(table_path(folder, source))}")
    return database


def warehouse_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    return spark.table(f"`{database}`.`{name}`")


def load_warehouse_tables(spark: SparkSession, database: str, files: dict[str, str],
                          table_root: str, sep: str = "\t") -> DataFrame:
    """Create ``database`` and its warehouse tables if absent, then append one load of each file.

    ``files`` maps a warehouse table name (see ``WAREHOUSE_TABLES``) to the delimited files
    to load; each table lives in its own folder under ``table_root``.  Returns one row per
    table with its row count, scanned by qualified name.
    """
    create_database(spark, database)
    counts = []
    for name, path in files.items():
        _, schema = WAREHOUSE_TABLES[name]
        qualified = f"`{database}`.`{name}`"
        create_external_table(spark, qualified, schema, f"{table_root.rstrip('/')}/{name}", sep)
        load_into_table(spark, path, qualified, sep)
        counts.append(spark.table(qualified).agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count"))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result
