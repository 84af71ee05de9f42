"""Catalog snapshots: five tables as bzip2-compressed JSON lines.

JSON keeps NULL and ``''`` apart (CSV would not), and reading back uses the
fixed all-string schemas, so nothing is inferred.
"""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from .. import schemas


def export_snapshot(tables: dict[str, DataFrame], uri: str) -> str:
    """Write each table under ``uri/<name>/``; fails if the snapshot exists."""
    for name, df in tables.items():
        df.select(*schemas.CATALOG_TABLES[name].fieldNames()).write.mode("errorifexists").option(
            "compression", "bzip2"
        ).json(posixpath.join(uri, name))
    return uri


def import_snapshot(spark: SparkSession, uri: str) -> dict[str, DataFrame]:
    """Read the five tables of a snapshot with their fixed schemas."""
    return {
        name: spark.read.schema(schema).json(posixpath.join(uri, name))
        for name, schema in schemas.CATALOG_TABLES.items()
    }
