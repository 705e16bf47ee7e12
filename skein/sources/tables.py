"""Reading the raw tables a job works on.

Each table is a Parquet dataset named ``<root>/<name>.parquet``.  Only the
columns a job selects are read (Catalyst prunes the rest at the scan), and
filters on plain columns are pushed into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lives below ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Load table ``name`` from the folder ``root``."""
    return spark.read.parquet(table_path(root, name))
