"""Tables that a job adds to batch by batch.

Each batch is a Parquet partition of its own, so writing it costs what it holds
and writing it again, after a failure or a restart, replaces it: every batch
takes effect once.  Readers combine the rows of all batches by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Store ``rows`` as the micro-batch ``batch_id`` of the table ``path``."""
    rows.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def write_batches(rows: DataFrame, path: str, *keys: str) -> None:
    """Store ``rows`` in place of the partitions with the same ``keys``; all others stay."""
    rows.write.partitionBy(*keys).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of all batches; ``schema`` names the partition column last.  None before the first batch."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def read_latest_batch(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of the latest micro-batch alone, for tables written in full each time."""
    stored = read_batches(spark, path, f"{schema}, batch_id bigint")
    # From the folder names; no data is read.
    latest = max((int(f.split("/batch_id=")[1].split("/")[0]) for f in stored.inputFiles()), default=-1)
    return stored.where(F.col("batch_id") == latest).drop("batch_id")


def newest_rows(rows: DataFrame, *keys: str) -> DataFrame:
    """For each key, its row in the latest micro-batch that holds it."""
    others = [c for c in rows.columns if c not in (*keys, "batch_id")]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), "batch_id").alias("_row"))
    return newest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])
