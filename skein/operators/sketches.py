"""Frequent items and distinct counts from mergeable sketches of bounded size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Groups of tasks whose frequent-item sketches are merged first, so that no task merges all of them.
MERGE_GROUPS = 32


def capacity(share: float, rel_error: float) -> int:
    """Items that a sketch tracks to report those of at least ``share`` with relative error ``rel_error``.

    A frequent-items sketch with ``m`` counters is off by at most ``3.5 / m``
    of all rows, and tracks as many items as three quarters of its counters.
    """
    return math.ceil(0.75 * 3.5 / (share * rel_error))


def frequent_items(items: DataFrame, item: str, share: float, rel_error: float = 0.02,
                   out: str = "n_est") -> DataFrame:
    """Items of column ``item`` (non-null) making up at least ``share`` of the rows: ``item, out``.

    ``out`` estimates each count within ``rel_error``, relative.  One pass
    counts the rows and fills the sketches.
    """
    tracked = capacity(share, rel_error)
    sketches = items.groupBy(F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)).alias("_group")).agg(
        F.call_function("approx_top_k_accumulate", F.col(item).cast("string"), F.lit(tracked)).alias("_sketch"),
        F.count(F.lit(1)).alias("_n"),
    )
    merged = sketches.agg(
        F.call_function("approx_top_k_combine", "_sketch", F.lit(tracked)).alias("_sketch"), F.sum("_n").alias("_n")
    )
    most = math.ceil(1 / (share * (1 - rel_error)))
    found = merged.where("_n > 0").select("_n", F.inline(F.call_function("approx_top_k_estimate", "_sketch", F.lit(most))))
    return found.where(F.col("count") >= F.lit(share) * F.col("_n")).select(
        F.col("item").alias(item), F.col("count").cast("double").alias(out)
    )


#: Register-count exponent of the distinct-count sketches: 2**17 registers,
#: a relative standard error of about 0.29%.
SKETCH_LG_K = 17


def distinct_counts(rows: DataFrame, keys: list[str], item: str, out: str, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Distinct ``item`` values per ``keys``, estimated with HyperLogLog sketches.

    Spark's DataSketches HLL aggregate folds each task's items into a compact
    binary sketch and only sketches are shuffled and merged, so memory and
    network per group stay fixed whatever the number of items.  Small groups
    stay in the sketch's list mode, which counts them exactly up to rare
    26-bit hash collisions; large ones get a relative standard error of
    ``1.04 / sqrt(2**lg_k)``.  Nulls are not counted.
    """
    # The sketch skips empty strings, so every item gets a character in front.
    marked = F.concat(F.lit("."), F.col(item).cast("string"))
    return rows.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(marked, lg_k)).cast("double").alias(out)
    )
