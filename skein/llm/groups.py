"""Comparing the rows of a group with each other, whatever the group's size.

A group that is too heavy for one task is cut into blocks, and each pair of
blocks meets in a task of its own.  Every two rows of a group meet exactly
once, no pair is emitted as a row, and no task holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.session import materialize


def with_meetings(df: DataFrame, key: str, node: str, weight: Column, limit: int, job: str) -> DataFrame:
    """Rows of groups of two or more, with ``meetings``: where each row meets the others of its ``key``.

    A meeting is a ``group`` number and a ``side``: rows of side 0 are compared
    with each other, rows of side 1 with those of side 2.  ``weight`` is a
    row's share of ``limit``, the most that one block holds.
    """
    sizes = materialize(
        df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), F.ceil(F.sum(weight) / limit).cast("int").alias("_blocks")).where("_n > 1"),
        job,
    ).drop("_n")
    own = F.pmod(F.xxhash64(node), F.col("_blocks")).cast("int")

    def meeting(block: Column) -> Column:
        group = F.xxhash64(F.col(key), F.least(own, block), F.greatest(own, block))
        side = F.when(block == own, 0).when(own < block, 1).otherwise(2)
        return F.struct(group.alias("group"), side.alias("side"))

    meetings = F.transform(F.sequence(F.lit(0), F.col("_blocks") - 1), meeting)
    return df.join(sizes, key).withColumn("meetings", meetings).drop("_blocks")


def by_meeting(df: DataFrame) -> DataFrame:
    """One row per meeting, the rows of each ``group`` side by side."""
    rows = df.withColumn("_m", F.explode("meetings")).select("_m.*", *[c for c in df.columns if c != "meetings"])
    return rows.repartition("group").sortWithinPartitions("group")


def matrix(column: pa.Array, dtype: str) -> np.ndarray:
    """Binary values of one length as the rows of a matrix."""
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), dtype=dtype).reshape(len(values), -1)


def sorted_groups(chunks: Iterator[dict[str, np.ndarray]]) -> Iterator[dict[str, np.ndarray]]:
    """The runs of equal ``group`` in sorted chunks of columns, also across chunks."""
    held: dict[str, np.ndarray] = {}
    for chunk in chunks:
        if held:
            chunk = {k: np.concatenate([held[k], v]) for k, v in chunk.items()}
        group = chunk["group"]
        cuts = [0, *(np.flatnonzero(group[1:] != group[:-1]) + 1).tolist()]
        for a, b in zip(cuts, cuts[1:]):
            if b - a > 1:
                yield {k: v[a:b] for k, v in chunk.items()}
        held = {k: v[cuts[-1] :] for k, v in chunk.items()}
    if held and len(held["group"]) > 1:
        yield held


def linked_roots(n: int, links: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of ``n`` rows, the first row that it is linked with through any chain.

    ``links(i, others)`` tells which of ``others`` row ``i`` is linked with.
    Rows that are already reached are never compared again, so a group of
    copies takes one comparison per row.
    """
    root = np.arange(n)
    left = np.arange(n)
    while len(left):
        first, left = left[0], left[1:]
        reached = [first]
        while reached and len(left):
            hit = links(reached.pop(), left)
            root[left[hit]] = first
            reached.extend(left[hit].tolist())
            left = left[~hit]
    return root
