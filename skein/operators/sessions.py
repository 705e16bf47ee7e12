"""Splitting ordered points into sessions at gaps.

A session (a ride, a trip, a co-travel segment, a sender's burst of
messages) starts at a key's first time and again after any gap longer than
``gap``.  A single window over each key would put a whole key into one
task, which fails on a key that holds a large share of the data (a shared
placeholder device id, a chatty sender).  Sessions are therefore built in
two levels:

1. Times are cut into fixed buckets of ``bucket`` time units.  Inside each
   (key, bucket) a window marks gaps and numbers local sessions.  Callers
   pass one row per (key, time), so a bucket holds at most ``bucket`` rows
   whatever the key's share of the data.
2. Local sessions are folded into one row each and stitched per key: a
   local session continues the previous one when it starts at most ``gap``
   after that one ends.  Sessions of one key never overlap and are separated
   by more than ``gap``, so a key has at most ``time span / gap`` of them:
   the second window is bounded by time, not by data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.functions.fields import floor_div


def _gap_break(t: Column, prev: Column, gap: int) -> Column:
    # A new session starts at the first row and after a gap over ``gap``;
    # a difference that overflows 64 bits is certainly a gap.
    return prev.isNull() | F.coalesce(F.try_subtract(t, prev) > F.lit(gap), F.lit(True))


def _step(lat: Column, lon: Column, plat: Column, plon: Column) -> Column:
    return F.hypot(lat.cast("double") - plat.cast("double"), lon.cast("double") - plon.cast("double"))


def sessionize(
    points: DataFrame,
    keys: list[str],
    time: str,
    gap: int,
    bucket: int,
    weight: str | None = None,
    position: tuple[str, str] | None = None,
    ends: bool = False,
) -> DataFrame:
    """Sessions of ``points`` per ``keys``: ``keys..., start_time, end_time, n_points[, path_length]``.

    ``points`` must hold one row per (keys, time).  ``n_points`` sums
    ``weight`` (1 per row when not given).  With ``position=(lat, lon)`` the
    result also has ``path_length``, the summed Euclidean distance between
    consecutive positions of a session, and with ``ends`` the first and last
    positions ``first_lat, first_lon, last_lat, last_lon``.
    """
    t = F.col(time)
    w = F.col(weight) if weight else F.lit(1)
    cols = [*keys, t.alias("_t"), w.cast("bigint").alias("_w")]
    if position:
        cols += [F.col(position[0]).alias("_lat"), F.col(position[1]).alias("_lon")]
    rows = points.select(*cols).withColumn("_bucket", floor_div("_t", bucket))
    local_w = Window.partitionBy(*keys, "_bucket").orderBy("_t")
    brk = _gap_break(F.col("_t"), F.lag("_t").over(local_w), gap)
    marked = rows.withColumn("_brk", brk)
    if position:
        marked = marked.withColumn(
            "_step",
            F.when(F.col("_brk"), F.lit(0.0)).otherwise(
                _step(F.col("_lat"), F.col("_lon"), F.lag("_lat").over(local_w), F.lag("_lon").over(local_w))
            ),
        )
    running = local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = marked.withColumn("_local", F.sum(F.col("_brk").cast("int")).over(running))

    aggs = [
        F.min("_t").alias("_start"),
        F.max("_t").alias("_end"),
        F.sum("_w").alias("_n"),
    ]
    if position:
        aggs += [
            F.sum("_step").alias("_path"),
            F.min_by(F.struct("_lat", "_lon"), "_t").alias("_first"),
            F.max_by(F.struct("_lat", "_lon"), "_t").alias("_last"),
        ]
    local = marked.groupBy(*keys, "_bucket", "_local").agg(*aggs)

    key_w = Window.partitionBy(*keys).orderBy("_start")
    prev_end = F.lag("_end").over(key_w)
    stitched = local.withColumn("_new", _gap_break(F.col("_start"), prev_end, gap))
    if position:
        prev_last = F.lag("_last").over(key_w)
        joint = _step(F.col("_first._lat"), F.col("_first._lon"), prev_last["_lat"], prev_last["_lon"])
        stitched = stitched.withColumn("_path", F.col("_path") + F.when(F.col("_new"), F.lit(0.0)).otherwise(joint))
    stitched = stitched.withColumn(
        "_sid", F.sum(F.col("_new").cast("int")).over(key_w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    out = [
        F.min("_start").alias("start_time"),
        F.max("_end").alias("end_time"),
        F.sum("_n").cast("bigint").alias("n_points"),
    ]
    if position:
        out.append(F.sum("_path").alias("path_length"))
    if position and ends:
        out += [F.min_by("_first", "_start").alias("_f"), F.max_by("_last", "_end").alias("_l")]
    result = stitched.groupBy(*keys, "_sid").agg(*out).drop("_sid")
    if position and ends:
        result = result.select(
            "*",
            F.col("_f._lat").alias("first_lat"), F.col("_f._lon").alias("first_lon"),
            F.col("_l._lat").alias("last_lat"), F.col("_l._lon").alias("last_lon"),
        ).drop("_f", "_l")
    return result
