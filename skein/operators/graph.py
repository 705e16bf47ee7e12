"""The co-travel graph: device pairs seen together, convoys and multi-hop links.

Two devices co-travel at a second when both report a position then and the
positions lie within 100 coordinate units.  Finding such pairs without
comparing every device with every other one at the same second uses a grid
of cells as wide as the distance: a close pair is always in the same or a
neighbouring cell.  Each position is joined against its own cell and four of
its eight neighbours (one half of the neighbourhood), so every close pair is
produced exactly once and a join key holds one cell at one second.

Convoys are connected components found by iterated minimum-label
propagation with shortcutting; multi-hop companions are a breadth-first
search from each case's target.  Both loop on the driver over distributed
rounds (one per hop), cutting the lineage every round with a table written
once to the checkpoint folder (:func:`skein.session.materialize`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.functions.fields import floor_div
from skein.operators.tracks import positions
from skein.session import materialize

#: Largest distance, in coordinate units, between devices travelling together.
CO_TRAVEL_DIST = 100
#: Fewest shared seconds that make two devices a co-travel pair.
MIN_SHARED = 3

# Cell offsets (lat, lon) of a half neighbourhood: the own cell and four neighbours.
_HALF_NEIGHBOURHOOD = [(0, 0), (0, 1), (1, -1), (1, 0), (1, 1)]


def co_travel_pairs(points: DataFrame, max_dist: int = CO_TRAVEL_DIST, min_shared: int = MIN_SHARED) -> DataFrame:
    """Device pairs close together at the same second at least ``min_shared`` times.

    Output ``imei_a, imei_b, n_shared, first_time, last_time`` with
    ``imei_a < imei_b`` in UTF-8 byte order.
    """
    pos = positions(points).select(
        "imei", "time", "lat", "lon",
        floor_div("lat", max_dist).alias("_clat"), floor_div("lon", max_dist).alias("_clon"),
    )
    offsets = F.array(*[F.struct(F.lit(a).alias("dlat"), F.lit(b).alias("dlon")) for a, b in _HALF_NEIGHBOURHOOD])
    probe = pos.select(
        F.col("imei").alias("_a"), "time", F.col("lat").alias("_alat"), F.col("lon").alias("_alon"),
        "_clat", "_clon", F.explode(offsets).alias("_d"),
    ).select(
        "_a", "time", "_alat", "_alon",
        (F.col("_clat") + F.col("_d.dlat")).alias("_klat"),
        (F.col("_clon") + F.col("_d.dlon")).alias("_klon"),
        ((F.col("_d.dlat") == 0) & (F.col("_d.dlon") == 0)).alias("_same"),
    )
    build = pos.select(
        F.col("imei").alias("_b"), "time", F.col("lat").alias("_blat"), F.col("lon").alias("_blon"),
        F.col("_clat").alias("_klat"), F.col("_clon").alias("_klon"),
    )
    joined = probe.join(build, ["time", "_klat", "_klon"])
    dlat = F.try_subtract(F.col("_alat"), F.col("_blat"))
    dlon = F.try_subtract(F.col("_alon"), F.col("_blon"))
    close = dlat.between(-max_dist, max_dist) & dlon.between(-max_dist, max_dist)
    once = (F.col("_a") != F.col("_b")) & (~F.col("_same") | (F.col("_a") < F.col("_b")))
    hits = (
        joined.where(once & F.coalesce(close, F.lit(False)))
        .where(dlat * dlat + dlon * dlon <= F.lit(max_dist * max_dist))
        .select(
            F.least("_a", "_b").alias("imei_a"), F.greatest("_a", "_b").alias("imei_b"), "time"
        )
    )
    return (
        hits.groupBy("imei_a", "imei_b")
        .agg(F.count(F.lit(1)).alias("n_shared"), F.min("time").alias("first_time"), F.max("time").alias("last_time"))
        .where(F.col("n_shared") >= F.lit(min_shared))
    )


def _undirected(pairs: DataFrame) -> DataFrame:
    a = pairs.select(F.col("imei_a").alias("src"), F.col("imei_b").alias("dst"))
    b = pairs.select(F.col("imei_b").alias("src"), F.col("imei_a").alias("dst"))
    return a.unionByName(b)


def connected_components(edges: DataFrame, job: str) -> DataFrame:
    """Connected components of ``src, dst`` links: ``node, label``, the smallest node of its component.

    Nodes are values of any ordered type; links hold both ways.  Every round
    each node takes the smallest label among itself and its neighbours, then
    its label's own label; rounds stop when no label changes.  Labels are read
    back as a stored table in every join, so adaptive execution can split the
    links of a node that has very many.
    """
    back = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    edges = materialize(edges.select("src", "dst").unionByName(back).distinct(), job)
    labels = materialize(edges.groupBy(F.col("src").alias("node")).agg(F.least(F.min("dst"), F.min("src")).alias("label")), job)
    while True:
        spread = (
            edges.join(labels.withColumnRenamed("node", "dst"), "dst")
            .groupBy(F.col("src").alias("node")).agg(F.min("label").alias("_near"))
        )
        nearest = labels.join(spread, "node").select("node", F.col("label").alias("_old"), F.least("label", "_near").alias("_new"))
        hop = labels.select(F.col("node").alias("_new"), F.col("label").alias("_hop"))
        moved = materialize(
            nearest.join(hop, "_new", "left")
            .select("node", F.least("_new", "_hop").alias("label"), (F.least("_new", "_hop") != F.col("_old")).alias("_changed")),
            job,
        )
        labels = moved.select("node", "label")
        if moved.where("_changed").isEmpty():
            return labels


def convoy_groups(pairs: DataFrame) -> DataFrame:
    """Connected components of the pair graph: ``imei, group_id, group_size``.

    ``group_id`` is the smallest imei of the component.  Sizes are stored
    before they join the members, so the members of a giant convoy can be
    split over tasks.
    """
    labels = connected_components(pairs.select(F.col("imei_a").alias("src"), F.col("imei_b").alias("dst")), "convoy_groups")
    sizes = materialize(labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size")), "convoy_groups")
    return labels.join(sizes, "label").select(F.col("node").alias("imei"), F.col("label").alias("group_id"), "group_size")


def multi_hop_companions(pairs: DataFrame, cases: DataFrame) -> DataFrame:
    """Devices reachable from each case's target through co-travel: ``case_id, imei, hops``.

    A breadth-first search for all cases at once: each round follows one
    edge from the newest frontier and drops devices the case has already
    reached, so ``hops`` is the length of a shortest chain.  The search
    stops when a round reaches no new device.
    """
    edges = materialize(_undirected(pairs), "multi_hop_companions")
    frontier = materialize(cases.select("case_id", F.col("imei").alias("node")).distinct(), "multi_hop_companions")
    # Every round's frontier is stored once; the reached set is their union.
    levels = [frontier.withColumn("hops", F.lit(0))]
    hop = 0
    while True:
        hop += 1
        # Links hold both ways, so a neighbour of the newest level lies in it, one level back or beyond.
        reached = _union(levels[-2:])
        step = materialize(
            frontier.join(edges, frontier["node"] == edges["src"])
            .select("case_id", F.col("dst").alias("node"))
            .distinct()
            .join(reached.select("case_id", "node"), ["case_id", "node"], "left_anti"),
            "multi_hop_companions",
        )
        if step.isEmpty():
            break
        levels.append(step.withColumn("hops", F.lit(hop)))
        frontier = step
    reached = _union(levels)
    return reached.where(F.col("hops") > 0).select("case_id", F.col("node").alias("imei"), F.col("hops").cast("int"))


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _pairs_sql() -> str:
    from skein.operators.tracks import GPS_POINTS_SQL

    return f"""
    SELECT a.imei AS imei_a, b.imei AS imei_b, CAST(count(*) AS BIGINT) AS n_shared,
           min(a.time) AS first_time, max(a.time) AS last_time
    FROM (SELECT * FROM (SELECT imei, time, lat, lon,
                                row_number() OVER (PARTITION BY imei, time ORDER BY lat, lon) AS rn
                         FROM ({GPS_POINTS_SQL})) WHERE rn = 1) a
    JOIN (SELECT * FROM (SELECT imei, time, lat, lon,
                                row_number() OVER (PARTITION BY imei, time ORDER BY lat, lon) AS rn
                         FROM ({GPS_POINTS_SQL})) WHERE rn = 1) b
      ON a.time = b.time AND a.imei < b.imei
     AND (CAST(a.lat AS HUGEINT) - b.lat) * (CAST(a.lat AS HUGEINT) - b.lat)
       + (CAST(a.lon AS HUGEINT) - b.lon) * (CAST(a.lon AS HUGEINT) - b.lon) <= 10000
    GROUP BY 1, 2 HAVING count(*) >= 3
    """


# Reference SQL for DuckDB over ``gps_log``: a same-second self-join of positions.
CO_TRAVEL_PAIRS_SQL = _pairs_sql()
