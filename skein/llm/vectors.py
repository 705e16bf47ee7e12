"""Near-duplicate embeddings by randomly rotated binary codes.

Every vector is scaled to length one, rotated at random into a longer space and
kept as the signs of its coordinates, with a factor that corrects the code's
shrinkage.  A code and another vector give an unbiased estimate of the inner
product and a bound on its error; only pairs whose bound reaches the wanted
cosine are computed exactly, in double precision.

Pairs to estimate come from equal slices of the codes: ``tables`` slices of
about log2(n) bits each, as many as find a pair right at the wanted cosine with
probability ``recall``.  Equal vectors are one node with a count of copies.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.groups import by_meeting, linked_roots, matrix, sorted_groups, with_meetings
from skein.llm.near_duplicates import components_of
from skein.llm.text import mix, signed
from skein.session import materialize
from skein.sources.tables import read_table

#: Standard errors allowed between an estimate and the true inner product.
ERRORS = 4.0
#: Vectors that one block of a code slice's group holds at most.
BLOCK_VECTORS = 1024


@lru_cache(maxsize=8)
def rotation(dims: int, bits: int) -> np.ndarray:
    """A random ``bits`` x ``dims`` matrix that keeps lengths (``bits`` at least ``dims``)."""
    return np.linalg.qr(np.random.default_rng(11).standard_normal((bits, dims)))[0]


def code_shape(n: int, dims: int, cosine: float, recall: float) -> tuple[int, int]:
    """Code slices and bits per slice for ``n`` vectors."""
    width = min(60, max(8, math.ceil(math.log2(max(n, 2))) - 4))
    agree = (1 - math.acos(cosine) / math.pi) ** width
    tables = math.ceil(math.log(1 - recall) / math.log(1 - agree))
    return max(tables, math.ceil(dims / width)), width


def encode(unit: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Sign bits of the rotated unit vectors, and each code's inner product with its own vector."""
    rotated = unit @ rotation(unit.shape[1], bits).T
    return rotated >= 0, np.abs(rotated).sum(axis=1) / math.sqrt(bits)


def estimates(codes: np.ndarray, factors: np.ndarray, rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inner products of coded vectors (rows) with rotated ones (columns): estimates, and a bound on each row's error."""
    bits = codes.shape[1]
    signs = np.where(codes, np.float32(1), np.float32(-1)) / np.float32(math.sqrt(bits))
    bound = ERRORS * np.sqrt(np.maximum(0, 1 - factors**2) / (factors**2 * (bits - 1)))
    return signs @ rotated.T.astype(np.float32) / factors[:, None], bound[:, None]


def _units(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # squares of extreme components stay finite
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _slice_keys(codes: np.ndarray, tables: int, width: int) -> np.ndarray:
    """A 64-bit key of each slice of each code."""
    bits = codes.reshape(len(codes), tables, width)
    value = (bits * (np.uint64(1) << np.arange(width, dtype=np.uint64))).sum(axis=2, dtype=np.uint64)
    return mix(value * np.uint64(tables) + np.arange(tables, dtype=np.uint64))


def _vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id, vector``: components as doubles; null for vectors that have no direction."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for value in batch["embedding"]:
                v = None
                if value.is_valid and len(value) and not value.values.null_count:
                    v = value.values.to_numpy().astype("<f8") + 0.0  # one form of zero
                    v = v if np.isfinite(v).all() and v.any() else None
                out.append(None if v is None else v.tobytes())
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(out, pa.binary())], names=["vec_id", "vector"])

    return embeddings.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(read, "vec_id long, vector binary")


def similar_vectors(embeddings: DataFrame, cosine: float = 0.9, recall: float = 0.9999) -> DataFrame:
    """Link vectors with a cosine of at least ``cosine`` and group them.

    Returns one row per vector: ``vec_id, n_links`` (other vectors linked
    directly), ``component_id`` (smallest ``vec_id`` reachable over links) and
    ``kept`` (whether that is its own).

    Vectors that are null, empty, zero or hold null or non-finite components
    are linked with nothing, as are vectors of different lengths.  Rows that
    repeat a ``vec_id`` are vectors of their own; a null ``vec_id`` is never a
    component's smallest.  Other columns are ignored.
    """
    rows = materialize(_vectors(embeddings).withColumn("node", F.when(F.col("vector").isNotNull(), F.xxhash64("vector"))), "similar_vectors")
    classes = materialize(
        rows.where("node is not null").groupBy("node", "vector").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies")),
        "similar_vectors",
    )
    n, widest = classes.agg(F.count(F.lit(1)), F.coalesce(F.max(F.length("vector")), F.lit(8))).first()
    tables, width = code_shape(n, widest // 8, cosine, recall)

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(v) for v in batch["vector"].to_pylist()])
            for size in np.unique(sizes):
                some = batch.filter(pa.array(sizes == size))
                codes, factors = encode(_units(matrix(some["vector"], "<f8")), tables * width)
                keys = signed(mix(_slice_keys(codes, tables, width) + np.uint64(size)))
                yield pa.RecordBatch.from_arrays([
                    some["node"], pa.array(list(keys), pa.list_(pa.int64())),
                    pa.array([c.tobytes() for c in np.packbits(codes, axis=1)], pa.binary()), pa.array(factors),
                ], names=["node", "keys", "code", "factor"])

    coded = materialize(
        classes.select("node", "vector").mapInArrow(slices, "node long, keys array<long>, code binary, factor double"), "similar_vectors"
    )
    slots = coded.select("node", F.posexplode("keys").alias("slice", "key"))
    met = with_meetings(slots, "key", "node", F.lit(1), BLOCK_VECTORS, "similar_vectors").select("node", "slice", "meetings")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def columns(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
            vectors = np.empty(batch.num_rows, dtype=object)
            vectors[:] = batch["vector"].to_pylist()
            return {k: batch[k].to_numpy() for k in ("group", "side", "node", "slice", "copies", "factor")} | {
                "code": matrix(batch["code"], "u1"), "vector": vectors,
            }

        for group in sorted_groups(columns(b) for b in batches if b.num_rows):
            yield _links_of_group(group, tables, width, cosine)

    found = materialize(
        by_meeting(met.join(coded.select("node", "code", "factor"), "node").join(classes.select("node", "vector", "copies"), "node"))
        .mapInArrow(link, "src long, dst long, links long"),
        "similar_vectors",
    )
    links = materialize(found.groupBy(F.col("src").alias("node")).agg(F.sum("links").alias("links")), "similar_vectors")
    components = components_of(classes, found.where("src != dst").select("src", "dst"), "similar_vectors")
    about = materialize(classes.select("node", "copies").join(components, "node").join(links, "node", "left"), "similar_vectors")
    return rows.select("vec_id", "node").join(about, "node", "left").select(
        "vec_id", F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
        F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def _links_of_group(group: dict[str, np.ndarray], tables: int, width: int, cosine: float) -> pa.RecordBatch:
    """For each linked vector of a group: ``src``, a vector linked with it over the group, and its number of links.

    A pair that shares several code slices counts in the first of them only.
    """
    node, side, n = group["node"], group["side"], len(group["node"])
    unit = _units(np.frombuffer(b"".join(group["vector"]), dtype="<f8").reshape(n, -1))
    rotated = unit @ rotation(unit.shape[1], tables * width).T
    codes = np.unpackbits(group["code"], axis=1, count=tables * width).astype(bool)
    slices = _slice_keys(codes, tables, width)[:, : int(group["slice"][0])]
    pairs = []
    for start in range(0, n, 128):
        estimate, bound = estimates(codes[start : start + 128], group["factor"][start : start + 128], rotated)
        i, j = np.nonzero(estimate + bound >= cosine)
        i += start
        meet = i < j if side[0] == 0 else (side[i] == 1) & (side[j] == 2)
        i, j = i[meet], j[meet]
        for some in range(0, len(i), 1 << 14):
            a, b = i[some : some + (1 << 14)], j[some : some + (1 << 14)]
            near = np.einsum("ij,ij->i", unit[a], unit[b]) >= cosine
            a, b = a[near], b[near]
            new = ~(slices[a] == slices[b]).any(axis=1)
            pairs.append((a[new], b[new]))
    i, j = (np.concatenate([p[k] for p in pairs]) if pairs else np.zeros(0, dtype=np.int64) for k in (0, 1))
    links = np.bincount(i, group["copies"][j], n) + np.bincount(j, group["copies"][i], n)
    linked = np.flatnonzero(links)
    order = np.argsort(np.concatenate([i, j]), kind="stable")
    ends = np.concatenate([j, i])[order]
    bounds = np.searchsorted(np.concatenate([i, j])[order], np.arange(n + 1))
    neighbours = [ends[bounds[x] : bounds[x + 1]] for x in range(n)] if len(i) else []
    root = linked_roots(n, lambda x, others: np.isin(others, neighbours[x])) if len(i) else np.arange(n)
    return pa.RecordBatch.from_arrays(
        [pa.array(node[linked]), pa.array(node[root[linked]]), pa.array(links[linked].astype(np.int64))], names=["src", "dst", "links"]
    )


def linked_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of all ``embeddings`` at a cosine of 0.9."""
    return similar_vectors(read_table(spark, root, "embeddings"))
