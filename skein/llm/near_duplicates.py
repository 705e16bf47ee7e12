"""Near-duplicate documents by word shingles, found with a MinHash LSH forest.

Every distinct shingle set gets minhash signatures for several trees.  Two sets
are candidates when a tree's signatures share a long enough prefix: a shallow
one where few sets share it, a deeper one of more trees in dense regions, so
that a similar pair is found equally surely in both.  Signature
estimates turn candidates into clusters that surely hold every true link; the
clusters' full shingle sets then confirm or refute the links exactly.

Documents with equal shingle sets are one node throughout, so exact copies cost
nothing beyond their own signature.  Nodes are 64-bit digests of the sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.groups import by_meeting, linked_roots, matrix, sorted_groups, with_meetings
from skein.llm.text import Words, mix, sequence_hashes, signed, word_slices
from skein.operators.graph import connected_components
from skein.session import materialize
from skein.sources.tables import read_table

TREES, LEVELS = 22, 5
#: Trees, and signature levels that candidates share in one of them: in sparse regions, and for sets in regions of more than DENSE sets.
SHALLOW, DEEP, DENSE = (12, 3), (TREES, LEVELS), 2048
#: Shingles of full sets that one block of a cluster holds at most.
BLOCK_SHINGLES = 2_000_000

_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(1, 1 << 31, TREES * LEVELS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_MASKS = _RANDOM.integers(0, 1 << 32, TREES * LEVELS, dtype=np.uint32)


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """Each document's distinct ``size``-word shingles as sorted hashes; a shorter document is one shingle."""
    first = words.first
    starts = np.arange(max(0, len(words.hashes) - size + 1))
    every = sequence_hashes(words.hashes, starts, starts + size)
    whole = sequence_hashes(words.hashes, first[:-1], first[1:])
    out = []
    for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
        out.append(np.unique(every[a : b - size + 1]) if b - a >= size else whole[i : i + (b > a)])
    return out


def set_digests(sets: list[np.ndarray]) -> np.ndarray:
    """A 64-bit digest of each set."""
    return np.array([mix(s).sum(dtype=np.uint64) + np.uint64(len(s)) for s in sets], dtype=np.uint64)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Minhash values of non-empty sets: a row of ``TREES * LEVELS`` for each."""
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    return np.stack([np.minimum.reduceat((values ^ m) * f, starts) for f, m in zip(_FACTORS, _MASKS)], axis=1)


def _prefix_keys(signature: np.ndarray, trees: int, depth: int) -> np.ndarray:
    """A 64-bit key of the first ``depth`` levels in each of the first ``trees`` trees."""
    levels = signature.reshape(len(signature), TREES, LEVELS)[:, :trees, :depth].astype(np.uint64)
    key = np.arange(trees, dtype=np.uint64)[None, :] + np.uint64(depth)
    for level in range(depth):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + levels[:, :, level])
    return key


def _row() -> Column:
    return F.xxhash64("doc_id", "text")


def _profiles(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, row, n_shingles, node, sketch, shallow, deep``; only the first three for documents without words."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_slices(batch["text"], fold_case=True):
                sets = shingle_sets(words, size)
                some = np.flatnonzero([len(s) > 0 for s in sets])
                node, sketch, keys = [None] * len(sets), [None] * len(sets), ([None] * len(sets), [None] * len(sets))
                if len(some):
                    filled = [sets[i] for i in some]
                    signature = signatures(filled)
                    found = [signed(_prefix_keys(signature, *shape)) for shape in (SHALLOW, DEEP)]
                    for j, (i, digest) in enumerate(zip(some.tolist(), signed(set_digests(filled)).tolist())):
                        node[i], sketch[i] = digest, signature[j].astype(np.uint8).tobytes()
                        for column, key in zip(keys, found):
                            column[i] = key[j]
                yield pa.RecordBatch.from_arrays([
                    *(batch[c].slice(words.row, len(sets)) for c in ("doc_id", "row")), pa.array(map(len, sets), pa.int64()), pa.array(node, pa.int64()),
                    pa.array(sketch, pa.binary()), *(pa.array(k, pa.list_(pa.int64())) for k in keys),
                ], names=["doc_id", "row", "n_shingles", "node", "sketch", "shallow", "deep"])

    return docs.select(F.col("doc_id").cast("long"), _row().alias("row"), "text").mapInArrow(
        profile, "doc_id long, row long, n_shingles long, node long, sketch binary, shallow array<long>, deep array<long>"
    )


def _alike(sketch: np.ndarray, least: float):
    """Which sets have a similarity of ``least`` or more by their sketches, four standard errors allowed."""
    bound = least - 4 * (least * (1 - least) / sketch.shape[1]) ** 0.5
    return lambda i, others: (sketch[others] == sketch[i]).mean(axis=1) >= bound


def _edges(node: np.ndarray, root: np.ndarray) -> pa.RecordBatch:
    other = np.flatnonzero(root != np.arange(len(root)))
    return pa.RecordBatch.from_arrays([pa.array(node[other]), pa.array(node[root[other]])], names=["src", "dst"])


def _candidate_links(classes: DataFrame, similarity: float) -> DataFrame:
    """Links that connect all sets that a tree and their sketches call similar."""
    entries = classes.select("node", F.explode("shallow").alias("key"))
    regions = materialize(entries.groupBy("key").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1"), "near_duplicates")
    # Two sets that share a dense region both bring their deep keys of all trees.
    crowded = entries.join(regions.where(F.col("_n") > DENSE), "key").select("node").distinct()
    deep = classes.join(crowded, "node").select("node", F.explode("deep").alias("key"))
    keyed = entries.join(regions.where(F.col("_n") <= DENSE), "key").select("node", "key").unionByName(deep)
    met = with_meetings(keyed, "key", "node", F.lit(1), DENSE, "near_duplicates").select("node", "meetings")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = ({"group": b["group"].to_numpy(), "node": b["node"].to_numpy(), "sketch": matrix(b["sketch"], "u1")} for b in batches if b.num_rows)
        for group in sorted_groups(chunks):
            yield _edges(group["node"], linked_roots(len(group["node"]), _alike(group["sketch"], similarity)))

    return by_meeting(met.join(classes.select("node", "sketch"), "node")).mapInArrow(link, "src long, dst long")


def _confirmed_links(docs: DataFrame, classes: DataFrame, clusters: DataFrame, size: int, similarity: float) -> DataFrame:
    """Links between sets of a cluster whose full shingle sets are similar enough."""
    members = clusters.join(classes.select("node", "first", "n_shingles", "sketch"), "node")
    members = with_meetings(members, "label", "node", F.col("n_shingles"), BLOCK_SHINGLES, "near_duplicates")
    texts = docs.select(F.col("doc_id").cast("long").alias("first"), "text").join(
        members.select("first", "node", "sketch", "meetings"), "first"
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_slices(batch["text"], fold_case=True):
                rows = batch.slice(words.row, len(words))
                sets = shingle_sets(words, size)
                # A repeated doc_id brings other texts along; they have other digests.
                own = pa.array(signed(set_digests(sets)) == rows["node"].to_numpy())
                found = pa.RecordBatch.from_arrays(
                    [rows["node"], rows["sketch"], rows["meetings"], pa.array([s.tobytes() for s in sets], pa.binary())],
                    names=["node", "sketch", "meetings", "shingles"],
                )
                yield found.filter(own)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def columns(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
            sets = np.empty(batch.num_rows, dtype=object)
            sets[:] = [np.frombuffer(s, dtype=np.uint64) for s in batch["shingles"].to_pylist()]
            return {"group": batch["group"].to_numpy(), "node": batch["node"].to_numpy(), "sketch": matrix(batch["sketch"], "u1"), "sets": sets}

        for group in sorted_groups(columns(b) for b in batches if b.num_rows):
            sets, alike = group["sets"], _alike(group["sketch"], similarity)
            sizes = np.array([len(s) for s in sets])

            def similar(i: int, others: np.ndarray) -> np.ndarray:
                hit = alike(i, others)
                for some in np.array_split(np.flatnonzero(hit), 1 + int(sizes[others[hit]].sum()) // BLOCK_SHINGLES):
                    if len(some):
                        with_i = others[some]
                        values = np.concatenate(list(sets[with_i]))
                        place = np.minimum(np.searchsorted(sets[i], values), sizes[i] - 1)
                        common = np.add.reduceat(sets[i][place] == values, np.cumsum([0, *sizes[with_i[:-1]]]), dtype=np.int64)
                        hit[some] = 100 * common >= round(100 * similarity) * (sizes[i] + sizes[with_i] - common)
                return hit

            yield _edges(group["node"], linked_roots(len(sizes), similar))

    meetings = members.schema["meetings"].dataType.simpleString()
    sets = texts.mapInArrow(read, f"node long, sketch binary, meetings {meetings}, shingles binary")
    return by_meeting(sets).mapInArrow(link, "src long, dst long")


def near_duplicates(docs: DataFrame, size: int = 5, similarity: float = 0.8) -> DataFrame:
    """Groups of documents whose ``size``-word shingle sets have a Jaccard similarity of ``similarity`` or more.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    Returns one row per document: ``doc_id, n_shingles, component_id`` (the
    smallest ``doc_id`` reachable over links), ``kept`` (whether that is its
    own), ``group`` (a number of the component) and ``row`` (a hash of
    ``doc_id`` and text).

    A null, empty or blank text has no shingles and is linked with nothing.
    Rows that repeat a ``doc_id`` are documents of their own; a null ``doc_id``
    is never a component's smallest, and a group of only such rows has a null
    ``component_id`` and keeps none.  Other columns are ignored.
    """
    profiles = materialize(_profiles(docs, size), "near_duplicates")
    classes = materialize(
        profiles.where("node is not null").groupBy("node", "n_shingles", "sketch", "shallow", "deep").agg(F.min("doc_id").alias("first")),
        "near_duplicates",
    )
    clusters = connected_components(_candidate_links(classes, similarity), "near_duplicates")
    links = _confirmed_links(docs, classes, clusters, size, similarity)
    return profiles.join(components_of(classes, links, "near_duplicates"), "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.col("label").alias("group"), "row",
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def components_of(classes: DataFrame, links: DataFrame, job: str) -> DataFrame:
    """``node, label, component_id``: the smallest ``first`` among the classes linked with each, which share a label."""
    labels = connected_components(links, job)
    labelled = classes.select("node", "first").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    smallest = materialize(labelled.groupBy("label").agg(F.min("first").alias("component_id")), job)
    return materialize(labelled.join(smallest, "label").select("node", "label", "component_id"), job)


def drop_near_duplicates(docs: DataFrame, size: int = 5, similarity: float = 0.8) -> DataFrame:
    """One document of each group of near duplicates, with all its columns: the one with the smallest ``doc_id``.

    Documents without words are no duplicates and all stay.  Of rows that are
    equal in ``doc_id`` and text, one stays.
    """
    found = near_duplicates(docs, size, similarity).where("group is not null")
    smallest = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    chosen = materialize(found.groupBy("group").agg(F.min(smallest).alias("_first")).select(F.col("_first.row").alias("_row")), "near_duplicates")
    blank = ~F.coalesce("text", F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    kept = docs.where(~blank).withColumn("_row", _row()).join(chosen, "_row").dropDuplicates(["_row"])
    return kept.drop("_row").unionByName(docs.where(blank))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all ``documents`` by four-word shingles."""
    return near_duplicates(read_table(spark, root, "documents"), size=4).select("doc_id", "n_shingles", "component_id", "kept")
