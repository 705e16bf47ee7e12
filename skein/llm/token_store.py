"""Compressed token-id storage with range asymmetric numeral systems (rANS).

One frequency table for the whole store maps every token id to a share of
2**18 slots.  Documents in ascending ``doc_id`` order are cut into blocks that
decode independently.  Inside a block many rANS states take turns (token ``i``
belongs to state ``i % lanes``), so numpy encodes and decodes a step of all
states at once.  Checkpoints in a block hold the states at regular steps;
decoding can begin at any of them, and a checksum guards the ids.

The store is a folder of two Parquet tables, written and read by Spark alone:

* ``frequencies``: ``id, n`` (occurrences in the corpus);
* ``blocks``: ``part, block, before`` (ids of the part before the block),
  ``doc_ids, doc_tokens`` (its documents), ``states, words`` (the code),
  ``checkpoints`` and ``crc32`` (of the ids).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.llm.tokenizing import byte_level_encoder, tokenizer_file
from skein.session import materialize, scratch_dir
from skein.sources.tables import read_table

SLOT_BITS = 18
#: A block ends with the first document that brings it to this many ids.
BLOCK_TOKENS = 1 << 18
#: Most states that take turns in a block.
LANES = 1024
#: Steps between checkpoints.
CHECKPOINT_STEPS = 128

_LOW = np.uint64(1 << 31)
_U32, _SLOT = np.uint64(32), np.uint64(SLOT_BITS)

BLOCK_SCHEMA = pa.schema([
    ("part", pa.int64()), ("block", pa.int64()), ("before", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("doc_tokens", pa.list_(pa.int64())), ("states", pa.binary()), ("words", pa.binary()),
    ("checkpoints", pa.binary()), ("crc32", pa.int64()),
])


class FrequencyTable:
    """Shares of 2**18 slots for token ids, from their corpus counts; every counted id has a slot."""

    def __init__(self, counts: dict[int, int]):
        ids = np.array(sorted(counts), dtype=np.int64)
        n = np.array([counts[i] for i in ids.tolist()], dtype=np.float64)
        slots = 1 << SLOT_BITS
        if len(ids) > slots // 2:
            raise ValueError(f"{len(ids)} different ids; the table has room for {slots // 2}")
        shares = np.maximum(1, np.floor(n / max(n.sum(), 1) * (slots - len(ids)))).astype(np.int64)
        if len(ids):
            shares[np.argmax(shares)] += slots - shares.sum()
        self.share = np.zeros(int(ids.max()) + 1 if len(ids) else 0, dtype=np.uint64)
        self.begin = self.share.copy()
        self.share[ids] = shares
        self.begin[ids] = np.cumsum(shares) - shares
        self.id_at = np.repeat(ids, shares).astype(np.uint32)


def lanes_for(n: int) -> int:
    """How many states encode ``n`` ids: fewer for short blocks, where their bytes would count."""
    return max(1, min(LANES, n // 64))


def encode_block(ids: np.ndarray, table: FrequencyTable) -> tuple[bytes, bytes, bytes]:
    """Code ``ids``: the decoder's first states, its words, and checkpoints (word position, states)."""
    lanes = lanes_for(len(ids))
    state = np.full(lanes, _LOW, dtype=np.uint64)
    chunks, marks, written = [], [], 0
    for step in range((len(ids) - 1) // lanes, -1, -1):
        now = ids[step * lanes : (step + 1) * lanes]
        x, share = state[: len(now)], table.share[now]
        full = x >= share << np.uint64(63 - SLOT_BITS)
        chunks.append(x[full].astype("<u4"))
        written += len(chunks[-1])
        x = np.where(full, x >> _U32, x)
        state[: len(now)] = ((x // share) << _SLOT) + x % share + table.begin[now]
        if step and step % CHECKPOINT_STEPS == 0:
            marks.append((written, state.astype("<u8").tobytes()))
    checkpoints = b"".join((written - at).to_bytes(8, "little") + states for at, states in reversed(marks))
    words = np.concatenate(chunks[::-1]) if chunks else np.zeros(0, dtype="<u4")
    return state.astype("<u8").tobytes(), words.tobytes(), checkpoints


def decode_block(
    n: int, states: bytes, words: bytes, checkpoints: bytes, table: FrequencyTable, first: int = 0, last: int | None = None
) -> np.ndarray:
    """The ids of a block of ``n`` from ``first`` up to ``last``, starting at the nearest checkpoint."""
    last, lanes = n if last is None else last, lanes_for(n)
    state, stream = np.frombuffer(states, dtype="<u8").copy(), np.frombuffer(words, dtype="<u4").astype(np.uint64)
    mark = first // lanes // CHECKPOINT_STEPS
    at = 0
    if mark:
        saved = checkpoints[(mark - 1) * 8 * (lanes + 1) : mark * 8 * (lanes + 1)]
        at, state = int.from_bytes(saved[:8], "little"), np.frombuffer(saved[8:], dtype="<u8").copy()
    begin = mark * CHECKPOINT_STEPS * lanes
    out = np.empty(max(0, last - begin), dtype=np.uint32)
    for done in range(begin, last, lanes):
        x = state[: min(lanes, n - done)]
        slot = x & np.uint64((1 << SLOT_BITS) - 1)
        ids = table.id_at[slot]
        x = table.share[ids] * (x >> _SLOT) + slot - table.begin[ids]
        low = np.flatnonzero(x < _LOW)
        x[low] = x[low] << _U32 | stream[at : at + len(low)]
        at += len(low)
        state[: len(x)] = x
        out[done - begin : done - begin + lanes] = ids[: last - done]
    return out[first - begin :]


def _blocks(rows: Iterator[pa.RecordBatch], table: FrequencyTable, kind: np.dtype) -> Iterator[pa.RecordBatch]:
    part, block, before = TaskContext.get().partitionId(), 0, 0
    docs: list[int | None] = []
    parts: list[bytes] = []

    def closed() -> pa.RecordBatch:
        nonlocal block, before
        ids = np.frombuffer(b"".join(parts), dtype=kind).astype("<u4")
        row = (part, block, before, list(docs), [len(p) // kind.itemsize for p in parts], *encode_block(ids, table), zlib.crc32(ids.tobytes()))
        block, before = block + 1, before + len(ids)
        docs.clear()
        parts.clear()
        return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, BLOCK_SCHEMA)], schema=BLOCK_SCHEMA)

    size = 0
    for batch in rows:
        for doc_id, ids in zip(batch["doc_id"], batch["ids"]):
            docs.append(doc_id.as_py())
            parts.append(ids.as_py())
            size += len(parts[-1]) // kind.itemsize
            if size >= BLOCK_TOKENS:
                yield closed()
                size = 0
    if docs:
        yield closed()


def write_token_store(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode all documents and write them as a token store at ``path``.

    ``tokenizer`` is the path of a byte-level ``tokenizers`` file; ``end_id``
    closes every document.  Documents lie in ascending ``doc_id`` order, nulls
    first and repeated ids side by side.  A null or empty text is the end id
    alone; other columns are ignored; an empty table gives an empty store.
    """
    spark = docs.sparkSession
    kind = byte_level_encoder(tokenizer, end_id).kind

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_encoder(tokenizer, end_id)
        for batch in batches:
            row = 0
            for ids in encoder.encode(batch["text"]):
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(row, len(ids)), ids], names=["doc_id", "ids"])
                row += len(ids)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, dtype=np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                ids = b"".join(batch["ids"].slice(start, 512).to_pylist())
                found = np.bincount(np.frombuffer(ids, dtype=kind), minlength=len(total))
                found[: len(total)] += total
                total = found
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["id", "n"])

    encoded = materialize(
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary"), "token_ids"
    )
    encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).write.parquet(
        f"{path}/frequencies"
    )
    table = _frequencies(spark, path)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The row number tells repeated ids apart, so that one id cannot fill a partition.
    ordered = (
        encoded.withColumn("_row", F.monotonically_increasing_id())
        .repartitionByRange(parts, "doc_id", "_row").sortWithinPartitions("doc_id", "_row")
    )
    ordered.select("doc_id", "ids").mapInArrow(
        lambda rows: _blocks(rows, table.value, kind),
        "part long, block long, before long, doc_ids array<long>, doc_tokens array<long>, states binary, words binary,"
        " checkpoints binary, crc32 long",
    ).write.parquet(f"{path}/blocks")


def _frequencies(spark: SparkSession, path: str):
    """The store's frequency table for all tasks; its rows are at most the vocabulary."""
    rows = spark.read.parquet(f"{path}/frequencies").collect()
    return spark.sparkContext.broadcast(FrequencyTable({r.id: r.n for r in rows}))


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token store: ``doc_id, start`` (ids of all documents before it), ``ids``.

    Blocks decode in parallel.  A block whose ids don't match its checksum stops the read.
    """
    table = _frequencies(spark, path)
    blocks = spark.read.parquet(f"{path}/blocks")
    # One row per written part, so the running total is over a short list.
    totals = blocks.groupBy("part").agg(F.sum(F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    starts = totals.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch[name][i].as_py() for name in batch.schema.names}
                sizes = np.array(row["doc_tokens"], dtype=np.int64)
                ids = decode_block(int(sizes.sum()), row["states"], row["words"], row["checkpoints"], table.value)
                if zlib.crc32(ids.astype("<u4").tobytes()) != row["crc32"]:
                    raise ValueError(f"part {row['part']}, block {row['block']}: the ids don't match their checksum")
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(ends - sizes + row["start"], pa.int64()),
                    pa.array([ids[e - n : e].tobytes() for e, n in zip(ends, sizes)], pa.binary()),
                ], names=["doc_id", "start", "ids"])

    return (
        blocks.join(starts, "part").withColumn("start", F.col("part_start") + F.col("before"))
        .drop("part_start", "before").mapInArrow(decode, "doc_id long, start long, ids binary")
    )


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` written as a compressed token store and read back, with a checksum of each one's ids."""
    path = scratch_dir(spark, "token_store") + "/store"
    write_token_store(read_table(spark, root, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return read_token_store(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
