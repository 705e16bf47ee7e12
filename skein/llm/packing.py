"""Packing documents into fixed-length training sequences.

Sum-of-squares packing places documents one by one.  A window is open while it
holds some but fewer than ``window`` tokens, and an array counts the open
windows at every fill level.  Each document goes to the level (or to a new
window) that leaves the smallest sum of squared counts; this keeps many
different levels available, so later documents find exact fits.

Every task packs the documents of its own input split, so no text is shuffled
and a hot source cannot load one task.  Documents longer than a window fill
whole windows first and only their tail is placed.  When a task ends, or holds
``max_open`` open windows, the emptiest windows are cut up to fill the others;
at most one window per task stays padded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.tokenizing import Encoder, tokenizer_file
from skein.sources.tables import read_table

Piece = tuple[int | None, int, np.ndarray, int]  # doc_id, start, ids, tokens of the document

PIECE_SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
    ("sequence_id", pa.int64()), ("offset", pa.int64()),
])


class SumOfSquaresPacker:
    """Packs pieces into windows; ``place`` and ``finish`` yield windows as lists of pieces."""

    def __init__(self, window: int, max_open: int):
        self.window, self.max_open, self.n_open = window, max_open, 0
        self.counts = np.zeros(window + 1, dtype=np.int64)
        self.levels: list[list[list[Piece]]] = [[] for _ in range(window + 1)]

    def place(self, doc_id: int | None, ids: np.ndarray) -> Iterator[list[Piece]]:
        whole = len(ids) // self.window * self.window
        for start in range(0, whole, self.window):
            yield [(doc_id, start, ids[start : start + self.window], len(ids))]
        size = len(ids) - whole
        if not size:
            return
        level = self._best_level(size)
        pieces = self._take(level) if level else []
        pieces.append((doc_id, whole, ids[whole:].copy(), len(ids)))
        if level + size == self.window:
            yield pieces
        else:
            self._put(level + size, pieces)
            if self.n_open > self.max_open:
                yield from self._fill_up()

    def finish(self) -> Iterator[list[Piece]]:
        yield from self._fill_up()
        for level in np.flatnonzero(self.counts):
            yield self._take(level)

    def _best_level(self, size: int) -> int:
        """The level whose choice adds least to the sum of squares; the fullest of equals."""
        now, then = self.counts[: self.window - size + 1], self.counts[size:]
        cost = 2 * (then - now) + 2
        cost[0] -= 1  # a new window leaves no level behind
        cost[-1] -= 1  # a full window joins no level
        possible = now > 0
        possible[0] = True
        cost = np.where(possible, cost, np.iinfo(np.int64).max)
        return len(cost) - 1 - int(np.argmin(cost[::-1]))

    def _put(self, level: int, pieces: list[Piece]) -> None:
        self.levels[level].append(pieces)
        self.counts[level] += 1
        self.n_open += 1

    def _take(self, level: int) -> list[Piece]:
        self.counts[level] -= 1
        self.n_open -= 1
        return self.levels[level].pop()

    def _fill_up(self) -> Iterator[list[Piece]]:
        """Cut the emptiest open windows into the gaps of the fullest; one window stays open."""
        order = [(int(level), self._take(level)) for level in np.flatnonzero(self.counts) for _ in range(self.counts[level])]
        first, last = 0, len(order) - 1
        while first < last:
            level, pieces = order[last]
            while level < self.window and first < last:
                left, donor = order[first]
                doc_id, start, ids, total = donor.pop()
                taken = min(self.window - level, len(ids))
                pieces.append((doc_id, start, ids[:taken], total))
                if taken < len(ids):
                    donor.append((doc_id, start + taken, ids[taken:], total))
                order[first] = (left - taken, donor)
                level += taken
                first += not donor
            if level < self.window:
                order[last] = (level, pieces)
                break
            yield pieces
            last -= 1
        if first <= last:
            self._put(*order[last])


def pack_documents(
    docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1, max_open: int = 4096
) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens.

    ``tokenizer`` is the path of a lower-casing ``tokenizers`` word vocabulary;
    ``end_id`` closes every document.  Returns one row per piece: ``doc_id,
    start`` (the document's ids before it), ``ids`` (little-endian unsigned
    32-bit), ``doc_tokens, sequence_id, offset`` (its place in the sequence).

    A null or empty text is the end id alone; a null ``doc_id`` stays null;
    repeated rows are packed once each; columns other than ``doc_id`` and
    ``text`` are ignored; an empty table gives no rows.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = Encoder(tokenizer), SumOfSquaresPacker(window, max_open)
        sequence = TaskContext.get().partitionId() << 32
        end = np.array([end_id], dtype="<u4").tobytes()
        rows: list[tuple] = []

        def emit(windows: Iterator[list[Piece]]) -> None:
            nonlocal sequence
            for pieces in windows:
                offset = 0
                for doc_id, start, ids, total in pieces:
                    rows.append((doc_id, start, ids.tobytes(), total, sequence, offset))
                    offset += len(ids)
                sequence += 1

        def flushed() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows), PIECE_SCHEMA)], schema=PIECE_SCHEMA
            )
            rows.clear()
            return out

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                emit(packer.place(doc_id.as_py(), np.frombuffer(encoder.encode(text.as_py()) + end, dtype="<u4")))
                if len(rows) >= 2000:
                    yield flushed()
        emit(packer.finish())
        if rows:
            yield flushed()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        pack, "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pieces of all ``documents`` packed into 2048-token sequences, with a checksum of each piece's ids."""
    pieces = pack_documents(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )
