"""Byte-pair encoding of whole batches of text pieces as numpy matrices.

Pieces of similar length form one padded matrix of token ids.  Each round looks
up the rank of every adjacent pair in a hash table, merges every row's pair of
minimum rank from the left, and closes the gaps; rows without a pair leave the
matrix.  A row merges all places of its minimum pair that don't overlap at
once.  That equals merging the leftmost one again and again, because a pair
that contains a merged token always has a higher rank than the merge.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.tokenizing import BYTE_LEVEL_PATTERN, REMEMBERED_PIECES, tokenizer_file
from skein.sources.tables import read_table

#: Matrix cells merged at a time; a longer piece is a matrix of its own.
MATRIX_CELLS = 1 << 18

_NONE = np.int32(np.iinfo(np.int32).max)


def read_ranks(path: str) -> list[bytes]:
    """Token bytes by rank, from a file of lines ``base64 rank``."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


class PairTable:
    """Ranks of mergeable id pairs in an open-addressing hash table."""

    def __init__(self, tokens: list[bytes]):
        rank = {t: i for i, t in enumerate(tokens)}
        found = [
            (rank[t[:i]] << 32 | rank[t[i:]], r)
            for r, t in enumerate(tokens) for i in range(1, len(t)) if t[:i] in rank and t[i:] in rank
        ]
        keys, ranks = (np.array(x, dtype=np.int64) for x in zip(*found))
        self.bits = int(np.ceil(np.log2(4 * len(keys))))
        self.keys = np.full(1 << self.bits, -1, dtype=np.int64)
        self.ranks = np.full(1 << self.bits, _NONE, dtype=np.int32)
        slot, self.probes = self._slot(keys), 0
        while len(keys):
            self.probes += 1
            free = self.keys[slot] < 0
            self.keys[slot[free]] = keys[free]  # of keys with one slot, the last stays
            placed = self.keys[slot] == keys
            self.ranks[slot[placed]] = ranks[placed]
            keys, ranks, slot = keys[~placed], ranks[~placed], (slot[~placed] + 1) & ((1 << self.bits) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of ids, or a number above all ranks."""
        keys = left.astype(np.int64) << 32 | right
        slot = self._slot(keys)
        out = np.where(self.keys[slot] == keys, self.ranks[slot], _NONE)
        open_ = np.flatnonzero((self.keys[slot] != keys) & (self.keys[slot] >= 0))
        for step in range(1, self.probes):
            if not len(open_):
                break
            at = (slot[open_] + step) & ((1 << self.bits) - 1)
            hit = self.keys[at] == keys[open_]
            out[open_[hit]] = self.ranks[at[hit]]
            open_ = open_[~hit & (self.keys[at] >= 0)]
        return out


class BytePairEncoder:
    """Encodes texts by the ranks of a byte-level vocabulary, and decodes ids."""

    def __init__(self, tokens: list[bytes]):
        self.tokens, self.pairs = tokens, PairTable(tokens)
        self.whole = {t: i for i, t in enumerate(tokens)}
        self.byte_ids = np.array([self.whole[bytes([b])] for b in range(256)], dtype=np.int32)
        self.split = regex.compile(BYTE_LEVEL_PATTERN).findall
        self.seen: dict[str, bytes] = {}

    def encode_batch(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text (null: none) as little-endian unsigned 32-bit integers."""
        pieces = [self.split(t) if t else [] for t in texts]
        new = list(set(chain.from_iterable(pieces)).difference(self.seen))
        if len(self.seen) + len(new) > REMEMBERED_PIECES:
            self.seen.clear()
            new = list(set(chain.from_iterable(pieces)))
        self.seen.update(zip(new, self._encode_pieces([p.encode() for p in new])))
        return [b"".join(map(self.seen.__getitem__, p)) for p in pieces]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that ``ids`` stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        out: list[bytes] = [b""] * len(pieces)
        lengths = np.array([0 if p in self.whole else len(p) for p in pieces], dtype=np.int64)
        for i in np.flatnonzero(lengths == 0):
            out[i] = self.whole[pieces[i]].to_bytes(4, "little")
        order = np.argsort(lengths, kind="stable")
        order = order[lengths[order] > 0]
        while len(order):
            # Pieces of at most 1.5 times the shortest one's length share a matrix.
            n = int(np.searchsorted(lengths[order], 1.5 * lengths[order[0]] + 1, side="right"))
            n = max(1, min(n, MATRIX_CELLS // int(lengths[order[n - 1]])))
            rows, order = order[:n], order[n:]
            for i, ids in zip(rows, self._merge([pieces[i] for i in rows], lengths[rows])):
                out[i] = ids
        return out

    def _merge(self, pieces: list[bytes], lengths: np.ndarray) -> list[bytes]:
        width = int(lengths.max())
        ids = np.full((len(pieces), width), -1, dtype=np.int32)
        ids[np.arange(width) < lengths[:, None]] = self.byte_ids[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        out: list[bytes] = [b""] * len(pieces)
        rows = np.arange(len(pieces))
        while len(rows):
            ranks = np.full(ids.shape, _NONE, dtype=np.int32)
            r, c = np.nonzero(ids[:, 1:] >= 0)
            ranks[r, c] = self.pairs.lookup(ids[r, c], ids[r, c + 1])
            least = ranks.min(axis=1)
            done = least == _NONE
            for i in np.flatnonzero(done):
                out[rows[i]] = ids[i][ids[i] >= 0].astype("<u4").tobytes()
            rows, ids, ranks, least = rows[~done], ids[~done], ranks[~done], least[~done]
            if not len(rows):
                break
            hit = ranks == least[:, None]
            # Of hits that touch (a token between two of its kind), every second one merges.
            place = np.arange(ids.shape[1])
            run = place - np.maximum.accumulate(np.where(hit, -1, place), axis=1) - 1
            hit &= run % 2 == 0
            ids = np.where(hit, least[:, None], ids)
            gone = np.zeros_like(hit)
            gone[:, 1:] = hit[:, :-1]
            keep = ~gone & (ids >= 0)
            sizes = keep.sum(axis=1)
            packed = np.full((len(rows), int(sizes.max())), -1, dtype=np.int32)
            packed[np.arange(packed.shape[1]) < sizes[:, None]] = ids[keep]
            ids = packed
        return out


def _groups(batch: pa.RecordBatch, size: int = 256) -> Iterator[pa.RecordBatch]:
    for start in range(0, batch.num_rows, size):
        yield batch.slice(start, size)


def encode_documents(docs: DataFrame, ranks: str) -> DataFrame:
    """Token ids of every whole text: ``doc_id, ids`` (little-endian unsigned 32-bit integers).

    ``ranks`` is the path of a rank file.  A null or empty text has no ids; a
    null ``doc_id`` stays null; repeated rows are encoded once each; other
    columns are ignored; an empty table gives no rows.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BytePairEncoder(read_ranks(ranks))
        for batch in batches:
            for part in _groups(batch):
                ids = pa.array(encoder.encode_batch(part["text"].to_pylist()), pa.binary())
                yield pa.RecordBatch.from_arrays([part["doc_id"], ids], names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary")


def decode_documents(encoded: DataFrame, ranks: str) -> DataFrame:
    """The bytes behind the ids of :func:`encode_documents`: its rows with a column ``decoded``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BytePairEncoder(read_ranks(ranks))
        for batch in batches:
            for part in _groups(batch):
                texts = pa.array([encoder.decode(i or b"") for i in part["ids"].to_pylist()], pa.binary())
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["ids"], texts], names=["doc_id", "ids", "decoded"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, ids binary, decoded binary")


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded to byte-level token ids and decoded again, with digests of both."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    decoded = decode_documents(encode_documents(read_table(spark, root, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
