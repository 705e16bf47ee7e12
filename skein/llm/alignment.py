"""How the tokens of two tokenizers line up, and how common each link is.

Both tokenizers cut the same bytes.  Where tokens of both end at one place,
they are linked.  An inverted index holds, for each pair of linked ids, the
documents with such links: a bitmap of a block's documents for each binary
digit of the number of links in a document (multiplicity planes).  The union
of a pair's planes has its document count, and the sizes of its planes, each
times its power of two, add up to its links.  The pairs' totals then go back
along their postings, so that each document gets the scores of its links.

A bitmap is stored as a sorted list of 16-bit positions, or as bits where that
is shorter.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.llm.tokenizing import BYTE_LEVEL_PATTERN, byte_characters, newer_characters, tokenizer_file
from skein.session import materialize
from skein.sources.tables import read_table

#: Documents and links of one block at most; a longer document is a block of its own.
BLOCK_DOCUMENTS, BLOCK_LINKS = 1 << 13, 4_000_000
SPACE_MARK = "\u2581"


class Aligned(NamedTuple):
    """A text's aligned tokens: ``groups`` as ``a1,a2|b1;a3|b2``, and the last ids of each group as one number."""

    n_a: int
    n_b: int
    groups: str
    pairs: np.ndarray


NOTHING = Aligned(0, 0, "", np.zeros(0, dtype=np.int64))


class Aligner:
    """Aligns ids of the byte-level file ``byte_level`` with ids of the sentence-piece model ``pieces``.

    The byte-level ids must rank the merges, as they do in public vocabularies.
    """

    def __init__(self, byte_level: str, pieces: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self._library = Tokenizer.from_file(byte_level)
        self._library.encode_special_tokens = True
        byte_of = {c: b for b, c in byte_characters().items()}
        special = {t.content for t in self._library.get_added_tokens_decoder().values()}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in self._library.get_vocab().items() if token not in special}
        pattern = BYTE_LEVEL_PATTERN.replace(r"[^\p{White_Space}\p{L}\p{N}]", r"[^\s\p{L}\p{N}]").replace(r"[^\p{White_Space}]", r"\S").replace(r"\p{White_Space}", r"\s")
        self._quick = Encoding("byte-level", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self._newer = newer_characters()
        self._pieces = SentencePieceProcessor(model_file=pieces)
        self._bytes_b = [self._piece_bytes(i) for i in range(self._pieces.get_piece_size())]
        self._length_b = np.array([len(x) for x in self._bytes_b])
        self._length_a = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self._length_a[list(ranks.values())] = [len(x) for x in ranks]
        a, b = range(len(self._length_a)), range(len(self._length_b))
        # Ids as text: those of A inside a group and at its end, then those of B.
        self._written = [f"{i}," for i in a] + [f"{i}|" for i in a] + [f"{i}," for i in b] + [f"{i};" for i in b]

    def _piece_bytes(self, i: int) -> bytes:
        piece = self._pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self._pieces.is_byte(i) else piece.replace(SPACE_MARK, " ").encode()

    def align(self, text: str | None) -> Aligned:
        """Alignment of the tokens of a whole text, with a space before it; nothing if it can't be read back from them."""
        if not text:
            return NOTHING
        spaced = " " + text
        # The libraries' Unicode tables differ on characters of later versions.
        exact = not text.isascii() and self._newer.search(text)
        a = np.array(self._library.encode(spaced, add_special_tokens=False).ids if exact else self._quick.encode_ordinary(spaced))
        ids = self._pieces.encode(text)
        if b"".join([self._bytes_b[i] for i in ids]) != spaced.encode():
            return NOTHING
        b = np.array(ids)
        ends_a, ends_b = np.cumsum(self._length_a[a]), np.cumsum(self._length_b[b])
        behind = np.searchsorted(ends_b, ends_a)
        last_a = np.flatnonzero(ends_b[behind] == ends_a)
        last_b = behind[last_a]
        # A token's place among all: its own number and that of the other side's tokens in front of it.
        size = [np.diff(x, prepend=-1) for x in (last_a, last_b)]
        place_a = np.arange(len(a)) + np.repeat(np.append(0, last_b[:-1] + 1), size[0])
        place_b = np.arange(len(b)) + np.repeat(last_a + 1, size[1])
        written = np.empty(len(a) + len(b), dtype=np.int64)
        written[place_a], written[place_b] = a, b + 2 * len(self._length_a)
        written[place_a[last_a]] += len(self._length_a)
        written[place_b[last_b]] += len(self._length_b)
        groups = "".join([self._written[i] for i in written.tolist()])[:-1]
        return Aligned(len(a), len(b), groups, a[last_a] << 32 | b[last_b])


@lru_cache(maxsize=1)
def _aligner(byte_level: str, pieces: str) -> Aligner:
    return Aligner(byte_level, pieces)


def _planes(documents: np.ndarray, counts: np.ndarray, size: int) -> list[bytes]:
    """Bitmaps of a pair's sorted ``documents`` among ``size``: plane k has those whose count has binary digit k."""
    planes = []
    for k in range(int(counts.max()).bit_length()):
        chosen = documents[counts >> k & 1 == 1]
        if 16 * len(chosen) < size:
            planes.append(b"p" + chosen.astype("<u2").tobytes())
        else:
            bits = np.zeros(size, dtype=bool)
            bits[chosen] = True
            planes.append(b"b" + np.packbits(bits, bitorder="little").tobytes())
    return planes


def _members(plane: bytes) -> np.ndarray:
    """The documents of a stored bitmap."""
    if plane[:1] == b"p":
        return np.frombuffer(plane, dtype="<u2", offset=1)
    return np.flatnonzero(np.unpackbits(np.frombuffer(plane, dtype=np.uint8, offset=1), bitorder="little"))


def _postings(block: list[np.ndarray]) -> Iterator[tuple[int, list[bytes], int, int]]:
    """For each pair in a block of documents: the pair, its planes, and its number of documents and links."""
    document = np.repeat(np.arange(len(block)), [len(x) for x in block])
    pair = np.concatenate(block)
    order = np.lexsort((document, pair))
    pair, document = pair[order], document[order]
    new = np.ones(len(pair), dtype=bool)
    new[1:] = (pair[1:] != pair[:-1]) | (document[1:] != document[:-1])
    first = np.flatnonzero(new)
    counts = np.diff(np.append(first, len(pair)))
    pair, document = pair[first], document[first]
    cuts = np.flatnonzero(np.append(True, pair[1:] != pair[:-1]))
    for a, b in zip(cuts.tolist(), np.append(cuts[1:], len(pair)).tolist()):
        yield int(pair[a]), _planes(document[a:b], counts[a:b], len(block)), b - a, int(counts[a:b].sum())


INDEX_SCHEMA = (
    "block long, place int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
    "pair long, planes array<binary>, pair_documents long, pair_links long"
)


def build_index(docs: DataFrame, byte_level: str, pieces: str, digest: bool = False) -> DataFrame:
    """Rows for documents (``pair`` null) and for postings of pairs (``doc_id`` and ``place`` null), by ``block``.

    With ``digest``, ``groups`` is the SHA-256 of the groups of each document that has tokens.
    """
    from hashlib import sha256

    names = [f.split()[0] for f in INDEX_SCHEMA.split(", ")]
    types = dict(zip(names, [pa.int64(), pa.int32(), *[pa.int64()] * 5, pa.string(), pa.int64(), pa.list_(pa.binary()), pa.int64(), pa.int64()]))

    def table(**columns: list) -> pa.RecordBatch:
        n = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays([pa.array(columns[c], types[c]) if c in columns else pa.nulls(n, types[c]) for c in names], names=names)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_level, pieces)
        number = TaskContext.get().partitionId() << 32
        rows: list[tuple] = []
        block: list[np.ndarray] = []
        size = 0

        def written() -> Iterator[pa.RecordBatch]:
            columns = dict(zip(["place", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups"], map(list, zip(*rows))))
            yield table(block=[number] * len(rows), **columns)
            found = list(_postings(block)) if size else []
            for i in range(0, len(found), 20_000):
                pair, planes, documents, links = map(list, zip(*found[i : i + 20_000]))
                yield table(block=[number] * len(pair), pair=pair, planes=planes, pair_documents=documents, pair_links=links)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                x = aligner.align(text.as_py())
                n = len(x.pairs)
                if rows and (len(rows) == BLOCK_DOCUMENTS or size + n > BLOCK_LINKS):
                    yield from written()
                    rows, block, size, number = [], [], 0, number + 1
                groups = sha256(x.groups.encode()).hexdigest() if digest and x.groups else x.groups
                rows.append((len(rows), doc_id, x.n_a, x.n_b, n, n, groups))
                block.append(x.pairs)
                size += n
        if rows:
            yield from written()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, INDEX_SCHEMA)


def pair_counts(index: DataFrame) -> DataFrame:
    """Totals of each linked pair of ids: ``a_id, b_id, n_documents, n_links, best``.

    ``best`` tells whether no other pair of the same ``b_id`` has more links.
    """
    totals = index.where("pair is not null").groupBy("pair").agg(F.sum("pair_documents").alias("n_documents"), F.sum("pair_links").alias("n_links"))
    b_id = F.col("pair").bitwiseAND(0xFFFFFFFF)
    most = F.max("n_links").over(Window.partitionBy("b_id"))
    ids = totals.select(F.shiftright("pair", 32).alias("a_id"), b_id.alias("b_id"), "n_documents", "n_links")
    return ids.withColumn("best", F.col("n_links") == most)


def link_scores(index: DataFrame, pairs: DataFrame) -> DataFrame:
    """For each document with links: ``block, place, n_best, count_sum``, read from the postings of its block."""
    scores = pairs.select((F.shiftleft("a_id", 32) + F.col("b_id")).alias("pair"), F.col("n_links").alias("count"), "best")
    postings = index.where("pair is not null").select("block", "pair", "planes").join(scores, "pair").select("block", "planes", "count", "best")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, best, total = None, None, None

        def done() -> pa.RecordBatch:
            place = np.flatnonzero(total)
            columns = [np.full(len(place), block), place.astype(np.int32), best[place], total[place]]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["block", "place", "n_best", "count_sum"])

        for batch in batches:
            for key, planes, count, is_best in zip(*[batch[c].to_pylist() for c in ("block", "planes", "count", "best")]):
                if key != block:
                    if block is not None:
                        yield done()
                    block, best, total = key, np.zeros(BLOCK_DOCUMENTS, dtype=np.int64), np.zeros(BLOCK_DOCUMENTS, dtype=np.int64)
                for k, plane in enumerate(planes):
                    members = _members(plane)
                    total[members] += count << k
                    if is_best:
                        best[members] += 1 << k
        if block is not None:
            yield done()

    return postings.repartition("block").sortWithinPartitions("block").mapInArrow(add, "block long, place int, n_best long, count_sum long")


def align_tokenizers(docs: DataFrame, byte_level: str, pieces: str, digest: bool = False) -> DataFrame:
    """Align the ids of two tokenizers in each row of ``docs`` (``doc_id, text``).

    ``byte_level`` is the file of a byte-level vocabulary, ``pieces`` that of a
    sentence-piece model.  Both encode the text with a space before it.

    Returns ``doc_id, n_a, n_b`` (tokens), ``n_groups`` (pieces between common
    ends), ``n_links``, ``n_best`` (links whose pair is the most frequent of
    its second id in all of ``docs``), ``count_sum`` (over links, how often
    their pair is linked in ``docs``) and ``groups`` as ``a1,a2|b1;a3|b2``.

    A null or empty text has no tokens, nor has one that a tokenizer does not
    give back byte by byte.  Rows that repeat a ``doc_id`` or lack it are
    documents of their own.  Other columns are not read.
    """
    index = materialize(build_index(docs, byte_level, pieces, digest), "alignment")
    scores = link_scores(index, materialize(pair_counts(index), "alignment"))
    rows = index.where("pair is null").select("block", "place", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups")
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return rows.join(scores, ["block", "place"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", zero("n_best"), zero("count_sum"), "groups"
    )


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """Alignment of byte-level and sentence-piece ids over all ``documents``, with a digest of each one's groups."""
    docs = read_table(spark, root, "documents")
    found = align_tokenizers(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"), digest=True)
    return found.withColumnRenamed("groups", "groups_sha256")
