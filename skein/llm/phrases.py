"""Collocations: phrases whose words stand together more often than alone.

Phrase counts come from a word-level suffix tree that is cut off at three
words.  The tree never exists in one place.  First the vertical partitioning:
words are counted, and a prefix that occurs more often than fits into the
memory budget of a group is extended by another word, so that no prefix is too
large.  Then all suffixes of a group of prefixes meet in one task, which builds
their subtrees without the rare branches.  A phrase is a node, and its count is
the number of suffixes below it.

Suffixes end with their piece of text (at a punctuation mark or a line break).
They are shuffled as the lists of what follows each prefix in a slice of texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.llm.text import Words, mix, sequence_hashes, signed, word_slices
from skein.session import materialize
from skein.sources.tables import read_table

#: Suffixes that one group of prefixes holds; its task keeps their plain text and counts them part by part.
GROUP_SUFFIXES = 1_000_000
#: Bytes of suffixes that are looked at together.
PART_BYTES = 1 << 19
#: Bits of a bucket's number; buckets tell which phrases may be frequent before any is counted by its text.
BUCKET_BITS = 22
#: Counts of frequent phrases that wait to be added up.
MERGED_COUNTS = 100_000
#: Candidates ranked together before the ranks of a language are merged.
RANKED_TOGETHER = 500_000
UNKNOWN = "und"

_PIECE_END = np.zeros(256, dtype=bool)
_PIECE_END[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BETWEEN = _PIECE_END.copy()
_BETWEEN[[0x20, 0x09]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def _gather(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all spans in a row, and where each begins."""
    offsets = np.append(0, np.cumsum(ends - starts))
    return data[np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])], offsets


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    chosen, offsets = _gather(data, starts, ends)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(chosen))


class _Suffixes:
    """The suffixes of one slice of texts: where each begins and how many words it may have."""

    def __init__(self, words: Words, langs: list[str]):
        self.hashes, n = words.hashes, len(words.hashes)
        self.doc = np.repeat(np.arange(len(words)), np.diff(words.first))
        piece = np.append(0, np.cumsum(_PIECE_END[words.data]))[words.starts]
        new = np.ones(n, dtype=bool)
        new[1:] = (piece[1:] != piece[:-1]) | (self.doc[1:] != self.doc[:-1])
        first = np.flatnonzero(new)
        after = np.append(first[1:], n)
        self.room = np.repeat(after, np.diff(np.append(first, n))) - np.arange(n)
        # Words with one space behind each, in lower case.
        padded = np.append(_LOWER[words.data], np.uint8(0x20))
        self.text, offsets = _gather(padded, words.starts, words.ends + 1)
        self.starts, self.ends = offsets[:-1], offsets[1:] - 1
        self.text[self.ends] = 0x20
        self.names = sorted(set(langs))
        number = {x: i for i, x in enumerate(self.names)}
        self.doc_lang = np.array([number[x] for x in langs])[self.doc]
        self._of_lang = np.array([hash_text(x) for x in self.names], dtype=np.uint64)

    def keys(self, at: np.ndarray, length: int) -> np.ndarray:
        """A hash of the language and ``length`` words from each of ``at`` on, fewer at the end of a piece."""
        return mix(sequence_hashes(self.hashes, at, at + np.minimum(length, self.room[at])) ^ self._of_lang[self.doc_lang[at]])

    def lang(self, at: np.ndarray) -> pa.Array:
        return pa.array(self.names).take(pa.array(self.doc_lang[at]))

    def phrase(self, first: np.ndarray, last: np.ndarray) -> pa.Array:
        return _strings(self.text, self.starts[first], self.ends[last])


def hash_text(text: str) -> int:
    """A 64-bit hash of a short text that all tasks agree on."""
    value = np.frombuffer(text.encode(), dtype=np.uint8).astype(np.uint64)
    return int(sequence_hashes(value + np.uint64(1), np.array([0]), np.array([len(value)]))[0])


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[_Suffixes]:
    for batch in batches:
        langs = batch["lang"].to_pylist()
        for words in word_slices(batch["text"], fold_case=True, between=_BETWEEN):
            if len(words.hashes):
                yield _Suffixes(words, langs[words.row : words.row + len(words)])


def _prefix_counts(docs: DataFrame, length: int, heavy: np.ndarray | None = None) -> DataFrame:
    """How often each phrase of ``length`` words occurs: ``lang, phrase, key, n``; with ``heavy``, only behind these prefixes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for s in _slices(batches):
            at = np.flatnonzero(s.room >= length)
            if heavy is not None:
                at = at[np.isin(s.keys(at, length - 1), heavy)]
            keys, first, n = np.unique(s.keys(at, length), return_index=True, return_counts=True)
            at = at[first]
            yield pa.RecordBatch.from_arrays(
                [s.lang(at), s.phrase(at, at + length - 1), pa.array(signed(keys)), pa.array(n)], names=["lang", "phrase", "key", "n"]
            )

    return docs.mapInArrow(count, "lang string, phrase string, key long, n long").groupBy("lang", "phrase", "key").agg(F.sum("n").alias("n"))


def _heavy(counts: DataFrame, budget: int) -> np.ndarray:
    """Keys of the prefixes that fill more than one group; there are fewer of them than groups."""
    return np.array([r.key for r in counts.where(F.col("n") > budget).select("key").collect()], dtype=np.int64).view(np.uint64)


def _row_parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in parts whose suffixes have about ``PART_BYTES`` together."""
    ends = np.cumsum(pc.binary_length(batch["rest"]).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(ends):
        done = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, done + PART_BYTES, side="right")))
        yield batch.slice(start, end - start)
        start = end


def _phrases(rows: list[pa.RecordBatch]) -> Iterator[tuple]:
    """The phrases that begin the suffixes of ``rows``: their ``size, languages, row`` (of the language), ``text, first, last`` and ``bucket``."""
    for part in rows:
        rest = part["rest"]
        bounds = np.frombuffer(rest.buffers()[1], dtype=np.int32)[rest.offset : rest.offset + len(rest) + 1]
        text = np.frombuffer(rest.buffers()[2], dtype=np.uint8)[bounds[0] : bounds[-1]]
        ends = np.flatnonzero(text == 0x0A) + 1
        lines = pa.StringArray.from_buffers(len(ends), pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(text))
        row = np.searchsorted(bounds - bounds[0], ends) - 1
        suffix = pc.binary_join_element_wise(part["prefix"].take(pa.array(row)), lines, " ")
        starts = np.frombuffer(suffix.buffers()[1], dtype=np.int32)[: len(suffix) + 1].astype(np.int64)
        text = np.frombuffer(suffix.buffers()[2], dtype=np.uint8)[: starts[-1]]
        gaps = np.flatnonzero((text == 0x20) | (text == 0x0A))
        second = np.searchsorted(gaps, starts[:-1]) + 1
        third = np.minimum(second + 1, len(gaps) - 1)
        # A suffix of two words may end with an empty third one.
        long = (gaps[third] < starts[1:]) & (gaps[third] > gaps[second] + 1)
        extended = part["depth"].to_numpy()[row]
        for size, chosen, last in ((2, np.flatnonzero(extended < 3), gaps[second]), (3, np.flatnonzero(long), gaps[third])):
            first, last = starts[:-1][chosen], last[chosen]
            bucket = sequence_hashes(text.astype(np.uint64) + np.uint64(1), first, last) >> np.uint64(64 - BUCKET_BITS)
            yield size, part["lang"], row[chosen], text, first, last, bucket


def subtree_nodes(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Nodes of two and three words with ``least`` or more suffixes below them, in the subtrees of some prefixes.

    ``batches`` hold ``lang, prefix, depth, rest``: a line of ``rest`` for each suffix.
    """
    rows = [part for batch in batches for part in _row_parts(batch)]
    # Branches in one bucket are counted together here, so that only rare ones are cut off.
    buckets = np.zeros(1 << BUCKET_BITS, dtype=np.uint32)
    for *_, bucket in _phrases(rows):
        np.add.at(buckets, bucket, 1)
    node = ["lang", "phrase", "size"]

    def summed(tables: list[pa.Table]) -> pa.Table:
        return pa.concat_tables(tables).group_by(node).aggregate([("n", "sum")]).rename_columns([*node, "n"])

    held, waiting, limit = [], 0, MERGED_COUNTS
    for size, langs, row, text, first, last, bucket in _phrases(rows):
        often = np.flatnonzero(buckets[bucket] >= least)
        columns = [langs.take(pa.array(row[often])), _strings(text, first[often], last[often]), np.full(len(often), size, dtype=np.int32)]
        held.append(summed([pa.table([*columns, np.ones(len(often), dtype=np.int64)], names=[*node, "n"])]))
        waiting += len(held[-1])
        if waiting > limit:
            held = [summed(held)]
            waiting, limit = len(held[0]), 2 * len(held[0]) + MERGED_COUNTS
    if held:
        nodes = summed(held)
        yield from nodes.filter(pc.greater_equal(nodes["n"], least)).to_batches()


def _subtree_counts(docs: DataFrame, heavy: list[np.ndarray], groups: int, least: int) -> DataFrame:
    """Counts of all phrases of two and three words that occur ``least`` times: ``lang, phrase, size, n``.

    ``heavy[k]`` are the prefixes of ``k + 1`` words that are extended by a word.
    Phrases of two heavy words are left out; they have been counted.
    """

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each prefix in a slice: how its suffixes go on, a line for each occurrence."""
        for s in _slices(batches):
            at = np.flatnonzero(s.room >= 2)
            keys = [s.keys(at, k) for k in (1, 2, 3)]
            depth = np.ones(len(at), dtype=np.int64)
            for k, known in enumerate(heavy, 1):
                depth[depth == k] += np.isin(keys[k - 1][depth == k], known)
            owner = np.choose(depth - 1, keys)
            order = np.argsort(owner)
            at, depth, owner = at[order], depth[order], owner[order]
            last = at + np.minimum(s.room[at], 3) - 1
            rest = at + depth
            begins = np.where(rest <= last, s.starts[np.minimum(rest, last)], s.ends[last])
            text, offsets = _gather(s.text, begins, s.ends[last] + 1)
            text[offsets[1:] - 1] = 0x0A
            first = np.flatnonzero(owner != np.append(~owner[:1], owner[:-1]))
            lines = pa.StringArray.from_buffers(len(first), pa.py_buffer(np.append(offsets[first], offsets[-1]).astype(np.int32)), pa.py_buffer(text))
            prefix = s.phrase(at[first], np.minimum(at + depth - 1, last)[first])
            yield pa.RecordBatch.from_arrays([s.lang(at[first]), prefix, pa.array(depth[first].astype(np.int8)), lines], names=["lang", "prefix", "depth", "rest"])

    rows = docs.mapInArrow(suffixes, "lang string, prefix string, depth byte, rest string").repartition(groups, "lang", "prefix")
    return rows.mapInArrow(lambda batches: subtree_nodes(batches, least), "lang string, phrase string, size int, n long")


def _part(phrase: str, first: int, last: int) -> Column:
    words = F.split(phrase, " ")
    return F.array_join(F.slice(words, first, last - first + 1), " ")


def _scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """``phrases`` with ``l, r, score`` of the cut that scores lowest, the first of several."""
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).withColumns(
        {"left": F.array_join(F.slice(F.split("phrase", " "), F.lit(1), F.col("k")), " "), "right": F.array_join(F.slice(F.split("phrase", " "), F.col("k") + 1, F.col("size")), " ")}
    )
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    # A phrase is never more frequent than its parts, so a score is at most a million.
    score = F.call_function("div", exact("a") * exact("a") * F.lit(1_000_000).cast("decimal(7,0)"), exact("l") * exact("r"))
    both = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).withColumn("score", score)
    least = F.min(F.struct("score", "k", "l", "r")).alias("_cut")
    return both.groupBy("lang", "phrase", "size", "a").agg(least).select("lang", "phrase", "size", "a", "_cut.l", "_cut.r", "_cut.score")


def mine_phrases(docs: DataFrame, least: int = 10, top: int = 2000, budget: int = GROUP_SUFFIXES) -> DataFrame:
    """The ``top`` collocations of two and three words in each language of ``docs`` (``lang, text``).

    Words are compared with A-Z in lower case.  A phrase that occurs ``least``
    times is cut where its parts explain it best, and scored by its squared
    count over the product of the parts' counts, in millionths.  A pair that
    occurs in one longer phrase at least half of the time is left out.

    Returns ``lang, rank, phrase, a`` (its count), ``l, r`` (those of its
    parts), ``n`` (all words of the language) and ``score``.  A null text has
    no words, a null language is ``und``, repeated rows count again, and other
    columns are not read.  ``budget`` is the number of suffixes that one
    group of prefixes may hold.
    """
    docs = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    words = materialize(_prefix_counts(docs, 1), "phrases")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    total = words.agg(F.sum("n")).first()[0] or 0
    heavy = [_heavy(words, budget)]
    pairs = None
    if len(heavy[0]):
        pairs = materialize(_prefix_counts(docs, 2, heavy[0]), "phrases")
        heavy.append(_heavy(pairs, budget))
        pairs = pairs.where(F.col("n") > budget).select("lang", "phrase", F.lit(2).alias("size"), "n")
    nodes = _subtree_counts(docs, heavy, max(1, -(-2 * total // budget)), least)
    nodes = materialize(nodes.unionByName(pairs) if pairs else nodes, "phrases")
    phrases = nodes.where(F.col("n") >= least).withColumnRenamed("n", "a")
    counts = words.where(F.col("n") >= least).select("lang", "phrase", "n").unionByName(phrases.where("size = 2").select("lang", "phrase", F.col("a").alias("n")))
    inner = F.array(_part("phrase", 1, 2), _part("phrase", 2, 3))
    longer = phrases.where("size = 3").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("_longer"))
    kept = phrases.join(longer, ["lang", "phrase"], "left").where("_longer is null or 2 * _longer < a").drop("_longer")
    scored = materialize(_scored(kept, counts), "phrases")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    parts = 1 + scored.count() // RANKED_TOGETHER
    some = scored.withColumn("_part", F.pmod(F.xxhash64("phrase"), F.lit(parts)))
    best = some.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "_part").orderBy(*order))).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest collocations in each language of all ``documents``."""
    return mine_phrases(read_table(spark, root, "documents"))
