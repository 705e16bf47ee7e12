"""Long word passages that repeat across documents, found by recompression.

Recompression replaces equal runs and pairs of symbols by new symbols, round by
round.  A symbol's class (left or right) and its new name are hashes of what it
stands for, so all tasks agree on them without talking: a passage that occurs
twice gets the same interior symbols both times.  For each symbol the code
tracks the words that its making depended on.  A window of words that contains
those words holds that symbol wherever the window occurs.

Every window is therefore represented by the least symbol that it surely
holds.  Few different symbols represent all windows of a document, and a window
can only repeat where its symbol does.  Windows of shared symbols are then
verified by hashes of their whole word sequences.

Texts with equal words are compared once, through the smallest ``doc_id``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.text import Words, mix, sequence_hashes, signed, word_slices
from skein.session import materialize
from skein.sources.tables import read_table

#: Rounds of naming runs and pairs; the last round's symbols mostly stand for three to eight words.
ROUNDS = 5
_FACTOR = np.uint64(0xA0761D6478BD642F | 1)


def _replace_runs(symbols: np.ndarray, low: np.ndarray, high: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, ...]:
    """Name every maximal run of one symbol after the symbol and its length."""
    same = np.zeros(len(symbols), dtype=bool)
    same[1:] = (symbols[1:] == symbols[:-1]) & (doc[1:] == doc[:-1])
    first = np.flatnonzero(~same)
    length = np.diff(np.append(first, len(symbols)))
    last = first + length - 1
    named = np.where(length > 1, mix(symbols[first] * _FACTOR + length.astype(np.uint64)), symbols[first])
    # That a run ends here depends on both neighbours; _beyond covers the ends of a document.
    before, after = _beyond(low, high, doc)
    return named, before[first], after[last], doc[first]


def _beyond(low: np.ndarray, high: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each symbol, the first word that its left neighbour depends on and the last of its right one.

    At an end of a document that is a word outside it, which no window holds.
    """
    before, after = low - 1, high + 1
    inner = doc[1:] == doc[:-1]
    before[1:][inner] = low[:-1][inner]
    after[:-1][inner] = high[1:][inner]
    return before, after


def _replace_pairs(symbols: np.ndarray, low: np.ndarray, high: np.ndarray, doc: np.ndarray, turn: int) -> tuple[np.ndarray, ...]:
    """Name every symbol of the left class together with a right-class symbol behind it."""
    right = mix(symbols + np.uint64(turn + 1)) >> np.uint64(63) == 1
    pair = np.zeros(len(symbols), dtype=bool)
    pair[:-1] = ~right[:-1] & right[1:] & (doc[1:] == doc[:-1])
    second = np.zeros(len(symbols), dtype=bool)
    second[1:] = pair[:-1]
    named = symbols.copy()
    at = np.flatnonzero(pair)
    named[at] = mix(symbols[at] * _FACTOR + symbols[at + 1] + np.uint64(1))
    # A left symbol depends on what stands behind it, a lone right one on what stands before it.
    before, after = _beyond(low, high, doc)
    low, high = np.where(right, before, low), np.where(right, high, after)
    return named[~second], low[~second], high[~second], doc[~second]


def _range_minima(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The least of ``values[begin:end]`` for non-empty ranges."""
    out = np.empty(len(begin), dtype=values.dtype)
    level = np.frexp((end - begin).astype(np.float64))[1] - 1
    table = values
    for k in range(int(level.max(initial=-1)) + 1):
        here = np.flatnonzero(level == k)
        out[here] = np.minimum(table[begin[here]], table[end[here] - (1 << k)])
        table = np.minimum(table[: -(1 << k)], table[1 << k :]) if len(table) > 1 << k else table
    return out


def window_symbols(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window of the slice: its first word, the symbol that represents it, and the hash of its words."""
    sizes = np.diff(words.first)
    room = np.maximum(0, sizes - window + 1)
    start = np.repeat(words.first[:-1] - np.cumsum(room) + room, room) + np.arange(room.sum())
    exact = sequence_hashes(words.hashes, start, start + window)
    if not len(start):
        return start, exact, exact
    place = np.arange(len(words.hashes))
    state = (words.hashes, place, place + 1, np.repeat(np.arange(len(words)), sizes))
    for turn in range(ROUNDS):
        state = _replace_pairs(*_replace_runs(*state), turn)
    symbols, low, high, _ = state
    begin, end = np.searchsorted(low, start), np.searchsorted(high, start + window, side="right")
    # A window that surely holds no symbol represents itself.
    symbol, held = exact.copy(), end > begin
    symbol[held] = _range_minima(symbols, begin[held], end[held])
    return start, symbol, exact


def _by_document(words: Words, start: np.ndarray) -> list[slice]:
    """The windows of each document of the slice."""
    bounds = np.searchsorted(start, words.first)
    return [slice(a, b) for a, b in zip(bounds[:-1], bounds[1:])]


def _profiles(docs: DataFrame, window: int) -> DataFrame:
    """``doc_id, text_hash`` and the distinct window ``symbols`` of documents with at least one window."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_slices(batch["text"]):
                start, symbol, _ = window_symbols(words, window)
                digest = signed(sequence_hashes(words.hashes, words.first[:-1], words.first[1:]))
                symbols = [signed(np.unique(symbol[some])) for some in _by_document(words, start)]
                rows = pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(words.row, len(words)), pa.array(digest), pa.array(symbols, pa.list_(pa.int64()))],
                    names=["doc_id", "text_hash", "symbols"],
                )
                yield rows.filter(pa.array([len(s) > 0 for s in symbols]))

    return docs.mapInArrow(profile, "doc_id long, text_hash long, symbols array<long>")


def _shared_windows(docs: DataFrame, firsts: DataFrame, window: int) -> DataFrame:
    """``doc_id, window``: hashes of the windows whose symbol another text holds too."""
    held = firsts.select("doc_id", "text_hash", F.explode("symbols").alias("symbol"))
    shared = materialize(
        held.groupBy("symbol").agg(F.min("text_hash").alias("_a"), F.max("text_hash").alias("_b")).where("_a != _b").select("symbol"), "repeats"
    )
    wanted = held.join(shared, "symbol").groupBy("doc_id", "text_hash").agg(F.collect_list("symbol").alias("symbols"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_slices(batch["text"]):
                start, symbol, exact = window_symbols(words, window)
                digest = signed(sequence_hashes(words.hashes, words.first[:-1], words.first[1:]))
                rows = batch.slice(words.row, len(words))
                for i, some in enumerate(_by_document(words, start)):
                    if digest[i] == rows["text_hash"][i].as_py():  # a repeated doc_id brings other texts along
                        hit = np.isin(signed(symbol[some]), rows["symbols"][i].values.to_numpy())
                        found = signed(np.unique(exact[some][hit]))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(found), rows["doc_id"][i].as_py())), pa.array(found)], names=["doc_id", "window"]
                        )

    return docs.join(wanted, "doc_id").select("doc_id", "text", "text_hash", "symbols").mapInArrow(verify, "doc_id long, window long")


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove words inside passages of ``window`` or more words that a document with a smaller ``doc_id`` holds too.

    Words are runs of anything but ASCII white space.  Passages are judged on
    the given texts, not on what is left of them.  Returns all rows and columns
    of ``docs`` with ``text`` lacking the removed words and the white space
    behind them, and ``n_words`` and ``n_removed``, which replace columns of
    these names.

    A null text stays null, and one shorter than ``window`` words stays as it
    is.  Rows that repeat a ``doc_id`` never remove each other's words; rows
    with a null ``doc_id`` stay as they are.
    """
    docs = docs.drop("n_words", "n_removed")
    others = docs.columns
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    profiles = materialize(_profiles(texts, window), "repeats")
    copies = materialize(profiles.groupBy("text_hash").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("_n")), "repeats")
    firsts = profiles.join(copies, "text_hash").where("doc_id = first").select("doc_id", "text_hash", "symbols")
    windows = materialize(_shared_windows(texts, firsts, window), "repeats")
    earliest = materialize(
        windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("_last")).where("first < _last").drop("_last"), "repeats"
    )
    repeated = windows.join(earliest, "window").where("doc_id > first").groupBy("doc_id").agg(F.collect_list("window").alias("_windows"))
    copied = (
        profiles.select("doc_id", "text_hash").join(copies.where("_n > 1"), "text_hash").where("doc_id > first")
        .groupBy("doc_id").agg(F.collect_set("text_hash").alias("_copied"))
    )
    marks = materialize(repeated.join(copied, "doc_id", "full"), "repeats").withColumnRenamed("doc_id", "_id")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_slices(batch["text"]):
                rows = batch.slice(words.row, len(words))
                n_removed = np.zeros(len(words), dtype=np.int64)
                left = rows["text"].to_pylist()
                digest = signed(sequence_hashes(words.hashes, words.first[:-1], words.first[1:]))
                for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
                    gone = np.zeros(b - a, dtype=bool)
                    if b - a >= window and rows["_copied"][i].is_valid and digest[i] in rows["_copied"][i].as_py():
                        gone[:] = True
                    elif b - a >= window and rows["_windows"][i].is_valid:
                        start = np.arange(b - a - window + 1)
                        hashes = signed(sequence_hashes(words.hashes[a:b], start, start + window))
                        change = np.zeros(b - a + 1, dtype=np.int64)
                        hit = np.isin(hashes, rows["_windows"][i].values.to_numpy())
                        change[: len(hit)] += hit
                        change[window:] -= hit
                        gone = np.cumsum(change[:-1]) > 0
                    n_removed[i] = gone.sum()
                    if n_removed[i]:
                        left[i] = _without(words, i, a + np.flatnonzero(gone))
                columns = [pa.array(left, pa.string()) if c == "text" else rows[c] for c in others]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(np.diff(words.first)), pa.array(n_removed)], names=names)

    names = [*others, "n_words", "n_removed"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema) + ", n_words long, n_removed long"
    return docs.join(marks, docs["doc_id"] == marks["_id"], "left").drop("_id").mapInArrow(remove, schema)


def _without(words: Words, doc: int, gone: np.ndarray) -> str:
    """A document's text without some of its words and the white space behind each of them."""
    keep = np.ones(words.offsets[doc + 1] - words.offsets[doc] + 1, dtype=np.int64)
    begins = np.append(words.starts, len(words.data))
    until = np.minimum(begins[gone + 1], words.offsets[doc + 1])
    change = np.zeros_like(keep)
    np.add.at(change, words.starts[gone] - words.offsets[doc], 1)
    np.add.at(change, until - words.offsets[doc], -1)
    kept = words.data[words.offsets[doc] : words.offsets[doc + 1]][np.cumsum(change)[:-1] == 0]
    return kept.tobytes().decode()


def without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` without 50-word passages of earlier ones, with a digest of the words that are left."""
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return remove_repeats(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256")
    )
