"""Recurring line templates: boilerplate that varies in a few fields.

Lines go down a tree of fixed depth: first by their number of words, then by
their leading words, where a word with a digit counts as a variable field.
Lines in one leaf that agree in most of their words are one template.  A
template that recurs in many documents is boilerplate, and its lines are
dropped.  Near copies of one document count once, so what recurs only because
whole documents were copied stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.groups import by_meeting, linked_roots, sorted_groups, with_meetings
from skein.llm.near_duplicates import near_duplicates
from skein.llm.text import mix, sequence_hashes, signed, word_slices
from skein.operators.graph import connected_components
from skein.session import materialize
from skein.sources.tables import read_table

#: Leading words that lead to a leaf.
DEPTH = 3
#: Sketch bytes of one leaf that one block holds at most, and the least that a variant counts.
BLOCK_BYTES, VARIANT_BYTES = 1 << 23, 1 << 11
#: Share of word pairs that copies of one document have in common.  Scattered edits that leave 0.8 of the five-word
#: shingles leave about 0.9 of the pairs; short pages that only share a notice have fewer in common.
COPY = 0.88

_DIGIT = np.zeros(256, dtype=bool)
_DIGIT[ord("0") : ord("9") + 1] = True
_FIELD = np.uint64(1)


def _lines(docs: DataFrame) -> DataFrame:
    """A row for each line with words: ``row, line`` (from 0), ``leaf`` and ``sketch``, four bytes of each word's hash."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_slices(batch["text"]):
                if not len(words.hashes):
                    continue
                digits = np.append(0, np.cumsum(_DIGIT[words.data]))
                hashes = np.where(digits[words.ends] > digits[words.starts], _FIELD, words.hashes)
                breaks = np.append(0, np.cumsum(words.data == 0x0A))
                doc = np.repeat(np.arange(len(words)), np.diff(words.first))
                line = breaks[words.starts] - breaks[words.offsets[doc]]
                new = np.ones(len(doc), dtype=bool)
                new[1:] = (doc[1:] != doc[:-1]) | (line[1:] != line[:-1])
                first = np.flatnonzero(new)
                length = np.diff(np.append(first, len(doc)))
                lead = sequence_hashes(hashes, first, first + np.minimum(length, DEPTH))
                leaf = signed(mix(lead + length.astype(np.uint64)))
                words_of = (hashes >> np.uint64(32)).astype("<u4").tobytes()
                sketch = [words_of[4 * a : 4 * b] for a, b in zip(first.tolist(), (first + length).tolist())]
                doc, line = doc[first], line[first]
                yield pa.RecordBatch.from_arrays([
                    batch["row"].take(pa.array(doc + words.row)), pa.array(line.astype(np.int32)), pa.array(leaf),
                    pa.array(sketch, pa.binary()),
                ], names=["row", "line", "leaf", "sketch"])

    return docs.select("row", "text").mapInArrow(read, "row long, line int, leaf long, sketch binary")


def _templates(lines: DataFrame, similarity: float) -> DataFrame:
    """``variant, template``: variants of a leaf that agree in enough words share a template."""
    variants = materialize(lines.select("leaf", "variant", "sketch").distinct(), "line_templates")
    weight = F.greatest(F.length("sketch"), F.lit(VARIANT_BYTES))
    met = with_meetings(variants, "leaf", "variant", weight, BLOCK_BYTES, "line_templates").select("variant", "sketch", "meetings")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def columns(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
            sketches = np.empty(batch.num_rows, dtype=object)
            sketches[:] = batch["sketch"].to_pylist()
            return {"group": batch["group"].to_numpy(), "variant": batch["variant"].to_numpy(), "sketch": sketches}

        for group in sorted_groups(columns(b) for b in batches if b.num_rows):
            # Lines of one leaf have equally many words.
            variant = group["variant"]
            sketch = np.frombuffer(b"".join(group["sketch"]), dtype="<u4").reshape(len(variant), -1)
            root = linked_roots(len(sketch), lambda i, others: (sketch[others] == sketch[i]).mean(axis=1) >= similarity)
            other = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(variant[other]), pa.array(variant[root[other]])], names=["src", "dst"])

    return connected_components(by_meeting(met).mapInArrow(link, "src long, dst long"), "line_templates").select(
        F.col("node").alias("variant"), F.col("label").alias("template")
    )


def drop_recurring_lines(docs: DataFrame, documents: int = 10, similarity: float = 0.7) -> DataFrame:
    """Drop lines whose template recurs in at least ``documents`` documents that are no near copies of each other.

    ``similarity`` is the share of words that lines of one template agree in.
    Returns all rows and columns of ``docs`` with the remaining lines as
    ``text``, and ``n_dropped``, which replaces a column of that name.

    A null text stays null; lines without words always stay; a document that
    holds nothing but boilerplate keeps its row with an empty text.
    """
    docs = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    # Only lines of leaves that several documents reach can recur.
    lines = materialize(_lines(docs.select(F.col("_row").alias("row"), "text")).withColumn("variant", F.xxhash64("leaf", "sketch")), "line_templates")
    busy = materialize(lines.groupBy("leaf").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= documents).select("leaf"), "line_templates")
    lines = materialize(lines.join(busy, "leaf"), "line_templates")
    named = materialize(
        lines.join(_templates(lines, similarity), "variant", "left").select("row", "line", F.coalesce("template", "variant").alias("template")), "line_templates"
    )
    copies = near_duplicates(docs.select("doc_id", "text"), size=2, similarity=COPY).select("row", "group").distinct()
    used = named.select("row", "template").distinct().join(copies, "row").groupBy("template").agg(F.count_distinct("group").alias("_n"))
    recurring = materialize(used.where(F.col("_n") >= documents).select("template"), "line_templates")
    dropped = named.join(recurring, "template").groupBy(F.col("row").alias("_row")).agg(F.collect_set("line").alias("_lines"))
    kept = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_lines", i))
    return (
        docs.join(dropped, "_row", "left")
        .withColumn("text", F.when(F.col("_lines").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
        .withColumn("n_dropped", F.when(F.col("_lines").isNull(), 0).otherwise(F.size("_lines")).cast("long"))
        .drop("_row", "_lines")
    )


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` without the lines of recurring templates."""
    return drop_recurring_lines(read_table(spark, root, "documents")).select("doc_id", "text", "n_dropped")
