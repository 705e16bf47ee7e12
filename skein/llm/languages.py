"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A trigram's vector binds its
letters' vectors, each rotated by its place, by multiplying them; a text's
vector bundles its trigrams' vectors by adding them, and a language's prototype
bundles those of all its texts.  A document has the language whose prototype
has the largest cosine with the document's vector.

Inner products are linear, so each trigram's product with every prototype is
computed once; a document adds up its trigrams' products instead of building
its own vector, whose length is the same for all languages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.letters import CLASSES, TRIGRAMS, trigram_counts, trigram_slices
from skein.sources.tables import read_table

DIMENSIONS = 2048
UNKNOWN = "und"


def _trigram_vectors(trigrams: np.ndarray) -> np.ndarray:
    letters = np.random.default_rng(5).choice(np.array([-1, 1], dtype=np.float32), (CLASSES, DIMENSIONS))
    first, second = np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1)
    return first[trigrams // CLASSES**2] * second[trigrams // CLASSES % CLASSES] * letters[trigrams % CLASSES]


class LanguageProfiles:
    """Language names, and every trigram's inner product with each prototype scaled to length one."""

    def __init__(self, counts: dict[str, dict[int, int]]):
        self.names = sorted(counts)
        prototypes = np.zeros((len(self.names), DIMENSIONS), dtype=np.float32)
        for prototype, name in zip(prototypes, self.names):
            trigrams, n = np.array(list(counts[name])), np.array(list(counts[name].values()), dtype=np.float64)
            for some in range(0, len(trigrams), 4096):
                prototype += (n[some : some + 4096] / n.sum()).astype(np.float32) @ _trigram_vectors(trigrams[some : some + 4096])
            prototype /= np.linalg.norm(prototype)
        self.products = np.zeros((TRIGRAMS, len(self.names)), dtype=np.float32)
        for some in range(0, TRIGRAMS if self.names else 0, 4096):
            self.products[some : some + 4096] = _trigram_vectors(np.arange(some, some + 4096)) @ prototypes.T

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Each text's language, and that language's share in the positive cosines."""
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        for first, trigrams, bounds in trigram_slices(texts):
            some = np.flatnonzero(np.diff(bounds))
            if not len(some) or not self.names:
                continue
            sums = np.add.reduceat(self.products[trigrams], bounds[some], axis=0, dtype=np.float64)
            best = sums.argmax(axis=1)
            positive = np.maximum(sums, 0)
            share = positive.max(axis=1) / np.maximum(positive.sum(axis=1), 1e-12)
            for i, language, score in zip((some + first).tolist(), best.tolist(), share.tolist()):
                names[i], scores[i] = self.names[language], score
        return names, scores


def learn_languages(docs: DataFrame) -> LanguageProfiles:
    """Profiles of the non-null ``lang`` values of ``docs``, from all their texts.

    What reaches the driver is one count per language and trigram that occurs.
    """
    counts: dict[str, dict[int, int]] = {}
    for row in trigram_counts(docs.where("lang is not null"), "lang").toLocalIterator():
        counts.setdefault(row.lang, {})[row.trigram] = row.n
    return LanguageProfiles(counts)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """All rows and columns of ``docs`` with ``lang_pred`` and ``score`` (0 to 1), from ``text`` alone.

    A text that is null or has no letters is ``und`` with score 0, as is every
    text if no language was learned.  Columns of ``docs`` that already have
    these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(profiles)
    others = [c for c in docs.columns if c not in ("lang_pred", "score")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*[f"`{c}`" for c in others]).schema)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = shared.value.predict(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores)], names=[*others, "lang_pred", "score"]
            )

    return docs.select(*[f"`{c}`" for c in others]).mapInArrow(predict, f"{schema}, lang_pred string, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the third that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of all ``documents``, learned from two thirds of them."""
    docs = read_table(spark, root, "documents").withColumn("held_out", held_out())
    profiles = learn_languages(docs.where("not held_out"))
    return identify_languages(docs.select("doc_id", "text", "held_out"), profiles).drop("text")
