"""Letter trigrams of many texts at once.

Letters fall into 63 classes: a to z, and 37 classes for all other letters.
Class 0 is everything else.  A trigram is a letter with its two neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLASSES = 64
TRIGRAMS = CLASSES**3
#: Characters looked at together; a longer text is looked at alone.
SLICE_CHARACTERS = 1 << 19


def letter_class(character: str) -> int:
    low = character.lower()[0]
    return 0 if not low.isalpha() else ord(low) - 96 if "a" <= low <= "z" else 27 + ord(low) % 37


_CLASS = np.array([letter_class(chr(c)) if not 0xD800 <= c < 0xE000 else 0 for c in range(1 << 16)], dtype=np.int32)


def _classes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
    far = points >= len(_CLASS)
    classes = _CLASS[np.where(far, 0, points)]
    for point in np.unique(points[far]).tolist():
        classes[points == point] = letter_class(chr(point))
    return classes


def trigram_slices(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For some texts at a time (null: empty): the number of the first, all trigrams, and where each text's begin."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        held.append(text or "")
        size += len(held[-1]) + 1
        if size >= SLICE_CHARACTERS or i == len(texts) - 1:
            classes = _classes("\n" + "\n".join(held) + "\n")
            middle = np.flatnonzero(classes[1:-1]) + 1
            trigrams = (classes[middle - 1] * CLASSES + classes[middle]) * CLASSES + classes[middle + 1]
            ends = np.cumsum([1, *(len(t) + 1 for t in held)])
            yield first, trigrams, np.searchsorted(middle, ends)
            first, held, size = i + 1, [], 0


def trigram_counts(docs: DataFrame, group: str) -> DataFrame:
    """How often each trigram occurs in the texts of each value of ``group``: ``group, trigram, n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str | None, np.ndarray] = {}
        for batch in batches:
            groups = np.array(batch[group].to_pylist(), dtype=object)
            for first, trigrams, bounds in trigram_slices(batch["text"].to_pylist()):
                own = np.repeat(groups[first : first + len(bounds) - 1], np.diff(bounds))
                for name in set(groups[first : first + len(bounds) - 1]):
                    found = np.bincount(trigrams[own == name], minlength=TRIGRAMS)
                    totals[name] = totals[name] + found if name in totals else found
        for name, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(seen), pa.string()), pa.array(seen), pa.array(total[seen])], names=[group, "trigram", "n"]
            )

    counted = docs.select(F.col(group).cast("string"), "text").mapInArrow(count, f"{group} string, trigram long, n long")
    return counted.groupBy(group, "trigram").agg(F.sum("n").alias("n"))
