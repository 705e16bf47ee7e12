"""Toxicity scores that see through disguised spelling.

A disguised word is read as a noisy form of plain letters: digits and signs
stand for letters that they resemble, letters repeat, and separators split a
word.  For each such token a Viterbi search over the lattice of possible
letters finds the most likely plain word under a character trigram model of the
corpus.  Letters that stand apart form one run, and a second search places the
word boundaries in it.  The restored text is then scored.

The score rests on word beginnings: for every beginning of three letters or
more (and every whole word) the labelled documents tell how much more often
toxic documents hold it.  The strongest different words of a document feed a
logistic function fitted on the same documents.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.languages import held_out
from skein.llm.letters import CLASSES, TRIGRAMS, letter_class, trigram_counts
from skein.llm.tokenizing import REMEMBERED_PIECES
from skein.session import materialize
from skein.sources.tables import read_table

# Letters that a digit or sign can stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "<": "c", "€": "e", "£": "l", "*": "aeiou",
}
#: Log-probability of a disguise, against none, for a replaced, a repeated and a dropped character.
REPLACED, REPEATED, DROPPED = -2.0, -1.0, -8.0
#: How much likelier, as a logarithm, each letter of a known word is than the trigrams say.
KNOWN = 1.0
#: Labelled toxic documents that must hold a beginning before it counts.
LEAST_DOCUMENTS = 3

_SPACED = re.compile(r"(?<!\S)[^\W\d_][ .\-_*]{1,2}[\w@$!|+](?:[ .\-_*]{1,2}[\w@$!|+])+(?!\S)")
_SEPARATOR = regex.compile(r"[ .\-_*]")
_EDGES = regex.compile(r"^[^\p{L}\d@$!|]+|[^\p{L}\d@$]+$")
_TRIPLED = re.compile(r"(.)\1\1")
_REPEATS = re.compile(r"(.)\1{2,}")
_SIGNS = regex.compile(r"[^\p{L}\p{M}\p{N}'’]+")
_DISGUISED = regex.compile(r"[^\p{L}\p{M}'’]|(.)\1\1|^[^\p{L}]")


class CharacterModel:
    """Log-probabilities of letters after two others, from corpus trigram counts."""

    def __init__(self, counts: np.ndarray):
        cube = counts.reshape(CLASSES, CLASSES, CLASSES).astype(np.float64)
        pair = cube.sum(axis=0) + 0.1
        back_off = pair / pair.sum(axis=1, keepdims=True)
        self.log = np.log((cube + 2 * back_off[None]) / (cube.sum(axis=2, keepdims=True) + 2)).astype(np.float32)

    def restore(self, token: str) -> str:
        """The most likely plain form of a lower-case token."""
        # Words are chains of (letters before, letter), so that long tokens take linear time.
        best: dict[tuple[int, int, str], tuple[float, tuple | None]] = {(0, 0, ""): (0.0, None)}
        for character in _REPEATS.sub(r"\1\1", token):
            readings = [(character, 0.0)] if character.isalpha() else [(c, REPLACED) for c in LOOKALIKES.get(character, "")]
            after: dict[tuple[int, int, str], tuple[float, tuple | None]] = {}
            for (a, b, last), (score, word) in best.items():
                options = [((b, letter_class(c), c), score + cost + float(self.log[a, b, letter_class(c)]), (word, c)) for c, cost in readings]
                if not readings or not character.isalnum():
                    options.append(((a, b, last), score + DROPPED, word))
                elif character == last:
                    options.append(((a, b, last), score + REPEATED, word))
                for state, value, text in options:
                    if state not in after or value > after[state][0]:
                        after[state] = (value, text)
            best = after
        word = max(((score + float(self.log[a, b, 0]), word) for (a, b, _), (score, word) in best.items()), key=lambda found: found[0])[1]
        letters = []
        while word:
            word, letter = word
            letters.append(letter)
        return "".join(reversed(letters))

    def split(self, letters: str, known: dict[int, set[str]]) -> list[str]:
        """The most likely words that ``letters`` run together; ``known`` has likely ones by length."""
        c = [0, 0, *map(letter_class, letters)]
        n, log = len(letters), self.log
        # Best score, and start of the last word: with a word's end at each place, and inside a word of one or of more letters.
        ends = [(0.0, 0)] + [(-math.inf, 0)] * n
        one = more = (-math.inf, 0)
        for i in range(n):
            for length, words in known.items():
                if letters[i : i + length] in words:
                    word = [0, 0, *c[i + 2 : i + 2 + length], 0]
                    score = ends[i][0] + KNOWN * length + sum(float(log[tuple(word[k : k + 3])]) for k in range(length + 1))
                    ends[i + length] = max(ends[i + length], (score, i))
            x, y, z = c[i : i + 3]
            more = max((more[0] + float(log[x, y, z]), more[1]), (one[0] + float(log[0, y, z]), one[1]))
            one = (ends[i][0] + float(log[0, 0, z]), i)
            ends[i + 1] = max(ends[i + 1], (more[0] + float(log[y, z, 0]), more[1]), (one[0] + float(log[0, z, 0]), i))
        out = []
        while n:
            out.append(letters[ends[n][1] : n])
            n = ends[n][1]
        return out[::-1]


def plain_words(text: str, characters: CharacterModel) -> Iterator[str]:
    """The different words of a lower-case text in plain spelling; ordinary words as they are, without signs at their ends."""
    for token in set(text.split()):
        yield from plain_forms(token, characters)
    yield from spaced_words(text, characters, {})


def spaced_words(text: str, characters: CharacterModel, known: dict[int, set[str]]) -> Iterator[str]:
    """The words of a lower-case text whose letters stand apart."""
    for spaced in _SPACED.findall(text):
        yield from characters.split(characters.restore(_SEPARATOR.sub("", spaced)), known)


def plain_forms(token: str, characters: CharacterModel) -> list[str]:
    """A token in plain spelling; with signs inside, read as one word and as the words between the signs."""
    core = token.strip(".,;:?")
    if core.isalpha() and not _TRIPLED.search(core):
        return [core]
    core = _EDGES.sub("", token)
    if not core or not _DISGUISED.search(core):
        return [core]
    parts = [p for p in _SIGNS.split(core) if p]
    return [characters.restore(p) if _DISGUISED.search(p) else p for p in ([core, *parts] if len(parts) > 1 else [core])]


def beginnings(word: str) -> list[str]:
    """What a word is looked up by: its beginnings of three to eight letters, and itself with an end mark."""
    return [word[:n] for n in range(3, min(8, len(word)) + 1)] + ([word + "$"] if len(word) > 2 else [])


class ToxicityModel:
    """Weights of word beginnings and a logistic function of a document's strongest words."""

    def __init__(self, characters: CharacterModel, weights: dict[str, float]):
        self.characters, self.weights = characters, weights
        self.starts = {b[:3] for b in weights}
        self.known: dict[int, set[str]] = {}
        for word in (b[:-1] for b in weights if b.endswith("$")):
            self.known.setdefault(len(word), set()).add(word)
        self.logistic = np.array([0.0, 1.0, 0.0])
        self.seen: dict[str, tuple[tuple[str, float], ...]] = {}

    def _strongest(self, words: Iterable[str]) -> tuple[tuple[str, float], ...]:
        """The strongest beginning of each plain word that has one, with its weight."""
        found = (max((self.weights.get(b, 0.0), b) for b in beginnings(w)) for w in words if w[:3] in self.starts)
        return tuple((b, weight) for weight, b in found if weight > 0)

    def evidence(self, text: str | None) -> tuple[float, float]:
        """The weight of the strongest word beginning in a text, and the sum of the next four different ones."""
        text = (text or "").lower()
        words = set(text.split())
        new = words.difference(self.seen)
        if new:
            if len(self.seen) > REMEMBERED_PIECES:
                self.seen.clear()
                new = words
            self.seen.update((w, self._strongest(plain_forms(w, self.characters))) for w in new)
        found = dict(chain.from_iterable(map(self.seen.__getitem__, words)))
        found.update(self._strongest(spaced_words(text, self.characters, self.known)))
        strongest = sorted(found.values(), reverse=True)[:5]
        return (strongest[0], sum(strongest[1:])) if strongest else (0.0, 0.0)

    def fit(self, evidence: np.ndarray, toxic: np.ndarray, n: np.ndarray) -> None:
        """Fit the logistic function to counted evidence by Newton's method, with a weak pull to zero."""
        x, y = np.column_stack([np.ones(len(evidence)), evidence]), toxic / np.maximum(n, 1)
        w = np.zeros(3)
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            slope = x.T @ (n * (y - p)) - 0.1 * w
            w += np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), slope)
        self.logistic = w

    def score(self, text: str | None) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, float(self.logistic @ [1.0, *self.evidence(text)])))))


def _feature_weights(labelled: DataFrame, characters: CharacterModel) -> dict[str, float]:
    """How many times more toxic than clean documents hold each word beginning, as a cautious logarithm."""
    model = labelled.sparkSession.sparkContext.broadcast(characters)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for toxic, text in zip(batch["toxic"].to_pylist(), batch["text"].to_pylist()):
                found = {b for w in set(plain_words((text or "").lower(), model.value)) for b in beginnings(w)}
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(found), pa.string()), pa.array([toxic] * len(found), pa.int64())], names=["beginning", "toxic"]
                )

    n, n_toxic = labelled.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    counted = labelled.select(F.col("toxic").cast("long"), "text").mapInArrow(read, "beginning string, toxic long")
    in_toxic = F.sum("toxic")
    rates = counted.groupBy("beginning").agg(in_toxic.alias("a"), (F.count(F.lit(1)) - in_toxic).alias("b")).where(F.col("a") >= LEAST_DOCUMENTS)
    # One standard deviation below the logarithm of the ratio of rates.
    weight = F.log((F.col("a") + 0.5) / (n_toxic + 1)) - F.log((F.col("b") + 0.5) / (n - n_toxic + 1)) - F.sqrt(1 / (F.col("a") + 0.5) + 1 / (F.col("b") + 0.5))
    return {r.beginning: r.weight for r in rates.select("beginning", weight.alias("weight")).where("weight > 0.5").toLocalIterator()}


def learn_toxicity(docs: DataFrame, labels: DataFrame, fit_rows: int = 20_000) -> ToxicityModel:
    """Learn from the texts of ``docs`` and the ``toxic`` marks (0 or 1) of ``labels``.

    All texts feed the character model.  The weights are fitted on at most
    ``fit_rows`` labelled documents, those with the smallest hashes of their ids,
    which bounds both the work and the model.  The driver receives at most one
    count per letter trigram, and every word beginning that speaks for toxicity
    in the fitted documents.  Labels without a
    document, and null marks, are ignored; a document with several labels
    counts as toxic if one says so.
    """
    spark = docs.sparkSession
    counts = np.zeros(TRIGRAMS, dtype=np.int64)
    for row in trigram_counts(docs.select("text", F.lit("all").alias("part")), "part").toLocalIterator():
        counts[row.trigram] = row.n
    marks = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic"))
    # A few ids that every task can hold, so that texts are not shuffled.
    chosen = materialize(marks.orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows), "toxicity")
    labelled = materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "toxicity")
    model = ToxicityModel(CharacterModel(counts), _feature_weights(labelled, CharacterModel(counts)))
    shared = spark.sparkContext.broadcast(model)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [shared.value.evidence(t) for t in batch["text"].to_pylist()]
            first, rest = (pa.array([round(p[k], 1) for p in pairs], pa.float64()) for k in (0, 1))
            yield pa.RecordBatch.from_arrays([first, rest, batch["toxic"]], names=["first", "rest", "toxic"])

    # Rounded evidence takes a bounded number of values.
    found = labelled.select("text", "toxic").mapInArrow(weigh, "first double, rest double, toxic long")
    rows = found.groupBy("first", "rest").agg(F.sum("toxic"), F.count(F.lit(1))).collect()
    if rows:
        table = np.array(rows, dtype=np.float64)
        model.fit(table[:, :2], table[:, 2], table[:, 3])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` (0 to 1, higher: more likely toxic) of every row of ``docs``, from ``text`` alone.

    Null and empty texts get the score of a text without any evidence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(t.as_py()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from the labels of two thirds of them; toxic from a score of 0.7."""
    docs = read_table(spark, root, "documents")
    model = learn_toxicity(docs, read_table(spark, root, "labels").where(~held_out()))
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
