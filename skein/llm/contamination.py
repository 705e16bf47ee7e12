"""Passages of evaluation items in documents, found with a prefix-filtered join.

An item's windows are its sequences of ten words; a shorter item is one window.
A window lies in a document only if all of its shingles (short word sequences)
do.  One pass over the documents stores where they hold any shingle of an item,
which also tells how rare each shingle is.  One necessary shingle is then enough
to find a window: its rarest.  Windows with a shingle that no document holds
are dropped at once.  The shingle's place in the window tells where the window
would begin; it must fit into the document there (the length and positional
bounds), and all its other shingles must stand in their places too.

Items are few beside documents.  Their shingles are broadcast in blocks of a
fixed size, each block being one pass over the documents, whose texts never
shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.fields import evaluate_once
from skein.session import materialize
from skein.sources.tables import read_table

#: Words of a shingle; a shorter window is a shingle itself.
SHINGLE = 4
#: Windows that one pass over the documents looks for; each has up to seven shingles of 20 bytes.
BLOCK_WINDOWS = 200_000

#: Stands among the shingles of a text for the text itself.
TEXT = -1

SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column | str) -> Column:
    """Words of ASCII letters, digits and non-ASCII characters, with A-Z in lower case; none for null."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    ascii_only = F.length(text) == F.octet_length(text)
    folded = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(folded, SEPARATORS), "")


def _with_shingles(df: DataFrame, size: int) -> DataFrame:
    """``df`` (with ``words``) and ``shingles``: a hash of the ``size`` words from each word on.

    The last hashes of a row cover fewer words and equal none of full size.
    """
    hashed = evaluate_once(df.withColumn("_hashes", F.transform("words", lambda w: F.xxhash64(w))))
    shingle = lambda h, i: F.xxhash64(h, *[F.get(F.col("_hashes"), i + k) for k in range(1, size)])
    return hashed.withColumn("shingles", F.transform("_hashes", shingle)).drop("_hashes")


def item_windows(items: DataFrame, length: int) -> DataFrame:
    """Each window of ``items`` (``item_id, text``): ``item_id, window`` (its words)."""
    split = evaluate_once(items.select("item_id", words("text").alias("words"))).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1)))
    return split.select("item_id", F.explode(F.transform(starts, lambda s: F.slice("words", s, length))).alias("window")).distinct()


def _held(texts: DataFrame, shingles: DataFrame, size: int) -> DataFrame:
    """Where ``texts`` hold any of ``shingles``, and a row at -1 for each text: ``doc_id, digest, n_words, at, shingle``."""
    documents = _with_shingles(texts.withColumn("words", words("text")), size)
    marked = F.concat(F.array(F.lit(TEXT)), "shingles")
    # The outer form keeps Spark from computing the array a second time to test whether it is empty.
    places = documents.select("doc_id", "digest", F.size("words").alias("n_words"), F.posexplode_outer(marked).alias("at", "shingle"))
    wanted = shingles.unionByName(shingles.sparkSession.range(1).select(F.lit(TEXT).alias("shingle"))).distinct()
    return places.join(F.broadcast(wanted), "shingle").select("doc_id", "digest", "n_words", (F.col("at") - 1).alias("at"), "shingle")


def _occurrences(held: DataFrame, parts: DataFrame) -> DataFrame:
    """Where whole windows lie: ``doc_id, digest, window_id, start, end``.

    ``parts`` are the shingles of the windows: ``window_id, n, place, shingle``,
    ``n`` being the window's number of words.
    """
    counts = held.where("at >= 0").groupBy("shingle").agg(F.count(F.lit(1)).alias("_n"))
    # A shingle without a count is the rarest of all: its windows occur nowhere.
    rarest = (
        parts.join(counts, "shingle", "left").groupBy("window_id", "n")
        .agg(F.min(F.struct(F.coalesce("_n", F.lit(0)).alias("held"), "place", "shingle")).alias("_least"), F.count(F.lit(1)).alias("_parts"))
        .where("_least.held > 0").select("window_id", "n", "_parts", "_least.place", "_least.shingle")
    )
    start = (F.col("at") - F.col("place")).alias("start")
    found = held.join(F.broadcast(rarest), "shingle").select("doc_id", "digest", "n_words", "window_id", "n", "_parts", start)
    found = found.where("start >= 0 and start + n <= n_words").distinct()
    expected = found.join(F.broadcast(parts.select("window_id", "place", "shingle")), "window_id").withColumn("at", F.col("start") + F.col("place"))
    there = held.select("doc_id", "digest", "at", "shingle").distinct()
    both = expected.join(there, _same(expected, there) & (expected["at"] == there["at"]) & (expected["shingle"] == there["shingle"]), "left_semi")
    whole = both.groupBy("doc_id", "digest", "window_id", "start", "n", "_parts").agg(F.count(F.lit(1)).alias("_there")).where("_there = _parts")
    return whole.select("doc_id", "digest", "window_id", "start", (F.col("start") + F.col("n")).alias("end"))


def _same(a: DataFrame, b: DataFrame) -> Column:
    return a["doc_id"].eqNullSafe(b["doc_id"]) & (a["digest"] == b["digest"])


def _covered(spans: Column) -> Column:
    """Number of words inside any of the sorted ``spans`` of (start, end)."""
    nothing = F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach"))

    def add(done: Column, span: Column) -> Column:
        more = F.greatest(span["end"] - F.greatest(span["start"], done["reach"]), F.lit(0))
        return F.struct((done["n"] + more).alias("n"), F.greatest(done["reach"], span["end"]).alias("reach"))

    return F.aggregate(spans, nothing, add, lambda done: done["n"].cast("long"))


def find_contamination(docs: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """For each row of ``docs`` (``doc_id, text``), the words that lie in windows of ``items`` (``item_id, text``).

    Returns ``doc_id, n_words, n_hit`` (words inside an occurrence of any
    window), ``items`` (ids of the items that these windows belong to, as
    sorted strings) and ``contaminated``.  Other columns are not read.

    A null or empty text has no words, and an item without words no windows.
    An item without an id marks words but is not listed.  Equal items are all
    listed.  Rows that repeat a ``doc_id`` are judged each by its own text.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("digest"))
    belongs = materialize(item_windows(items.select("item_id", "text"), length), "contamination")
    windows = belongs.select(F.xxhash64("window").alias("window_id"), F.col("window").alias("words")).distinct()
    size = F.least(F.size("words"), F.lit(SHINGLE))
    # One small row for each shingle size, at most SHINGLE of them.
    counts = {r["size"]: r["count"] for r in windows.groupBy(size.alias("size")).count().collect()}
    blocks = [(n, block, -(-counts[n] // BLOCK_WINDOWS)) for n in sorted(counts) for block in range(-(-counts[n] // BLOCK_WINDOWS))]
    rows, found = None, []
    for n, block, of in blocks or [(SHINGLE, 0, 1)]:
        chosen = _with_shingles(windows.where((size == n) & (F.pmod("window_id", F.lit(of)) == block)), n)
        whole = F.slice("shingles", F.lit(1), F.size("words") - n + 1)
        parts = materialize(chosen.select("window_id", F.size("words").alias("n"), F.posexplode(whole).alias("place", "shingle")), "contamination")
        held = materialize(_held(texts, parts.select("shingle"), n), "contamination")
        rows = rows or held.where("at < 0").select("doc_id", "digest", F.col("n_words").cast("long"))
        found.append(_occurrences(held, parts))
    found = materialize(reduce(DataFrame.unionByName, found), "contamination")
    key = ["doc_id", "digest"]
    spans = found.groupBy(*key).agg(_covered(F.sort_array(F.collect_set(F.struct("start", "end")))).alias("n_hit"))
    owners = belongs.select(F.xxhash64("window").alias("window_id"), F.col("item_id").cast("string").alias("item"))
    named = (
        found.select(*key, "window_id").distinct().join(owners, "window_id")
        .groupBy(*key).agg(F.sort_array(F.collect_set("item")).alias("items"))
    )
    hits = spans.join(named, _same(spans, named)).select(spans["doc_id"], spans["digest"], "n_hit", "items")
    return rows.join(hits, _same(rows, hits), "left").select(
        rows["doc_id"], "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.col("n_hit").isNotNull().alias("contaminated"),
    )


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` with what they hold of the ``benchmark`` items, whose ids are given as a digest."""
    found = find_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )
