"""Document fingerprints that tell how much two versions differ: invertible Bloom lookup tables.

A text is cut into pieces of about 32 words (of four at its beginning), always
behind the same words, and each piece becomes a 64-bit digest.  A sketch has
three tables of cells; a digest falls into one cell of each, and a cell keeps the
number of its digests, their XOR and the XOR of their check values.  Subtracting one version's cells from
another's cancels every common piece.  Cells left with a single digest give it
away; taking that digest out of the other tables uncovers more, until all
differing digests are recovered.  Where this gets stuck, larger tables try again.

Everything is DataFrame expressions.  The peeling steps group by document over
data that is already partitioned by document, so they need no further shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.functions.fields import evaluate_once
from skein.session import materialize
from skein.sources.tables import read_table

# A word, or a single character of scripts that put no spaces between words, with the white space behind it; or white space alone.
_WORD = r"(?:[^\s\u3000-\uD7FF]{1,100}+|[\u3000-\uD7FF])\s{0,100}+|\s{1,100}+"
# A piece ends behind one word in PIECE_WORDS, and behind one in BEGINNING_WORDS among the first
# BEGINNING words, so that short texts have several pieces too.
BEGINNING, BEGINNING_WORDS, PIECE_WORDS = 48, 4, 32
TABLES = 3
#: Times that each table is searched for single digests before larger tables are tried.
SWEEPS = 6


def with_digests(df: DataFrame, **texts: str) -> DataFrame:
    """Add a column for each text column: the distinct digests of its pieces; none for a null or empty text.

    A word's own hash tells whether a piece ends behind it.  Pieces therefore stay
    the same when words are inserted or removed elsewhere in the text.
    """
    for name, text in texts.items():
        # Each step is stored in its row, since the next reads it once for every piece.
        df = evaluate_once(df.withColumn("_words", F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_WORD), F.lit(0))))

        def end(word: Column, i: Column) -> Column:
            every = F.when(i < BEGINNING, BEGINNING_WORDS).otherwise(PIECE_WORDS)
            return F.when(F.pmod(F.xxhash64(word), every) == 0, i + 1)

        inner = F.filter(F.transform("_words", end), lambda i: i.isNotNull() & (i < F.size("_words")))
        df = evaluate_once(df.withColumn("_ends", F.when(F.size("_words") > 0, F.concat(inner, F.array(F.size("_words")))).otherwise(F.array().cast("array<int>"))))

        def digest(last: Column, i: Column) -> Column:
            first = F.when(i == 0, 0).otherwise(F.get("_ends", i - 1))
            return F.xxhash64(F.slice("_words", first + 1, last - first))

        df = df.withColumn(name, F.array_distinct(F.transform("_ends", digest))).drop("_words", "_ends")
    return df


def _check(digest: Column) -> Column:
    return F.xxhash64(digest, F.lit(-1))


def fingerprint(digests: Column) -> Column:
    """What every table of a text's sketch adds up to: the number of digests, their XOR, and that of their check values."""
    def xor(values: Column) -> Column:
        return F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a.bitwiseXOR(x))

    parts = [F.size(digests).cast("long"), xor(digests), xor(F.transform(digests, _check))]
    return F.lower(F.concat_ws("-", *[F.hex(p) for p in parts]))


def _peel(pairs: DataFrame, attempt: int) -> DataFrame:
    """``pair, n_different`` for pairs whose difference is recovered; null where peeling got stuck."""
    # Room for 1.5 times all digests of both versions, four times as much with every attempt.
    slots = F.ceil((F.size("a") + F.size("b")) * (0.5 * 4**attempt) + 8 * 4**attempt)

    def slot(digest: Column, table: int) -> Column:
        return F.pmod(F.xxhash64(digest, F.lit(table + TABLES * attempt)), F.col("slots"))

    def cell(table: Column, place: Column, n: Column, digest: Column, check: Column) -> Column:
        return F.struct(table.alias("table"), place.alias("slot"), n.alias("n"), digest.alias("digest"), check.alias("check"))

    def summed(cells: DataFrame) -> DataFrame:
        return (
            cells.groupBy("pair", "slots", "cell.table", "cell.slot")
            .agg(F.sum("cell.n").alias("n"), F.bit_xor("cell.digest").alias("digest"), F.bit_xor("cell.check").alias("check"))
            .where("n != 0 or digest != 0 or check != 0")
        )

    def signed(digests: str, n: int) -> Column:
        return F.transform(digests, lambda d: F.struct(d.alias("digest"), F.lit(n).cast("long").alias("n")))

    one, digest = F.lit(1).cast("long"), F.col("d.digest")
    entries = pairs.repartition("pair").select("pair", slots.alias("slots"), F.explode(F.concat(signed("a", 1), signed("b", -1))).alias("d"))
    placed = F.array(*[cell(F.lit(t), slot(digest, t), F.col("d.n"), digest, _check(digest)) for t in range(TABLES)])
    cells = summed(entries.select("pair", "slots", F.explode(placed).alias("cell")))
    for step in range(SWEEPS * TABLES):
        table = step % TABLES
        digest, check = F.col("digest"), F.col("check")
        single = (F.col("table") == table) & (F.abs("n") == 1) & (check == _check(digest))
        # Taken out of the other tables, and counted in a cell of a table of its own.
        out = [cell(F.lit(t), slot(digest, t), -F.col("n"), digest, check) for t in range(TABLES) if t != table]
        counted = cell(F.lit(TABLES), F.lit(0).cast("long"), one, F.lit(0).cast("long"), F.lit(0).cast("long"))
        stays = cell(F.col("table"), F.col("slot"), F.col("n"), digest, check)
        cells = summed(cells.select("pair", "slots", F.explode(F.when(single, F.array(*out, counted)).otherwise(F.array(stays))).alias("cell")))
    found = F.coalesce(F.sum(F.when(F.col("table") == TABLES, F.col("n"))), F.lit(0))
    stuck = F.max(F.col("table") < TABLES)
    return cells.groupBy("pair").agg(F.when(~stuck, found).alias("n_different"))


def likeness(pairs: DataFrame) -> DataFrame:
    """How alike two versions are, from the differing digests that their sketches give away.

    ``pairs`` has a unique ``pair`` and digests ``a`` and ``b``.  Returns
    ``pair, likeness``: common pieces as a share of all different pieces, 1 for
    two empty versions.
    """
    done = []
    attempt = 0
    while True:
        peeled = pairs.join(_peel(pairs, attempt).withColumn("_any", F.lit(True)), "pair", "left")
        # A pair without any cell left differs in nothing.
        peeled = materialize(peeled.withColumn("n_different", F.when(F.col("_any").isNull(), 0).otherwise(F.col("n_different"))).drop("_any"), "likeness")
        union = (F.size("a") + F.size("b") + F.col("n_different")) / 2
        done.append(peeled.where("n_different is not null").select("pair", F.when(union == 0, 1.0).otherwise(1 - F.col("n_different") / union).alias("likeness")))
        pairs = peeled.where("n_different is null").drop("n_different")
        if pairs.isEmpty():
            return reduce(DataFrame.unionByName, done)
        attempt += 1


def _neighbours(docs: DataFrame) -> DataFrame:
    """Each document with the one before it in descending ``doc_id`` order; the first follows the last.

    Sorted ranges find neighbours inside them; only each range's ends meet.
    """
    order = [F.desc_nulls_last("doc_id"), F.asc("node")]
    ids = docs.groupBy("node", "doc_id", "n_chars").agg(F.count(F.lit(1)).alias("copies"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = materialize(ids.repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id()), "neighbours")
    inside = Window.partitionBy("part").orderBy(*order)
    me = F.struct("node", "n_chars")
    ends = ranges.groupBy("part").agg(F.max_by(me, F.struct(-F.coalesce("doc_id", F.lit(-(2**63) + 1)), "node")).alias("last"))
    across = Window.orderBy("part")  # one row per range
    everything = across.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ends = ends.select("part", F.coalesce(F.lag("last").over(across), F.last("last").over(everything)).alias("_across"))
    before = ranges.withColumn("_inside", F.lag(me).over(inside)).join(ends, "part").withColumn("before", F.coalesce("_inside", "_across"))
    return materialize(
        before.select("node", "doc_id", "n_chars", "copies", F.col("before.node").alias("before"), F.col("before.n_chars").alias("before_chars")), "neighbours"
    )


def edited_documents(docs: DataFrame) -> DataFrame:
    """Each document beside an edited version, whose second half begins like the next document.

    The last floor(n/2) characters give way to the first as many (or all) of
    the next document in descending ``doc_id`` order; the first follows the
    last.  Returns ``node`` (a hash of the row), ``next`` (that of the next
    document), ``doc_id, n_chars, copies, text, edited``: one row for all rows
    that are equal in ``doc_id`` and text.  Null texts are empty, and a null
    ``doc_id`` comes last.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("node", F.xxhash64("doc_id", "text"))
    neighbours = _neighbours(docs.select("node", "doc_id", F.length("text").cast("long").alias("n_chars")))
    texts = docs.select("node", "text").repartition("node").dropDuplicates(["node"])
    given = texts.join(neighbours.select("node", "before", "before_chars"), "node").select(
        F.col("before").alias("node"), F.col("node").alias("next"),
        F.substring("text", F.lit(1), F.floor(F.col("before_chars") / 2).cast("int")).alias("given"),
    )
    kept = F.substring("text", F.lit(1), F.ceil(F.col("n_chars") / 2).cast("int"))
    return (
        texts.join(neighbours.select("node", "doc_id", "n_chars", "copies"), "node").join(given, "node")
        .select("node", "next", "doc_id", "n_chars", "copies", "text", F.concat(kept, "given").alias("edited"))
    )


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all ``documents`` and of edited versions, with the likeness to those and to the next document."""
    versions = materialize(
        with_digests(edited_documents(read_table(spark, root, "documents")), own="text", changed="edited").select(
            "node", "next", "doc_id", "n_chars", "copies", F.sha2("edited", 256).alias("edited_sha256"), "own", "changed",
        ),
        "fingerprints",
    )
    following = versions.select(F.col("node").alias("next"), F.col("own").alias("b"))
    kind = F.struct("node", F.lit(0).alias("kind"))
    with_edited = versions.select(kind.alias("pair"), F.col("own").alias("a"), F.col("changed").alias("b"))
    with_next = versions.select("node", "next", F.col("own").alias("a")).join(following, "next").select(
        F.struct("node", F.lit(1).alias("kind")).alias("pair"), "a", "b"
    )
    near = likeness(materialize(with_edited.unionByName(with_next), "fingerprints")).groupBy(F.col("pair.node").alias("node")).agg(
        F.max(F.when(F.col("pair.kind") == 0, F.col("likeness"))).alias("near_edited"),
        F.max(F.when(F.col("pair.kind") == 1, F.col("likeness"))).alias("near_next"),
    )
    # Equal rows were compared once and return one row each.
    return versions.join(near, "node").withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select(
        "doc_id", "n_chars", "edited_sha256", fingerprint(F.col("own")).alias("fingerprint"),
        fingerprint(F.col("changed")).alias("edited_fingerprint"), "near_edited", "near_next",
    )
