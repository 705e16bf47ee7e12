"""Word statistics over lines of text files.

Input is a line table ``(file_name, offset, line)``.  Tokens are the pieces
of a line split on the single space character with JVM ``split`` rules (see
:func:`skein.functions.fields.split_fields`): nothing is lower-cased or
stripped, so ``A``, ``a`` and ``a,`` are three words and the empty string is
a word of its own.

Every count is a ``groupBy`` whose partial aggregation runs before the
shuffle (the combiner of a classic word count), so a word that fills a third
of the corpus costs one row per task on the wire, not one row per token.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.functions.fields import date_folder, split_fields
from skein.operators.sketches import distinct_counts, frequent_items


def tokens(line: Column | str = "line") -> Column:
    """The tokens of a line: split on ``' '``, trailing empties dropped."""
    return split_fields(line, " ")


def line_tokens(lines: DataFrame) -> DataFrame:
    """One row per token occurrence: ``file_name, offset, pos, token``."""
    return lines.select("file_name", "offset", F.posexplode(tokens("line")).alias("pos", "token"))


def _words(lines: DataFrame, *keep: str) -> DataFrame:
    return lines.select(*keep, F.explode(tokens("line")).alias("word"))


def word_count(lines: DataFrame) -> DataFrame:
    """``word, n``: occurrences of every distinct token."""
    return _words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_per_file(lines: DataFrame) -> DataFrame:
    """``file_name, word, n``: term frequencies per file."""
    return _words(lines, "file_name").groupBy("file_name", "word").agg(F.count(F.lit(1)).alias("n"))


def word_count_per_batch(lines: DataFrame) -> DataFrame:
    """``batch, word, n``: word counts per date folder of the files; null for files outside any."""
    return _words(lines.withColumn("batch", date_folder("file_name")), "batch").groupBy("batch", "word").agg(F.count(F.lit(1)).alias("n"))


def merge_counts(partials: DataFrame, *keys: str) -> DataFrame:
    """Sum partial counts ``(keys..., n)`` into totals; associative and order-free."""
    keys = keys or ("word",)
    return partials.groupBy(*keys).agg(F.sum("n").cast("bigint").alias("n"))


def word_count_tuples(counts: DataFrame) -> DataFrame:
    """Add the two text renderings of a count: ``(word,n)`` and the per-word report line."""
    n_text = F.col("n").cast("string")
    return counts.select(
        "word",
        "n",
        F.concat(F.lit("("), F.col("word"), F.lit(","), n_text, F.lit(")")).alias("tuple_line"),
        # Report template: word, " appeared ", n, " times; " in the original wording.
        F.concat(F.col("word"), F.lit(" 出现了 "), n_text, F.lit(" 次; ")).alias("report_line"),
    )


def word_file_frequency(per_file: DataFrame) -> DataFrame:
    """``word, n_files, n`` from per-file counts: document frequency and total occurrences."""
    return per_file.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("n").cast("bigint").alias("n"),
    )


def file_keywords(per_file: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words that characterize each file best: ``file_name, rank, word, n, score``.

    A word scores its count in the file times the logarithm of how many files
    there are for each one that holds it.  Ties go by the word's bytes.  Tasks
    keep only ``k`` words of a file before files are put together.
    """
    files = per_file.select(F.count_distinct("file_name").alias("_files"))
    spread = per_file.groupBy("word").agg(F.count(F.lit(1)).alias("_df")).crossJoin(F.broadcast(files))
    score = F.round(F.col("n") * F.ln(F.col("_files") / F.col("_df")), 6)
    scored = per_file.join(spread.select("word", "_files", "_df"), "word").select("file_name", "word", "n", score.alias("score"))
    best = Window.partitionBy("file_name").orderBy(F.desc("score"), "word")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("file_name", "rank", "word", "n", "score")


def word_postings(per_file: DataFrame) -> DataFrame:
    """``word, files``: the inverted index, file names sorted by their UTF-8 bytes.

    ``per_file`` already holds one row per (file, word), so each list is built
    from distinct names without a further distinct step.
    """
    return per_file.groupBy("word").agg(F.sort_array(F.collect_list("file_name")).alias("files"))


def top_k(counts: DataFrame, k: int, measure: str, key: str) -> DataFrame:
    """The ``k`` rows with the largest ``measure``, ties by ``key`` ascending, ranked 1..k.

    ``orderBy(...).limit(k)`` plans as a per-task top-k followed by a merge of
    at most ``k`` rows per task, so no full sort of ``counts`` happens.
    """
    order = [F.col(measure).desc(), F.col(key).asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *counts.columns)


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """``rank, word, n`` for the ``k`` most frequent words."""
    return top_k(counts, k, "n", "word")


def corpus_totals(lines: DataFrame) -> DataFrame:
    """One row: files, lines, tokens, distinct words and empty lines."""
    per_line = lines.select("file_name", tokens("line").alias("t"), (F.col("line") == F.lit("")).alias("empty"))
    line_stats = per_line.agg(
        F.count_distinct("file_name").alias("n_files"),
        F.count(F.lit(1)).alias("n_lines"),
        F.coalesce(F.sum(F.size("t")), F.lit(0)).cast("bigint").alias("n_tokens"),
        F.count(F.when(F.col("empty"), F.lit(1))).alias("n_empty_lines"),
    )
    n_words = word_count(lines).agg(F.count(F.lit(1)).alias("n_words"))
    # Both sides are single-row aggregates, so this product is one row.
    return line_stats.crossJoin(n_words).select("n_files", "n_lines", "n_tokens", "n_words", "n_empty_lines")


def bigram_count(lines: DataFrame) -> DataFrame:
    """``first, second, n``: adjacent token pairs within a line."""
    t = tokens("line")
    pairs = (
        lines.select(t.alias("t"))
        .where(F.size("t") >= 2)
        .select(
            F.explode(
                F.zip_with(
                    F.slice("t", 1, F.size("t") - 1),
                    F.slice("t", 2, F.size("t") - 1),
                    lambda a, b: F.struct(a.alias("first"), b.alias("second")),
                )
            ).alias("p")
        )
    )
    return pairs.groupBy(F.col("p.first").alias("first"), F.col("p.second").alias("second")).agg(
        F.count(F.lit(1)).alias("n")
    )


def repeated_lines(lines: DataFrame) -> DataFrame:
    """``line, n_rows, n_files`` for line texts held by at least two rows."""
    per_file = lines.groupBy("line", "file_name").agg(F.count(F.lit(1)).alias("c"))
    return (
        per_file.groupBy("line")
        .agg(F.sum("c").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_files"))
        .where(F.col("n_rows") >= 2)
    )


def approx_distinct_words(lines: DataFrame) -> DataFrame:
    """``n_words_est``: a HyperLogLog estimate of the distinct tokens.

    Each task folds its tokens into a fixed-size sketch; only sketches are
    shuffled, so the cost does not grow with the vocabulary.
    """
    return distinct_counts(_words(lines), [], "word", "n_words_est")


def approx_frequent_words(lines: DataFrame, share: float = 0.001) -> DataFrame:
    """``word, n_est`` for words that make up at least ``share`` of all tokens, in one bounded-memory pass."""
    return frequent_items(_words(lines), "word", share)


# Reference SQL for DuckDB over the raw line table ``corpus_lines``.
TOKENS_SQL = """
    SELECT file_name, "offset", line,
           CASE WHEN line = '' THEN ['']
                WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ' '), ' ') END AS t
    FROM corpus_lines
"""

WORD_COUNT_SQL = f"""
    SELECT w AS word, CAST(count(*) AS BIGINT) AS n
    FROM (SELECT unnest(t) AS w FROM ({TOKENS_SQL}))
    GROUP BY w
"""

WORD_COUNT_PER_FILE_SQL = f"""
    SELECT file_name, w AS word, CAST(count(*) AS BIGINT) AS n
    FROM (SELECT file_name, unnest(t) AS w FROM ({TOKENS_SQL}))
    GROUP BY file_name, w
"""

WORD_COUNT_PER_BATCH_SQL = f"""
    SELECT nullif(regexp_extract(file_name, '(^|/)([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})(/|$)', 2), '') AS batch, w AS word,
           CAST(count(*) AS BIGINT) AS n
    FROM (SELECT file_name, unnest(t) AS w FROM ({TOKENS_SQL}))
    GROUP BY ALL
"""

WORD_FILE_FREQUENCY_SQL = f"""
    SELECT w AS word, CAST(count(DISTINCT file_name) AS BIGINT) AS n_files, CAST(count(*) AS BIGINT) AS n
    FROM (SELECT file_name, unnest(t) AS w FROM ({TOKENS_SQL}))
    GROUP BY w
"""

FILE_KEYWORDS_SQL = f"""
    WITH c AS ({WORD_COUNT_PER_FILE_SQL}), d AS (SELECT word, count(*) AS df FROM c GROUP BY word),
    s AS (
        SELECT file_name, c.word, n, round(n * ln((SELECT count(DISTINCT file_name) FROM c) / df), 6) AS score FROM c JOIN d ON c.word = d.word
    )
    SELECT file_name, CAST(row_number() OVER (PARTITION BY file_name ORDER BY score DESC, word) AS INTEGER) AS rank, word, n, score
    FROM s QUALIFY rank <= 10
"""

LINE_TOKENS_SQL = f"""
    SELECT file_name, "offset", CAST(p - 1 AS INTEGER) AS pos, t[p] AS token
    FROM ({TOKENS_SQL}), LATERAL (SELECT unnest(range(1, len(t) + 1)) AS p)
"""

TOP_WORDS_SQL = f"""
    SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
    FROM ({WORD_COUNT_SQL})
    ORDER BY n DESC, word
    LIMIT 100
"""

CORPUS_TOTALS_SQL = f"""
    SELECT CAST(count(DISTINCT file_name) AS BIGINT) AS n_files,
           CAST(count(*) AS BIGINT) AS n_lines,
           CAST(coalesce(sum(len(t)), 0) AS BIGINT) AS n_tokens,
           (SELECT CAST(count(*) AS BIGINT) FROM ({WORD_COUNT_SQL})) AS n_words,
           CAST(count(*) FILTER (WHERE line = '') AS BIGINT) AS n_empty_lines
    FROM ({TOKENS_SQL})
"""

BIGRAM_COUNT_SQL = f"""
    SELECT t[p] AS first, t[p + 1] AS second, CAST(count(*) AS BIGINT) AS n
    FROM ({TOKENS_SQL}), LATERAL (SELECT unnest(range(1, len(t))) AS p)
    WHERE len(t) >= 2
    GROUP BY 1, 2
"""

REPEATED_LINES_SQL = """
    SELECT line, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT file_name) AS BIGINT) AS n_files
    FROM corpus_lines
    GROUP BY line
    HAVING count(*) >= 2
"""

WORD_COUNT_INCREMENTAL_SQL = f"""
    SELECT w AS word, CAST(count(*) AS BIGINT) AS n,
           max(regexp_extract(file_name, '(^|/)([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})(/|$)', 2)) AS last_batch
    FROM (SELECT file_name, unnest(t) AS w FROM ({TOKENS_SQL}))
    GROUP BY w
"""
