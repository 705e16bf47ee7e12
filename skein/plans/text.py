"""Jobs over the text root: word statistics and file-set operations.

Every function here takes a session and the folder holding the tables
(``corpus_lines``, ``file_entries``) and returns a DataFrame; jobs named
``run_*`` also write their results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.fields import date_folder, parent_dir
from skein.operators import words as W
from skein.session import materialize, scratch_dir
from skein.sources import files as FS
from skein.sources.sinks import print_lines, write_lines, write_tsv
from skein.sources.batches import read_batches, write_batches
from skein.sources.tables import read_table


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "corpus_lines")


def _entries(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "file_entries")


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every space-separated token: ``word, n``."""
    return W.word_count(_lines(spark, root))


def run_word_count(spark: SparkSession, root: str, out: str) -> None:
    """Write ``word<TAB>n`` lines ordered by word; fails when ``out`` exists."""
    write_tsv(word_count(spark, root), ["word", "n"], out, order_by=["word"])


def word_count_tuples(spark: SparkSession, root: str) -> DataFrame:
    """Word counts with their ``(word,n)`` and report-line renderings."""
    return W.word_count_tuples(W.word_count(_lines(spark, root)))


def run_word_count_tuples(spark: SparkSession, root: str, out: str, print_report: bool = True) -> None:
    """Save the tuple lines as a text folder and print every report line."""
    rendered = word_count_tuples(spark, root).persist()
    try:
        write_lines(rendered, "tuple_line", out)
        if print_report:
            print_lines(rendered, "report_line")
    finally:
        rendered.unpersist()


def word_count_merge(spark: SparkSession, root: str) -> DataFrame:
    """Final word totals from per-file partial counts, as a combiner and reducer produce them."""
    partials = W.word_count_per_file(_lines(spark, root))
    return W.merge_counts(partials.select("word", "n"))


def line_tokens(spark: SparkSession, root: str) -> DataFrame:
    """One row per token occurrence with its line and position, the exploded form that word counts aggregate."""
    return W.line_tokens(_lines(spark, root))


def word_count_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each word in each file: per-document term frequencies."""
    return W.word_count_per_file(_lines(spark, root))


def word_count_per_batch(spark: SparkSession, root: str) -> DataFrame:
    """Word counts of each delivery day's files, the input of the stored word count."""
    return W.word_count_per_batch(_lines(spark, root))


def word_file_frequency(spark: SparkSession, root: str) -> DataFrame:
    """For each word, the files containing it and its total occurrences: document frequency for search and weighting."""
    return W.word_file_frequency(W.word_count_per_file(_lines(spark, root)))


def file_keywords(spark: SparkSession, root: str) -> DataFrame:
    """The ten words that are frequent in each file and rare in the others, ranked."""
    return W.file_keywords(materialize(word_count_per_file(spark, root), "file_keywords"))


def word_postings(spark: SparkSession, root: str) -> DataFrame:
    """Inverted index: each word with the sorted list of files containing it."""
    return W.word_postings(W.word_count_per_file(_lines(spark, root)))


def top_words(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words, ranked by count, ties by the word's bytes."""
    return W.top_words(W.word_count(_lines(spark, root)), k)


def corpus_totals(spark: SparkSession, root: str) -> DataFrame:
    """One row summarizing the text set: files, lines, tokens, distinct words and empty lines."""
    return W.corpus_totals(_lines(spark, root))


def bigram_count(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each ordered pair of adjacent tokens within a line."""
    return W.bigram_count(_lines(spark, root))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Line texts held by two or more rows, such as boilerplate and copied content, with row and file counts."""
    return W.repeated_lines(_lines(spark, root))


def approx_distinct_words(spark: SparkSession, root: str) -> DataFrame:
    """A sketch estimate of the number of distinct words, without an exact distinct count."""
    return W.approx_distinct_words(_lines(spark, root))


def approx_frequent_words(spark: SparkSession, root: str) -> DataFrame:
    """Words making up at least 0.1% of all tokens, with estimated counts, from bounded summaries."""
    return W.approx_frequent_words(_lines(spark, root))


COUNTS_SCHEMA = "word string, n bigint, last_batch string"


def merge_word_counts(rows: DataFrame) -> DataFrame:
    """Sum the counts that batches hold for each word; ``last_batch`` becomes the latest batch holding it."""
    return rows.groupBy("word").agg(F.sum("n").cast("bigint").alias("n"), F.max("last_batch").alias("last_batch"))


def word_count_incremental(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    """Keep a stored word count current, one delivery-date batch of files at a time.

    Batches are the files grouped by their date folder.  Those not yet stored
    are counted in one pass, per batch and word, and stored as partitions of
    their own; files of stored batches are not counted again.  Output
    ``word, n, last_batch``.
    """
    path = store_path or scratch_dir(spark, "word_count_incremental")
    # One row per delivery day: the batch list is bounded by the calendar, not the data.
    known = {r[0] for r in stored_word_counts(spark, path).select("last_batch").distinct().collect()}
    # Files outside any date folder form one batch of their own.
    lines = _lines(spark, root).withColumn("last_batch", F.coalesce(date_folder("file_name"), F.lit("")))
    pending = sorted({r[0] for r in lines.select("last_batch").distinct().collect()} - known)
    if pending:
        words = lines.where(F.col("last_batch").isin(pending)).select("last_batch", F.explode(W.tokens("line")).alias("word"))
        write_batches(words.groupBy("word", "last_batch").agg(F.count(F.lit(1)).alias("n")), path, "last_batch")
    return merge_word_counts(stored_word_counts(spark, path))


def stored_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """Counts of each batch and word stored below ``path``: ``word, n, last_batch``."""
    # An empty partition value comes back as null.
    return read_batches(spark, path, COUNTS_SCHEMA).withColumn("last_batch", F.coalesce("last_batch", F.lit("")))


def _busiest_folder(spark: SparkSession, root: str) -> str:
    """The folder holding the most files directly (ties by path)."""
    files = _entries(spark, root).where(~F.col("is_dir")).select(parent_dir("path").alias("folder"))
    counts = files.groupBy("folder").count().orderBy(F.col("count").desc(), F.col("folder"))
    return counts.first()["folder"]


def text_scan(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Lines of every file directly inside ``folder`` (by default the folder with most files)."""
    folder = folder if folder is not None else _busiest_folder(spark, root)
    return FS.folder_lines(_lines(spark, root), _entries(spark, root), folder)


def file_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every entry under the text root with its base name, parent folder, size and kind."""
    return FS.file_manifest(_entries(spark, root))


def file_selection(spark: SparkSession, root: str, pattern: str = FS.DEFAULT_PATTERN, negate: bool = False) -> DataFrame:
    """Files whose whole path matches ``pattern`` (or, with ``negate``, does not), with their sizes."""
    return FS.select_files(_entries(spark, root), pattern, negate)


def file_ingest(spark: SparkSession, root: str, dest: str | None = None, pattern: str = FS.DEFAULT_PATTERN) -> DataFrame:
    """Ingest the selected files' lines into a table at ``dest`` and return the stored table."""
    dest = dest or f"{scratch_dir(spark, 'file_ingest')}/lines"
    FS.write_ingested(FS.ingest(_lines(spark, root), _entries(spark, root), pattern), dest)
    return spark.read.parquet(dest)


def dataset_export(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Export ingested lines to plain text, one folder per source file, and read them back."""
    dest = dest or f"{scratch_dir(spark, 'dataset_export')}/export"
    FS.export_text(FS.ingest(_lines(spark, root), _entries(spark, root)), dest)
    return FS.read_export(spark, dest)


def directory_usage(spark: SparkSession, root: str) -> DataFrame:
    """For each folder: files below it at any depth, their total size and latest change."""
    return FS.directory_usage(_entries(spark, root))


def duplicate_files(spark: SparkSession, root: str) -> DataFrame:
    """Files whose content equals another file's, with the first path of each group of copies."""
    return FS.duplicate_files(_lines(spark, root), _entries(spark, root))


def transfer_audit(spark: SparkSession, root: str) -> DataFrame:
    """Listed files against the bytes received: which arrived whole, short or too long, and which nobody listed."""
    return FS.transfer_audit(_lines(spark, root), _entries(spark, root))
