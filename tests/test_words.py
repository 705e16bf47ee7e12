import os

import pytest
from pyspark.sql import functions as F

from sqlcheck import duck, normalize
from skein.operators import words as W
from skein.plans import text
from skein.sources.batches import write_batches


def lines_df(spark, lines, file_name="f.txt"):
    rows = [(file_name, i, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, offset bigint, line string")


def counts(df):
    return {r.word: r.n for r in df.collect()}


def test_word_count_hand_lines(spark):
    lines = ["river river stone", "hello river stone river", "a  b ", " a", "", "   ", "A a a, a\tb"]
    got = counts(W.word_count(lines_df(spark, lines)))
    assert got == {"river": 4, "stone": 2, "hello": 1, "a": 3, "b": 1, "": 3, "A": 1, "a,": 1, "a\tb": 1}


def test_counts_sum_to_token_total_and_ignore_partitioning(spark, sf01):
    lines = spark.read.parquet(f"{sf01}/corpus_lines.parquet")
    wc = W.word_count(lines)
    total = W.line_tokens(lines).count()
    assert wc.agg(F.sum("n")).first()[0] == total
    assert counts(W.word_count(lines.repartition(13))) == counts(wc)


def test_tuple_and_report_lines(spark):
    got = W.word_count_tuples(W.word_count(lines_df(spark, ["x,y x,y (", ""]))).collect()
    rows = {r.word: (r.tuple_line, r.report_line) for r in got}
    assert rows["x,y"] == ("(x,y,2)", "x,y 出现了 2 次; ")
    assert rows[""] == ("(,1)", " 出现了 1 次; ")
    assert rows["("] == ("((,1)", "( 出现了 1 次; ")


def test_merge_of_partials_is_order_free(spark, sf01):
    lines = spark.read.parquet(f"{sf01}/corpus_lines.parquet")
    partials = W.word_count_per_file(lines).select("word", "n")
    zeros = partials.select("word", F.lit(0).cast("bigint").alias("n"))
    shuffled = partials.unionByName(zeros).repartition(7)
    assert counts(W.merge_counts(shuffled)) == counts(W.word_count(lines))


def test_postings_sorted_and_distinct(spark):
    df = spark.createDataFrame(
        [("b.txt", 0, "x y"), ("a.txt", 0, "x"), ("b.txt", 4, "x"), ("é.txt", 0, "x"), ("Z.txt", 0, "x")],
        "file_name string, offset bigint, line string",
    )
    got = {r.word: r.files for r in W.word_postings(W.word_count_per_file(df)).collect()}
    assert got == {"x": ["Z.txt", "a.txt", "b.txt", "é.txt"], "y": ["b.txt"]}


def test_top_words_breaks_ties_by_bytes(spark):
    df = lines_df(spark, ["b a c", "b a", "é"])
    got = [(r["rank"], r.word, r.n) for r in W.top_words(W.word_count(df), k=3).collect()]
    assert got == [(1, "a", 2), (2, "b", 2), (3, "c", 1)]


def test_bigrams_stay_inside_lines(spark):
    df = lines_df(spark, ["a b a b", "b", " a", ""])
    got = {(r.first, r.second): r.n for r in W.bigram_count(df).collect()}
    assert got == {("a", "b"): 2, ("b", "a"): 1, ("", "a"): 1}


def test_corpus_totals_hand(spark):
    df = lines_df(spark, ["a b", "", "   ", "a"]).unionByName(lines_df(spark, ["a"], "g.txt"))
    r = W.corpus_totals(df).first()
    assert (r.n_files, r.n_lines, r.n_tokens, r.n_words, r.n_empty_lines) == (2, 5, 5, 3, 1)


def test_approximate_words_within_bounds(spark, sf01):
    lines = spark.read.parquet(f"{sf01}/corpus_lines.parquet")
    exact = W.word_count(lines)
    n_words = exact.count()
    est = W.approx_distinct_words(lines).first()[0]
    assert abs(est - n_words) <= 0.02 * n_words
    total = exact.agg(F.sum("n")).first()[0]
    frequent = {r.word: r.n_est for r in W.approx_frequent_words(lines).collect()}
    for r in exact.collect():
        if r.n >= 0.001 * total:
            assert abs(frequent[r.word] - r.n) <= 0.02 * r.n
        if r.n < 0.0009 * total:
            assert r.word not in frequent


QUERIES_WITH_SQL = [
    (text.word_count, W.WORD_COUNT_SQL),
    (text.line_tokens, W.LINE_TOKENS_SQL),
    (text.word_count_per_file, W.WORD_COUNT_PER_FILE_SQL),
    (text.word_count_per_batch, W.WORD_COUNT_PER_BATCH_SQL),
    (text.word_file_frequency, W.WORD_FILE_FREQUENCY_SQL),
    (text.top_words, W.TOP_WORDS_SQL),
    (text.corpus_totals, W.CORPUS_TOTALS_SQL),
    (text.bigram_count, W.BIGRAM_COUNT_SQL),
    (text.repeated_lines, W.REPEATED_LINES_SQL),
    (text.file_keywords, W.FILE_KEYWORDS_SQL),
    (text.word_count_incremental, W.WORD_COUNT_INCREMENTAL_SQL),
]


@pytest.mark.parametrize("query,sql", QUERIES_WITH_SQL, ids=[q.__name__ for q, _ in QUERIES_WITH_SQL])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, query, sql, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert normalize(query(spark, root).collect()) == normalize(duck(root).execute(sql).fetchall())


def land(spark, root, day, lines):
    rows = [(f"docs/{day}/f.txt", i, line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "file_name string, offset long, line string").write.mode("append").parquet(f"{root}/corpus_lines.parquet")


def test_incremental_count_reads_each_batch_once(spark, tmp):
    def counts():
        return {r.word: (r.n, r.last_batch) for r in text.word_count_incremental(spark, tmp, f"{tmp}/store").collect()}

    land(spark, tmp, "2026-03-02", ["a b", "a"])
    land(spark, tmp, "undated", ["c"])
    first = {"a": (2, "2026-03-02"), "b": (1, "2026-03-02"), "c": (1, "")}
    assert counts() == first and counts() == first
    # Lines that appear later in a stored batch are not counted; a new batch is.
    land(spark, tmp, "2026-03-02", ["late"])
    land(spark, tmp, "2026-03-03", ["b"])
    assert counts() == first | {"b": (2, "2026-03-03")}


def test_a_batch_stored_again_replaces_itself(spark, tmp):
    for line in ("a a", "a b"):
        write_batches(lines_counts(spark, [line], "d1"), f"{tmp}/store", "last_batch")
        write_batches(lines_counts(spark, ["a"], "d2"), f"{tmp}/store", "last_batch")
    stored = text.merge_word_counts(text.stored_word_counts(spark, f"{tmp}/store"))
    assert {r.word: (r.n, r.last_batch) for r in stored.collect()} == {"a": (2, "d2"), "b": (1, "d1")}


def test_word_count_sink_is_ordered_and_refuses_existing(spark, sf01, tmp):
    out = f"{tmp}/wc"
    text.run_word_count(spark, sf01, out)
    written = [line for f in sorted(os.listdir(out)) if f.startswith("part-")
               for line in open(os.path.join(out, f), encoding="utf-8").read().split("\n")[:-1]]
    words = [w.rsplit("\t", 1)[0] for w in written]
    assert words == sorted(words, key=lambda w: w.encode("utf-8"))
    assert len(written) == text.word_count(spark, sf01).count()
    with pytest.raises(Exception):
        text.run_word_count(spark, sf01, out)


def test_frequent_items_keep_their_bounds_in_small_sketches(spark):
    from skein.operators.sketches import capacity, frequent_items

    # Skewed made-up items: a few heavy ones over a long tail, spread over several tasks.
    rows = [("hot",)] * 3000 + [("warm",)] * 400 + [("mild",)] * 120 + [("",)] * 200 + [(f"t{i}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "w string").repartition(5)
    total = len(rows)
    share, rel = 0.01, 0.2
    assert capacity(share, rel) < 2000
    got = {r.w: r.n_est for r in frequent_items(df, "w", share, rel_error=rel).collect()}
    exact = {"hot": 3000, "warm": 400, "mild": 120, "": 200}
    assert set(got) >= {w for w, n in exact.items() if n >= share * total}
    assert all(exact.get(w, 1) >= share * (1 - rel) * total for w in got)
    assert all(abs(got[w] - exact[w]) <= rel * exact[w] for w in got)


def test_tuple_sink_writes_every_word(spark, sf01, tmp):
    out = f"{tmp}/tuples"
    text.run_word_count_tuples(spark, sf01, out, print_report=True)
    written = [line for f in os.listdir(out) if f.startswith("part-")
               for line in open(os.path.join(out, f), encoding="utf-8").read().split("\n")[:-1]]
    expected = [r.tuple_line for r in text.word_count_tuples(spark, sf01).collect()]
    assert sorted(written) == sorted(expected)


def lines_counts(spark, lines, batch):
    return W.word_count(lines_df(spark, lines)).withColumn("last_batch", F.lit(batch))


def test_distinct_estimates_count_the_empty_string(spark):
    from skein.operators.sketches import distinct_counts

    rows = spark.createDataFrame([("a", ""), ("b", ""), ("b", "x"), ("c", None)], "k string, v string")
    assert {(r.k, r.n) for r in distinct_counts(rows, ["k"], "v", "n").collect()} == {("a", 1.0), ("b", 2.0), ("c", 0.0)}
