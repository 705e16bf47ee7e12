import hashlib
import multiprocessing
import random
import re
import resource
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from skein.llm import contamination, phrases
from skein.llm.alignment import Aligner, _members, _planes, align_tokenizers, aligned_documents
from skein.llm.contamination import contaminated_documents, find_contamination
from skein.llm.phrases import collocations, mine_phrases
from skein.llm.tokenizing import tokenizer_file
from skein.sources.tables import read_table

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def hits(docs, items):
    """Contamination by looking every window up at every place."""
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        for s in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[s : s + 10])].add(item)
    out = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in {len(x) for x in windows}:
            for s in range(len(w) - n + 1):
                if tuple(w[s : s + n]) in windows:
                    hit |= {*range(s, s + n)}
                    found |= {str(i) for i in windows[tuple(w[s : s + n])] if i is not None}
        out.append((doc, len(w), len(hit), sorted(found), bool(hit)))
    return sorted(out, key=repr)


def odd_texts(seed):
    """Made-up texts of few different words, so that windows repeat, overlap and tie."""
    r = random.Random(seed)
    text = lambda n: r.choice([" ", ", ", "\n"]).join(r.choice(["a", "B", "ça", "d1", "É"]) for _ in range(n))
    return [text(r.choice([1, 2, 3, 5, 9, 10, 11, 14, 40])) for _ in range(40)]


def test_contamination_equals_brute_force(spark, monkeypatch):
    docs = [(i, t) for i, t in enumerate(odd_texts(1))] + [(3, "a a"), (None, "a B ça"), (50, None), (51, ""), (52, "!?"), (53, "x " * 20_000 + "a b")]
    items = [(i, t) for i, t in enumerate(odd_texts(2)[:12])] + [(0, "a B"), (None, "d1 d1 d1"), (90, None), (91, ""), (92, "never seen here at all")]
    # Several passes over the documents find what one pass finds.
    monkeypatch.setattr(contamination, "BLOCK_WINDOWS", 9)
    frame = spark.createDataFrame([(*d, "own") for d in docs], "doc_id long, text string, n_words string")
    got = find_contamination(frame, spark.createDataFrame(items, "item_id long, text string"))
    assert rows(got) == hits(docs, items)


def test_contamination_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert rows(find_contamination(docs, none)) == [(1, 2, 0, [], False)]
    assert find_contamination(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).isEmpty()


def test_contaminated_documents_digest_their_items(spark, odd):
    docs = [tuple(r) for r in read_table(spark, odd, "documents").select("doc_id", "text").collect()]
    items = [tuple(r) for r in read_table(spark, odd, "benchmark").select("item_id", "text").collect()]
    expected = [(d, n, h, len(i), hashlib.sha256(",".join(i).encode()).hexdigest(), c) for d, n, h, i, c in hits(docs, items)]
    got = rows(contaminated_documents(spark, odd))
    assert got == sorted(expected, key=repr) and any(r[5] for r in got)


def strongest(docs, least, top=2000):
    """Collocations by counting every phrase."""
    counts, n = defaultdict(Counter), Counter()
    for lang, text in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            w = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(w)
            counts[lang or "und"].update(tuple(w[i : i + k]) for k in (1, 2, 3) for i in range(len(w) - k + 1))
    out = []
    for lang, c in counts.items():
        often = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        inner = {q for p, a in often.items() if len(p) == 3 for q in (p[:2], p[1:]) if 2 * a >= often[q]}
        ranked = []
        for p, a in often.items():
            if p not in inner:
                score, _, l, r = min((10**6 * a * a // (c[p[:k]] * c[p[k:]]), k, c[p[:k]], c[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out, key=repr)


def test_collocations_equal_brute_force(spark, odd, monkeypatch):
    docs = [tuple(r) for r in read_table(spark, odd, "documents").select("lang", "text").collect()]
    expected = strongest(docs, 10)
    assert expected and rows(collocations(spark, odd)) == expected
    # Small groups: frequent words and pairs are extended, and ranks merged from parts.
    monkeypatch.setattr(phrases, "RANKED_TOGETHER", 100)
    assert rows(mine_phrases(read_table(spark, odd, "documents"), budget=300)) == expected


def test_collocations_of_odd_texts(spark):
    texts = [("en", "a a a a\tb  a. a b"), ("en", "a a a a\tb  a. a b"), (None, "X y\nx Y"), ("und", "x y"), ("en", None), ("fr", "")]
    frame = spark.createDataFrame([(*t, 7) for t in texts], "lang string, text string, phrase int")
    for budget in (1, 1000):
        assert rows(mine_phrases(frame, least=2, top=3, budget=budget)) == strongest(texts, 2, 3)
    assert mine_phrases(frame.limit(0)).isEmpty()


def suffix_rows():
    """A million made-up suffixes, nearly all different, behind 5,000 prefixes."""
    for k in range(50):
        rest = ["".join(f"word{i * 7919 % 100_003} next{i % 997}\n" for i in range(j, j + 200)) for j in range(k * 20_000, k * 20_000 + 20_000, 200)]
        columns = [["en"] * 100, [f"first{k}x{j}" for j in range(100)], np.ones(100, dtype=np.int8), rest]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["lang", "prefix", "depth", "rest"])


def megabytes_for_subtrees():
    before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    assert not list(phrases.subtree_nodes(suffix_rows(), 10))
    return (resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before) / 1024


def test_a_full_group_of_suffixes_takes_little_memory():
    with multiprocessing.get_context("spawn").Pool(1) as fresh:
        assert fresh.apply(megabytes_for_subtrees) < 250


def test_rare_branches_leave_counts_exact(monkeypatch):
    # All phrases share two buckets, and counts are added up after every part.
    monkeypatch.setattr(phrases, "BUCKET_BITS", 1)
    monkeypatch.setattr(phrases, "MERGED_COUNTS", 0)
    monkeypatch.setattr(phrases, "PART_BYTES", 8)
    table = pa.table({"lang": ["en", "de", "en"], "prefix": ["a", "a", "b c"], "depth": pa.array([1, 1, 2], pa.int8()), "rest": ["b c\nb\nb d\nb c\n", "b c\n", "\nd\nd\n"]})
    found = sorted(tuple(r.values()) for b in phrases.subtree_nodes(table.to_batches(), 2) for r in b.to_pylist())
    assert found == [("en", "a b", 2, 4), ("en", "a b c", 3, 2), ("en", "b c", 2, 3), ("en", "b c d", 3, 2)]


def aligned(aligner, docs):
    """Alignment by comparing every token end with every other."""
    counts, links, out = Counter(), [], []
    for doc, text in docs:
        groups, own, a, b = [], [], [], []
        spaced = (" " + text).encode() if text else b""
        if text:
            a, b = aligner._library.encode(" " + text, add_special_tokens=False).ids, aligner._pieces.encode(text)
            if b"".join(aligner._bytes_b[i] for i in b) != spaced:
                a, b = [], []
        ends_a, ends_b = np.cumsum([aligner._length_a[i] for i in a]).tolist(), np.cumsum([aligner._length_b[i] for i in b]).tolist()
        i = j = 0
        for end in sorted({*ends_a} & {*ends_b}):
            k, m = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append(",".join(map(str, a[i:k])) + "|" + ",".join(map(str, b[j:m])))
            own.append((a[k - 1], b[m - 1]))
            i, j = k, m
        counts.update(own)
        links.append(own)
        out.append((doc, len(a), len(b), len(groups), len(own), ";".join(groups)))
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return sorted([(*o[:5], sum(counts[x] == most[x[1]] for x in l), sum(counts[x] for x in l), o[5]) for o, l in zip(out, links)], key=repr)


def test_alignment_equals_brute_force(spark, odd):
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    # Made-up texts with rare letters, marks of both vocabularies and odd spaces.
    texts = ["", None, " ", "a", "  two  spaces ", "\n\ttabs\n", "<|endoftext|> <s>", "a▁b", "漢字 and Ᲊx", "😀 it's 123,456", "é" * 3000, "same text", "same text"]
    docs = [*enumerate(texts), (0, "again"), (None, "no id")]
    texts_of = [tuple(r) for r in read_table(spark, odd, "documents").select("doc_id", "text").where("length(text) < 3000").limit(60).collect()]
    docs += texts_of
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, pair int").repartition(3)
    assert rows(align_tokenizers(frame, *files)) == aligned(Aligner(*files), docs)
    assert align_tokenizers(frame.limit(0), *files).isEmpty()


def test_aligned_documents_digest_their_groups(spark, odd):
    got = aligned_documents(spark, odd)
    assert got.count() == read_table(spark, odd, "documents").count()
    assert got.where((F.col("n_a") == 0) != (F.col("groups_sha256") == "")).isEmpty()


def test_bitmap_planes_give_back_the_counts():
    r = np.random.default_rng(3)
    for share in (0.01, 0.5):
        documents = np.flatnonzero(r.random(5000) < share)
        counts = r.integers(1, 9, len(documents))
        total = np.zeros(5000, dtype=np.int64)
        for k, plane in enumerate(_planes(documents, counts, 5000)):
            total[_members(plane)] += 1 << k
        assert np.array_equal(total[documents], counts) and total.sum() == counts.sum()
