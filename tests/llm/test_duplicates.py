"""Duplicate searches against plain comparisons of all rows.  All texts and vectors are made up."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from skein.llm import groups, line_templates, near_duplicates, paragraph_sketch, repeats, vectors

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    vocabulary = ["".join(rng.choice("abcdeFG") for _ in range(rng.randint(1, 6))) for _ in range(300)]
    base = [[rng.choice(vocabulary) for _ in range(rng.randint(1, 260))] for _ in range(25)]
    out = [None, "", " \n ", "one", "one", "One", "la " * 300, "la " * 200]
    for words in base:
        out.append(" ".join(words))
        for changes in (0, 1, 2, 4, 8):
            copy = list(words)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            out.append(rng.choice([" ", "  ", "\n"]).join(copy))
    passage = " ".join(rng.choice(vocabulary) for _ in range(60))
    out += [f"{a} {passage} {b}" for a, b in zip("abcdef", "uvwxyz")]
    rng.shuffle(out)
    return out


def documents(spark, texts):
    return spark.createDataFrame([(i * 3, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, first string, label string")


def smallest_reachable(ids, linked):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def shingles(text, size):
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_near_duplicate_groups(spark, texts):
    sets = {i * 3: shingles(t, 4) for i, t in enumerate(texts)}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    label = smallest_reachable(sets, linked)
    found = near_duplicates.near_duplicates(documents(spark, texts), size=4).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found} == {(i, len(s), label[i], label[i] == i) for i, s in sets.items()}


def test_dense_regions_miss_no_more_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "DENSE", 1)
    # Pairs that share 72 of 90 words: a similarity of exactly 0.8.
    texts = [" ".join(f"w{pair}x{k if k < 72 else k + 9 * side}" for k in range(81)) for pair in range(1000) for side in (0, 1)]
    found = near_duplicates.near_duplicates(documents(spark, texts), size=1).where("kept").count()
    assert found <= 1001  # one miss is likely in 6000 pairs


def test_one_document_of_each_group_stays(spark, texts):
    docs = documents(spark, texts)
    kept = near_duplicates.drop_near_duplicates(docs.unionByName(docs))
    assert kept.columns == docs.columns
    grouped = near_duplicates.near_duplicates(docs).where("kept and group is not null")
    ids = sorted(r.doc_id for r in kept.collect() if WORDS.search(r.text or ""))
    assert ids == sorted(r.doc_id for r in grouped.collect())


def test_repeated_passages_are_removed(spark, texts):
    first = defaultdict(lambda: 10**9)
    for i, t in enumerate(texts):
        words = WORDS.findall(t or "")
        for k in range(len(words) - 49):
            first[tuple(words[k : k + 50])] = min(first[tuple(words[k : k + 50])], i * 3)
    for r in repeats.remove_repeats(documents(spark, texts)).collect():
        text = texts[r.doc_id // 3]
        words = WORDS.findall(text or "")
        gone = set()
        for k in range(len(words) - 49):
            if first[tuple(words[k : k + 50])] < r.doc_id:
                gone.update(range(k, k + 50))
        assert (r.n_words, r.n_removed) == (len(words), len(gone))
        assert WORDS.findall(r.text or "") == [w for k, w in enumerate(words) if k not in gone]
        assert gone or r.text == text
        assert (r.first, r.label) == ("x", "y")


def test_vector_links(spark):
    rng = np.random.default_rng(6)
    base = rng.standard_normal((300, 16))
    near = base[:60].repeat(3, axis=0) + rng.standard_normal((180, 16)) * 0.25
    all_vectors = [*np.concatenate([base, near, base[:20], base[:5] * 3]).astype(np.float32).tolist()]
    all_vectors += [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [1.0, 2.0]]
    table = spark.createDataFrame([(i, v, "x") for i, v in enumerate(all_vectors)], "vec_id long, embedding array<float>, node string")
    unit = np.array(all_vectors[:505], dtype=np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = [(int(a), int(b)) for a, b in zip(*np.nonzero(np.triu(unit @ unit.T >= 0.9, 1)))]
    n = np.bincount(np.array(linked).ravel(), minlength=len(all_vectors))
    found = vectors.similar_vectors(table).orderBy("vec_id").collect()
    label = smallest_reachable(range(len(all_vectors)), linked)
    assert [(r.n_links, r.component_id) for r in found] == [(n[i], label[i]) for i in range(len(all_vectors))]


def test_code_estimates_are_unbiased_and_bounded():
    rng = np.random.default_rng(0)
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in rng.standard_normal((2, 400, 64)))
    codes, factors = vectors.encode(a, 256)
    estimate, bound = vectors.estimates(codes, factors, b @ vectors.rotation(64, 256).T)
    error = estimate - a @ b.T
    assert abs(error.mean()) < 0.002 and (abs(error) <= bound).mean() > 0.999


def test_blocks_of_a_large_group_meet_exactly_once(spark):
    from pyspark.sql import functions as F

    rows = spark.range(40).select(F.col("id").alias("node"), F.lit(1).alias("key"))
    met = groups.by_meeting(groups.with_meetings(rows, "key", "node", F.lit(1), 8, "test")).collect()
    pairs = defaultdict(int)
    for a in met:
        for b in met:
            if a.group == b.group and a.node < b.node and (a.side == 0 or a.side != b.side):
                pairs[a.node, b.node] += 1
    assert len(pairs) == 40 * 39 // 2 and set(pairs.values()) == {1}


def test_recurring_templates_are_dropped(spark):
    rng = random.Random(9)
    sentence = lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(12))
    docs = [f"{sentence()}\nPage {i} of the yearly report number {i * 7}\n{sentence()}" for i in range(30)]
    copied = f"{sentence()}\n{sentence()}\n{sentence()}"
    docs += [copied] * 15 + [None, "", "\n\n", sentence()]
    out = {r.doc_id // 3: r for r in line_templates.drop_recurring_lines(documents(spark, docs)).collect()}
    assert all("Page" not in out[i].text and out[i].n_dropped == 1 and out[i].text.count("\n") == 1 for i in range(30))
    assert all(out[i].text == docs[i] and out[i].n_dropped == 0 for i in range(30, len(docs)))


def test_notices_of_several_lines_are_dropped_despite_copies(spark):
    rng = random.Random(10)
    sentence = lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(12))
    notice = "\n".join(sentence() for _ in range(3))
    own = [f"{sentence()}\n{sentence()}" for _ in range(12)]
    copied = [sentence() for _ in range(20)]
    docs = [f"{text}\n{notice}" for text in own] + ["\n".join([*copied, notice])] * 60
    # Copies that differ in one line each.
    edited = [sentence() for _ in range(40)]
    docs += ["\n".join([*edited[:i], sentence(), *edited[i + 1 :]]) for i in range(40)]
    out = {r.doc_id // 3: r for r in line_templates.drop_recurring_lines(documents(spark, docs)).collect()}
    assert all((out[i].text, out[i].n_dropped) == (text, 3) for i, text in enumerate([*own, *["\n".join(copied)] * 60]))
    assert all(out[i].text == docs[i] for i in range(72, len(docs)))


def test_a_long_notice_on_short_pages_is_dropped(spark):
    rng = random.Random(11)
    sentence = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))
    notice, own = "\n".join(sentence(10) for _ in range(8)), [sentence(10) for _ in range(40)]
    kept = line_templates.drop_recurring_lines(documents(spark, [f"{text}\n{notice}" for text in own]))
    assert sorted(r.text for r in kept.collect()) == sorted(own)
    assert near_duplicates.drop_near_duplicates(kept.drop("n_dropped")).count() == 40


def test_lines_are_compared_in_all_words(spark):
    letters = "abcdefghijklmno"
    docs = [f"{c * 7}\nwe went to {c * 4} {c * 5}" for c in letters]
    # Long lines that differ in nearly every second word.
    docs += [c * 8 + "\n" + " ".join(f"w{chr(97 + k % 26)}{'xy'[k // 26]}" + c * 3 * (k > 2 and k % 2 and k < 31) for k in range(32)) for c in letters]
    assert all(r.n_dropped == 0 for r in line_templates.drop_recurring_lines(documents(spark, docs)).collect())


def test_sketches_recover_the_difference_of_versions(spark):
    rng = random.Random(12)
    pairs = [(i, [rng.randrange(1 << 40) for _ in range(rng.choice([0, 1, 5, 200]))]) for i in range(60)]
    pairs = [(i, a, a[: len(a) // 2] + [rng.randrange(1 << 40) for _ in range(i % 7)]) for i, a in pairs]
    found = {r.pair: r.likeness for r in paragraph_sketch.likeness(spark.createDataFrame(pairs, "pair long, a array<long>, b array<long>")).collect()}
    for i, a, b in pairs:
        assert found[i] == pytest.approx(len({*a} & {*b}) / len({*a} | {*b}) if a or b else 1.0)


def test_one_inserted_word_leaves_versions_alike(spark):
    rng = random.Random(13)
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(1000)]
    glued = "".join(chr(rng.randrange(0x4E00, 0x9FA0)) for _ in range(1000))
    texts = [" ".join(words), *(" ".join([*words[:i], "new", *words[i:]]) for i in (0, 500, 1000)), glued, "新" + glued, None, "", " \n"]
    rows = spark.createDataFrame(list(enumerate(texts)), "pair long, text string")
    found = {r.pair: r.digests for r in paragraph_sketch.with_digests(rows, digests="text").collect()}
    pairs = spark.createDataFrame([(1, found[0], found[1]), (2, found[0], found[2]), (3, found[0], found[3]), (5, found[4], found[5])],
                                  "pair long, a array<long>, b array<long>")
    assert all(r.likeness >= 0.9 for r in paragraph_sketch.likeness(pairs).collect())
    assert found[6] == found[7] == [] and len(found[8]) == 1 and 30 < len(found[0]) < 60


def test_edited_version_borrows_from_the_next_document(spark):
    docs = [(3, "abcdef"), (1, "XY"), (2, None), (1, "XY")]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    found = {r.doc_id: (r.edited, r.copies) for r in paragraph_sketch.edited_documents(table).collect()}
    assert found == {3: ("abc", 1), 2: ("", 1), 1: ("Xa", 2)}


def test_empty_tables(spark):
    none = documents(spark, ["x"]).where("false")
    assert near_duplicates.near_duplicates(none).isEmpty() and near_duplicates.drop_near_duplicates(none).isEmpty()
    assert repeats.remove_repeats(none).isEmpty() and line_templates.drop_recurring_lines(none).isEmpty()
    assert paragraph_sketch.edited_documents(none).isEmpty()
    assert vectors.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).isEmpty()
