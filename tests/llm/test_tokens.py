"""Packing, byte-pair encoding and the token store against the tokenizer libraries.  All texts are made up."""

import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skein.llm import byte_pairs, packing, token_store, tokenizing
from skein.llm.tokenizing import tokenizer_file

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

TEXTS = [
    None, "", " ", "  a", "aaaaaaaaaaaaaa", "a\x1cb .\x1c.", "x" * 3000, "\n\n  \t a", "日本語テキスト 😀😀😀", "İstanbul ΣΑΣ é é",
    "don't we'll", "newer letters a\u1c89b <|endoftext|>", "<|endoftext|>", "word " * 5000, "same text", "same text",
]


def rows(spark, texts=TEXTS):
    # "ids" and "start" clash with names that the operators use themselves.
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, ids string, start int")


def library(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_every_id_is_packed_once_into_gapless_sequences(spark):
    encode = library("word_bpe_49k.json")
    pieces = packing.pack_documents(rows(spark).coalesce(1), tokenizer_file("word_bpe_49k.json"), window=64).collect()
    sequences, docs = {}, {}
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        sequences.setdefault(p.sequence_id, []).append((p.offset, len(ids)))
        docs.setdefault(p.doc_id, []).append((p.start, ids))
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert sum(sum(n for _, n in parts) < 64 for parts in sequences.values()) <= 1
    for i, text in enumerate(TEXTS):
        assert [x for _, ids in sorted(docs[i]) for x in ids] == [*encode(text), 1]


def test_packer_chooses_the_smallest_sum_of_squares():
    rng = random.Random(3)
    packer = packing.SumOfSquaresPacker(20, 10_000)
    for _ in range(300):
        size, counts = rng.randint(1, 19), packer.counts.copy()

        def squares(level):
            after = counts.copy()
            after[level] -= level > 0
            after[level + size] += level + size < 20
            return int((after**2).sum())

        best = min(squares(h) for h in range(20 - size + 1) if h == 0 or counts[h])
        list(packer.place(0, np.zeros(size, dtype=np.uint32)))
        assert int((packer.counts**2).sum()) == best


def test_open_windows_stay_bounded():
    packer = packing.SumOfSquaresPacker(100, 8)
    windows = [w for i in range(500) for w in packer.place(i, np.full(60, i, dtype=np.uint32))]
    assert packer.n_open <= 8
    windows += list(packer.finish())
    assert sum(len(ids) for w in windows for _, _, ids, _ in w) == 30_000


def test_byte_pairs_equal_the_library_and_decode_to_the_text(spark):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    tokens = byte_pairs.read_ranks(ranks)
    encoding = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    rng = random.Random(1)
    texts = TEXTS + ["".join(rng.choice("ab cdé\n  thing\x1f1'.") for _ in range(200)) for _ in range(100)]
    for r in byte_pairs.decode_documents(byte_pairs.encode_documents(rows(spark, texts), ranks), ranks).collect():
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == encoding.encode_ordinary(text)
        assert r.decoded == text.encode()


def test_token_store_returns_all_ids_in_order(spark, tmp):
    path, tokenizer = tmp + "/store", tokenizer_file("byte_bpe_50k.json")
    token_store.write_token_store(rows(spark).orderBy(F.desc("doc_id")), path, tokenizer)
    encode, start = library("byte_bpe_50k.json"), 0
    for r in token_store.read_token_store(spark, path).orderBy("doc_id").collect():
        expected = [*encode(TEXTS[r.doc_id]), 0]
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (start, expected)
        start += len(expected)


@pytest.mark.parametrize("slice_bytes", [1, 100, 1 << 22])
def test_columns_are_encoded_as_the_library_does(monkeypatch, slice_bytes):
    monkeypatch.setattr(tokenizing, "SLICE_BYTES", slice_bytes)
    rng, encode = random.Random(4), library("byte_bpe_50k.json")
    parts = [*"ab cdé\n  \t\u3000thing\x1f1٣'.日😀", "'s", "'ll", "'re", "'v", "'ve", " '"]
    texts = ["'", "'l", "l", "'re", "'r", "e", *TEXTS, *("".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(500)), "'"]
    encoder = tokenizing.ByteLevelEncoder(tokenizer_file("byte_bpe_50k.json"), end_id=7)
    for column in (texts, [t and t.encode("ascii", "ignore").decode() for t in texts]):
        found = [ids for part in encoder.encode(pa.array(["cut off", *column]).slice(1)) for ids in part.to_pylist()]
        assert [np.frombuffer(ids, encoder.kind).tolist() for ids in found] == [[*encode(t), 7] for t in column]


def test_each_different_piece_of_a_column_is_merged_once():
    encoder, merged = tokenizing.ByteLevelEncoder(tokenizer_file("byte_bpe_50k.json"), end_id=0), []
    merge = encoder._merge
    encoder._merge = lambda piece: merged.append(piece) or merge(piece)
    for _ in range(2):
        list(encoder.encode(pa.array(["one two two", None, "one two\n"])))
    assert sorted(merged) == sorted(["one", "Ġtwo", "Ċ"])


def test_block_decodes_from_any_checkpoint():
    rng = np.random.default_rng(2)
    ids = rng.geometric(0.01, 600_000).astype(np.uint32)
    table = token_store.FrequencyTable({int(i): int(n) for i, n in zip(*np.unique(ids, return_counts=True))})
    coded = token_store.encode_block(ids, table)
    assert len(coded[1]) < ids.nbytes / 3
    for first, last in ((0, 600_000), (500_000, 500_010), (131_072, 131_073), (599_999, 600_000)):
        assert (token_store.decode_block(len(ids), *coded, table, first, last) == ids[first:last]).all()


def test_damaged_block_is_refused(spark, tmp):
    path = tmp + "/store"
    token_store.write_token_store(rows(spark), path, tokenizer_file("byte_bpe_50k.json"))
    damaged = spark.read.parquet(f"{path}/blocks").withColumn("crc32", F.col("crc32") + 1)
    damaged.write.parquet(f"{tmp}/damaged/blocks")
    spark.read.parquet(f"{path}/frequencies").write.parquet(f"{tmp}/damaged/frequencies")
    with pytest.raises(Exception, match="checksum"):
        token_store.read_token_store(spark, f"{tmp}/damaged").collect()


def test_empty_tables(spark, tmp):
    none = rows(spark).where("false")
    assert packing.pack_documents(none, tokenizer_file("word_bpe_49k.json")).isEmpty()
    assert byte_pairs.encode_documents(none, tokenizer_file("byte_bpe_50k.tiktoken")).isEmpty()
    token_store.write_token_store(none, tmp + "/store", tokenizer_file("byte_bpe_50k.json"))
    assert token_store.read_token_store(spark, tmp + "/store").isEmpty()
