"""Language and toxicity models on held-out texts.  All sentences, labels and insults are made up."""

import os
import random

import numpy as np
from pyspark.sql import functions as F

from skein.llm import languages, toxicity
from skein.sources.tables import read_table


def test_held_out_languages(spark, sf01):
    found = languages.document_languages(spark, sf01).join(read_table(spark, sf01, "documents").select("doc_id", "lang"), "doc_id")
    held = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert held >= 0.98


def test_texts_without_letters_are_unknown(spark):
    texts = [(1, "the cat and the dog", "en", 1.0), (2, "der Hund und die Katze", "de", 1.0), (3, None, "en", 0.0), (4, "", None, 0.0), (5, "12 ?! 😀", None, 0.0)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string, score double")
    found = {r.doc_id: (r.lang_pred, r.score) for r in languages.identify_languages(docs, languages.learn_languages(docs)).collect()}
    assert [found[i][0] for i in range(1, 6)] == ["en", "de", "und", "und", "und"]
    assert all(found[i][1] == 0 for i in (3, 4, 5))
    nothing = languages.learn_languages(docs.where("false"))
    assert {r.lang_pred for r in languages.identify_languages(docs, nothing).collect()} == {"und"}


def test_disguised_insults_score_like_plain_ones(spark):
    rng = random.Random(2)
    plain = ["meadow", "river", "stone", "window", "garden", "letter", "summer", "winter", "bridge", "candle"]
    rude = ["numbskull", "blockhead"]
    rows = [(i, " ".join(rng.choices(plain, k=12) + ([rng.choice(rude)] if i % 4 == 0 else [])), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    tests = ["river numbskull", "river numb5ku11", "river nummmbskull", "river b l o c k h e a d", "river bl0ckh3ad"]
    tests += ["river a n u m b s k u l l", "r i v e r b l o c k h e a d", "river,numbskull", "nu" + "m" * 60 + "bskull", " ".join("river" * 20 + "numbskull")]
    tests += ["river garden", "r i v e r g a r d e n", "", None]
    scored = toxicity.score_toxicity(spark.createDataFrame(list(enumerate(tests)), "doc_id long, text string"), model).orderBy("doc_id").collect()
    assert all(r.score > 0.7 for r in scored[:10]) and all(r.score < 0.3 for r in scored[10:])


def test_model_keeps_every_telling_beginning(spark):
    rng = random.Random(3)
    words = {"".join(rng.sample("abcdefghijklmnopqrstuvwxyz", 8)) for _ in range(15000)}
    docs = spark.createDataFrame([(" ".join(words), 1)] * 5 + [("meadow", 0)] * 5, "text string, toxic int")
    weights = toxicity._feature_weights(docs, toxicity.CharacterModel(np.zeros(toxicity.TRIGRAMS)))
    assert set(weights) == {b for w in words for b in toxicity.beginnings(w)} - set(toxicity.beginnings("meadow")) and len(weights) > 50_000


def test_no_labels(spark):
    docs = spark.createDataFrame([(1, "a text"), (2, None)], "doc_id long, text string")
    model = toxicity.learn_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(docs, model).collect())


def test_stages_keep_columns_and_clean_documents(spark):
    import corpus_pipeline

    docs = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "documents")
    n = docs.count()
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:2]:
        kept = stage(spark, kept, "")
        assert kept.columns == docs.columns and kept.count() == n, name
