"""From raw documents to packed training sequences.

Each stage takes the session, the documents that its predecessor kept and the
folder of the tables.  It returns the documents that it keeps, with their
columns; the last stage returns the pieces of packed sequences.

Results are lazy, and each must be stored before the next stage begins: a stage
first deletes the scratch tables of the one before, unless its documents are
still read from them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.languages import UNKNOWN, held_out, identify_languages, learn_languages
from skein.llm.line_templates import drop_recurring_lines
from skein.llm.near_duplicates import drop_near_duplicates
from skein.llm.packing import pack_documents
from skein.llm.repeats import remove_repeats
from skein.llm.tokenizing import tokenizer_file
from skein.session import materialize, recorded_scratch, remove_scratch
from skein.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

#: Scratch folders of the latest stage.
_left: list[str] = []


def _clean(stage: Stage) -> Stage:
    """``stage``, which first deletes what the one before left in the scratch folder."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        if not any(folder.rsplit("/", 1)[1] in file for folder in _left for file in docs.inputFiles()):
            remove_scratch(spark, _left)
        with recorded_scratch() as made:
            kept = stage(spark, docs, sf_dir)
        _left.extend(made)
        return kept

    return run_stage


def _changed(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """``texts`` with the columns of ``docs`` and lengths that fit the new texts."""
    if "n_chars" in docs.columns:
        texts = texts.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return texts.select(*docs.columns)


@_clean
def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognizable language: those whose text is null or has no letters."""
    profiles = learn_languages(docs.where(~held_out()))
    return identify_languages(docs, profiles).where(F.col("lang_pred") != UNKNOWN).select(*docs.columns)


@_clean
def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines of templates that recur across documents."""
    return _changed(docs, drop_recurring_lines(docs))


@_clean
def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


@_clean
def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long passages that an earlier document holds too."""
    return _changed(docs, remove_repeats(docs))


@_clean
def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language_id", known_languages),
    ("line_dedup", without_boilerplate),
    ("near_dedup", without_near_duplicates),
    ("substring_dedup", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each one's result is stored before the next begins."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
