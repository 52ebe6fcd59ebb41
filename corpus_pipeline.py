"""Prepares the documents of a corpus for training: filter, deduplicate, mix and pack.

Every stage takes all documents that the one before has kept.  All stages but
the last return documents with the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelforge.llm.language_id import UNDETERMINED, fit_language_model, predictor
from funnelforge.llm.near_duplicates import near_duplicates
from funnelforge.llm.packing import pack_documents
from funnelforge.llm.quality_rules import apply_rules
from funnelforge.llm.source_mix import mix_sources
from funnelforge.llm.tables import read, store

#: Documents whose likeliest language is less probable than this are in no language that the corpus knows.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter or in no known language; the languages are learned from ``lang``.

    If no document names its language, only those without a letter go.
    Repeated rows get the same verdict; null texts go; null labels teach nothing.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike("\\p{L}"))
    verdict = docs.withColumn("__language", predictor(model)(F.col("text")))
    known = (F.col("__language.lang_pred") != UNDETERMINED) & (F.col("__language.score") >= MIN_LANGUAGE_SCORE)
    return verdict.where(known).drop("__language")


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule; null and empty texts fail."""
    return apply_rules(docs, into="__quality", language="lang").where("__quality.kept").drop("__quality")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: the one with the smallest id, or any if none has an id.

    Rows are told apart by a key of their own, so ids may be missing or stand
    on several texts.  Texts without words are near-duplicates of nothing;
    of those only repeated ids go.
    """
    rows = store(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered")
    found = near_duplicates(rows.select(F.col("__row").alias("doc_id"), "text"))
    groups = found.select(F.col("doc_id").alias("__row"), F.col("component_id").alias("__group"), (F.col("n_shingles") > 0).alias("__words"))
    ids = rows.select("__row", "doc_id").join(groups, "__row")
    # The id tells wordless rows apart, and the row those without an id.
    wordless_id = F.when(~F.col("__words"), F.col("doc_id"))
    group = F.when(F.col("__words") | F.col("doc_id").isNull(), F.col("__group"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row"))
    kept = ids.groupBy(group.alias("__group"), wordless_id.alias("__id")).agg(first.alias("__first")).select("__first.__row")
    return rows.join(kept, "__row", "left_semi").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their target sizes.

    A document taken twice stands in two rows.  Rows are drawn by a checksum
    of id, source and text: those without an id are drawn one by one, and only
    equal rows are taken equally often.  Null texts have size 0; a null source
    is one of its own; an empty table stays empty.
    """
    keyed = docs.withColumn("__key", F.xxhash64("doc_id", "source", "text"))
    copies = mix_sources(keyed.select(F.col("__key").alias("doc_id"), "source", "text"))
    copies = copies.groupBy(F.col("doc_id").alias("__key")).agg(F.max("copies").alias("__copies")).where("__copies > 0")
    taken = keyed.join(copies, "__key").withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("__copies"))))
    return taken.select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the tokens of all documents in training sequences.

    Null texts are their end token alone; an empty table gives no piece.
    """
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_texts),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages on the documents of ``data_dir``, each stored before the next one reads it."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), name)
    return docs
