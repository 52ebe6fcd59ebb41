"""The operators of this package, applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelforge.llm.language_id import fit_language_model, identify_languages
from funnelforge.llm.language_model import score_texts
from funnelforge.llm.near_duplicates import near_duplicates
from funnelforge.llm.packing import pack_documents
from funnelforge.llm.page_text import extract_text
from funnelforge.llm.quality_ranking import fit_quality_model, quality_score
from funnelforge.llm.quality_rules import apply_rules
from funnelforge.llm.source_mix import mix_sources
from funnelforge.llm.tables import read
from funnelforge.llm.token_counts import count_tokens, load_pieces
from funnelforge.llm.vector_search import quantised, top_k


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _held_out(parts: int, part: int = 2) -> Column:
    """One part in ``parts`` of all documents, by a checksum of the id, that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their five-word shingles, and which one to keep."""
    return near_duplicates(read(spark, data_dir, "documents"), percent=85)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Words and vocabulary pieces of every document."""
    pieces = load_pieces(_tokenizer("piece_bpe_32k.model", tokenizer_dir))
    return count_tokens(read(spark, data_dir, "documents"), pieces)


def document_language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a model learned from six sevenths of them."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text").withColumn("training", ~_held_out(7))
    scored = score_texts(docs)
    return scored.select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_text(read(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang").withColumn("held_out", _held_out(4))
    model = fit_language_model(docs.where("not held_out"))
    return identify_languages(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth vector."""
    vectors = read(spark, data_dir, "embeddings").select("vec_id", quantised(F.col("embedding")).alias("vector"))
    return top_k(vectors, vectors.where("vec_id % 20 = 0"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    judged = apply_rules(read(spark, data_dir, "documents").select("doc_id", "text", "lang"), language="lang")
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules")
    return judged.select("doc_id", *[f"quality.{c}" for c in columns])


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good every document is, learned from the quality labels of two thirds of them."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality_model(docs, read(spark, data_dir, "labels").where(~_held_out(3, 1)))
    scored = docs.select("doc_id", _held_out(3, 1).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_packing(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Places of all documents' tokens in training sequences of 2048 tokens."""
    return pack_documents(read(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json", tokenizer_dir))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    mixed = mix_sources(read(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies", "source")
