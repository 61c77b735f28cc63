"""Jobs over the stored document, vector and label tables; each returns its operator's whole result in short form."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millstat.llm import bin_packing, line_dedup, lm_scores, ngram_join, packing, quality_rules, quality_votes, source_mixing, token_codes, vector_dedup
from millstat.llm.storage import new_path


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def vocabulary(name: str) -> str:
    """The text of a tokenizer file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def fold(key: str, folds: int) -> Column:
    """A lasting split of rows by their id."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors of a cosine of 0.9 or more, linked and grouped."""
    return vector_dedup.vector_groups(table(spark, tables_dir, "embeddings"))


def token_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as a token store and read every document's place, length and checksum from it."""
    path = new_path(spark, "token-store")
    token_codes.write_token_store(table(spark, tables_dir, "documents"), path, vocabulary("byte_bpe_50k.json"), end_id=2)
    return token_codes.read_token_store(spark, path)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that share three quarters of their five-word shingles, grouped."""
    return ngram_join.near_duplicate_groups(table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts and the verdict of the quality rules for every document."""
    judged = quality_rules.quality_verdicts(table(spark, tables_dir, "documents"), ["doc_id"])
    return judged.select("row.doc_id", *quality_rules.COUNTS, "base_failed", "kept")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words taken from every document so that each source meets its target."""
    mix = source_mixing.mix(table(spark, tables_dir, "documents"))
    rows = F.explode(F.sequence(F.lit(1), F.col("rows").cast("int")))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"), rows.alias("row")).drop("row")


def quality_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learnt from four fifths of the labels."""
    labels = table(spark, tables_dir, "labels").where(fold("doc_id", 5) != 0).select("doc_id", F.col("quality").alias("label"))
    scores = quality_votes.quality_scores(table(spark, tables_dir, "documents"), labels)
    return scores.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 4096 tokens."""
    return packing.packed_sequences(table(spark, tables_dir, "documents"), vocabulary("word_bpe_49k.json"), end_id=2).drop("ids")


def best_fit_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in as few sequences of 2048 tokens as possible."""
    return bin_packing.best_fit_sequences(table(spark, tables_dir, "documents"), vocabulary("byte_bpe_50k.json"), end_id=0).drop("ids")


def line_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without later copies of repeated runs of 50 words or more."""
    result = line_dedup.without_repeated_lines(table(spark, tables_dir, "documents"))
    return result.select("row.doc_id", "text", "n_lines", "n_removed")


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probabilities of every document, learnt from nine tenths of them."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text", (fold("doc_id", 10) != 0).alias("learnt"))
    # Id 50256 ends a text in this vocabulary, and no text contains it.
    scores = lm_scores.text_scores(documents, "learnt", vocabulary("byte_bpe_50k.json"), end_id=50256)
    return scores.select("doc_id", (fold("doc_id", 10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
