"""From raw documents to packed training sequences: rules, line and document deduplication, mixing, packing.

Each stage's result must be written before the next stage is called, as ``run`` does.

Odd input: a document without text fails the quality rules and goes; rows without
an id or with a repeated one are documents of their own; a missing language or
source is one of its own; very long texts are handled whole; an empty table gives no
sequences. Other columns than those of the documents are carried along to the last stage.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from millstat.llm import line_dedup, ngram_join, packing, quality_rules, source_mixing
from millstat.llm.queries import table, vocabulary
from millstat.llm.storage import delete_tables, noting_tables, stored

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_left_over: list[str] = []  # tables that the last stage wrote half way


def tidy(stage: Stage) -> Stage:
    """A stage that first deletes what the one before wrote half way: its result has been written by now."""
    @functools.wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        delete_tables(spark, _left_over)
        with noting_tables(_left_over):
            return stage(spark, docs, sf_dir)
    return run_stage


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules reject go."""
    _left_over.clear()  # the result of an earlier run may still need its last tables
    with noting_tables(_left_over):
        return quality_rules.accepted_documents(docs)


@tidy
def delete_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Later copies of repeated line runs go, and with them documents that consist of nothing else."""
    return line_dedup.deduplicated_documents(docs)


@tidy
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates stays."""
    return ngram_join.distinct_documents(docs)


@tidy
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document comes as often as its source's target share asks for."""
    return source_mixing.mixed_documents(docs)


@tidy
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of all documents, laid out in sequences of 4096."""
    return packing.packed_sequences(docs, vocabulary("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", delete_repeated_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each stage's result is written before the next reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
