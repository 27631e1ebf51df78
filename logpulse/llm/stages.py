"""Stages of the corpus pipeline: each applies one operator to the documents its predecessor kept.

Every stage takes ``(spark, docs, sf_dir)``. All but the last return the
columns of ``docs``; nulls, repeated rows and empty tables are treated as the
operator's own docstring says.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.llm import line_dedup, mixing, packing, quality_model, simhash
from logpulse.sources.intermediate import stored

#: Documents that score lower are dropped.
MIN_QUALITY = 0.3


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality classifier, trained on the labelled ones, does not reject."""
    model = quality_model.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality_model.score_column(model) >= MIN_QUALITY)


def first_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep repeated lines where they come first; documents with nothing else go."""
    return line_dedup.without_repeated_lines(docs)


def _keyed(docs: DataFrame) -> DataFrame:
    """Whole rows as ``row``, with a ``doc_id`` that tells texts apart even where ids are null or given twice."""
    return docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("doc_id"), "text", "source")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates keep the document with the smallest id, once.

    Ids that are null come last, and of different texts with one id that is the
    smallest any may stay, the same in each run.
    """
    rows = _keyed(docs)
    groups = simhash.near_duplicates(rows.select("doc_id", "text")).select("doc_id", "component_id").distinct()
    named = rows.select("doc_id", F.col("row.doc_id").alias("id")).join(groups, "doc_id")
    first = named.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "doc_id")).alias("first"))
    return rows.join(first.select("first.doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"]).select("row.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, cut or drop documents as the mixture of sources takes them: a row for each whole copy and each cut one."""
    rows = _keyed(docs)
    taken = mixing.take_words(rows, stored(mixing.mix_sources(rows), "mixture"))
    return taken.select(*[F.col("text") if name == "text" else F.col("row")[name].alias(name) for name in docs.columns])


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack all documents into training sequences."""
    return packing.pack_documents(docs, tokenizer_file())
