"""Queries that apply each operator to a whole table and return digests of its results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.llm import collocations, hard_negatives, line_dedup, line_frequency, mixing, packing, quality_model, simhash, subspace_join, top_products, warc
from logpulse.llm.stages import MIN_QUALITY, tokenizer_file
from logpulse.sources.intermediate import fresh_folder


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint in hexadecimal digits and its near-duplicate group."""
    found = simhash.near_duplicates(_table(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every line of the documents, with the first line that equals it up to an edit in twenty characters, two at most."""
    return line_dedup.line_classes(_table(spark, sf_dir, "documents"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality score; a fifth of the documents, by checksum of the id, never serves for training."""
    docs, labels = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = quality_model.train(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_model.score_column(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mixture of sources by weight takes."""
    return mixing.mix_sources(_table(spark, sf_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the packed sequences, with a checksum of its ids."""
    pieces = packing.pack_documents(_table(spark, sf_dir, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def line_frequency_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's word and line counts, and whether the quality rules keep it."""
    return line_frequency.line_frequency_rules(_table(spark, sf_dir, "documents")).drop("clean_text")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every fiftieth embedding the five others with the largest inner products, components in steps of 1/256."""
    table = _table(spark, sf_dir, "embeddings").where(top_products.is_finite(F.col("embedding")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    vectors = table.select(F.col("vec_id").alias("id"), steps.alias("vector"))
    return top_products.top_inner_products(vectors, vectors.where("id % 50 = 0"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to web archives and read every record back."""
    pages = _table(spark, sf_dir, "pages")
    path = fresh_folder(pages, "archives")
    warc.write_archives(pages, path)
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding's group of near-duplicates of the same label, and how many others it links with."""
    table = _table(spark, sf_dir, "embeddings").select(F.col("vec_id").alias("id"), "label", F.col("embedding").cast("array<double>").alias("vector"))
    return subspace_join.near_vectors(table).withColumnRenamed("id", "vec_id")


def corpus_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most firmly."""
    return collocations.collocations(_table(spark, sf_dir, "documents"))


def embedding_hard_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding; each seventh gets the next label first, so that near vectors of other labels exist."""
    table = _table(spark, sf_dir, "embeddings").where(top_products.is_finite(F.col("embedding")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    vectors = table.select(F.col("vec_id").alias("id"), label.alias("label"), steps.alias("vector"), (F.col("vec_id") % 100 == 0).alias("anchor"))
    return hard_negatives.mine_hard_negatives(vectors)
