"""From raw documents to packed training sequences: score, drop repeats, mix sources, pack.

``STAGES`` lists the steps in order. Each takes the documents that the one
before has kept and returns the documents it keeps itself; the last returns
token sequences. ``run`` applies them all, writing each result to the shared
folder, so that a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logpulse.llm import stages
from logpulse.sources.intermediate import stored

STAGES = [
    ("quality classifier", stages.good_documents),
    ("line dedup", stages.first_lines),
    ("SimHash near-dedup", stages.one_of_each_group),
    ("mixing sources", stages.mixed_sources),
    ("packing", stages.packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir`` and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
