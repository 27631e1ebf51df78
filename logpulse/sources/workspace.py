"""Where jobs keep their outputs, quarantines and streaming checkpoints.

Everything lives under the shared folder the cluster names in
``spark.checkpoint.dir`` (read from the session), never in a machine-local
temporary folder. Each input gets its own subfolder, so jobs over different
inputs never overwrite each other, and rerunning a job over the same input
replaces its previous outputs.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

_SUBFOLDER = "logpulse"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    On a cluster the session must name one; a job fails rather than fall back
    to a machine-local folder. Only a single-machine session (``local``
    master) without a checkpoint folder gets a fresh local one, which is then
    registered as the session's checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="logpulse-checkpoints-")
        spark.sparkContext.setCheckpointDir(folder)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach "
        "(for example an object-store or HDFS path) before running logpulse jobs"
    )


def input_tag(base_dir: str) -> str:
    """Short stable name for an input folder: its last part plus a hash of the whole path."""
    clean = base_dir.rstrip("/")
    digest = hashlib.sha1(clean.encode("utf-8")).hexdigest()[:10]
    return f"{os.path.basename(clean) or 'input'}-{digest}"


def job_dir(spark: SparkSession, base_dir: str, job: str) -> str:
    """Output folder of ``job`` run over the tables in ``base_dir``."""
    return f"{shared_root(spark)}/{_SUBFOLDER}/{input_tag(base_dir)}/{job}"
