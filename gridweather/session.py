"""Session-level settings: shared work folder and output root.

Jobs that cut lineage, keep streaming checkpoints or publish files need a
folder every executor can reach. That folder is the cluster's
``spark.checkpoint.dir``; it is read from the session and never replaced by a
machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

OUTPUT_ROOT_CONF = "gridweather.output.root"


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        ck = spark.sparkContext.getCheckpointDir()
        if ck:
            d = ck.rstrip("/").rsplit("/", 1)[0]
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    return d.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write under the shared work folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{work_root(spark)}/rdd-checkpoints")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work root for one run of one job."""
    return f"{work_root(spark)}/gridweather/{name}/{uuid.uuid4().hex}"


def output_root(spark: SparkSession) -> str:
    """Where published outputs go: ``gridweather.output.root`` or a folder under the work root."""
    return spark.conf.get(OUTPUT_ROOT_CONF, None) or f"{work_root(spark)}/gridweather/published"


def table_of(spark: SparkSession, source: str, name: str) -> str:
    """The fixed folder of a table that jobs keep from the landed data in ``source``; another source has its own."""
    return f"{output_root(spark)}/tables/{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}/{name}"
