"""Session helpers: table paths, the shared work folder and lineage cuts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Adaptive execution settings the jobs rely on at scale: runtime re-planning with measured sizes,
# merging of small shuffle partitions, and splitting of skewed join partitions.  A hot key (one
# commune, one creator, one provider) may hold a large share of a table; the jobs' aggregations
# combine map-side, and the joins of such a key against a one-row-per-key side are split here.
ADAPTIVE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def with_adaptive_settings(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Add ``ADAPTIVE_SETTINGS`` to a session builder."""
    for key, value in ADAPTIVE_SETTINGS.items():
        builder = builder.config(key, value)
    return builder


def table_path(data_dir: str, name: str) -> str:
    """Path of one Parquet table in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written intermediate tables.

    Read from ``spark.checkpoint.dir``; a job cannot run without it, because a folder local to
    one machine is not visible to the executors of a cluster.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not d:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs that write need a shared folder")
        # A single-machine session has no shared storage to name: use a fresh scratch folder.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        d = sc.getCheckpointDir()
    return d.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


@contextmanager
def batches_of(spark: SparkSession, size: int) -> Iterator[None]:
    """Hand at most about ``size`` bytes at once to Python functions of the jobs that run meanwhile.

    Spark's own limits are 10,000 rows and 64 MB, of which each task holds several copies.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(size))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def cut_lineage(df: DataFrame, job: str = "lineage") -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and return the table read back.

    The result survives executor loss (it is stored, not cached) and has a short plan.
    """
    path = f"{run_dir(df.sparkSession, job)}/table"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
