"""Reading stored tables and choosing where a run writes its own output."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

# Storage layer: the five id-name dimensions and the four bridges.
DIMENSIONS = ("entity", "tag", "category", "cohort", "metric")
BRIDGE_TABLES = ("entity_tag", "entity_category", "entity_cohort", "entity_metric")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def dimension(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read the ``dim_<name>`` table."""
    return read_table(spark, base, f"dim_{name}")


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that must materialise data (streaming checkpoints, landed files,
    cut lineage) write below it, so the output survives the loss of any
    executor and is visible to all of them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a shared folder for job output"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder below the shared root for one run of one job."""
    return f"{shared_root(spark)}/docmart/{label}-{uuid.uuid4().hex[:12]}"


def job_folder(spark: SparkSession, job: str, base: str) -> str:
    """The folder below the shared root where ``job`` keeps its output for the tables in ``base``.

    It is the same in every run, so the next job or the next run finds what the last one left.
    """
    return f"{shared_root(spark)}/docmart/{job}/{hashlib.sha256(base.rstrip('/').encode()).hexdigest()[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write below the shared root."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark))


def child_folders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the folders directly in ``path`` that start with ``prefix``; none if ``path`` does not exist."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(target):
        return []
    found = [status.getPath().getName() for status in fs.listStatus(target) if status.isDirectory()]
    return [name for name in found if name.startswith(prefix)]
