"""A SparkSession configured the way the jobs expect."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None,
    app_name: str = "docmart",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """Create or reuse a session with UTC time, adaptive execution and no web UI.

    ``checkpoint_dir`` is only applied when the cluster has not named a shared
    folder in ``spark.checkpoint.dir`` already.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    if (
        checkpoint_dir
        and not spark.conf.get("spark.checkpoint.dir", None)
        and spark.sparkContext.getCheckpointDir() is None
    ):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
