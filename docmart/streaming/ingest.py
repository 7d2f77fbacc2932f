"""Continuous ingestion of a landing folder into the staging tables.

The landing folder is read with Spark's file stream source, one row per file
(``wholetext``).  The source's checkpoint remembers every path it has
handed out, so a file is loaded once: a later overwrite of the same path is
skipped, exactly as the batch job keeps only a path's first arrival.  Each
micro-batch is written by ``foreachBatch`` as staging batch ``batch_id`` with
partition overwrite, so a batch replayed after a failure replaces its own
output instead of adding it twice.  A trigger with no new file runs no batch.

The first ``availableNow`` run on a new checkpoint loads every file already
present: that is the backfill.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docmart.plans.ingest import ingest_files
from docmart.sources.landing import first_arrivals
from docmart.sources.storage import Warehouse
from docmart.streaming.batches import follow


def landing_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New files below ``landing_dir`` as ``(path, body)``; only ``*.json`` names can route.

    ``max_files_per_trigger`` bounds each micro-batch, so a large backlog is
    loaded in many bounded batches instead of one.
    """
    reader = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.json")
        .option("maxFileAge", "36500d")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing_dir).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("body")
    )


def start_landing_ingest(
    spark: SparkSession,
    landing_dir: str,
    staging_root: str,
    checkpoint: str,
    trigger: dict | None = None,
    source_prefix: tuple[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the ingestion stream; ``trigger`` defaults to ``availableNow`` (run until caught up).

    Pass ``{"processingTime": "5 minutes"}`` to keep it running on a schedule.
    """
    warehouse = Warehouse(spark, staging_root)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            ingest_files(batch, warehouse, batch_id, source_prefix)
        finally:
            batch.unpersist()

    writer = (
        landing_stream(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


ARRIVAL_SCHEMA = "path STRING, body STRING, modified_at TIMESTAMP"


def start_arrivals_ingest(
    spark: SparkSession,
    arrivals_dir: str,
    staging_root: str,
    checkpoint: str,
    trigger: dict | None = None,
    batches_per_load: int | None = None,
) -> StreamingQuery:
    """Ingest landing files that are delivered as a table of arrivals, in numbered batches.

    For stores that report new files as rows (:data:`ARRIVAL_SCHEMA`) instead of being listed.  The
    first arrival of a path is loaded; later ones, in the same batch or another, are skipped.
    The paths loaded so far are a table, so they take no memory between batches.
    """
    warehouse = Warehouse(spark, staging_root)

    def load(arrivals: DataFrame, number: int) -> None:
        paths = arrivals.select("path").distinct()
        loaded = warehouse.appended("loaded_paths", exclude_batch=number)
        if loaded is not None:
            arrivals = arrivals.join(loaded.select("path"), "path", "left_anti")
            paths = paths.join(loaded.select("path"), "path", "left_anti")
        files = first_arrivals(arrivals).select("path", "body").persist()
        try:
            ingest_files(files, warehouse, number)
        finally:
            files.unpersist()
        warehouse.append(paths, "loaded_paths", number)

    return follow(spark, arrivals_dir, ARRIVAL_SCHEMA, load, checkpoint, trigger, batches_per_load)
