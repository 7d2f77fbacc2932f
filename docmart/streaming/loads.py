"""The nine storage loads as independent consumers of the staging change feed.

Each consumer is its own streaming query over the staging table with its own
checkpoint, so one consumer lagging, failing or restarting never changes
what another has read.  A consumer filters its stage's insert records and
appends them, shredded and guarded, to one storage table as a batch of the
feed's number; partition overwrite makes a replayed batch harmless, and the
bridge loaders renumber surrogate ids after the ids of the other batches.
Each batch also logs how many insert rows it read.

The feed grows by numbered batches (:mod:`docmart.streaming.batches`) with one folder
per stage, so a consumer reads only its own stage and remembers only a number.

``trigger`` is ``availableNow`` (run until caught up) by default, or a
processing-time schedule such as every five minutes; an idle feed starts no
batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docmart.model import BRIDGES
from docmart.operators import shred
from docmart.plans.load import accepted, latest_dimension_changes, load_bridge, merge_latest, rejected
from docmart.sources.storage import Warehouse
from docmart.streaming.batches import append_batch, follow, is_finished
from docmart.tables import child_folders

STAGED_SCHEMA_COLUMNS = ("data", "stage", "filename", "amnd_user", "amnd_date", "action", "is_update", "row_id")


@dataclass(frozen=True)
class Consumer:
    """One reader of the change feed: a stage and the storage table it loads."""

    name: str
    stage: str
    target: str


CONSUMERS: tuple[Consumer, ...] = (
    Consumer("entity_dim", "stg_entity", "dim_entity"),
    Consumer("metric_bridge", "stg_entity", "entity_metric"),
    Consumer("tag_dim", "stg_tag", "dim_tag"),
    Consumer("tag_bridge", "stg_tag", "entity_tag"),
    Consumer("category_dim", "stg_category", "dim_category"),
    Consumer("category_bridge", "stg_category", "entity_category"),
    Consumer("cohort_bridge", "stg_family", "entity_cohort"),
    Consumer("metric_dim", "stg_metric", "dim_metric"),
    Consumer("cohort_dim", "stg_cohort", "dim_cohort"),
)


FEED_SCHEMA = (
    "data STRING, filename STRING, amnd_user STRING, amnd_date TIMESTAMP, "
    "action STRING, is_update BOOLEAN, row_id STRING, stage STRING"
)


def write_feed(rows: DataFrame, feed_dir: str) -> None:
    """Append staging rows to a change feed as its next batch, one folder per stage."""
    append_batch(rows.select(*STAGED_SCHEMA_COLUMNS), feed_dir, "stage")


def load_batch(consumer: Consumer, batch: DataFrame, warehouse: Warehouse, batch_id: int) -> None:
    """Load one micro-batch of the feed for one consumer."""
    rows = shred.inserts_only(batch).where(F.col("stage") == F.lit(consumer.stage)).persist()
    try:
        log = rows.agg(F.count(F.lit(1)).alias("rows_read")).select(
            F.lit(consumer.name).alias("consumer"), F.lit(consumer.stage).alias("stage"), "rows_read"
        )
        if consumer.target in BRIDGES:
            load_bridge(rows, BRIDGES[consumer.target], warehouse, batch_id)
        else:
            candidates = shred.dimension_candidates(rows).persist()
            warehouse.append(accepted(candidates).select("id", "name"), consumer.target, batch_id)
            warehouse.append(rejected(candidates), f"quarantine_{consumer.name}", batch_id)
            candidates.unpersist()
        warehouse.append(log, f"consumed_{consumer.name}", batch_id)
    finally:
        rows.unpersist()


def start_consumer(
    spark: SparkSession,
    consumer: Consumer,
    feed_dir: str,
    warehouse: Warehouse,
    checkpoint_root: str,
    trigger: dict | None = None,
    batches_per_load: int | None = None,
) -> StreamingQuery:
    """Start one consumer with its own checkpoint ``<checkpoint_root>/<name>``."""
    return follow(
        spark,
        feed_dir,
        FEED_SCHEMA,
        lambda rows, number: load_batch(consumer, rows, warehouse, number),
        f"{checkpoint_root}/{consumer.name}",
        trigger,
        batches_per_load,
    )


def run_consumers(
    spark: SparkSession,
    feed_dir: str,
    warehouse: Warehouse,
    checkpoint_root: str,
    consumers: tuple[Consumer, ...] = CONSUMERS,
    trigger: dict | None = None,
    batches_per_load: int | None = None,
) -> list[StreamingQuery]:
    """Start every consumer; with the default trigger, wait until all are caught up."""
    queries = [
        start_consumer(spark, c, feed_dir, warehouse, checkpoint_root, trigger, batches_per_load)
        for c in consumers
    ]
    if not trigger or "availableNow" in trigger:
        for q in queries:
            q.awaitTermination()
    return queries


def _consumer_list(warehouse: Warehouse, consumers: tuple[Consumer, ...]) -> DataFrame:
    rows = [(c.name, c.stage, c.target[len("dim_"):] if c.target.startswith("dim_") else c.target) for c in consumers]
    return warehouse.spark.createDataFrame(rows, "consumer STRING, stage STRING, target STRING")


def consumed_rows(warehouse: Warehouse, consumers: tuple[Consumer, ...] = CONSUMERS) -> DataFrame:
    """Insert rows read per consumer, summed over its logged batches; 0 before its first batch."""
    listed = _consumer_list(warehouse, consumers).select("consumer", "stage")
    logs = [warehouse.appended(f"consumed_{c.name}") for c in consumers]
    logs = [log.select("consumer", "rows_read") for log in logs if log is not None]
    if not logs:
        return listed.withColumn("rows_read", F.lit(0).cast("bigint"))
    out = logs[0]
    for log in logs[1:]:
        out = out.unionByName(log)
    totals = out.groupBy("consumer").agg(F.sum("rows_read").alias("rows_read"))
    return listed.join(totals, "consumer", "left").select(
        "consumer", "stage", F.coalesce("rows_read", F.lit(0).cast("bigint")).alias("rows_read")
    )


def appended_rows(warehouse: Warehouse, consumers: tuple[Consumer, ...] = CONSUMERS) -> DataFrame:
    """Rows appended per target table (dimensions named without ``dim_``); 0 when none yet."""
    listed = _consumer_list(warehouse, consumers).select("target").distinct()
    parts = []
    for c in consumers:
        table = warehouse.appended(c.target)
        target = c.target[len("dim_"):] if c.target.startswith("dim_") else c.target
        if table is not None:
            parts.append(table.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(target).alias("target"), "rows"))
    if not parts:
        return listed.withColumn("rows", F.lit(0).cast("bigint"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return listed.join(out, "target", "left").select(
        "target", F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows")
    )


def start_tag_member_counts(
    spark: SparkSession, feed_dir: str, table_root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Running learner rows per tag: each batch of the feed adds its own counts to a table.

    A replayed batch replaces its counts, and :func:`tag_member_counts` sums them.
    """
    warehouse, spec = Warehouse(spark, table_root), BRIDGES["entity_tag"]

    def count(rows: DataFrame, number: int) -> None:
        learners = shred.bridge_rows(rows, spec).groupBy("tag_id").agg(F.count(F.lit(1)).alias("learners"))
        warehouse.append(learners, "tag_member_counts", number)

    return follow(spark, feed_dir, FEED_SCHEMA, count, checkpoint, trigger)


def tag_member_counts(spark: SparkSession, table_root: str) -> DataFrame:
    """Current learner count per tag."""
    updates = Warehouse(spark, table_root).appended("tag_member_counts")
    if updates is None:
        return spark.createDataFrame([], "tag_id BIGINT, learners BIGINT")
    return updates.groupBy("tag_id").agg(F.sum("learners").alias("learners"))


def start_dimension_merge(
    spark: SparkSession, feed_dir: str, state_root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the keyed latest-name dimensions current as the change feed arrives.

    Batch ``n`` of the feed merges its changes into the newest state version older
    than ``n`` and writes the result as ``version=n``; a replayed batch rewrites its own
    version from the same input, so the state never double-applies a batch.
    """

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        state = latest_state(spark, state_root, before=batch_id)
        merged = merge_latest(state, latest_dimension_changes(batch))
        merged.write.mode("overwrite").parquet(f"{state_root}/version={batch_id}")

    return follow(spark, feed_dir, FEED_SCHEMA, merge_batch, checkpoint, trigger)


def latest_state(spark: SparkSession, state_root: str, before: int | None = None) -> DataFrame | None:
    """The newest finished state version (older than ``before`` when given), or None."""
    versions = [int(name.split("=", 1)[1]) for name in child_folders(spark, state_root, "version=")]
    for version in sorted(versions, reverse=True):
        if (before is None or version < before) and is_finished(f"{state_root}/version={version}"):
            return spark.read.parquet(f"{state_root}/version={version}")
    return None
