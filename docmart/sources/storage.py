"""Append-only storage tables kept as Parquet batch folders.

A table is an optional read-only snapshot (``<base>/<name>.parquet``) plus
the batches this warehouse appended, stored as
``<root>/table=<name>/batch_id=<n>/``.  A batch is written with dynamic
partition overwrite, so writing batch ``n`` again replaces it instead of
adding its rows twice: replays after a failure are harmless.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.tables import DIMENSIONS, child_folders


# Columns of the tables that loads fill, so that a table without rows is an empty one.
SCHEMAS = {f"dim_{name}": "id bigint, name string" for name in DIMENSIONS} | {
    "entity_tag": "id bigint, entity_id bigint, tag_id bigint",
    "entity_category": "id bigint, entity_id bigint, category_id bigint",
    "entity_cohort": "id bigint, entity_id bigint, cohort_id bigint",
    "entity_metric": "id bigint, entity_id bigint, metric_id bigint, amount bigint",
    "quarantine": "row_id string, stage string, filename string, reason string",
}


class Warehouse:
    """Storage tables below ``root``, optionally layered over a snapshot folder ``base``."""

    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base.rstrip("/") if base else None

    def _read(self, path: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(path)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return None
            raise

    def snapshot(self, name: str) -> DataFrame | None:
        """The read-only snapshot of ``name``, if the warehouse has one."""
        return self._read(f"{self.base}/{name}.parquet") if self.base else None

    def appended(self, name: str, exclude_batch: int | None = None) -> DataFrame | None:
        """Rows this warehouse appended to ``name``, with their ``batch_id``.

        Without any batch, a table of :data:`SCHEMAS` is empty and others are None.
        """
        df = self._read(f"{self.root}/table={name}")
        if df is None and name in SCHEMAS:
            return self.spark.createDataFrame([], f"{SCHEMAS[name]}, batch_id int")
        if df is not None and exclude_batch is not None:
            df = df.where(F.col("batch_id") != F.lit(exclude_batch))
        return df

    def batches(self, name: str) -> set[int]:
        """Numbers of the batches of ``name`` that this warehouse holds."""
        return {int(folder.split("=", 1)[1]) for folder in child_folders(self.spark, f"{self.root}/table={name}", "batch_id=")}

    def table(self, name: str, exclude_batch: int | None = None) -> DataFrame | None:
        """Current content of ``name``: snapshot rows and appended rows."""
        parts = [self.snapshot(name)]
        added = self.appended(name, exclude_batch)
        if added is not None:
            parts.append(added.drop("batch_id"))
        parts = [p for p in parts if p is not None]
        if not parts:
            return None
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def largest_id(self, name: str, exclude_batch: int | None = None) -> int:
        """Largest surrogate id of ``name`` outside batch ``exclude_batch``, 0 when empty.

        Every appended batch records its largest id as a one-row mark, and the
        snapshot's largest id is recorded once (as batch -1) the first time it is
        needed, so later loads read marks instead of scanning the id column.
        """
        marks_name = f"{name}__id_marks"
        snapshot = self.snapshot(name)
        marks = self.appended(marks_name)
        largest, has_snapshot_mark = 0, False
        if marks is not None:
            keep = F.lit(True) if exclude_batch is None else F.col("batch_id") != F.lit(exclude_batch)
            row = marks.agg(
                F.max(F.when(keep, F.col("max_id"))).alias("largest"),
                F.max((F.col("batch_id") == -1).cast("int")).alias("has_snapshot"),
            ).first()
            largest, has_snapshot_mark = int(row.largest or 0), bool(row.has_snapshot)
        if snapshot is not None and not has_snapshot_mark:
            top = snapshot.agg(F.coalesce(F.max("id"), F.lit(0)).cast("bigint").alias("max_id"))
            self.append(top, marks_name, -1)
            largest = max(largest, int(self.appended(marks_name).where("batch_id = -1").first().max_id))
        return largest

    def record_largest_id(self, name: str, batch_id: int) -> None:
        """Record the largest id of batch ``batch_id`` of ``name`` (read from that batch only)."""
        batch = self._read(f"{self.root}/table={name}/batch_id={batch_id}")
        if batch is None:
            return
        top = batch.agg(F.coalesce(F.max("id"), F.lit(0)).cast("bigint").alias("max_id"))
        self.append(top, f"{name}__id_marks", batch_id)

    def append(self, df: DataFrame, name: str | None, batch_id: int) -> None:
        """Write ``df`` as batch ``batch_id`` of table ``name``.

        With ``name`` None, ``df`` must carry a ``table`` column, and one write
        appends to several tables of the same schema.
        """
        if name is not None:
            df = df.withColumn("table", F.lit(name))
        (
            df.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("table", "batch_id")
            .parquet(self.root)
        )
