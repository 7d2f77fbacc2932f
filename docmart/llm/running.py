"""Running totals over a whole table, without a single-partition window."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docmart.tables import ensure_checkpoint_dir


def with_running_totals(df: DataFrame, order: list[str | Column], size: str) -> DataFrame:
    """Add ``row_no`` and ``start``: the rows, and the sum of ``size``, before each row.

    Rows are range-partitioned and sorted by ``order``, which should tell every
    two rows apart so that no partition fills up with ties.  Each partition is
    summed on its own; the driver turns those totals, one per partition, into
    offsets.  The sorted rows are checkpointed first, so both passes see the
    same partitions even when executors are lost in between.
    ``size`` must not be null.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = df.repartitionByRange(parts, *order).sortWithinPartitions(*order).checkpoint()
    placed = placed.withColumn("part__", F.spark_partition_id())
    offsets: dict[int, tuple[int, int]] = {}
    rows = total = 0
    for r in sorted(placed.groupBy("part__").agg(F.count("*").alias("n"), F.sum(size).alias("s")).collect()):
        offsets[r["part__"]] = (rows, total)
        rows, total = rows + r["n"], total + r["s"]

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_no = start = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if row_no is None:
                row_no, start = offsets[batch.column("part__")[0].as_py()]
            sizes = batch.column(size).to_numpy(zero_copy_only=False).astype(np.int64)
            ends = start + np.cumsum(sizes)
            keep = [i for i, name in enumerate(batch.schema.names) if name != "part__"]
            yield pa.RecordBatch.from_arrays(
                [batch.column(i) for i in keep]
                + [pa.array(row_no + np.arange(len(sizes))), pa.array(ends - sizes)],
                names=[batch.schema.names[i] for i in keep] + ["row_no", "start"],
            )
            row_no, start = row_no + len(sizes), int(ends[-1])

    schema = T.StructType(df.schema.fields + [T.StructField(c, T.LongType()) for c in ("row_no", "start")])
    return placed.mapInArrow(number, schema)
