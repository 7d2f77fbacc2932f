"""Generated surrogate keys for append-only bridge tables.

Parquet tables have no identity columns, and ``monotonically_increasing_id``
alone is unique only within one job.  The ids here are dense and continue
after a given start:

1. the batch is materialised once (a reliable checkpoint in the shared
   folder), so both passes below see the same partitions;
2. each row gets ``(partition, position)`` from ``monotonically_increasing_id``;
3. rows are counted per partition: one small row per input partition;
4. a running sum over those counts gives each partition's offset, and the
   offsets (as many rows as partitions) are broadcast back.

``id = start + offset(partition) + position + 1``.  No row is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docmart.tables import ensure_checkpoint_dir

_POSITION_BITS = 33


def with_surrogate_ids(df: DataFrame, start: Column | int, id_column: str = "id") -> DataFrame:
    """Prepend ``id_column`` numbered densely from ``start + 1``.

    ``start`` is usually the largest id already stored, as a literal or a
    one-value column from :func:`largest_id`.  The batch is checkpointed first, so
    its input is computed once and both passes see the same partitions.
    """
    ensure_checkpoint_dir(df.sparkSession)
    df = df.checkpoint(eager=True)
    columns = df.columns
    tagged = df.withColumn("_mono", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_part", F.shiftright("_mono", _POSITION_BITS)).withColumn(
        "_pos", F.col("_mono").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    )
    per_part = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset")
    )
    base = start if isinstance(start, Column) else F.lit(start)
    new_id = (base.cast("bigint") + F.col("_offset") + F.col("_pos") + F.lit(1)).alias(id_column)
    return tagged.join(F.broadcast(offsets), "_part").select(new_id, *columns)


def largest_id(table: DataFrame | None, id_column: str = "id") -> int:
    """The largest stored id, 0 for a missing or empty table."""
    if table is None:
        return 0
    value = table.agg(F.max(id_column)).first()[0]
    return int(value) if value is not None else 0
