"""Nest a flat bridge back into parent documents, the inverse of shredding.

Children are grouped per parent into documents of at most about
``max_children`` elements: a parent with more children is written as several
partial documents with the same id and name, which shred back to the same
pairs.  So no parent, however many children it has, is collected into one
unbounded array or one task.  A parent without children gets one document
with an empty array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmart.tables import ensure_checkpoint_dir


def nest_children(
    parents: DataFrame,
    children: DataFrame,
    parent_key: str,
    child_key: str,
    array_name: str,
    element: Column,
    max_children: int = 1000,
) -> DataFrame:
    """Documents ``(id, name, <array_name>)``; ``element`` builds one array element from a child row.

    ``parents`` has ``id`` and ``name``; ``children`` has ``parent_key`` and
    ``child_key``, and ``element`` may refer to ``child_key``.  Children are
    spread over a parent's parts by row position, not by key, so even many
    copies of one child fill bounded parts; the children are checkpointed
    first so that positions are the same if a task is retried.
    """
    ensure_checkpoint_dir(children.sparkSession)
    children = children.checkpoint(eager=True).withColumn("_position", F.monotonically_increasing_id())
    per_parent = children.groupBy(parent_key).agg(
        F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(max_children))).cast("bigint").alias("_parts")
    )
    kids = children.join(per_parent, parent_key).withColumn(
        "_part", F.pmod(F.xxhash64(F.col("_position")), F.col("_parts"))
    )
    grouped = kids.groupBy(parent_key, "_part").agg(F.collect_list(element).alias(array_name))
    joined = parents.select("id", "name").join(
        grouped, F.col("id") == F.col(parent_key), "left"
    )
    empty = F.array().cast(grouped.schema[array_name].dataType)
    return joined.select("id", "name", F.coalesce(F.col(array_name), empty).alias(array_name))
