"""Data-quality reports over the append-only storage tables.

Storage tables are bags: reloads repeat rows, renamed upstream ids carry two
names, and bridges may point at ids no dimension holds.  These reports make
that visible.  All of them are joins against distinct key sets and grouped
aggregates, so they partition by key and never gather a table in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmart.tables import ensure_checkpoint_dir

# Rows that one task groups by their keys: its hash tables then take about 0.5 GB.
GROUPED_ROWS = 1_500_000


def orphan_keys(bridge: DataFrame, table: str, other_key: str, entity_ids: DataFrame, other_ids: DataFrame) -> DataFrame:
    """Bridge rows whose entity id or second key has no dimension row.

    Missing keys are found among the bridge's distinct keys, which combine map-side
    however often a hot key occurs.  They are checkpointed, so the bridge then joins a
    stored table of unique keys: small ones are broadcast, and for larger ones adaptive
    execution can split a hot key over tasks.
    """
    ensure_checkpoint_dir(bridge.sparkSession)
    rows = bridge.select("id", "entity_id", F.col(other_key).alias("other_id"))

    def missing(column: str, ids: DataFrame, flag: str) -> DataFrame:
        known = ids.select(F.col("id").alias(column))
        return rows.select(column).distinct().join(known, column, "left_anti").checkpoint().withColumn(flag, F.lit(True))

    joined = rows.join(missing("entity_id", entity_ids, "_no_entity"), "entity_id", "left").join(
        missing("other_id", other_ids, "_no_other"), "other_id", "left"
    )
    no_entity, no_other = F.col("_no_entity").isNotNull(), F.col("_no_other").isNotNull()
    reason = (
        F.when(no_entity & no_other, F.lit("both"))
        .when(no_entity, F.lit("entity"))
        .when(no_other, F.lit("other"))
    )
    return joined.where(no_entity | no_other).select(
        F.lit(table).alias("bridge"), "id", "entity_id", "other_id", reason.alias("missing")
    )


def duplicate_pairs(bridge: DataFrame, table: str, other_key: str) -> DataFrame:
    """Key pairs stored more than once, with their copies and sorted surrogate ids."""
    return (
        bridge.groupBy("entity_id", F.col(other_key).alias("other_id"))
        .agg(F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_list("id")).alias("ids"))
        .where(F.col("copies") > 1)
        .select(F.lit(table).alias("bridge"), "entity_id", "other_id", "copies", "ids")
    )


def deduplicated(bridge: DataFrame, table: str, other_key: str, has_amount: bool) -> DataFrame:
    """Each distinct stored row once, keeping the smallest surrogate id.

    Nearly every row is a group of its own, so rows are dealt out by key before they are
    grouped, over as many tasks as their number asks for.  No task then holds the groups
    of a whole input file.
    """
    amount = F.col("amount") if has_amount else F.lit(None).cast("bigint")
    keys = ["entity_id", F.col(other_key).alias("other_id"), amount.alias("amount")]
    return (
        bridge.select("id", *keys)
        .repartition(bridge.count() // GROUPED_ROWS + 1, "entity_id", "other_id")
        .groupBy("entity_id", "other_id", "amount")
        .agg(F.min("id").alias("id"))
        .select(F.lit(table).alias("bridge"), "id", "entity_id", "other_id", "amount")
    )


def name_conflicts(dim: DataFrame, dimension: str) -> DataFrame:
    """Ids stored under several names, and names shared by several ids."""
    pairs = dim.select("id", "name").distinct()
    by_id = (
        pairs.groupBy("id")
        .agg(F.array_sort(F.collect_list("name")).alias("variants"))
        .where(F.size("variants") > 1)
        .select(
            F.lit(dimension).alias("dimension"),
            F.lit("id_names").alias("kind"),
            F.col("id").cast("string").alias("value"),
            "variants",
        )
    )
    by_name = (
        pairs.groupBy("name")
        .agg(F.array_sort(F.collect_list("id")).alias("ids"))
        .where(F.size("ids") > 1)
        .select(
            F.lit(dimension).alias("dimension"),
            F.lit("name_ids").alias("kind"),
            F.col("name").alias("value"),
            F.transform("ids", lambda i: i.cast("string")).alias("variants"),
        )
    )
    return by_id.unionByName(by_name)
