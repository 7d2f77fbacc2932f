"""Load jobs: staged change-feed rows into dimensions and bridges, and staging reports.

Every function takes ``(spark, base)`` with ``<base>/staged_docs.parquet``
and, where needed, the current storage tables beside it.  Jobs that write
do so into a fresh run folder below the shared root and return what they
wrote, read back from storage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.functions import json_values as jv
from docmart.model import BRIDGES, STAGE_DIMENSION, BridgeSpec
from docmart.operators import keys, shred
from docmart.sources.storage import Warehouse
from docmart.tables import read_table, run_folder


def staged(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "staged_docs")


def staged_id_name_extract(spark: SparkSession, base: str) -> DataFrame:
    """``id`` and ``name`` of every staged document under the warehouse cast rules."""
    return shred.extract_id_name(staged(spark, base))


def staged_insert_filter(spark: SparkSession, base: str) -> DataFrame:
    """Only the insert records of the staging change feed, all columns unchanged."""
    return shred.inserts_only(staged(spark, base)).select(*shred.STAGED_COLUMNS)


def rejected(candidates: DataFrame) -> DataFrame:
    """Dimension candidates that fail the guard, with the reason."""
    return candidates.where(shred.rejected_reason().isNotNull()).select(
        "row_id", "stage", "filename", shred.rejected_reason().alias("reason")
    )


def accepted(candidates: DataFrame) -> DataFrame:
    """Dimension candidates that pass the guard, as ``(dimension, id, name)``."""
    passing = candidates.where(F.col("id").isNotNull() & F.col("name").isNotNull())
    return shred.require_not_null(passing.select("dimension", "id", "name"), ["id", "name"])


def quarantined_rows(staged_rows: DataFrame) -> DataFrame:
    """Insert rows of the dimension stages that the NOT NULL guard keeps out."""
    return rejected(shred.dimension_candidates(staged_rows))


def accepted_dimension_rows(staged_rows: DataFrame) -> DataFrame:
    """``(dimension, id, name)`` for every insert that passes the guard; no deduplication."""
    return accepted(shred.dimension_candidates(staged_rows))


def not_null_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Write the rejected staged rows to a quarantine table and return it."""
    warehouse = Warehouse(spark, run_folder(spark, "quarantine"))
    warehouse.append(quarantined_rows(staged(spark, base)), "quarantine", 0)
    return warehouse.appended("quarantine").drop("batch_id")


def load_dimensions(staged_rows: DataFrame, warehouse: Warehouse, batch_id: int) -> None:
    """Append accepted rows to the five ``dim_*`` tables and rejects to ``quarantine``.

    The candidates (ids, names and lineage, without the document) are
    extracted once and kept for both writes.
    """
    candidates = shred.dimension_candidates(staged_rows).persist()
    try:
        rows = accepted(candidates).select(
            F.concat(F.lit("dim_"), F.col("dimension")).alias("table"), "id", "name"
        )
        warehouse.append(rows, None, batch_id)
        warehouse.append(rejected(candidates), "quarantine", batch_id)
    finally:
        candidates.unpersist()


def load_dimension_tables(spark: SparkSession, base: str) -> DataFrame:
    """Shred staged inserts into the five dimension tables; return what was appended."""
    warehouse = Warehouse(spark, run_folder(spark, "dimensions"))
    load_dimensions(staged(spark, base), warehouse, 0)
    tables = [
        warehouse.appended(f"dim_{dim}").select(F.lit(dim).alias("dimension"), "id", "name")
        for dim in STAGE_DIMENSION.values()
    ]
    return reduce(DataFrame.unionByName, tables)


def load_bridge(
    staged_rows: DataFrame, spec: BridgeSpec, warehouse: Warehouse, batch_id: int
) -> None:
    """Append the spec's bridge rows as batch ``batch_id`` with fresh surrogate ids.

    Ids continue after the largest id stored in the other batches (read from
    their one-row id marks), so a replayed batch is renumbered and rewritten,
    never added twice.  The documents are read and parsed once; numbering works on
    the checkpointed key rows.
    """
    rows = shred.bridge_rows(staged_rows, spec)
    start = warehouse.largest_id(spec.table, exclude_batch=batch_id)
    warehouse.append(keys.with_surrogate_ids(rows, start), spec.table, batch_id)
    warehouse.record_largest_id(spec.table, batch_id)


def _bridge_job(spark: SparkSession, base: str, table: str) -> DataFrame:
    spec = BRIDGES[table]
    warehouse = Warehouse(spark, run_folder(spark, table), base)
    load_bridge(staged(spark, base), spec, warehouse, 0)
    return warehouse.appended(table).select("id", *spec.columns)


def load_tag_bridge(spark: SparkSession, base: str) -> DataFrame:
    """Shred tag documents into entity-tag rows, appended after the stored bridge."""
    return _bridge_job(spark, base, "entity_tag")


def load_category_bridge(spark: SparkSession, base: str) -> DataFrame:
    """Shred category documents into entity-category rows."""
    return _bridge_job(spark, base, "entity_category")


def load_metric_bridge(spark: SparkSession, base: str) -> DataFrame:
    """Shred entity documents into entity-metric rows with amounts."""
    return _bridge_job(spark, base, "entity_metric")


def load_cohort_bridge(spark: SparkSession, base: str) -> DataFrame:
    """Shred family documents into entity-cohort rows; varieties inherit the cohort."""
    return _bridge_job(spark, base, "entity_cohort")


def assign_bridge_surrogate_ids(spark: SparkSession, base: str) -> DataFrame:
    """New entity-tag rows numbered after the largest stored id, appended to the bridge."""
    return _bridge_job(spark, base, "entity_tag")


def latest_dimension_changes(staged_rows: DataFrame) -> DataFrame:
    """The winning change per ``(dimension, id)`` of the dimension stages.

    Latest ``amnd_date`` wins; on a tie a DELETE beats an INSERT, and among
    INSERTs the larger ``row_id`` wins.  ``max`` over a struct is a partial
    aggregate, so an id staged millions of times is combined map-side.
    """
    stage_to_dim = F.create_map(*[F.lit(x) for kv in STAGE_DIMENSION.items() for x in kv])
    rows = staged_rows.where(
        F.col("stage").isin(list(STAGE_DIMENSION)) & F.col("action").isin("INSERT", "DELETE")
    )
    doc = jv.document(F.col("data"), ["id", "name"])
    staged_id, staged_name = shred.id_name(doc)
    changes = rows.select(
        stage_to_dim[F.col("stage")].alias("dimension"),
        staged_id,
        F.struct(
            F.col("amnd_date").alias("amnd_date"),
            (F.col("action") == F.lit("DELETE")).alias("is_delete"),
            F.col("row_id").alias("row_id"),
            staged_name.alias("name"),
        ).alias("change"),
    ).where(F.col("id").isNotNull())
    return changes


def merge_latest(state: DataFrame | None, changes: DataFrame) -> DataFrame:
    """New keyed state: the winner per key over the old state and the changes.

    Deleted keys stay in the state as tombstones, so an older insert seen
    later cannot bring them back; running the same changes again is a no-op.
    """
    both = changes if state is None else state.unionByName(changes)
    return both.groupBy("dimension", "id").agg(F.max("change").alias("change"))


def current_names(state: DataFrame) -> DataFrame:
    """Rows of the keyed state whose winner is an insert with a name."""
    return state.where(~F.col("change.is_delete") & F.col("change.name").isNotNull()).select(
        "dimension", "id", F.col("change.name").alias("name"), F.col("change.amnd_date").alias("updated_at")
    )


def merge_dimension_latest(spark: SparkSession, base: str) -> DataFrame:
    """Upsert staged changes into keyed dimensions and return the current names.

    The merged state is written to a folder of its own, from which later merges go on.
    """
    folder = run_folder(spark, "dimension-latest")
    merge_latest(None, latest_dimension_changes(staged(spark, base))).write.parquet(f"{folder}/version=1")
    return current_names(spark.read.parquet(f"{folder}/version=1"))


def staged_new_entities(spark: SparkSession, base: str) -> DataFrame:
    """Entity ids arriving in staging that ``dim_entity`` does not hold yet."""
    rows = shred.inserts_only(staged(spark, base)).where(F.col("stage") == "stg_entity")
    doc = jv.document(F.col("data"), ["id", "name"])
    staged_id, staged_name = shred.id_name(doc)
    entities = rows.select(staged_id, staged_name, "amnd_date", "row_id").where(
        F.col("id").isNotNull() & F.col("name").isNotNull()
    )
    per_id = entities.groupBy("id").agg(
        F.max_by("name", F.struct("amnd_date", "row_id")).alias("name"),
        F.min("amnd_date").alias("first_seen"),
        F.count(F.lit(1)).alias("copies"),
    )
    known = read_table(spark, base, "dim_entity").select("id")
    return per_id.join(known, "id", "left_anti")


def staging_file_lineage(spark: SparkSession, base: str) -> DataFrame:
    """Insert rows per staging table and source file, with load times and users."""
    return (
        shred.inserts_only(staged(spark, base))
        .groupBy("stage", "filename")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("amnd_date").alias("first_load"),
            F.max("amnd_date").alias("last_load"),
            F.array_sort(F.collect_set("amnd_user")).alias("users"),
        )
    )


def duplicate_staged_rows(spark: SparkSession, base: str) -> DataFrame:
    """Classes of identical staging rows with more than one member.

    Documents are told apart by their SHA-256, so that none of them is shuffled.
    """
    return (
        staged(spark, base)
        .withColumn("data", F.sha2("data", 256))
        .groupBy(*shred.STAGED_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("row_id", "stage", "filename", "amnd_date", "action", "copies")
    )


def family_variety_summary(spark: SparkSession, base: str) -> DataFrame:
    """Distinct families and variety entities per cohort from staged family documents."""
    rows = shred.inserts_only(staged(spark, base)).where(F.col("stage") == "stg_family")
    doc = jv.document(F.col("data"), ["id", "cohort"], ["varieties"])
    families = rows.select(
        jv.as_integer(doc["id"]).alias("family_id"),
        jv.as_integer(jv.at(doc, "$.cohort.id")).alias("cohort_id"),
        doc["varieties"].alias("varieties"),
    ).where(F.col("family_id").isNotNull() & F.col("cohort_id").isNotNull())
    family_counts = (
        families.select("cohort_id", "family_id")
        .distinct()
        .groupBy("cohort_id")
        .agg(F.count(F.lit(1)).alias("families"))
    )
    variety_counts = (
        families.select("cohort_id", F.explode("varieties").alias("variety"))
        .select("cohort_id", jv.integer_at(F.col("variety"), "$.entity.id").alias("entity_id"))
        .where(F.col("entity_id").isNotNull())
        .distinct()
        .groupBy("cohort_id")
        .agg(F.count(F.lit(1)).alias("varieties"))
    )
    return family_counts.join(variety_counts, "cohort_id", "left").select(
        "cohort_id", "families", F.coalesce("varieties", F.lit(0).cast("bigint")).alias("varieties")
    )


# Reference SQL (DuckDB JSON functions) for the loads and staging reports.
# An integer field is a JSON integer, or a JSON string of ASCII digits.
def _integer_sql(doc: str, path: str) -> str:
    return (
        f"CASE WHEN json_type({doc}, '{path}') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(json_extract_string({doc}, '{path}') AS BIGINT) "
        f"WHEN json_type({doc}, '{path}') = 'VARCHAR' "
        f"AND regexp_full_match(json_extract_string({doc}, '{path}'), '[0-9]+') "
        f"THEN TRY_CAST(json_extract_string({doc}, '{path}') AS BIGINT) END"
    )


def _text_sql(doc: str, path: str) -> str:
    return f"CASE WHEN json_type({doc}, '{path}') = 'VARCHAR' THEN json_extract_string({doc}, '{path}') END"


_ID_SQL = _integer_sql("data", "$.id")
_NAME_SQL = _text_sql("data", "$.name")
_DIMENSION_SQL = (
    "CASE stage WHEN 'stg_entity' THEN 'entity' WHEN 'stg_tag' THEN 'tag' "
    "WHEN 'stg_category' THEN 'category' WHEN 'stg_metric' THEN 'metric' "
    "WHEN 'stg_cohort' THEN 'cohort' END"
)
_DIMENSION_STAGES_SQL = "('stg_entity', 'stg_tag', 'stg_category', 'stg_metric', 'stg_cohort')"

STAGED_ID_NAME_SQL = f"""
SELECT row_id, stage, action, {_ID_SQL} AS id, {_NAME_SQL} AS name
FROM staged_docs
"""

STAGED_INSERTS_SQL = """
SELECT data, stage, filename, amnd_user, amnd_date, action, is_update, row_id
FROM staged_docs WHERE action = 'INSERT'
"""

_DIMENSION_CANDIDATES_SQL = f"""
candidates AS (
    SELECT {_DIMENSION_SQL} AS dimension, {_ID_SQL} AS id, {_NAME_SQL} AS name, row_id, stage, filename
    FROM staged_docs WHERE action = 'INSERT' AND stage IN {_DIMENSION_STAGES_SQL}
)"""

NOT_NULL_QUARANTINE_SQL = f"""
WITH {_DIMENSION_CANDIDATES_SQL}
SELECT row_id, stage, filename, CASE WHEN id IS NULL THEN 'null_id' ELSE 'null_name' END AS reason
FROM candidates WHERE id IS NULL OR name IS NULL
"""

DIMENSION_ROWS_SQL = f"""
WITH {_DIMENSION_CANDIDATES_SQL}
SELECT dimension, id, name FROM candidates WHERE id IS NOT NULL AND name IS NOT NULL
"""

LATEST_DIMENSION_SQL = f"""
WITH changes AS (
    SELECT {_DIMENSION_SQL} AS dimension, {_ID_SQL} AS id, {_NAME_SQL} AS name, amnd_date, action, row_id
    FROM staged_docs WHERE stage IN {_DIMENSION_STAGES_SQL} AND action IN ('INSERT', 'DELETE')
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY dimension, id
        ORDER BY amnd_date DESC, (action = 'DELETE') DESC, row_id DESC, name DESC NULLS LAST) AS rn
    FROM changes WHERE id IS NOT NULL
)
SELECT dimension, id, name, amnd_date AS updated_at
FROM ranked WHERE rn = 1 AND action = 'INSERT' AND name IS NOT NULL
"""

NEW_ENTITIES_SQL = f"""
WITH e AS (
    SELECT {_ID_SQL} AS id, {_NAME_SQL} AS name, amnd_date, row_id
    FROM staged_docs WHERE action = 'INSERT' AND stage = 'stg_entity'
),
ranked AS (
    SELECT id, name,
           row_number() OVER (PARTITION BY id ORDER BY amnd_date DESC, row_id DESC, name DESC) AS rn,
           min(amnd_date) OVER (PARTITION BY id) AS first_seen,
           count(*) OVER (PARTITION BY id) AS copies
    FROM e WHERE id IS NOT NULL AND name IS NOT NULL
)
SELECT id, name, first_seen, CAST(copies AS BIGINT) AS copies FROM ranked
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM dim_entity d WHERE d.id = ranked.id)
"""

FILE_LINEAGE_SQL = """
SELECT stage, filename, CAST(count(*) AS BIGINT) AS rows, min(amnd_date) AS first_load,
       max(amnd_date) AS last_load, list_sort(array_agg(DISTINCT amnd_user)) AS users
FROM staged_docs WHERE action = 'INSERT'
GROUP BY stage, filename
"""

DUPLICATE_STAGED_SQL = """
SELECT row_id, stage, filename, amnd_date, action, CAST(count(*) AS BIGINT) AS copies
FROM staged_docs
GROUP BY data, stage, filename, amnd_user, amnd_date, action, is_update, row_id
HAVING count(*) > 1
"""

FAMILY_VARIETY_SQL = f"""
WITH fam AS (
    SELECT {_ID_SQL} AS family_id, {_integer_sql("data", "$.cohort.id")} AS cohort_id, data
    FROM staged_docs WHERE action = 'INSERT' AND stage = 'stg_family'
),
f AS (SELECT * FROM fam WHERE family_id IS NOT NULL AND cohort_id IS NOT NULL),
v AS (SELECT cohort_id, unnest(json_extract(data, '$.varieties[*]')) AS variety FROM f),
vi AS (SELECT cohort_id, {_integer_sql("variety", "$.entity.id")} AS entity_id FROM v),
fc AS (SELECT cohort_id, count(DISTINCT family_id) AS families FROM f GROUP BY cohort_id),
vc AS (SELECT cohort_id, count(DISTINCT entity_id) AS varieties FROM vi WHERE entity_id IS NOT NULL GROUP BY cohort_id)
SELECT fc.cohort_id, CAST(fc.families AS BIGINT) AS families, CAST(coalesce(vc.varieties, 0) AS BIGINT) AS varieties
FROM fc LEFT JOIN vc ON fc.cohort_id = vc.cohort_id
"""
