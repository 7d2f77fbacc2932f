"""Shred staged documents into dimension and bridge rows.

Staging rows carry the document as JSON text in ``data``.  Only the fields that a
table needs are parsed, with the cast rules of
:mod:`docmart.functions.json_values`.  A bridge is a ``LATERAL`` explode of
one array of the document; nothing here shuffles, so a load is a single
pipelined stage from the staging scan to the write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmart.functions import json_values as jv
from docmart.model import STAGE_DIMENSION, BridgeSpec

STAGED_COLUMNS = ("data", "stage", "filename", "amnd_user", "amnd_date", "action", "is_update", "row_id")


def inserts_only(staged: DataFrame) -> DataFrame:
    """Only the insert records of a change feed; all columns unchanged."""
    return staged.where(F.col("action") == F.lit("INSERT"))


def id_name(doc: Column) -> tuple[Column, Column]:
    """Top-level ``id`` (integer rule) and ``name`` (text rule) of a parsed document."""
    return jv.as_integer(doc["id"]).alias("id"), jv.as_text(doc["name"]).alias("name")


def document_id(text: Column) -> Column:
    """The ``id`` of a document's text under the integer rule."""
    return id_name(jv.document(text, ["id", "name"]))[0]


def extract_id_name(staged: DataFrame) -> DataFrame:
    """``(row_id, stage, action, id, name)`` for every staged row, any action."""
    doc = jv.document(F.col("data"), ["id", "name"])
    staged_id, staged_name = id_name(doc)
    return staged.select("row_id", "stage", "action", staged_id, staged_name)


def dimension_candidates(staged: DataFrame) -> DataFrame:
    """Insert rows of the dimension stages with ``dimension``, ``id`` and ``name`` extracted."""
    stage_to_dim = F.create_map(*[F.lit(x) for kv in STAGE_DIMENSION.items() for x in kv])
    rows = inserts_only(staged).where(F.col("stage").isin(list(STAGE_DIMENSION)))
    doc = jv.document(F.col("data"), ["id", "name"])
    staged_id, staged_name = id_name(doc)
    return rows.select(
        stage_to_dim[F.col("stage")].alias("dimension"),
        staged_id,
        staged_name,
        "row_id",
        "stage",
        "filename",
        "amnd_date",
    )


def rejected_reason() -> Column:
    """Why a dimension candidate fails the required-column guard, NULL when it passes."""
    return (
        F.when(F.col("id").isNull(), F.lit("null_id"))
        .when(F.col("name").isNull(), F.lit("null_name"))
    )


def require_not_null(df: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """Fail the job when a required column holds NULL.

    The check sits in a filter, where the optimiser cannot prune it the way it
    prunes an unused projection; ``assert_true`` is NULL when it passes.
    """
    ok = F.lit(True)
    for name in columns:
        ok = ok & F.col(name).isNotNull()
    return df.where(F.assert_true(ok, F.lit(f"NULL in required column of {list(columns)}")).isNull())


def bridge_candidates(staged: DataFrame, spec: BridgeSpec) -> DataFrame:
    """One row per array element of the spec's stage documents, keys extracted.

    Missing or empty arrays give no rows (``explode``, not ``explode_outer``).
    Rows are not filtered for NULL keys here; see :func:`bridge_rows`.
    """
    rows = inserts_only(staged).where(F.col("stage") == F.lit(spec.stage))
    doc = jv.document(F.col("data"), [jv.top_level(path) for _, path in spec.parent], [jv.top_level(spec.array)])
    parent = [jv.as_integer(jv.at(doc, path)).alias(name) for name, path in spec.parent]
    keep = [F.col(name) for name, _ in spec.parent]
    # The parent keys and the array are projected before the explode: in one
    # projection with the generator, the keys would be evaluated above it,
    # re-parsing the whole document once per element.
    arrays = rows.select(*parent, jv.at(doc, spec.array).alias("_elements"))
    exploded = arrays.select(*keep, F.explode("_elements").alias("_element"))
    element = [jv.integer_at(F.col("_element"), path).alias(name) for name, path in spec.element]
    return exploded.select(*keep, *element).select(*spec.columns)


def bridge_rows(staged: DataFrame, spec: BridgeSpec) -> DataFrame:
    """Bridge rows with every required key present, guarded before any write."""
    candidates = bridge_candidates(staged, spec)
    present = F.lit(True)
    for name in spec.columns:
        present = present & F.col(name).isNotNull()
    return require_not_null(candidates.where(present), spec.columns)
