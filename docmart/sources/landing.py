"""Landing files: routing to staging tables, validation, and one row per array element.

A landing file is one JSON array of slim documents.  Its path decides the
staging table (a suffix pattern per collection); its body must be exactly
one JSON array, or the file is quarantined instead of silently giving no
rows.  The same functions serve the batch job over recorded arrivals and
the streaming job over a landing folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmart.functions import json_values as jv
from docmart.model import ROUTES


def route(path: Column) -> Column:
    """Staging table for a landing path: first whole-path, case-sensitive match of the routes."""
    out = None
    for pattern, stage in ROUTES:
        test = path.rlike(f"^(?:{pattern})\\z")
        out = F.when(test, F.lit(stage)) if out is None else out.when(test, F.lit(stage))
    return out


def array_elements(files: DataFrame) -> DataFrame:
    """One row per element of each valid body: the file's columns, ``position`` and ``element``."""
    valid = files.where(jv.array_body_status(F.col("body")) == F.lit("ok"))
    keep = [c for c in files.columns if c != "body"]
    return valid.select(*keep, F.posexplode(jv.array_elements(F.col("body"))).alias("position", "element"))


def bad_files(files: DataFrame) -> DataFrame:
    """Routed files whose body is not exactly one JSON array, with ``stage`` and ``reason``."""
    status = jv.array_body_status(F.col("body"))
    keep = [c for c in files.columns if c != "body"]
    return (
        files.withColumn("stage", route(F.col("path")))
        .withColumn("reason", status)
        .where(F.col("stage").isNotNull() & (F.col("reason") != F.lit("ok")))
        .select(*keep, "stage", "reason")
    )


def first_arrivals(arrivals: DataFrame) -> DataFrame:
    """The earliest arrival of each path, the only version that ingestion loads."""
    return arrivals.groupBy("path").agg(
        F.min("modified_at").alias("modified_at"),
        F.min_by("body", "modified_at").alias("body"),
    )


def staging_rows(files: DataFrame, source_prefix: tuple[str, str] | None = None) -> DataFrame:
    """Staging rows of routed, valid files: ``stage, filename, data, amnd_user, amnd_date``.

    ``source_prefix`` optionally rewrites a local mount prefix of ``path``
    back to the name the landing folder is known by, e.g. an object-store URI.
    """
    path = F.col("path")
    if source_prefix:
        local, remote = source_prefix
        path = F.when(
            path.startswith(local), F.concat(F.lit(remote), F.substring(path, len(local) + 1, 1 << 30))
        ).otherwise(path)
    routed = files.select(path.alias("path"), "body").withColumn("stage", route(F.col("path")))
    routed = routed.where(F.col("stage").isNotNull())
    elements = array_elements(routed)
    return elements.select(
        "stage",
        F.col("path").alias("filename"),
        F.col("element").alias("data"),
        F.current_user().alias("amnd_user"),
        F.current_timestamp().alias("amnd_date"),
    )


def overwritten_paths(arrivals: DataFrame) -> DataFrame:
    """Paths that arrived more than once, and whether a later body differs from the first.

    All arrivals at the earliest time are copies, so a changed body shows as
    ``min(body) <> max(body)``: two partial aggregates instead of a distinct count.
    """
    return (
        arrivals.groupBy("path")
        .agg(
            F.count(F.lit(1)).alias("arrivals"),
            F.min("modified_at").alias("loaded_at"),
            F.max("modified_at").alias("last_at"),
            (F.min("body") != F.max("body")).alias("changed"),
        )
        .where(F.col("arrivals") > 1)
    )


def read_landing_folder(spark, folder: str | list[str]) -> DataFrame:
    """Every ``*.json`` file below ``folder`` (or several folders) as one ``(path, body)`` row."""
    return (
        spark.read.option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.json")
        .text(folder)
        .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("body"))
    )


def read_json_array_files(spark, folder: str) -> DataFrame:
    """One row per element of every valid JSON-array file below ``folder``.

    Columns: ``path``, ``position``, ``element`` (compact JSON text) and
    ``doc``, the element parsed into a variant for ``variant_get`` access.
    Files whose body is not one JSON array give no rows; see :func:`bad_files`.
    """
    files = read_landing_folder(spark, folder)
    return array_elements(files).withColumn("doc", F.parse_json(F.col("element")))
