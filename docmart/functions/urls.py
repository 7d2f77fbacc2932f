"""Integer keys from resource URLs such as ``https://host/api/v2/<collection>/<id>/``.

Two rules exist and they disagree on dirty URLs:

* the segment rule takes the second-to-last ``/`` piece, so it needs the
  trailing slash and ignores the host;
* the digit-run rule takes the second run of ASCII digits, which is the id
  only when the first run is the ``2`` of ``v2`` (a host such as ``mirror3``
  breaks it).
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_ASCII_DIGITS = r"^[0-9]+$"


def url_id_segment(url: Column) -> Column:
    """BIGINT from the second-to-last ``/`` segment when it is all ASCII digits, else NULL."""
    piece = F.split_part(url, F.lit("/"), F.lit(-2))
    return F.when(piece.rlike(_ASCII_DIGITS), piece.try_cast("bigint"))


def url_id_regex(url: Column) -> Column:
    """BIGINT from the second maximal run of ASCII digits, NULL with fewer than two runs."""
    runs = F.regexp_extract_all(url, F.lit("[0-9]+"), 0)
    return F.get(runs, 1).try_cast("bigint")


def register_functions(spark: SparkSession) -> None:
    """Register both rules as SQL functions ``url_id_segment`` and ``url_to_id``.

    ``url_to_id`` is the digit-run rule under the name SQL users know it by.
    """
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION url_to_id(input_string STRING) RETURNS BIGINT "
        "RETURN try_cast(get(regexp_extract_all(input_string, '[0-9]+', 0), 1) AS BIGINT)"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION url_id_segment(url STRING) RETURNS BIGINT "
        "RETURN CASE WHEN split_part(url, '/', -2) RLIKE '^[0-9]+$' "
        "THEN try_cast(split_part(url, '/', -2) AS BIGINT) END"
    )
