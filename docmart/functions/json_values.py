"""Column expressions that read JSON text with the warehouse's cast rules.

Everything here is a built-in Spark expression (``from_json``,
``try_variant_get``, ``json_array_length``), so it never leaves the JVM.
Documents are read field by field, with one variant for each scalar and each array
element: a variant holds at most 128 MB, and one for a whole document would lose
the longest ones.

Cast rules, shared by every load:

* an integer field is a JSON integer taken as is, or a JSON string of ASCII
  digits taken as that integer; anything else (fractions, booleans, other
  strings, a missing key, JSON null, an unparseable document) is NULL;
* a text field is a JSON string taken verbatim; anything else is NULL;
* keys are case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON string holding only ASCII digits.
_JSON_DIGIT_STRING = r'^"([0-9]+)"$'


def is_one_value(text: Column) -> Column:
    """Whether ``text`` is exactly one JSON value; NULL text is not.

    Spark's JSON readers stop after the first complete value.  Inside brackets,
    trailing text is an error or a second element, unless it closes the bracket
    itself; inside braces, that is an error too.
    """
    elements = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    members = F.size(F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}"))))
    return F.coalesce((elements == 1) & (members == 1), F.lit(False))


def is_one_object(text: Column) -> Column:
    """Whether ``text`` is exactly one JSON object."""
    return F.coalesce(text.rlike(r"^\s*\{"), F.lit(False)) & is_one_value(text)


def document(text: Column, scalars: list[str], arrays: list[str] | tuple[str, ...] = ()) -> Column:
    """The named top-level fields of one JSON object as a struct; NULL for any other text.

    ``scalars`` become variants, ``arrays`` become ``array<variant>``.
    """
    kinds = dict.fromkeys(scalars, "VARIANT") | dict.fromkeys(arrays, "ARRAY<VARIANT>")
    schema = ", ".join(f"`{name}` {kind}" for name, kind in kinds.items())
    return F.when(is_one_object(text), F.from_json(text, schema))


def at(doc: Column, path: str) -> Column:
    """What a struct from :func:`document` holds at ``path`` (``$.a.b`` syntax)."""
    first, _, rest = path.removeprefix("$.").partition(".")
    return field(doc[first], f"$.{rest}") if rest else doc[first]


def top_level(path: str) -> str:
    """The top-level key of a ``$.a.b`` path."""
    return path.removeprefix("$.").partition(".")[0]


def field(doc: Column, path: str) -> Column:
    """The variant at ``path`` (``$.a.b`` syntax), NULL when absent."""
    return F.try_variant_get(doc, path, "variant")


def json_integer(value: Column) -> Column:
    """A variant scalar as BIGINT when it is a JSON integer (``5.0`` is none), else NULL."""
    return F.when(F.schema_of_variant(value) == F.lit("BIGINT"), F.try_variant_get(value, "$", "bigint"))


def as_integer(value: Column) -> Column:
    """A variant scalar as BIGINT under the integer cast rule."""
    digits = F.regexp_extract(F.to_json(value), _JSON_DIGIT_STRING, 1)
    return F.coalesce(json_integer(value), digits.try_cast("bigint"))


def as_text(value: Column) -> Column:
    """A variant scalar as STRING when it is a JSON string, else NULL."""
    return F.when(
        F.schema_of_variant(value) == F.lit("STRING"), F.try_variant_get(value, "$", "string")
    )


def integer_at(doc: Column, path: str) -> Column:
    """Integer at ``path`` of a parsed document."""
    return as_integer(field(doc, path))


def text_at(doc: Column, path: str) -> Column:
    """Text at ``path`` of a parsed document."""
    return as_text(field(doc, path))


def array_body_status(text: Column) -> Column:
    """``'ok'`` for exactly one JSON array, else ``'not_array'`` or ``'invalid_json'``.

    Surrounding white space is ignored.  ``'not_array'`` is one valid JSON value
    that is not an array, such as a bare object.
    """
    return (
        F.when(~is_one_value(text), F.lit("invalid_json"))
        .when(text.rlike(r"^\s*\["), F.lit("ok"))
        .otherwise(F.lit("not_array"))
    )


def array_elements(text: Column) -> Column:
    """Elements of a JSON-array body as compact JSON text, in file order.

    Objects keep their key order (``from_json`` copies their structure as
    written); string elements are re-quoted and JSON null becomes ``null``.
    Only call this on bodies whose :func:`array_body_status` is ``'ok'``.
    """
    raw = F.from_json(text, "array<string>")
    typed = F.from_json(text, "array<variant>")
    return F.transform(
        F.arrays_zip(raw.alias("raw"), typed.alias("typed")),
        lambda e: F.when(e["raw"].isNull(), F.lit("null"))
        .when(F.schema_of_variant(e["typed"]) == F.lit("STRING"), F.to_json(e["typed"]))
        .otherwise(e["raw"]),
    )
