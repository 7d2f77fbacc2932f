"""Secrets in texts: three patterns, and windows of high character entropy.

All of it is Spark SQL expressions.  A candidate string is scanned with a sliding
window whose character counts and entropy are updated by one character in and one
out.  Each character class has its own threshold, and strings that are random by
nature without being secret are on an allow-list.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.tables import read_table

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
MIN_VALUE = 6

# Candidates hold a letter and a digit; that leaves out words, numbers and rules of dashes.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
# Character classes of a candidate, with the entropy in bits from which a window counts.
# A window of 20 characters has at most 4.32 bits; random hexadecimal digits have about 3.5.
HEX_CLASS, HEX_BITS = r"^([0-9a-f]+|[0-9A-F]+)$", 3.1
# Keys of one letter case and base32 keys have fewer characters to draw from.  About one in fifty
# random strings of 20 characters stays below their thresholds, and fewer of longer ones.
BASE32_CLASS, BASE32_BITS = r"^([A-Z2-7]+|[a-z2-7]+)=*$", 3.4
ONE_CASE_CLASS, ONE_CASE_BITS = r"^([A-Z0-9]+|[a-z0-9]+)=*$", 3.45
WIDE_BITS = 3.8
# Character counts are packed by the dozen into 64-bit numbers, five bits each.
PACKED, COUNT_BITS = 12, 5
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
# UUIDs, inline data and paths or hyphenated names made of plain words.
ALLOWED = (
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"(?i)example|sample|placeholder|x{6}|0{8}|1234567",
    r"^[/=_-]*([A-Za-z]+|[0-9]{1,8})([/=_-]+([A-Za-z]+|[0-9]{1,8}))+[/=_-]*$",
)
# Matches whose places are summed up at once; a text's runs of them are then joined.
RUN = 128


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where ``use`` repeats it in a lambda."""
    return F.transform(F.array(value), use)[0]


def spans(text: Column, pattern: str, kind: str, group: int = 0, least: int = 0) -> Column:
    """``kind``, ``start``, ``end`` and ``value`` of the pattern's non-overlapping matches, in code points.

    The text between matches, as ``split`` gives it, tells where each match starts.
    Matches whose ``group`` is shorter than ``least`` are dropped afterwards, so they
    still use up their text.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    rows = F.arrays_zip(
        F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)).alias("gap"), found.alias("hit"), value.alias("value")
    )
    none = F.expr("cast(array() as array<struct<kind:string,start:long,end:long,value:string>>)")

    def step(acc: Column, row: Column) -> Column:
        start = acc["at"] + F.length(row["gap"])
        end = start + F.length(row["hit"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), row["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(acc["found"], F.array(span)).alias("found"))

    def walk(rows: Column) -> Column:
        # Growing one array by every match would copy it each time, so it grows by runs of matches.
        def run(acc: Column, first: Column) -> Column:
            start = F.struct(acc["at"].alias("at"), none.alias("found"))
            return F.aggregate(
                F.slice(rows, first, F.lit(RUN)),
                start,
                step,
                lambda own: F.struct(own["at"].alias("at"), F.concat(acc["runs"], F.array(own["found"])).alias("runs")),
            )

        start = F.struct(F.lit(0).cast("long").alias("at"), F.slice(F.array(none), 1, 0).alias("runs"))
        firsts = F.sequence(F.lit(1), F.greatest(F.size(rows), F.lit(1)), F.lit(RUN))
        return F.flatten(F.aggregate(firsts, start, run, lambda acc: acc["runs"]))

    walked = bound(rows, walk)
    kept = F.filter(walked, lambda s: F.length(s["value"]) >= least) if least else walked
    return F.when(text.rlike(pattern), kept).otherwise(none)


def top_entropy(value: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits, of any window of ``window`` (at most 31) characters; 0 for shorter strings.

    With counts c in a window of n, the entropy is log2(n) - sum(c log2 c) / n.  Moving
    the window changes two counts, so only their terms are exchanged.  The first window
    holds blanks only, which leave it one by one.
    """
    cells = [
        F.struct(F.lit(code // PACKED).alias("word"), F.lit(1 << COUNT_BITS * (code % PACKED)).cast("long").alias("unit"))
        for code in range(len(ALPHABET) + 1)
    ]
    chars = F.slice(F.split(value, ""), F.lit(1), F.length(value))
    entering = F.transform(chars, lambda c: F.element_at(F.array(*cells), F.instr(F.lit(ALPHABET), c) + 1))

    def moves(entering: Column) -> Column:
        leaving = F.slice(F.concat(F.array_repeat(cells[0], window), entering), F.lit(1), F.size(entering))
        return F.transform(
            F.arrays_zip(entering.alias("new"), leaving.alias("old")),
            lambda m, i: F.struct(m["new"].alias("new"), m["old"].alias("old"), (i >= window - 1).alias("full")),
        )

    def term(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n)).otherwise(F.lit(0.0))

    def step(acc: Column, move: Column) -> Column:
        new, old = move["new"], move["old"]

        def count(cell: Column) -> Column:
            return F.call_function("div", acc["counts"][cell["word"]], cell["unit"]).bitwiseAND((1 << COUNT_BITS) - 1)

        change = F.when(new == old, 0.0).otherwise(
            term(count(new) + 1) - term(count(new)) + term(count(old) - 1) - term(count(old))
        )
        counts = F.transform(
            acc["counts"],
            lambda c, k: c + F.when(k == new["word"], new["unit"]).otherwise(0) - F.when(k == old["word"], old["unit"]).otherwise(0),
        )
        total = acc["total"] + change
        bits = F.when(move["full"], F.log2(F.lit(float(window))) - total / window).otherwise(F.lit(0.0))
        return F.struct(counts.alias("counts"), total.alias("total"), F.greatest(acc["best"], bits).alias("best"))

    words = [F.lit(window if k == 0 else 0).cast("long") for k in range(len(ALPHABET) // PACKED + 1)]
    blanks = F.struct(
        F.array(*words).alias("counts"), F.lit(window * math.log2(window)).alias("total"), F.lit(0.0).alias("best")
    )
    return F.aggregate(bound(entering, moves), blanks, step, lambda acc: acc["best"])


def is_random(value: Column) -> Column:
    """Whether a candidate has a window above its class's entropy and is not on the allow-list."""
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | value.rlike(pattern)
    bits = (
        F.when(value.rlike(HEX_CLASS), HEX_BITS)
        .when(value.rlike(BASE32_CLASS), BASE32_BITS)
        .when(value.rlike(ONE_CASE_CLASS), ONE_CASE_BITS)
        .otherwise(WIDE_BITS)
    )
    return F.when(allowed, F.lit(False)).otherwise(top_entropy(value) >= bits)


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and four arrays of spans: ``assign``, ``access``, ``hex`` and ``entropy``.

    A span has ``kind``, ``start`` and ``end`` (code points, end exclusive) and
    ``value``.  Null and empty texts have none.  Long texts are scanned whole, and
    repeated rows each give a row.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id",
        spans(text, ASSIGN, "assign", 2, MIN_VALUE).alias("assign"),
        spans(text, ACCESS, "access").alias("access"),
        spans(text, HEX, "hex").alias("hex"),
        F.filter(spans(text, CANDIDATE, "entropy"), lambda s: is_random(s["value"])).alias("entropy"),
    )


def listed(*found: str) -> Column:
    """Spans as ``kind:start:end``, by start and then in the order of the arguments, joined by commas."""
    ranked = [
        F.transform(c, lambda s, n=n: F.struct(s["start"].alias("s"), F.lit(n).alias("n"), s["end"].alias("e"), s["kind"].alias("k")))
        for n, c in enumerate(found)
    ]
    return F.array_join(
        F.transform(F.array_sort(F.concat(*ranked)), lambda s: F.concat_ws(":", s["k"], s["s"], s["e"])), ","
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of secrets in all documents."""
    base = ("assign", "access", "hex")
    return find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(F.size(k).cast("long").alias(f"n_{k}") for k in base),
        F.sha2(listed(*base), 256).alias("base_sha256"),
        listed(*base, "entropy").alias("spans"),
    )
