"""Finding credentials in texts: by pattern, and by how random a string looks.

Long strings that mix letters and digits are read through a sliding window.  The
window's character counts change by one in and one out at each step, and so does
its Shannon entropy.  Strings whose best window is as random as a key of their
character class would be are reported, unless an allow-list names them harmless.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavecast.llm.common import table
from wavecast.llm.spans import by_start, listing, located, masked, matches

KINDS = ["assign", "access", "hex"]
VALUE = r"[A-Za-z0-9+/_.=-]+"
PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""" + VALUE,
    "access": r"AKIA[A-Z0-9]{16,}+",
    "hex": r"(?<![0-9a-f])[0-9a-f]{24,}+",
    # Strings of 20 characters or more with a letter and a digit.
    "entropy": (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{20,}+"),
}
ASSIGNED = r"^[A-Za-z_]+[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)$"
WINDOW = 20
# Entropy in bits that a window must reach.  Of random windows, 99 in 100 reach it if drawn from the 16 hexadecimal
# digits, from the 36 letters of one case and digits, or from the 62 letters of both cases and digits.
LEAST_HEX, LEAST_ONE_CASE, LEAST_MIXED = 2.9, 3.4, 3.64
# A key inside a longer string, such as one behind a prefix and a separator.
RUN = r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])(?=[0-9]*+[A-Za-z])[A-Za-z0-9]{20,}+"
ALLOWED = (r"(?i)example|sample|dummy|placeholder|changeme|redacted|x{4}|0123456789|abcdefgh"
           r"|^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$|^[0-9]{4}-[0-9]{2}-[0-9]{2}")
_FIRST, _LAST, _NONE = ord("+"), ord("z"), ord("A")


def best_window(word: Column, window: int = WINDOW) -> Column:
    """Largest Shannon entropy, in bits, of ``window`` neighbouring characters (from + to z).

    The string is read once.  Each character enters the window and leaves it again, and only its own count changes.
    """
    weight = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 2)])
    codes = F.transform(F.split(word, ""), lambda c: F.ascii(c) - (_FIRST - 1))
    leaving = F.concat(F.array_repeat(F.lit(0), window), F.transform(F.slice(codes, F.lit(1), F.greatest(F.size(codes) - window, F.lit(0))), lambda c: -c))
    changes = F.flatten(F.zip_with(codes, leaving, lambda new, old: F.array(old, new)))

    def step(s: Column, change: Column) -> Column:
        place, by = F.abs(change), F.signum(change).cast("int")
        n = F.ascii(F.substring(s["counts"], place, F.lit(1))) - _NONE
        weights = s["weights"] + F.get(weight, n + by) - F.get(weight, n)
        size = s["size"] + by
        return F.when(change == 0, s).otherwise(F.struct(
            F.overlay(s["counts"], F.char(n + by + _NONE), place, F.lit(1)).alias("counts"), weights.alias("weights"), size.alias("size"),
            F.when(size == window, F.greatest(s["best"], F.lit(math.log2(window)) - weights / window)).otherwise(s["best"]).alias("best")))

    # A count per character, written as a character itself, so that a step copies 80 bytes at most.
    start = F.struct(F.lit(chr(_NONE) * (_LAST - _FIRST + 1)).alias("counts"), F.lit(0.0).alias("weights"), F.lit(0).alias("size"), F.lit(0.0).alias("best"))
    return F.aggregate(changes, start, step, lambda s: s["best"])


def looks_random(word: Column) -> Column:
    """Whether the string, or a run of letters and digits in it, is as random as a key of its characters.

    Words joined by separators are less random than keys of both cases, but not
    than those of one case; so only runs without separators count as one case.
    """
    def random(part: Column) -> Column:
        least = (F.when(part.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$"), LEAST_HEX)
                 .when(part.rlike("^(?:[0-9a-z]+|[0-9A-Z]+)$"), LEAST_ONE_CASE).otherwise(LEAST_MIXED))
        return best_window(part) >= least

    parts = F.array_union(F.array(word), matches(word, RUN))
    return F.when(word.rlike(ALLOWED), F.lit(False)).otherwise(F.exists(parts, random))


def find_secrets(documents: DataFrame) -> DataFrame:
    """The input's columns, a column of spans for each kind, and ``spans``: all of them by start.

    Columns of the input named ``assign``, ``access``, ``hex``, ``entropy`` or
    ``spans`` are replaced.  A null text has no secrets; every row gives one row.
    """
    kinds = [*KINDS, "entropy"]
    rows = documents.drop(*kinds, "spans")
    text = F.coalesce("text", F.lit(""))
    keep = {
        "assign": lambda s: F.length(F.regexp_extract(s["found"], ASSIGNED, 1)) >= 6,
        "access": lambda s: F.lit(True),
        "hex": lambda s: F.lit(True),
        "entropy": lambda s: looks_random(s["found"]),
    }
    found = rows.select("*", *[matches(text, PATTERNS[k]).alias(f"_found_{k}") for k in kinds])
    spans = found.select(*rows.columns, *[
        F.filter(located(k, text, F.col(f"_found_{k}"), PATTERNS[k]), keep[k]).alias(k) for k in kinds])
    return spans.withColumn("spans", by_start(F.concat(*kinds), kinds))


def without_secrets(documents: DataFrame) -> DataFrame:
    """The same rows and columns, with each secret in ``text`` replaced by its kind in brackets."""
    found = find_secrets(documents)
    return found.withColumn("text", masked(F.col("text"), F.col("spans"))).select(*documents.columns)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts per kind, a digest of the patterns' finds, and all spans."""
    found = find_secrets(table(spark, folder, "documents").select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    return found.select(
        "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(listing(by_start(F.concat(*KINDS), KINDS)), 256).alias("base_sha256"), listing(F.col("spans")).alias("spans"))
