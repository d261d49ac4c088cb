"""Places of pattern matches in texts, as column expressions.

A span is a struct of ``kind``, ``start`` and ``end`` (code points, end exclusive)
and ``found``, the matched text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<kind:string,start:int,end:int,found:string>>"


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches of a Java pattern, as texts."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def located(kind: str, text: Column, found: Column, pattern: str) -> Column:
    """Spans of ``found``, the matches of ``pattern`` in ``text``.

    The text between matches, from the same pattern, gives the distances.  It is
    only worked out where there are matches.
    """
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    steps = F.zip_with(gaps, found, lambda gap, m: F.struct(F.char_length(gap).alias("gap"), F.char_length(m).alias("n"), m.alias("m")))
    nothing = F.array().cast(SPAN)
    placed = F.aggregate(
        steps,
        F.struct(F.lit(0).alias("at"), nothing.alias("out")),
        lambda s, x: F.struct(
            (s["at"] + x["gap"] + x["n"]).alias("at"),
            F.concat(s["out"], F.array(F.struct(
                F.lit(kind).alias("kind"), (s["at"] + x["gap"]).alias("start"), (s["at"] + x["gap"] + x["n"]).alias("end"),
                x["m"].alias("found")))).cast(SPAN).alias("out")),
        lambda s: s["out"])
    return F.when(F.size(found) > 0, placed).otherwise(nothing)


def listing(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def by_start(spans: Column, kinds: list[str]) -> Column:
    """Spans in order of their start, then of ``kinds``."""
    rank = F.array(*map(F.lit, kinds))
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("at"), F.array_position(rank, s["kind"]).alias("k"), s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda x: x["span"])


def masked(text: Column, spans: Column) -> Column:
    """The text with each span, in order of start, replaced by its kind in brackets; overlapping ones share the first."""
    done = F.aggregate(
        spans,
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda s, x: F.struct(
            F.greatest(s["at"], x["end"]).alias("at"),
            F.when(x["start"] >= s["at"], F.concat(s["out"], F.substring(text, s["at"] + 1, x["start"] - s["at"]),
                                                   F.lit("["), F.upper(x["kind"]), F.lit("]"))).otherwise(s["out"]).alias("out")),
        lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.char_length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)
