"""Fingerprints of documents that similar texts have largely in common.

Only terms that are neither common nor rare count: those whose inverse document
frequency lies in a band.  Many random subsets are drawn from this lexicon, with
shares from an eighth down to a two-thousandth of it.  For each subset the distinct
terms that a text has in it are hashed as one set.  An edit changes only the
hashes of subsets that hold a changed term, so long texts still agree in the small
subsets and short ones in the large.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from wavecast.llm.words import Words, byte_kinds, mixed, text_blocks

LOWEST_IDF = math.log(10)     # a term that more than a tenth of the texts have says little
HIGHEST_IDF = math.log(5000)  # bounds the lexicon to 5,000 times the distinct terms of a mean text
SUBSETS = 64                  # of each size, as many as a number has bits
SIZES = 5                     # each a quarter of the one before
HELD_TERMS = 1 << 21
_KINDS = byte_kinds(bytes(b for b in range(128) if not (48 <= b < 58 or 65 <= b < 91 or 97 <= b < 123)))


def distinct_terms(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct terms of each text, and the position of the text they are from."""
    words = Words(texts, _KINDS)
    order = np.argsort(words.hashes, kind="stable")
    text, hashes = words.text[order], words.hashes[order]
    new = np.ones(len(order), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], text[new]


def lexicon(documents: DataFrame, lowest: float = LOWEST_IDF, highest: float = HIGHEST_IDF) -> np.ndarray:
    """Hashes of the terms of ``text`` whose inverse document frequency, ln(texts / texts with the term), lies in the band."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def summed() -> pa.RecordBatch:
            terms, counts = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(counts, pa.int64())], names=["term", "n"])

        for batch in text_blocks(batches):
            held.append(distinct_terms(batch["text"].to_pylist())[0])
            size += len(held[-1])
            if size > HELD_TERMS:
                yield summed()
                held, size = [], 0
        if size:
            yield summed()

    texts = documents.select(F.col("text").cast("string").alias("text"))
    total = texts.count()
    often = (texts.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
             .where(F.col("n").between(total * math.exp(-highest), total * math.exp(-lowest))))
    return np.sort(often.select("term").toArrow()["term"].to_numpy().view(np.uint64))


def _coins(hashes: np.ndarray, number: int) -> np.ndarray:
    """64 random bits per hash, different for each ``number``."""
    return mixed(mixed(hashes ^ np.uint64((2 * number + 1) * 0x9E3779B97F4A7C15 % (1 << 64))))


def subset_hashes(texts: list[str | None], terms: np.ndarray) -> np.ndarray:
    """A row per text with a byte per subset; 0 where the text has no term of it."""
    hashes, text = distinct_terms(texts)
    place = np.searchsorted(terms, hashes)
    place[place == len(terms)] = 0
    known = terms[place] == hashes if len(terms) else np.zeros(len(hashes), bool)
    known |= np.bincount(text[known], minlength=len(texts))[text] == 0  # texts with no term of the lexicon use all of theirs
    hashes, text = hashes[known], text[known]
    sums = np.zeros((SIZES, len(texts) * SUBSETS), np.uint64)
    for start in range(0, len(hashes), 1 << 15):
        drawn = hashes[start:start + (1 << 15)]
        # The subsets of each term, a bit for each.
        members = _coins(drawn, 0) & _coins(drawn, 1) & _coins(drawn, 2)
        places = np.flatnonzero(np.unpackbits(members.view(np.uint8), bitorder="little").view(bool))
        term, subset = places >> 6, (places & 63).astype(np.uint64)
        for size in range(SIZES):
            if size:
                members &= _coins(drawn, 2 * size + 1) & _coins(drawn, 2 * size + 2)
                inside = (members[term] >> subset) & np.uint64(1) == 1
                term, subset = term[inside], subset[inside]
            np.add.at(sums[size], text[start + term] * SUBSETS + subset.astype(np.int64), drawn[term])
    found = np.where(sums == 0, 0, mixed(sums) % np.uint64(255) + np.uint64(1)).astype(np.uint8)
    return found.reshape(SIZES, len(texts), SUBSETS).transpose(1, 0, 2).reshape(len(texts), -1)


def fingerprints(rows: DataFrame, terms: np.ndarray, columns: dict[str, str] | None = None, near: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """``rows`` with the fingerprint of each text column of ``columns`` in place of the text.

    ``columns`` maps text columns to the names of their fingerprints, by default
    ``text`` to ``fingerprint``.  ``near`` names columns for the likeness of two of the texts.
    Other columns of all these names are replaced.  Equal texts have equal fingerprints.  A
    missing text counts as empty; the fingerprint of a text without terms is all zeros.
    """
    columns, near = columns or {"text": "fingerprint"}, near or {}
    texts = list(dict.fromkeys([*columns, *(c for pair in near.values() for c in pair)]))
    kept = [f for f in rows.schema.fields if f.name not in {*texts, *columns.values(), *near}]
    shared = rows.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, texts[0]):
            given = [["" if t is None else t for t in batch[c].to_pylist()] for c in texts]
            once = list(dict.fromkeys(t for column in given for t in column))
            prints = dict(zip(once, (h.tobytes().hex() for h in subset_hashes(once, shared.value))))
            of = {c: [prints[t] for t in column] for c, column in zip(texts, given)}
            yield pa.RecordBatch.from_arrays(
                [*(batch[f.name] for f in kept), *(pa.array(of[c], pa.string()) for c in columns), *(pa.array(likeness(of[a], of[b]), pa.float64()) for a, b in near.values())],
                names=[*(f.name for f in kept), *columns.values(), *near])

    made = [*(StructField(c, StringType()) for c in columns.values()), *(StructField(c, DoubleType()) for c in near)]
    return (rows.select(*(F.col(f"`{f.name}`") for f in kept), *(F.col(f"`{c}`").cast("string").alias(c) for c in texts))
            .mapInArrow(run, StructType([*kept, *made])))


def likeness(some: list[str], others: list[str]) -> np.ndarray:
    """How alike fingerprints are, pair by pair, from 0 to 1.

    This is the share of equal hashes among the smallest subsets of which a quarter hold a
    term of either text.  It comes near the share of terms that the texts have in common.
    """
    a, b = (np.frombuffer(bytes.fromhex("".join(x)), np.uint8).reshape(len(x), SIZES, SUBSETS) for x in (some, others))
    used = (a > 0) | (b > 0)
    n = used.sum(2)
    enough = n >= SUBSETS // 4
    size = np.where(enough.any(1), SIZES - 1 - np.argmax(enough[:, ::-1], 1), 0)[:, None]
    same = np.take_along_axis(((a == b) & used).sum(2), size, 1)[:, 0]
    n = np.take_along_axis(n, size, 1)[:, 0]
    return np.where(n > 0, same / np.maximum(n, 1), (a == b).all((1, 2)))
