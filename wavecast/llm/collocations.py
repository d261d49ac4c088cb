"""Word phrases that occur together far more often than their parts would by chance.

1. Words and word pairs are counted by a hash of so many bits.  Where all that
   share a hash are rare together, each is, and no phrase holding one can be frequent.
   Texts are cut at rare pairs, and phrases of all lengths in the rest are counted in the same way.
2. Texts are cut again, at what that showed to be rare.  What is left goes into an FM-index per shard of
   texts: the Burrows-Wheeler transform of its word ids, sorted as deep as the
   longest phrase.  Extending all its intervals to the left word by word gives every
   phrase with its count; an interval's own parts are the phrase's extensions to
   the right.
3. The counts are summed over shards, and each phrase is scored by its weakest cut.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wavecast.llm.common import saved, table
from wavecast.llm.words import Words, byte_kinds, mixed, text_blocks

LEAST = 100               # occurrences of a phrase
LONGEST = 5               # words of a phrase
BEST = 2000               # phrases reported per language
UNKNOWN = "und"
SHARD_WORDS = 1 << 21     # held by a task at a time
PART_BITS = 18            # hash counters of a task that sums them
MOST_BITS = 30            # of a hash: every task then reads 128 MB of marks.  Fewer marks let more rare phrases be counted, but none is lost
_KINDS = byte_kinds(b" \t", b".,;:!?\n\x0b\x0c\r")


class Marks:
    """A bit for each value that the first ``bits`` bits of a key can have, packed by eight."""

    def __init__(self, marks: np.ndarray, bits: int):
        self.marks, self.bits = marks, bits

    def has(self, keys: np.ndarray) -> np.ndarray:
        slots = keys >> np.uint64(64 - self.bits)
        return (self.marks[slots >> np.uint64(3)] >> (7 - (slots & np.uint64(7))).astype(np.uint8)) & 1 == 1


class KeyedWords(Words):
    """Words of a batch of ``lang`` and ``text`` with ``keys`` that differ between languages.

    ``pairs`` has the key of each word with the next, ``paired`` whether both are in one piece.
    """

    def __init__(self, batch: pa.RecordBatch):
        super().__init__(batch["text"].to_pylist(), _KINDS)
        self.langs = [UNKNOWN if x is None else x for x in batch["lang"].to_pylist()]
        salts = np.array([xxhash.xxh3_64_intdigest(x) for x in self.langs], np.uint64)
        self.keys = np.maximum(mixed(self.hashes + salts[self.text]), 1)
        self.paired = self.piece[1:] == self.piece[:-1]
        self.pairs = longer(self.keys[:-1], self.keys[1:])

    def bound(self, marks: Marks) -> np.ndarray:
        """Whether each word may form a frequent phrase with the next."""
        often = marks.has(self.keys)
        bound = self.paired & often[1:] & often[:-1]
        bound[bound] = marks.has(self.pairs[bound])
        return bound

    def phrase_keys(self, marks: Marks, longest: int) -> Iterator[np.ndarray]:
        """Keys of all phrases of 1 to ``longest`` words that hold no rare pair."""
        bound = self.bound(marks)
        yield self.keys[np.append(False, bound) | np.append(bound, False)]
        keys, whole = self.pairs, bound
        yield keys[whole]
        for size in range(3, longest + 1):
            whole = whole[:-1] & bound[size - 2:]
            keys = longer(keys[:-1], self.keys[size - 1:])
            yield keys[whole]


def longer(phrases: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Keys of ``phrases`` with one word more each."""
    return mixed(phrases * np.uint64(3) + words)


def frequent_hashes(documents: DataFrame, keys_of: Callable[[KeyedWords], Iterable[np.ndarray]], least: int, bits: int) -> Marks:
    """Marks for the hashes that the keys of all batches reach ``least`` times together."""
    part_bits = min(PART_BITS, bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def summed() -> pa.RecordBatch:
            slots, counts = np.unique(np.concatenate(held), return_counts=True)
            edges = np.searchsorted(slots, np.arange((1 << (bits - part_bits)) + 1) << part_bits)
            rows = [(part, slots[a:b].astype(np.uint32).tobytes(), counts[a:b].astype(np.uint32).tobytes())
                    for part, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["part", "slots", "counts"])

        for batch in text_blocks(batches):
            for keys in keys_of(KeyedWords(batch)):
                held.append((keys >> np.uint64(64 - bits)).astype(np.uint32))
                size += len(keys)
            if size > 2 * SHARD_WORDS:
                yield summed()
                held, size = [], 0
        if size:
            yield summed()

    def mark(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(1 << part_bits, np.int64)
        for slots, counts in zip(rows["slots"], rows["counts"]):
            total[np.frombuffer(slots, np.uint32) & ((1 << part_bits) - 1)] += np.frombuffer(counts, np.uint32)
        return pd.DataFrame({"part": rows["part"][:1], "marks": [np.packbits(total >= least).tobytes()]})

    marks = np.zeros((1 << bits) // 8, np.uint8)
    size = (1 << part_bits) // 8
    for row in documents.mapInArrow(count, "part long, slots binary, counts binary").groupBy("part").applyInPandas(mark, "part long, marks binary").collect():
        marks[row.part * size:(row.part + 1) * size] = np.frombuffer(row.marks, np.uint8)
    return Marks(marks, bits)


class PhraseIndex:
    """An FM-index of word ids, in which 0 stands between pieces and at the end.

    ``suffixes`` are sorted by their first ``depth`` words only, which keeps the
    intervals of phrases up to this length exact.
    """

    def __init__(self, ids: np.ndarray, depth: int):
        ranks, known, self.depth = ids, 1, depth
        while known < depth:
            step = min(known, depth - known)
            ranks = np.unique(ranks * (ranks.max() + 1) + np.roll(ranks, -step), return_inverse=True)[1]
            known += step
        self.suffixes = np.argsort(ranks, kind="stable")
        self.first = ids[self.suffixes]
        #: For each row the one whose text begins a word later: the inverse of the last-to-first mapping.
        self.later = np.argsort(ids[self.suffixes - 1], kind="stable")

    def phrases(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For 2 to ``depth`` words: their number, a place of each phrase in the ids, and its count."""
        change = np.diff(self.first, prepend=-1) != 0
        whole, interval = self.first != 0, np.cumsum(change)
        for size in range(2, self.depth + 1):
            whole, interval = (self.first != 0) & whole[self.later], interval[self.later]
            edges = np.flatnonzero(change | (np.diff(interval, prepend=-1) != 0))
            counts = np.diff(edges, append=len(interval))
            interval = np.repeat(np.arange(len(edges)), counts)
            kept = whole[edges]
            yield size, self.suffixes[edges[kept]], counts[kept]


def count_phrases(documents: DataFrame, marks: Marks, longest: int) -> DataFrame:
    """``lang``, ``phrase``, ``n_words`` and ``n`` per shard of texts, for words and phrases that may be frequent.

    A row without a phrase counts all words of a language.
    """
    shared = documents.sparkSession.sparkContext.broadcast(marks)

    class Shard:
        def __init__(self):
            self.totals, self.words, self.singles, self.runs, self.size = {}, {}, [], [], 0

        def add(self, words: KeyedWords) -> None:
            for lang, n in zip(words.langs, words.counts.tolist()):
                self.totals[lang] = self.totals.get(lang, 0) + n
            often = shared.value.has(words.keys)
            keys, at, counts = np.unique(words.keys[often], return_index=True, return_counts=True)
            self.singles.append((keys, counts))
            new = np.array([k not in self.words for k in keys.tolist()], bool)
            at = np.flatnonzero(often)[at[new]]
            self.words.update(zip(keys[new].tolist(), zip([words.langs[t] for t in words.text[at].tolist()], words.spelled(at))))
            bound = words.bound(shared.value)
            before, after = np.append(False, bound), np.append(bound, False)
            kept = before | after
            ends = np.cumsum(~after[kept])
            run = np.zeros(kept.sum() + (ends[-1] if len(ends) else 0), np.uint64)
            run[np.arange(len(ends)) + ends - ~after[kept]] = words.keys[kept]
            self.runs.append(run)
            self.size += len(words)

        def rows(self) -> Iterator[pa.RecordBatch]:
            yield batch(list(self.totals), [None] * len(self.totals), 0, list(self.totals.values()))
            keys, place = np.unique(np.concatenate([k for k, _ in self.singles]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([c for _, c in self.singles])).astype(np.int64)
            yield batch(*zip(*map(self.words.get, keys.tolist())), 1, counts) if len(keys) else batch([], [], 1, [])
            keys, ids = np.unique(np.concatenate([np.zeros(1, np.uint64), *self.runs]), return_inverse=True)
            langs, spelled = zip((None, None), *map(self.words.get, keys[1:].tolist()))
            spelled = np.array(spelled, object)
            langs = np.array(langs, object)
            for size, at, counts in PhraseIndex(np.append(ids, 0), longest).phrases():
                phrase = keys[ids[at]]
                for k in range(1, size):
                    phrase = longer(phrase, keys[ids[at + k]])
                often = np.flatnonzero(shared.value.has(phrase))
                for some in np.array_split(often, 1 + len(often) // 50_000):
                    columns = [spelled[ids[at[some] + k]] for k in range(size)]
                    yield batch(langs[ids[at[some]]], list(map(" ".join, zip(*columns))), size, counts[some])

    def batch(langs, phrases, size: int, counts) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(phrases, pa.string()),
                                           pa.array(np.full(len(langs), size), pa.int32()), pa.array(counts, pa.int64())],
                                          names=["lang", "phrase", "n_words", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = Shard()
        for some in text_blocks(batches):
            shard.add(KeyedWords(some))
            if shard.size > SHARD_WORDS:
                yield from shard.rows()
                shard = Shard()
        if shard.totals:
            yield from shard.rows()

    return documents.mapInArrow(run, "lang string, phrase string, n_words int, n long")


def frequent_phrases(documents: DataFrame, least: int = LEAST, longest: int = LONGEST) -> DataFrame:
    """``lang``, ``phrase``, ``n_words`` and ``n`` of all phrases and single words that occur ``least`` times.

    Punctuation and line ends part the pieces that phrases lie in; overlapping
    occurrences count.  A missing ``lang`` is its own language, ``und``; a missing
    text is empty.  A row without a phrase has all words of the language.
    """
    texts = documents.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(max(12, math.ceil(math.log2(max(size, 1) / 64))), MOST_BITS)
    pairs = frequent_hashes(texts, lambda words: (words.keys, words.pairs[words.paired]), least, bits)
    shared = documents.sparkSession.sparkContext.broadcast(pairs)
    phrases = frequent_hashes(texts, lambda words: words.phrase_keys(shared.value, longest), least, bits)
    counts = count_phrases(texts, phrases, longest)
    return saved(counts.groupBy("lang", "phrase", "n_words").agg(F.sum("n").alias("n")).where(F.col("phrase").isNull() | (F.col("n") >= least)), "phrases")


def collocations(documents: DataFrame, least: int = LEAST, longest: int = LONGEST, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    A phrase that occurs ``a`` times, cut into parts that occur ``l`` and ``r`` times
    among ``n`` words, scores 1000 * a * n / (l * r), rounded down; its weakest cut
    counts.  Phrases that only occur inside one longer phrase are left out.
    """
    counted = frequent_phrases(documents, least, longest)
    known = counted.where("phrase IS NOT NULL")
    part = known.select("lang", F.col("phrase").alias("part"), F.col("n").alias("part_n"))
    phrases = known.where("n_words > 1").withColumn("words", F.split("phrase", " "))
    # One word more is enough: a longer phrase that occurs as often has such a one inside.
    inside = (phrases.where("n_words > 2").select("lang", "n", F.explode(F.array(
        F.expr("array_join(slice(words, 1, n_words - 1), ' ')"), F.expr("array_join(slice(words, 2, n_words - 1), ' ')"))).alias("phrase"))
        .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    cuts = (phrases.join(inside, ["lang", "phrase"], "left").where("longer IS NULL OR longer < n")
            .withColumn("k", F.explode(F.expr("sequence(1, n_words - 1)")))
            .select("lang", "phrase", F.col("n").alias("a"), "k", F.expr("array_join(slice(words, 1, k), ' ')").alias("first"),
                    F.expr("array_join(slice(words, k + 1, n_words - k), ' ')").alias("rest")))
    exact = "CAST({} AS DECIMAL(19, 0))".format
    scored = (cuts.join(part.toDF("lang", "first", "l"), ["lang", "first"]).join(part.toDF("lang", "rest", "r"), ["lang", "rest"])
              .join(counted.where("phrase IS NULL").selectExpr("lang", "n"), "lang")
              .withColumn("score", F.expr(f"({exact('1000 * a')} * {exact('n')}) div ({exact('l')} * {exact('r')})"))
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two to five words in each language of the documents."""
    return collocations(table(spark, folder, "documents"))
