"""Language identification by the nearest of several centroids per language.

A text becomes the TF-IDF vector of its hashed letter trigrams, of length one.
Each language is described by a few centroids, found by spherical k-means on
labelled texts.  The language of the most similar centroid is predicted.  A text
far further from it than labelled texts of the language are is rejected.  Short
texts hit few trigrams, which limits their similarity to any centroid by the root
of that number; the distance allowed grows accordingly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wavecast.llm.common import saved, slices, table

BUCKETS = 4096            # trigram hashes
CENTROIDS = 4             # per language
LEARN_FROM = 1000         # labelled texts per language, at most
REJECT_BELOW = 0.9        # share of the similarity that 99 in 100 labelled texts reach
USUAL_TRIGRAMS = 500      # different trigrams from which length no longer limits the similarity
UNKNOWN = "und"
_LETTERS = np.zeros(256, bool)  # bytes of letters: ASCII and every byte of longer characters
_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def trigrams(text: str) -> np.ndarray:
    """Counts of hashed byte trigrams of the lower-cased text; runs without letters count as one space."""
    raw = np.frombuffer(text.lower().encode(), np.uint8)
    letter = _LETTERS[raw]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    codes = np.where(letter, raw, 32)[keep].astype(np.uint32)
    codes = np.concatenate([[np.uint32(32)], codes, [np.uint32(32)]]).astype(np.uint32)
    grams = (codes[:-2] << 16) | (codes[1:-1] << 8) | codes[2:]
    return np.bincount((grams * np.uint32(2654435761)) >> np.uint32(20), minlength=BUCKETS)


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def unit(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Dampened counts times IDF, each row of length one (a row of zeros stays)."""
    rows = np.log1p(counts.astype(np.float32)) * idf
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def reachable(counts: np.ndarray) -> np.ndarray:
    """How similar to a centroid texts of few trigrams can be, as a share of what long texts reach."""
    return np.sqrt(np.minimum((counts > 0).sum(1) / USUAL_TRIGRAMS, 1))


def cluster(rows: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Centroids of length one by spherical k-means; the first is the mean's nearest row, others the furthest."""
    centres = rows[[int(np.argmax(rows @ rows.sum(0)))]]
    while len(centres) < min(k, len(rows)):
        centres = np.vstack([centres, rows[int(np.argmin((rows @ centres.T).max(1)))]])
    for _ in range(rounds):
        nearest = np.argmax(rows @ centres.T, axis=1)
        sums = np.stack([rows[nearest == c].sum(0) if (nearest == c).any() else centres[c] for c in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centres


class Model:
    """Centroids with their languages, the IDF weights and the lowest similarity to accept."""

    def __init__(self, idf: np.ndarray, centroids: np.ndarray, languages: list[str], floors: list[float]):
        self.idf, self.centroids, self.languages, self.floors = idf, centroids, languages, np.array(floors)

    def predict(self, texts: list[str | None]) -> list[tuple[str, float, bool]]:
        """Language, similarity and whether the text is rejected, for each text."""
        if not texts:
            return []
        known = [has_letter(t) for t in texts]
        if not self.languages:
            return [(UNKNOWN, 0.0, True)] * len(texts)
        counts = np.stack([trigrams(t if k else "") for t, k in zip(texts, known)])
        like = unit(counts, self.idf) @ self.centroids.T
        best = like.argmax(1)
        score = like[np.arange(len(texts)), best].clip(0, 1)
        far = score < self.floors[best] * reachable(counts)
        return [(self.languages[b], float(s), bool(f)) if k else (UNKNOWN, 0.0, True)
                for b, s, f, k in zip(best, score, far, known)]


def labelled_sample(labelled: DataFrame, per_language: int = LEARN_FROM) -> DataFrame:
    """About ``per_language`` texts of each language, chosen by a hash of the id.

    The share to take follows from the counts per language, so only that many
    rows are shuffled, however large a language is.
    """
    # Saved, the counts have a known size, so texts are not shuffled by language to meet them.
    counts = saved(labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")), "language-counts")
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    taken = labelled.join(counts, "lang").where(draw < F.lit(1.5 * per_language) / F.col("n"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id", F.lit("order")), "doc_id", F.xxhash64("text"))
    return taken.withColumn("_at", F.row_number().over(order)).where(F.col("_at") <= per_language).select("lang", "text")


def fit(labelled: DataFrame, per_language: int = LEARN_FROM, centroids: int = CENTROIDS) -> Model:
    """Learn centroids from ``doc_id``, ``text`` and ``lang``; rows without language or letters are left out.

    Only document frequencies and centroids reach the driver: a few vectors per language.
    """
    usable = labelled.where("lang IS NOT NULL AND text RLIKE '\\\\p{L}'").select("doc_id", "lang", "text")
    sample = saved(labelled_sample(usable, per_language), "language-sample")

    def frequencies(pdf: pd.DataFrame) -> pd.DataFrame:
        seen = sum((trigrams(t) > 0).astype(np.int64) for t in pdf["text"])
        return pd.DataFrame({"n": [len(pdf)], "seen": [seen.tolist()]})

    parts = sample.groupBy("lang").applyInPandas(frequencies, "n long, seen array<long>").collect()
    if not parts:
        return Model(np.zeros(BUCKETS, np.float32), np.zeros((0, BUCKETS), np.float32), [], [])
    total = sum(p["n"] for p in parts)
    idf = np.log((1 + total) / (1 + np.sum([p["seen"] for p in parts], axis=0))).astype(np.float32) + 0.1

    def centres(pdf: pd.DataFrame) -> pd.DataFrame:
        counts = np.stack([trigrams(t) for t in pdf["text"]])
        rows = unit(counts, idf)
        found = cluster(rows, centroids)
        # One half of the texts shows how similar texts are that centroids were not made from.
        other, half = (slice(1, None, 2), cluster(rows[::2], centroids)) if len(rows) > 1 else (slice(None), found)
        floor = REJECT_BELOW * float(np.quantile((rows[other] @ half.T).max(1) / reachable(counts[other]), 0.01))
        return pd.DataFrame({"lang": pdf["lang"].iloc[0], "floor": floor, "centre": [c.tolist() for c in found]})

    rows = sample.groupBy("lang").applyInPandas(centres, "lang string, floor double, centre array<float>").collect()
    rows.sort(key=lambda r: (r["lang"], r["centre"]))
    return Model(idf, np.array([r["centre"] for r in rows], np.float32), [r["lang"] for r in rows], [r["floor"] for r in rows])


def identify(documents: DataFrame, model: Model) -> DataFrame:
    """The input's columns with ``lang_pred``, ``score`` (0 to 1) and ``rejected``, from whole texts.

    Input columns with these names are replaced.  A text that is null or has no
    letter is ``und`` with score 0 and is rejected.  Repeated rows stay.
    """
    rows = documents.drop("lang_pred", "score", "rejected")
    schema = (rows.withColumn("lang_pred", F.lit("")).withColumn("score", F.lit(0.0)).withColumn("rejected", F.lit(True))).schema
    text_at = next(i for i, c in enumerate(rows.columns) if c.lower() == "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            lang, score, rejected = zip(*model.predict(batch.column(text_at).to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(lang), pa.array(score, pa.float64()), pa.array(rejected)],
                names=[*batch.schema.names, "lang_pred", "score", "rejected"])

    return rows.mapInArrow(run, schema)


def held_out(doc_id: str = "doc_id"):
    """True for the quarter of documents that training never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from the documents that are not held out."""
    documents = table(spark, folder, "documents")
    model = fit(documents.where(~held_out()))
    return identify(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")
