"""Hard cases: long random strings, languages nobody labelled.  All keys below are made up."""

from __future__ import annotations

import math
import os
import random
import string
import time
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from wavecast.llm import language, secrets


def entropy(text: str, window: int = 20) -> float:
    def of(part: str) -> float:
        return -sum(n / window * math.log2(n / window) for n in Counter(part).values())

    return max(of(text[i:i + window]) for i in range(len(text) - window + 1))


def test_window_entropy_equals_a_plain_one_and_long_strings_end(spark):
    draw = random.Random(1)
    words = ["".join(draw.choice(letters) for _ in range(n)) for letters in ("ab1", string.hexdigits, string.ascii_letters + string.digits + "+/-_=") for n in (20, 21, 45, 300)]
    found = spark.createDataFrame([(w,) for w in words], "w string").select("w", secrets.best_window(F.col("w")).alias("bits")).collect()
    assert all(abs(r.bits - entropy(r.w)) < 1e-9 for r in found)
    image = "".join(draw.choices(string.ascii_letters + string.digits + "+/", k=300_000))
    began = time.time()
    rows = secrets.find_secrets(spark.createDataFrame([(1, f"see {image} end")], "doc_id long, text string")).collect()
    assert [(s.kind, s.start) for s in rows[0].spans] == [("entropy", 4)] and time.time() - began < 60


def test_languages_outside_the_fit_are_mostly_rejected(spark, data_dir):
    documents = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet")).where("lang IS NOT NULL AND text RLIKE '[a-z]'")
    model = language.fit(documents.where("lang <> 'es' AND doc_id % 2 = 0"))
    found = language.identify(documents.where("doc_id % 2 = 1"), model).groupBy(F.col("lang") == "es").agg(F.avg(F.col("rejected").cast("int"))).collect()
    rejected = dict(map(tuple, found))
    assert rejected[True] > 0.9 and rejected[False] < 0.03


def test_a_corpus_without_labels_is_kept(spark):
    documents = spark.createDataFrame([(1, "some words here", None, "s", 15), (2, None, None, None, None)], "doc_id long, text string, lang string, source string, n_chars int")
    assert corpus_pipeline.known_language(spark, documents, "").count() == 2
