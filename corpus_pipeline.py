"""Turns raw documents into token ids for training, in five stages.

Each stage reads what the one before it kept, from a table in the shared folder:
documents of no known language go, one document of each group of near-duplicates
stays, secrets are blanked out, sources are mixed to flatter shares, and the rest
is encoded.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavecast.llm import byte_bpe, language, mixing, secrets, similar_texts
from wavecast.llm.common import saved, table, tokenizer_file

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Near-duplicates share this percentage of their runs of so many words; a copy with a fifth of new text is one.
COPY_WORDS, COPY_PERCENT = 5, 80


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is close to a language of the labelled ones; a missing ``lang`` is filled in.

    Without any labelled text there is no language to know, and all documents stay.
    """
    model = language.fit(docs)
    if not model.languages:
        return docs.select(*COLUMNS)
    found = language.identify(docs, model)
    return found.where(~F.col("rejected")).withColumn("lang", F.coalesce("lang", "lang_pred")).select(*COLUMNS)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of similar documents the one with the smallest id; documents without an id stay.

    Of rows that share an id one stays; only such rows are shuffled with their texts.
    """
    groups = similar_texts.similar_groups(docs, words=COPY_WORDS, percent=COPY_PERCENT)
    kept = saved(groups.where("doc_id = component_id").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")), "kept-documents")
    once = docs.join(kept.where("n = 1"), "doc_id", "left_semi")
    again = docs.join(kept.where("n > 1"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return once.unionByName(again).unionByName(docs.where("doc_id IS NULL")).select(*COLUMNS)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced by their kind in brackets."""
    return secrets.without_secrets(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*COLUMNS)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample in which large sources, languages and topics weigh less than before."""
    return mixing.mix(docs).where("_mix.taken").select(*COLUMNS)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their token ids and the number of these."""
    ids = byte_bpe.encode(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return ids.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("known_language", known_language),
    ("one_of_each_group", one_of_each_group),
    ("without_secrets", without_secrets),
    ("mixed_sources", mixed_sources),
    ("encoded", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the table ``documents`` of a folder."""
    docs = table(spark, sf_dir, "documents").select(*COLUMNS)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
