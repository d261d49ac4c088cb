"""Finding personal data, and the words that give it away.

Addresses and numbers are found by pattern.  A word can reveal such an entity too:
a name that shares several texts with one phone number and stands hardly anywhere
else.  How much a word reveals is its pointwise mutual information with the
entity, over the corpus, as a share of the entity's information content.  Words
above a threshold are marked wherever they stand in a text with the entity, to be
replaced.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavecast.llm.common import saved, table
from wavecast.llm.components import components
from wavecast.llm.spans import by_start, listing, located, masked, matches

KINDS = ["email", "ip", "card", "phone"]
# Repetition is possessive, and runs are entered at their start only, so long runs take linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
IP_PARTS = r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])){3}$"
WORD = r"\p{L}[\p{L}\p{M}]{2,}+"
DISCLOSING = 0.9     # share of the entity's information that a word may not reach
FAMILIES = 3         # texts, without near copies of each other, that a word and an entity must share
NEAR_COPY = 80       # percentage of their different words that near copies share
BANDS, BAND = 8, 4   # bands of minimum hashes, and hashes in each, that bring near copies together


def luhn(number: Column) -> Column:
    """Whether a text of digits passes the Luhn check."""
    digits = F.transform(F.split(F.reverse(number), ""), lambda d: d.cast("int"))
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def valid(kind: str) -> Callable[[Column], Column]:
    """The condition that a span of this kind must meet."""
    def digits(span: Column) -> Column:
        return F.regexp_replace(span["found"], "[^0-9]", "")

    return {
        "email": lambda s: F.lit(True),
        "ip": lambda s: s["found"].rlike(IP_PARTS),
        "card": lambda s: F.when(F.length(digits(s)).between(16, 19), luhn(digits(s))).otherwise(F.lit(False)),
        "phone": lambda s: F.length(digits(s)).between(8, 15),
    }[kind]


def entities(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` (null becomes empty) and a column of spans for each kind."""
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    found = rows.select("*", *[matches(F.col("text"), PATTERNS[k]).alias(f"_{k}") for k in KINDS])
    return found.select("doc_id", "text", *[
        F.filter(located(k, F.col("text"), F.col(f"_{k}"), PATTERNS[k]), valid(k)).alias(k) for k in KINDS])


def distinct_words(text: Column) -> Column:
    return F.array_distinct(F.transform(matches(text, WORD), F.lower))


def families(words: DataFrame) -> DataFrame:
    """``text_key`` and ``family``, equal for near copies, of those texts that have any.

    Texts that agree in a band of minimum hashes are compared by all their words.
    """
    def least(seed: int) -> Column:
        return F.array_min(F.transform("words", lambda w: F.xxhash64(F.lit(seed), w)))

    bands = [F.xxhash64(F.lit(b), *[least(BAND * b + k) for k in range(BAND)]) for b in range(BANDS)]
    each = saved(words.select("text_key", F.explode(F.array(*bands)).alias("band")), "private-bands")
    firsts = each.groupBy("band").agg(F.min("text_key").alias("first"))
    pairs = each.join(firsts, "band").where("text_key <> first").select("text_key", "first").distinct()
    both = pairs.join(words, "text_key").join(words.select(F.col("text_key").alias("first"), F.col("words").alias("others")), "first")
    alike = 100 * F.size(F.array_intersect("words", "others")) >= NEAR_COPY * F.size(F.array_union("words", "others"))
    return components(both.where(alike).select(F.col("text_key").alias("a"), F.col("first").alias("b"))).select(
        F.col("node").alias("text_key"), F.col("component").alias("family"))


def disclosing_words(documents: DataFrame, found: DataFrame) -> DataFrame:
    """``text_key`` and ``revealing``: the words that reveal an entity of the text, by counts over all different texts.

    Copies of a text count once everywhere, so they neither hide nor reveal a word.
    Near copies share nearly all their words, so they count once towards FAMILIES.
    """
    names = F.array_distinct(F.transform("base", lambda e: F.concat_ws(":", e["kind"], e["found"])))
    holds = saved(found.where(F.size("base") > 0).select("text_key", F.explode(names).alias("entity")).distinct(), "private-entities")
    of_entity = holds.groupBy("entity").agg(F.count(F.lit(1)).alias("n_entity")).where(F.col("n_entity") >= FAMILIES)
    holds = saved(holds.join(of_entity, "entity"), "private-entities")
    # The parts of an address are no words beside it.
    plain = F.aggregate("base", F.col("text"), lambda t, e: F.replace(t, e["found"], F.lit(" ")))
    words = saved(found.where(F.size("base") > 0).join(holds.select("text_key").distinct(), "text_key", "left_semi")
                  .select("text_key", distinct_words(plain).alias("words")).dropDuplicates(["text_key"]), "private-words")
    holds = saved(holds.join(families(words), "text_key", "left").withColumn("family", F.coalesce("family", "text_key")), "private-families")
    known = holds.groupBy("entity").agg(F.countDistinct("family").alias("n")).where(F.col("n") >= FAMILIES).select("entity")
    pairs = saved(holds.join(known, "entity").join(words, "text_key").select("entity", "n_entity", "family", F.explode("words").alias("word"))
                  .groupBy("entity", "n_entity", "word").agg(F.count(F.lit(1)).alias("both"), F.countDistinct("family").alias("families"))
                  .where(F.col("families") >= FAMILIES), "private-words")
    texts = documents.select(F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    every = texts.select("text_key", F.explode(distinct_words(F.col("text"))).alias("word"))
    of_word = every.join(pairs.select("word").distinct(), "word").groupBy("word").agg(F.countDistinct("text_key").alias("n_word"))
    total = texts.agg(F.greatest(F.countDistinct("text_key"), F.lit(2)).alias("n"))
    information = F.log2(F.col("n") / F.col("n_entity"))
    mutual = F.log2(F.col("both") * F.col("n") / (F.col("n_word") * F.col("n_entity")))
    revealing = (pairs.join(of_word, "word").join(F.broadcast(total))
                 .where((information > 0) & (mutual >= DISCLOSING * information)).select("entity", "word"))
    return holds.join(revealing, "entity").groupBy("text_key").agg(F.collect_set("word").alias("revealing"))


def terms() -> Column:
    """Spans of all ``revealing`` words in ``text``, outside of the entities in ``base``."""
    forms = F.array_distinct(F.filter(matches(F.col("text"), WORD), lambda w: F.array_contains("revealing", F.lower(w))))
    pattern = F.when(F.size(forms) > 0, F.concat(
        F.lit(r"(?<!\p{L}\p{M}{0,9})(?:"), F.array_join(forms, "|"), F.lit(r")(?![\p{L}\p{M}])")))
    placed = located("term", F.col("text"), F.regexp_extract_all("text", pattern, F.lit(0)), pattern)
    return F.filter(placed, lambda s: ~F.exists("base", lambda e: (e["start"] < s["end"]) & (s["start"] < e["end"])))


def find_private(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, spans per kind, and ``spans``: all of them with disclosing words last.

    Every row gives one row; a null text counts as empty.  Only ``doc_id`` and
    ``text`` are read.
    """
    found = entities(documents)
    base = found.withColumn("base", F.concat(*KINDS)).withColumn("text_key", F.xxhash64("text"))
    revealing = saved(disclosing_words(documents, base), "private-words")
    return (base.join(revealing, "text_key", "left")
            .select("doc_id", "text", *KINDS, F.when(F.col("revealing").isNull(), F.col("base")).otherwise(F.concat("base", terms())).alias("spans")))


def without_private(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with each piece of personal data replaced by its kind in brackets."""
    return find_private(documents).select("doc_id", masked(F.col("text"), by_start(F.col("spans"), [*KINDS, "term"])).alias("text"))


def document_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts per kind, a digest of the patterns' finds, and all spans."""
    found = find_private(table(spark, folder, "documents"))
    return found.select(
        "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(listing(F.concat(*KINDS)), 256).alias("base_sha256"), listing(F.col("spans")).alias("spans"))
