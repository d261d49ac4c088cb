"""Mixing sources, languages and topics to target shares of tokens.

Iterative proportional fitting rakes one weight per (source, language, topic)
cell until the weighted tokens of each source, language and topic meet their
targets.  Documents are then sampled with a probability in proportion to their
cell's weight, scaled so that a given share of all tokens is kept.  Cells that are
too small for their weight are kept in full.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wavecast.llm.common import in_few_tasks, saved, table

MARGINS = ["source", "language", "topic"]
FLATTEN = 0.9       # targets are the present shares to this power: below 1, large ones give way to small ones
KEPT = 0.9          # share of all tokens that the sample keeps
ROUNDS = 20
ROUNDS_A_STEP = 4   # between looks at the distance
CLOSE = 0.001       # relative distance of any margin from its target at which raking stops
NONE = "(none)"
BYTES_A_TOKEN = 4
WORD_GAP = r"[\x00-@\[-`{-\x7F]+"
TOPICS = 16         # per language
WIDEST = 0.001      # share of a language's words that a topic word may make up


def n_tokens(text: Column) -> Column:
    """About how many tokens a text has: one per four bytes, which holds for scripts with and without spaces."""
    return F.ceil(F.octet_length(F.coalesce(text, F.lit(""))) / BYTES_A_TOKEN).cast("long")


def words(text: Column) -> Column:
    """The runs between ASCII signs, digits and spaces; an empty one can come first or last."""
    return F.split(text, WORD_GAP)


def topic_words(documents: DataFrame, most: int = TOPICS, widest: float = WIDEST) -> DataFrame:
    """One row per ``language``: its ``topics``, each named by its word, commonest first.

    ``documents`` have ``language`` and ``text`` in lower case.  A topic word is one of
    the ``most`` commonest words that make up at most the share ``widest`` of all words
    of the language, so words that every text needs name no topic.  All texts are counted.
    """
    each = documents.select("language", F.explode(words(F.col("text"))).alias("word")).where("word != ''")
    counts = saved(each.groupBy("language", "word").agg(F.count(F.lit(1)).alias("n")), "mix-words")
    sizes = counts.groupBy("language").agg(F.sum("n").alias("words"))
    order = Window.partitionBy("language").orderBy(F.desc("n"), "word")
    first = counts.join(sizes, "language").where(F.col("n") <= F.col("words") * widest).withColumn("nth", F.row_number().over(order)).where(
        F.col("nth") <= most)
    return first.groupBy("language").agg(F.array_sort(F.collect_list(F.struct("nth", "word"))).getField("word").alias("topics"))


def text_topic(text: Column, topics: Column) -> Column:
    """The topic word that a text in lower case uses most, the commoner one of equals; a text without any has no topic."""
    def uses(word: Column, nth: Column) -> Column:
        start = F.concat(F.lit(" "), word)
        times = (F.char_length(text) - F.char_length(F.replace(text, start, F.lit("")))) / F.char_length(start)
        return F.struct(times.alias("times"), (-nth).alias("nth"), word.alias("word"))

    return F.coalesce(F.array_max(F.transform(F.array_intersect(topics, words(text)), uses))["word"], F.lit(NONE))


def with_cells(documents: DataFrame, language: str = "lang", seed: int = 7) -> DataFrame:
    """Each document as ``_row``, a struct of the input's columns, with ``_cell``: its margins, tokens and random draw.

    A missing source or language is a value of its own.  The draw is a hash of
    ``seed``, the id and the text, so it repeats, and rows that are equal share it.
    """
    def label(column: str) -> Column:
        return F.coalesce(F.col(column).cast("string"), F.lit(NONE))

    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 52)) / F.lit(float(1 << 52))
    rows = documents.select(F.struct(*documents.columns).alias("_row"), label("source").alias("source"), label(language).alias("language"),
                            F.lower("text").alias("text"), n_tokens(F.col("text")).alias("tokens"), draw.alias("draw"))
    topics = saved(topic_words(rows), "mix-topics")
    cell = F.struct("source", "language", text_topic(F.col("text"), F.col("topics")).alias("topic"), "tokens", "draw")
    return rows.join(topics, "language", "left").select("_row", cell.alias("_cell"))


def present_targets(sizes: DataFrame, margin: str, power: float = FLATTEN) -> DataFrame:
    """Each value's share of tokens to ``power``; shares need not add up to one."""
    return sizes.groupBy(F.col(margin).alias("value")).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("share"))


def rake(sizes: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """``sizes`` (one row per cell, with ``tokens``) with ``weight``, so that weighted tokens meet all targets.

    ``targets`` gives ``value`` and ``share`` for each margin.  Shares are scaled to
    the values present; values without a target, or cells without tokens, get weight 0.
    Margins that contradict each other end after ROUNDS with a warning and the last one met.
    """
    n = sizes.count()
    sizes = in_few_tasks(sizes, n)
    total = sizes.agg(F.sum("tokens").cast("double").alias("total"))
    weighted = sizes.withColumn("weight", (F.col("tokens") > 0).cast("double"))
    for margin, shares in targets.items():
        present = shares.join(sizes.where("tokens > 0").select(F.col(margin).alias("value")).distinct(), "value")
        whole = present.agg(F.sum("share").alias("whole"))
        goals = present.join(F.broadcast(whole)).join(F.broadcast(total)).select(
            F.col("value").alias(margin), (F.col("share") / F.col("whole") * F.col("total")).alias(f"goal_{margin}"))
        weighted = weighted.join(goals, margin, "left")
    weighted = saved(weighted, "mix-targets")
    for _ in range(0, ROUNDS, ROUNDS_A_STEP):
        weighted = in_few_tasks(weighted, n)
        for _ in range(ROUNDS_A_STEP):
            distance = F.lit(0.0)
            for margin in targets:
                now = F.sum(F.col("weight") * F.col("tokens")).over(Window.partitionBy(margin))
                weighted = weighted.withColumn("now", now).withColumn(
                    "by", F.when(F.col("now") > 0, F.coalesce(f"goal_{margin}", F.lit(0.0)) / F.col("now")).otherwise(0.0)).select(
                    *sizes.columns, *[f"goal_{m}" for m in targets], (F.col("weight") * F.col("by")).alias("weight"),
                    F.when(F.col("weight") * F.col("by") > 0, F.greatest(distance, F.abs(F.col("by") - 1))).otherwise(0.0).alias("distance"))
                distance = F.col("distance")
        weighted = saved(weighted, "mix-weights")
        if (weighted.agg(F.max("distance")).first()[0] or 0.0) < CLOSE:
            break
        weighted = weighted.drop("distance")
    else:
        warnings.warn(f"after {ROUNDS} rounds some token shares are still further than {CLOSE:.1%} from their targets", stacklevel=2)
    return weighted.select(*sizes.columns, "weight")


def scale(weights: DataFrame, kept: float) -> float:
    """The factor by which ``min(1, factor * weight)`` keeps the share ``kept`` of all tokens.

    If cells of weight 0 leave less than that, all others are kept in full.
    Newton's method: the tokens kept are concave and linear in pieces, so it
    climbs to the factor and ends there.
    """
    tokens, weight = F.col("tokens").cast("double"), F.col("weight")
    total = weights.agg(F.sum(tokens)).first()[0] or 0.0
    factor = 0.0
    while True:
        full = weight * F.lit(factor) >= 1
        whole, rest = weights.agg(F.sum(F.when(full, tokens)), F.sum(F.when(~full, tokens * weight))).first()
        if not rest:
            return factor
        better = (kept * total - (whole or 0.0)) / rest
        if better <= factor * (1 + 1e-9):
            return factor
        factor = better


def sample(cells: DataFrame, targets: dict[str, DataFrame] | None = None, kept: float = KEPT) -> DataFrame:
    """The columns of ``_row`` with ``_mix``, as ``mix`` gives them, from documents with their cells."""
    sizes = saved(cells.groupBy(*[F.col(f"_cell.{m}").alias(m) for m in MARGINS]).agg(F.sum("_cell.tokens").alias("tokens")), "mix-cells")
    weights = rake(sizes, targets or {m: present_targets(sizes, m) for m in MARGINS})
    chances = saved(weights.select(
        *[F.col(m).alias(f"_{m}") for m in MARGINS], F.col("weight").alias("_weight"),
        F.least(F.lit(1.0), F.col("weight") * scale(weights, kept)).alias("_probability")), "mix-chances")
    same = [F.col(f"_cell.{m}") == F.col(f"_{m}") for m in MARGINS]
    return cells.join(chances, same).select("_row.*", F.struct(
        *[f"_cell.{c}" for c in [*MARGINS, "tokens"]], F.col("_weight").alias("weight"), F.col("_probability").alias("probability"),
        (F.col("_cell.draw") < F.col("_probability")).alias("taken"), (F.col("_probability") == 1).alias("whole")).alias("_mix"))


def mix(documents: DataFrame, targets: dict[str, DataFrame] | None = None, language: str = "lang", seed: int = 7,
        kept: float = KEPT) -> DataFrame:
    """The input's columns with ``_mix``: a struct of each document's cell, weight, probability, and whether it is ``taken``.

    The sample holds about the share ``kept`` of all tokens.  ``whole`` marks cells
    with probability 1, which can fall short of their targets.
    Without ``targets`` the present shares are flattened.  Every row gives one row.
    """
    return sample(with_cells(documents, language, seed), targets, kept)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling probabilities that bring all documents to flatter shares of sources, languages and topics.

    Texts are not part of the result, so their cells are saved and each text is read for its topic once.
    """
    cells = with_cells(table(spark, folder, "documents")).select(F.struct("_row.doc_id").alias("_row"), "_cell")
    return sample(saved(cells, "mix-documents")).select("doc_id", "_mix.*")
