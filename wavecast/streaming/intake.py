"""Incremental intake of delivery folders with Structured Streaming.

Deliveries are read as a file stream with the declared schema.  Each micro-batch
is handled by ``foreachBatch`` and written under its batch id with overwrite, so
a batch replayed after a restart rewrites the same files instead of adding rows:
together with the stream's checkpoint this gives exactly-once tables.  A batch costs
no more than its own rows: which delivery of a token counts is settled when the
table is read, from a registry of tokens and folders, so it does not matter how the
stream was split or in what order files came.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavecast.operators.filters import clean
from wavecast.operators.stacking import main_rating_rows, stack_main
from wavecast.session import staging_path
from wavecast.sources.deliveries import FOLDER, first_deliveries
from wavecast.sources.tables import WAVE_RESPONSES_SCHEMA

FILES_PER_BATCH = 64  # a batch takes seconds to plan and commit, however few its files


def delivery_stream(spark: SparkSession, source: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The main feed's delivered records as a stream, up to ``files_per_batch`` files per micro-batch."""
    return (
        spark.readStream.schema(WAVE_RESPONSES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether any batch was written yet; a read that fails for another reason stops the batch."""
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def run_batches(stream: DataFrame, handler, checkpoint: str) -> None:
    query = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start()
    query.awaitTermination()


def rating_intake_batch(batch: DataFrame, batch_id: int, registry: str, table: str) -> None:
    """One micro-batch: its tokens with their folders, and its clean rating rows."""
    first = first_deliveries(batch)
    write_batch(first.select("resp_token", *FOLDER), registry, batch_id)
    rows = clean(main_rating_rows(stack_main(first)))
    write_batch(rows.select("response_id", "ratingorder", "crt", "rating", *FOLDER), table, batch_id)


def intake_ratings(registry: DataFrame, ratings: DataFrame) -> DataFrame:
    """The rating rows of each token's earliest folder, once each.

    A later delivery adds nothing, even where the first one holds no usable rating.
    """
    folder = F.struct(*FOLDER)
    first = registry.groupBy(F.col("resp_token").alias("response_id")).agg(F.min(folder).alias("_first"))
    return (ratings.join(first, "response_id").where(folder == F.col("_first"))
            .select("response_id", "ratingorder", "crt", "rating").dropDuplicates(["response_id", "ratingorder"]))


def stream_rating_intake(spark: SparkSession, root: str, out_path: str | None = None,
                         files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Build the main feed's clean rating rows incrementally from the delivery stream.

    Progress lives in the stream checkpoint under ``out_path``; a restart resumes
    after the last committed batch.  Returns the rating table read back.
    """
    base = out_path or staging_path(spark, "rating_intake")
    registry, table = f"{base}/registry", f"{base}/ratings"
    run_batches(
        delivery_stream(spark, f"{root.rstrip('/')}/wave_responses*.parquet", files_per_batch),
        lambda df, bid: rating_intake_batch(df, bid, registry, table),
        f"{base}/_checkpoint",
    )
    if not _exists(spark, table):
        return spark.createDataFrame([], "response_id string, ratingorder int, crt int, rating int")
    return intake_ratings(spark.read.parquet(registry), spark.read.parquet(table))


def monitor_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Per (folder, token) of one micro-batch: records and late records."""
    year = F.when(F.col("month") <= F.col("delivery_month"), F.col("delivery_year")).otherwise(
        F.col("delivery_year") - 1)
    late = (year * 12 + F.col("month")) < (F.col("delivery_year") * 12 + F.col("delivery_month"))
    per = batch.groupBy(*FOLDER, "resp_token").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(late).alias("late"))
    write_batch(per, path, batch_id)


def delivery_monitor(spark: SparkSession, root: str, out_path: str | None = None,
                     files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Per delivery folder: records, distinct tokens, late records and re-delivered tokens.

    The stream keeps one row per (folder, token); the per-folder figures are an
    aggregate over that state, so they are exact however the stream was batched.
    """
    base = out_path or staging_path(spark, "delivery_monitor")
    state = f"{base}/folder_tokens"
    run_batches(
        delivery_stream(spark, f"{root.rstrip('/')}/wave_responses*.parquet", files_per_batch),
        lambda df, bid: monitor_batch(df, bid, state),
        f"{base}/_checkpoint",
    )
    pairs = spark.read.parquet(state).groupBy(*FOLDER, "resp_token").agg(
        F.sum("records").alias("records"), F.sum("late").alias("late"))
    first = pairs.groupBy("resp_token").agg(F.min(F.struct(*FOLDER)).alias("_first"))
    j = pairs.join(first, "resp_token")
    again = F.struct(*FOLDER) > F.col("_first")
    return j.groupBy(*FOLDER).agg(
        F.sum("records").cast("long").alias("records"),
        F.count(F.lit(1)).alias("tokens"),
        F.sum("late").cast("long").alias("late"),
        F.count_if(again).alias("redelivered"),
    )
