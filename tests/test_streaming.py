"""Streamed tables must not depend on how deliveries were split, ordered or interrupted."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from wavecast.operators.filters import clean
from wavecast.operators.stacking import main_rating_rows, stack_main
from wavecast.sources.deliveries import first_deliveries
from wavecast.sources.tables import wave_responses
from wavecast.streaming.intake import stream_rating_intake


def rows(df):
    return sorted(map(tuple, df.select("response_id", "ratingorder", "crt", "rating").collect()))


def test_intake_is_the_same_for_late_files_and_after_a_restart(spark, data_dir, tmp_path):
    delivered = wave_responses(spark, f"{data_dir}/sf0.001")
    # Every tenth token comes again a year later, over quota this time; that must change nothing.
    again = (delivered.where(F.crc32("resp_token") % 10 == 0)
             .withColumn("delivery_year", F.col("delivery_year") + 1).withColumn("respstatus", F.lit("2")))
    expected = rows(clean(main_rating_rows(stack_main(first_deliveries(delivered)))))
    source, out = tmp_path / "in", str(tmp_path / "out")

    again.coalesce(1).write.parquet(f"{source}/wave_responses_1.parquet")
    stream_rating_intake(spark, str(source), out)
    late = F.col("delivery_month") % 2 == 0
    delivered.where(late).coalesce(1).write.parquet(f"{source}/wave_responses_2.parquet")
    delivered.where(~late).coalesce(1).write.parquet(f"{source}/wave_responses_3.parquet")
    assert rows(stream_rating_intake(spark, str(source), out)) == expected
    assert rows(stream_rating_intake(spark, str(source), out)) == expected
    assert expected


def test_many_small_files_make_few_batches(spark, data_dir, tmp_path):
    delivered = wave_responses(spark, f"{data_dir}/sf0.001")
    delivered.repartition(5).write.parquet(f"{tmp_path}/in/wave_responses.parquet")
    expected = rows(clean(main_rating_rows(stack_main(first_deliveries(delivered)))))
    for files, batches in ((3, 2), (None, 1)):
        out = str(tmp_path / f"out{batches}")
        size = {"files_per_batch": files} if files else {}
        assert rows(stream_rating_intake(spark, f"{tmp_path}/in", out, **size)) == expected
        assert sum(name.startswith("batch_id=") for name in os.listdir(f"{out}/ratings")) == batches
