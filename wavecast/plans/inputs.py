"""Shared inputs of the jobs: deduplicated deliveries, stacked slots and clean rating rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wavecast.operators.filters import clean
from wavecast.operators.stacking import (
    main_rating_rows,
    regional_rating_rows,
    stack_main,
    stack_regional,
    union_rating_rows,
)
from wavecast.sources.deliveries import first_deliveries
from wavecast.sources.tables import lookup, regional_responses, wave_responses


def main_responses(spark: SparkSession, root: str) -> DataFrame:
    """One main-feed record per response token, from its earliest delivery folder."""
    return first_deliveries(wave_responses(spark, root))


def main_stacked(spark: SparkSession, root: str) -> DataFrame:
    return stack_main(main_responses(spark, root))


def regional_stacked(spark: SparkSession, root: str) -> DataFrame:
    return stack_regional(regional_responses(spark, root))


def typed_main_rows(spark: SparkSession, root: str) -> DataFrame:
    """Stacked main-feed rows with numbers parsed and status recoded, unfiltered."""
    return main_rating_rows(main_stacked(spark, root))


def typed_rating_rows(spark: SparkSession, root: str) -> DataFrame:
    """Both feeds' stacked rows under one typed schema, unfiltered."""
    main = typed_main_rows(spark, root)
    regional = regional_rating_rows(regional_stacked(spark, root))
    return union_rating_rows(main, regional)


def clean_rating_rows(spark: SparkSession, root: str, dont_know_passes: bool = True) -> DataFrame:
    """Clean rating rows of both feeds.

    One row per (response_id, ratingorder): the main feed's response id is its
    token, the regional feed's ``file_name:record_no``.  The chain is stacking,
    required keys, rated familiarity, familiar, eligible and pulse complete.
    """
    return clean(typed_rating_rows(spark, root), dont_know_passes)


def codebook(spark: SparkSession, root: str) -> DataFrame:
    return lookup(spark, root, "country_codebook")


def construct_items(spark: SparkSession, root: str) -> DataFrame:
    return lookup(spark, root, "construct_items")


def audience_definitions(spark: SparkSession, root: str) -> DataFrame:
    return lookup(spark, root, "audience_definitions")


def output_columns(spark: SparkSession, root: str) -> DataFrame:
    return lookup(spark, root, "output_columns")


def variable_dictionary(spark: SparkSession, root: str) -> DataFrame:
    return lookup(spark, root, "variable_dictionary")
