"""Loading the survey tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surveylens.sources.survey import read_split, read_splits, read_table, table_path


def train(spark: SparkSession, folder: str) -> DataFrame:
    return read_split(spark, table_path(folder, "survey_train"))


def val(spark: SparkSession, folder: str) -> DataFrame:
    return read_split(spark, table_path(folder, "survey_val"))


def both(spark: SparkSession, folder: str) -> DataFrame:
    """Both splits with a ``split`` column ('train', 'val')."""
    return read_splits(spark, {"train": table_path(folder, "survey_train"),
                               "val": table_path(folder, "survey_val")})


def feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "survey_feed")


def catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "field_catalog")
