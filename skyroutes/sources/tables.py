"""Readers for the survey tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class SurveyTables:
    """The fact table and the two dimensions the route graphs are built from."""

    market: DataFrame
    airports: DataFrame
    airlines: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SurveyTables":
        return cls(
            market=read_table(spark, folder, "market_data"),
            airports=read_table(spark, folder, "airport_codes"),
            airlines=read_table(spark, folder, "airlines"),
        )

    def with_market(self, market: DataFrame) -> "SurveyTables":
        return SurveyTables(market=market, airports=self.airports, airlines=self.airlines)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The delivery log of fetched quarterly archives."""
    return read_table(spark, folder, "survey_archives")
