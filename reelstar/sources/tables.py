"""Read the operational extracts with their declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.schemas import SOURCE_SCHEMAS


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one source table (``<folder>/<name>.parquet``) with its declared schema.

    Only the declared columns are read, so the scan projects exactly what the
    schema names and Catalyst prunes further per query.
    """
    schema = SOURCE_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.select(*[F.col(f.name) for f in schema.fields])


class Sources:
    """The twelve source tables of one extract folder, read lazily."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_source(self.spark, self.folder, name)

    @cached_property
    def rental(self) -> DataFrame:
        return self.table("rental")

    @cached_property
    def payment(self) -> DataFrame:
        return self.table("payment")

    @cached_property
    def inventory(self) -> DataFrame:
        return self.table("inventory")

    @cached_property
    def film(self) -> DataFrame:
        return self.table("film")

    @cached_property
    def film_category(self) -> DataFrame:
        return self.table("film_category")

    @cached_property
    def category(self) -> DataFrame:
        return self.table("category")

    @cached_property
    def actor(self) -> DataFrame:
        return self.table("actor")

    @cached_property
    def film_actor(self) -> DataFrame:
        return self.table("film_actor")

    @cached_property
    def renter(self) -> DataFrame:
        return self.table("renter")

    @cached_property
    def address(self) -> DataFrame:
        return self.table("address")

    @cached_property
    def city(self) -> DataFrame:
        return self.table("city")

    @cached_property
    def staff(self) -> DataFrame:
        return self.table("staff")
