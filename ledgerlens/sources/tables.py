"""Loading the star schema from a folder of Parquet tables.

A folder holds one Parquet file set per table, named ``<table>.parquet``.
Each table is read with its declared schema; reading is lazy, so a report
touches only the tables, and the columns, its plan actually uses.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.schemas import SCHEMAS, require_columns


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of the star schema with its declared schema.

    Raises an error if the files lack one of its columns, which would otherwise read as null.
    """
    path = table_path(folder, name)
    require_columns(spark.read.parquet(path), SCHEMAS[name].names, name)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


class StarSchema:
    """Lazily read input tables of one folder.

    ``StarSchema(spark, folder).order_lines`` and so on; each property reads
    its table once per instance, and nothing is scanned until an action runs.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @cached_property
    def order_lines(self) -> DataFrame:
        return read_table(self.spark, self.folder, "order_lines")

    @cached_property
    def customers(self) -> DataFrame:
        return read_table(self.spark, self.folder, "customers")

    @cached_property
    def products(self) -> DataFrame:
        return read_table(self.spark, self.folder, "products")

    @cached_property
    def stores(self) -> DataFrame:
        return read_table(self.spark, self.folder, "stores")

    @cached_property
    def calendar_days(self) -> DataFrame:
        return read_table(self.spark, self.folder, "calendar_days")
