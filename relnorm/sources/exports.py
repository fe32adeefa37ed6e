"""Reading the raw export tables with their declared all-text schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from relnorm.schemas import EXPORT_SCHEMAS


def read_export(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read export table ``name`` from ``source_dir`` with its declared schema."""
    schema = EXPORT_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


class Exports:
    """The raw shop exports under one folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return read_export(self.spark, self.source_dir, name)

    @cached_property
    def points(self) -> DataFrame:
        return self.table("point_rows")

    @cached_property
    def products(self) -> DataFrame:
        return self.table("product_rows")

    @cached_property
    def users(self) -> DataFrame:
        return self.table("user_rows")

    @cached_property
    def orders(self) -> DataFrame:
        return self.table("order_rows")

    @cached_property
    def lines(self) -> DataFrame:
        return self.table("export_lines")
