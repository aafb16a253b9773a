"""Readers for the crawler's tables, each with its declared schema enforced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.sources import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a tables folder with its declared schema (no inference)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def start_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "start_urls")


def captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "captures")


def books(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "books")


def book_writes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "book_writes")


def frontier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "frontier")


def seen_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "seen_requests")
