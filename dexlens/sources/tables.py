"""Batch and streaming readers for the four inputs, always with declared schemas.

A table argument is either a folder of tables (``<folder>/<name>.parquet`` is read)
or the path of one table. Filters and projections applied by callers reach the
parquet scan, so a time range only reads the row groups it needs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dexlens import schemas
from dexlens.session import use_utc


def table_path(location: str, name: str) -> str:
    """``location`` itself when it names a table (``trades`` or ``*.parquet``), else ``location/name.parquet``."""
    candidate = os.path.join(location, f"{name}.parquet")
    if location.rstrip("/").endswith(".parquet") or os.path.basename(location.rstrip("/")) == name:
        return location
    return candidate


def _read(spark: SparkSession, location: str, name: str, schema: StructType) -> DataFrame:
    use_utc(spark)
    return spark.read.schema(schema).parquet(table_path(location, name))


def read_swaps(spark: SparkSession, location: str) -> DataFrame:
    """Raw pool swap events."""
    return _read(spark, location, "swaps", schemas.SWAPS)


def read_trades(spark: SparkSession, location: str) -> DataFrame:
    """Trades against SOL, one row per trade leg."""
    return _read(spark, location, "trades", schemas.TRADES)


def read_first_trades(spark: SparkSession, location: str) -> DataFrame:
    """The stored first-trade table: coin, time text and date."""
    return _read(spark, location, "token_first_trades", schemas.FIRST_TRADES)


def read_candle_pages(spark: SparkSession, location: str) -> DataFrame:
    """Stored responses of the minute-candle price service."""
    return _read(spark, location, "candle_pages", schemas.CANDLE_PAGES)


def as_stream_pattern(path: str) -> str:
    """The path as a one-match glob, so a single file can be a stream source as well as a folder."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def stream_table(
    spark: SparkSession,
    location: str,
    name: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A parquet table (a file or a folder of files) read as a stream with a declared schema."""
    use_utc(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(as_stream_pattern(table_path(location, name)))
