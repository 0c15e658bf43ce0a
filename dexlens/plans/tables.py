"""Replay-safe writes to the date-partitioned enriched table and to the first-trade state table.

One writer at a time is assumed per table. Appends skip keys already stored, so a
repeated or overlapping run adds nothing; whole-day rebuilds replace exactly the
listed date partitions. What an append returns is read from the files it added.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, StructType

from dexlens.constants import TIME_LABEL_FORMAT
from dexlens.operators.tokens import listed_first_trades
from dexlens.schemas import ENRICHED, ENRICHED_COLUMNS, FIRST_TRADES
from dexlens.session import checkpoint_root, scratch_path

DATE = "block_date_utc"
KEY = "transaction_id"
#: What names a trade whatever swap it matched.
TRADE_KEY = [DATE, "block_time_utc", "signature", "coin", "direction", "slot", "tx_idx"]


def _is_missing(err: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path``, or an empty frame of ``schema`` when nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if _is_missing(err):
            return spark.createDataFrame([], schema)
        raise


def materialize(df: DataFrame) -> DataFrame:
    """Computes ``df`` once into the shared checkpoint folder and cuts its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def data_files(spark: SparkSession, target: str, dates: list[dt.date] | None = None) -> DataFrame:
    """``path, length`` and date of the data files of ``target``, of the listed dates only if given; contents are not read."""
    schema = StructType().add("path", "string").add("length", "long").add(DATE, "date")
    try:
        files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(target)
    except AnalysisException as err:
        if _is_missing(err):
            return spark.createDataFrame([], schema)
        raise
    if DATE not in files.columns:  # no date is stored yet
        return spark.createDataFrame([], schema)
    files = files.select("path", "length", F.col(DATE).cast("date").alias(DATE))
    return files if dates is None else files.where(F.col(DATE).isin(dates))


def append_new(batch: DataFrame, target: str, dates: list[dt.date] | None = None,
               time_range: tuple[str, str] | None = None, keys: list[str] | None = None) -> DataFrame:
    """Appends rows of ``batch`` whose key is not stored yet in their date partition.

    Only the stored partitions of the batch's dates are read, and of those only
    rows within the batch's time range (Parquet statistics skip the rest), since a
    key fixes its row's time. Repeated ids inside the batch are written once.
    ``dates`` and ``time_range`` may be given by callers that know them; otherwise
    one small aggregate over the batch finds them. ``keys`` names the columns that
    make a stored row the same as a new one, by default date and id. The rows are
    written once; they are returned read from the files that this call added.
    """
    spark = batch.sparkSession
    finish_replacement(spark, target)
    batch = batch.select(*ENRICHED_COLUMNS)
    if dates is None or time_range is None:
        batch = materialize(batch)
        stats = batch.agg(
            F.collect_set(DATE).alias("d"), F.min("block_time_utc").alias("lo"), F.max("block_time_utc").alias("hi")
        ).first()
        dates, time_range = list(stats["d"] or []), (stats["lo"], stats["hi"])
    if not dates or time_range[0] is None:
        return batch.limit(0)
    keys = keys or [DATE, KEY]
    stored = read_or_empty(spark, target, ENRICHED).where(
        F.col(DATE).isin(dates) & F.col("block_time_utc").between(time_range[0], time_range[1])
    )
    before = {row.path for row in data_files(spark, target, dates).collect()}
    (
        batch.dropDuplicates([DATE, KEY])
        .join(stored.select(*keys).distinct(), keys, "left_anti")
        .select(*ENRICHED_COLUMNS)
        .sortWithinPartitions(DATE, "slot", "tx_idx")
        .write.mode("append")
        .partitionBy(DATE)
        .parquet(target)
    )
    added = [row.path for row in data_files(spark, target, dates).collect() if row.path not in before]
    if not added:
        return spark.createDataFrame([], ENRICHED)
    return spark.read.schema(ENRICHED).option("basePath", target).parquet(*added).select(*ENRICHED_COLUMNS)


# Replacement of dates that survives an interruption. Spark removes a partition's old files
# before it moves the new ones in, so a stop between the two would lose rows. The new rows are
# therefore stored apart first, and a record in the table names them until they are in place.

REPLACEMENT = StructType().add("staged", "string").add("dates", ArrayType(DateType()))
#: Below this size a date is one file.
FILE_BYTES = 128 * 1024 * 1024


def _record(target: str) -> str:
    """Spark skips folders that start with an underscore when it reads the table."""
    return f"{target.rstrip('/')}/_replacement"


def _write_files(rows: DataFrame, target: str, files: DataFrame) -> None:
    """Overwrites the dates in ``rows``, each as the number of files that ``files (block_date_utc, n)`` gives.

    A date of several files is cut by time of day, so that a time range still reads few of them.
    Every file has a task of its own; dealt by hash, several would meet in one task.
    """
    places, total = [], 0
    for date, n in files.select(DATE, "n").sort(DATE).collect():
        places.append((date, n, total))
        total += n
    places = rows.sparkSession.createDataFrame(places, StructType().add(DATE, "date").add("n", "long").add("_first", "long"))
    seconds = F.unix_seconds(F.to_timestamp("block_time_utc", TIME_LABEL_FORMAT)) % 86400
    task = F.col("_first") + F.floor(seconds * F.col("n") / 86400)
    replace_dates(rows.join(F.broadcast(places), DATE).repartitionById(total, task.cast("int")), target)


def replace_safely(rows: DataFrame, target: str, dates: list[dt.date], file_bytes: int = FILE_BYTES,
                   sized_like: str | None = None) -> None:
    """Makes ``rows`` the whole content of the listed dates of ``target``, which ``rows`` may be read from.

    A date gets one file for each ``file_bytes`` that it takes in ``sized_like``, by default ``target``
    itself. Callers whose ``rows`` are more than ``target`` holds name a table of their size.

    A stop at any moment leaves either the old rows or a record from which the next
    append, repair or compaction completes the new ones.
    """
    spark = rows.sparkSession
    staged = scratch_path(spark, "replacement")
    sizes = data_files(spark, sized_like or target, dates).groupBy(DATE).agg(F.sum("length").alias("bytes"))
    days = spark.createDataFrame([(d,) for d in dates], StructType().add(DATE, "date"))
    files = days.join(sizes, DATE, "left").select(DATE, F.greatest(F.ceil(F.col("bytes") / file_bytes), F.lit(1)).alias("n"))
    _write_files(rows.select(*ENRICHED_COLUMNS), staged, materialize(files))
    spark.createDataFrame([(staged, dates)], REPLACEMENT).coalesce(1).write.mode("overwrite").parquet(_record(target))
    finish_replacement(spark, target)
    spark.createDataFrame([], ENRICHED).write.mode("overwrite").parquet(staged)  # frees the space of this run's copy


def finish_replacement(spark: SparkSession, target: str) -> None:
    """Completes a replacement that was interrupted; without one, does nothing."""
    record = read_or_empty(spark, _record(target), REPLACEMENT).first()
    if record is None:
        return
    rows = read_or_empty(spark, record.staged, ENRICHED)
    files = materialize(data_files(spark, record.staged).groupBy(DATE).agg(F.count(F.lit(1)).alias("n")))
    filled = {row[0] for row in files.select(DATE).collect()}
    if filled:
        _write_files(rows, target, files)
    clear_dates(spark, target, [d for d in record.dates if d not in filled])
    spark.createDataFrame([], REPLACEMENT).write.mode("overwrite").parquet(_record(target))


def replace_dates(rows: DataFrame, target: str) -> None:
    """Overwrites the date partitions present in ``rows``; other dates stay as they were."""
    (
        rows.select(*ENRICHED_COLUMNS)
        .sortWithinPartitions(DATE, "slot", "tx_idx")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(DATE)
        .parquet(target)
    )


def clear_dates(spark: SparkSession, target: str, dates: list[dt.date]) -> None:
    """Leaves the listed date partitions of ``target`` without rows."""
    empty = spark.createDataFrame([], ENRICHED).select(*[c for c in ENRICHED_COLUMNS if c != DATE])
    for date in dates:
        empty.write.mode("overwrite").parquet(f"{target}/{DATE}={date.isoformat()}")


# The first-trade state table grows for ever, and a cycle needs few of its coins. It is therefore
# partitioned by the first digits of each coin's hash. Coins added since the table was made have no
# digit yet; their partition is always read.

PREFIX = "hash_prefix"
#: Before the digits; without any, a coin is not sorted in yet.
NO_DIGITS = "h"
MAX_DIGITS = 2
COINS_PER_PREFIX = 100_000


def _hash_prefix(digits: int) -> Column:
    return F.concat(F.lit(NO_DIGITS), F.substring(F.md5("coin"), 1, digits))


def append_first_trades(rows: DataFrame, state: str) -> DataFrame:
    """Appends new coins to the first-trade state table; returns the rows written."""
    done = materialize(rows.select(*FIRST_TRADES.names))
    if not done.isEmpty():
        done.withColumn(PREFIX, F.lit(NO_DIGITS)).write.mode("append").partitionBy(PREFIX).parquet(state)
    return done


def read_state(spark: SparkSession, state: str, coins: DataFrame | None = None) -> DataFrame:
    """The first-trade state table; given ``coins``, only the partitions that can hold one of them.

    ``coins`` has a column ``coin``. It is read once more for this, but not while no coin is sorted in.
    """
    table = read_or_empty(spark, state, StructType(list(FIRST_TRADES.fields)).add(PREFIX, "string"))
    if coins is not None and any(f"/{PREFIX}={NO_DIGITS}/" not in path for path in table.inputFiles()):
        found = [row[0] for row in coins.where("coin IS NOT NULL").select(_hash_prefix(MAX_DIGITS)).distinct().collect()]
        needed = {prefix[:len(NO_DIGITS) + n] for prefix in found for n in range(MAX_DIGITS + 1)} | {NO_DIGITS}
        table = table.where(F.col(PREFIX).isin(sorted(needed)) | F.col(PREFIX).isNull())
    return table.select(*FIRST_TRADES.names)


def init_state(known: DataFrame, state: str, coins_per_prefix: int = COINS_PER_PREFIX) -> None:
    """Makes a first-trade state table of ``known``, one row per coin, sorted by hash once it is large.

    To sort in the coins added since, make a new table from ``read_state`` of the old one.
    """
    rows, digits = known.count(), 0
    while digits < MAX_DIGITS and rows > coins_per_prefix * 16 ** digits:
        digits += 1
    sorted_in = listed_first_trades(known).withColumn(PREFIX, _hash_prefix(digits))
    if digits:
        sorted_in = sorted_in.repartition(PREFIX)
    sorted_in.write.mode("overwrite").partitionBy(PREFIX).parquet(state)
