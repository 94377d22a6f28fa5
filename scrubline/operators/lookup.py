"""Tables from which the rows of one key can be read without scanning the rest.

Rows are dealt to 256 shelves (folders) by a hash of their key and sorted by it
inside.  A reader of one key opens one folder, where file statistics skip most
of the rest.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHELVES = 256


def write_shelved(rows: DataFrame, path: str, key: str, *order: str) -> None:
    """Write ``rows`` to a new folder, for reading by the string column ``key``;
    ``order`` names further columns to sort by.  A key with very many rows is
    split over several tasks and files.  Rows without a key go to a shelf that
    no key is looked up on."""
    shelf = (F.crc32(F.col(key).cast("binary")) % SHELVES).cast("int")
    ordered = rows.withColumn("shelf", shelf).repartitionByRange("shelf", key, *order)
    ordered.sortWithinPartitions("shelf", key, *order).write.partitionBy("shelf").parquet(path)


def read_shelved(spark: SparkSession, path: str, key: str, value: str) -> DataFrame:
    """The rows whose ``key`` equals ``value``."""
    shelf = zlib.crc32(value.encode()) % SHELVES
    return spark.read.parquet(path).where((F.col("shelf") == shelf) & (F.col(key) == value)).drop("shelf")
